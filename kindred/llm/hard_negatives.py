"""Hard negatives for contrastive training, through zone maps over blocks in Hilbert order.

An anchor's positives are its best-scoring rows of the same label.  For each positive,
its hard negatives are the best rows of other labels whose score lies in a window below
the positive's: close enough to be hard, not so close that they are probably mislabelled.

**Blocks.**  Vectors are integers.  They are sorted by label and by their place on a
Hilbert curve through the dimensions that vary most, so that neighbours in a block are
alike, and written as Parquet, one row for each block.  A block's zone map holds the
smallest and the largest label and component of each dimension.

**Search.**  Interval arithmetic on a zone map bounds from both sides what any vector in
the block can score.  A block is read for a window only if the two overlap.  Each window
first reads its most promising block; the k-th best score found there then narrows it,
and only blocks that reach the rest are read as well.  Bounds only save reading; scores
are exact integer products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.session import stored

ship_by_value(__name__)

# The curve runs through this many dimensions, each cut into 2 ** CURVE_BITS equally filled cells.
CURVE_DIMENSIONS, CURVE_BITS = 12, 4
# Vectors that the cells are taken from.  They only steer the order, so a sample serves.
CELL_SAMPLE = 4096
# Numbers in the vectors of one block.
BLOCK_VALUES = 1 << 19
# Anchors and zone maps that meet in one task, at most.
ANCHORS, ZONES = 1024, 4096
ANCHORS_AT_ONCE = 128
NO_LIMIT = 1 << 62
# A search for one anchor: rows whose score lies between low and high.
PROBE = {"anchor_id": "long", "positive_id": "long", "label": "long", "v": "array<bigint>", "low": "long", "high": "long"}


def labelled_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = 256) -> DataFrame:
    """(vec_id, label, v): integer labels and components floor(scale * x), one row per id; products must fit 62 bits.

    Rows take no part when the id, label or vector is null, or a component is null, NaN or
    infinite.  Repeated ids keep their smallest label and vector.
    """
    doubles = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                         doubles.alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & usable)
            .select("vec_id", F.struct("label", F.transform("v", lambda x: F.floor(x * scale)).alias("v")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (rows) whose coordinates are below 2 ** bits."""
    axes = list(cells.astype(np.int64).T)
    # From the coarsest bit down, undo how the curve is turned and mirrored inside each half.
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i in range(len(axes)):
            mirrored = axes[i] >> bit & 1 > 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axes[i]) & finer)
            axes[0] = axes[0] ^ np.where(mirrored, finer, swapped)
            if i:
                axes[i] = axes[i] ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which adds nothing to a product."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _exact(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both factors of a matrix product as doubles where these hold all sums exactly (up to 2^53), else as they are."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * right.shape[1]
    return (left.astype(float), right.astype(float)) if largest < 2 ** 52 else (left, right)


def write_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Vectors (vec_id, label, v) as stored blocks in Hilbert order, and the longest vector's length."""
    rows, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CELL_SAMPLE).select("v").toArrow()
                     .column("v"), width)
    dimensions = np.argsort(-sample.std(0), kind="stable")[:CURVE_DIMENSIONS] if len(sample) else np.zeros(0, int)
    shares = np.arange(1, 1 << CURVE_BITS) / (1 << CURVE_BITS)
    edges = [np.quantile(sample[:, d], shares) for d in dimensions]
    at_most = max(1, BLOCK_VALUES // max(1, width))

    def key(batches):
        for batch in batches:
            found = _matrix(batch.column("v"), width)
            cells = [np.searchsorted(edge, found[:, d], "right") for d, edge in zip(dimensions, edges)]
            keys = hilbert_keys(np.column_stack(cells), CURVE_BITS) if cells else np.zeros(len(found), np.int64)
            yield batch.append_column("curve", pa.array(keys))

    def cut(batches):
        written = 0
        for batch in batches:
            for at in range(0, batch.num_rows, at_most):
                part = batch.slice(at, at_most)
                numbers = _matrix(part.column("v"), width)
                labels = part.column("label").to_numpy()
                one = {"labels": labels, "vec_ids": part.column("vec_id").to_numpy(), "numbers": numbers.ravel(),
                       "low": np.append(labels.min(), numbers.min(0)), "high": np.append(labels.max(), numbers.max(0))}
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([part.column("part")[0].as_py() + written], pa.int64()),
                    **{name: pa.array([values], pa.list_(pa.int64())) for name, values in one.items()}})
                written += 1

    order = ["label", "curve", "vec_id"]
    keyed = vectors.select("vec_id", "label", "v").mapInArrow(key, "vec_id long, label long, v array<bigint>, curve long")
    ordered = (keyed.repartitionByRange(max(1, rows // (4 * at_most)), *order).sortWithinPartitions(*order)
               .withColumn("part", F.shiftleft(F.spark_partition_id().cast("long"), 32)))
    blocks = ordered.mapInArrow(cut, "block long, labels array<bigint>, vec_ids array<bigint>, numbers array<bigint>, "
                                     "low array<bigint>, high array<bigint>")
    return stored(blocks, "vector-blocks"), width


def _visits(probes: DataFrame, blocks: DataFrame, width: int, k: int, same_label: bool, anchor_groups: int,
            zone_groups: int) -> DataFrame:
    """Probes with the ``block`` to read: the most promising ones, or with ``reached`` all others that still matter."""
    def choose(anchors, zones):
        found = []
        if anchors.num_rows and zones.num_rows:
            zones = zones.sort_by("block")
            low, high = _matrix(zones.column("low"), width + 1), _matrix(zones.column("high"), width + 1)
            first_label, last_label = low[:, 0], high[:, 0]
            ends = np.concatenate([low[:, 1:], high[:, 1:]])
            sizes = zones.column("size").to_numpy()
            for at in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
                part = anchors.slice(at, ANCHORS_AT_ONCE)
                v, reach = _exact(_matrix(part.column("v"), width), ends)
                above, below = np.maximum(v, 0) @ reach.T, np.minimum(v, 0) @ reach.T
                n = zones.num_rows
                most, least = above[:, n:] + below[:, :n], above[:, :n] + below[:, n:]
                label = part.column("label").to_numpy()[:, None]
                from_, to = (part.column(c).to_numpy()[:, None] for c in ("low", "high"))
                fits = ((label >= first_label) & (label <= last_label) if same_label else
                        (label != first_label) | (label != last_label))
                fits &= (most >= from_) & (least <= to)
                order = np.argsort(np.where(fits, -most, np.inf), axis=1, kind="stable")
                held = np.cumsum(np.where(fits, sizes, 0)[np.arange(len(v))[:, None], order], axis=1)
                first = np.zeros(fits.shape, bool)
                # An anchor may be in its own block, so one vector more is needed.
                np.put_along_axis(first, order, np.column_stack([np.zeros(len(v)), held[:, :-1]]) <= k, axis=1)
                first &= fits
                if "reached" in part.schema.names:
                    first = fits & ~first & (most >= part.column("reached").to_numpy()[:, None])
                row, block = np.nonzero(first)
                found.append(part.take(pa.array(row)).select(list(PROBE)).append_column(
                    "block", zones.column("block").take(pa.array(block))))
        return pa.concat_tables(found) if found else empty

    schema = ", ".join(f"{name} {kind}" for name, kind in PROBE.items()) + ", block long"
    empty = pa.schema([(n, pa.list_(pa.int64()) if n == "v" else pa.int64()) for n in [*PROBE, "block"]]).empty_table()
    here = probes.withColumn("anchor_group", _group("anchor_id", anchor_groups)) \
        .withColumn("zone_group", F.explode(F.sequence(F.lit(0), F.lit(zone_groups - 1))))
    there = blocks.select("block", "low", "high", F.size("vec_ids").cast("long").alias("size")) \
        .withColumn("zones_of", _group("block", zone_groups)) \
        .withColumn("anchors_of", F.explode(F.sequence(F.lit(0), F.lit(anchor_groups - 1))))
    return here.groupBy("anchor_group", "zone_group").cogroup(there.groupBy("anchors_of", "zones_of")) \
        .applyInArrow(choose, schema)


def _group(column: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")


def _read(visits: DataFrame, blocks: DataFrame, width: int, k: int, same_label: bool, anchor_groups: int) -> DataFrame:
    """(anchor_id, positive_id, vec_id, score): the k best of each window in each block that it visits."""
    def best(probes, block):
        found = []
        if probes.num_rows and block.num_rows:
            ids, labels = (block.column(c)[0].values.to_numpy() for c in ("vec_ids", "labels"))
            vectors = block.column("numbers")[0].values.to_numpy().reshape(len(ids), width)
            by_id = np.argsort(ids)
            ids, labels, vectors = ids[by_id], labels[by_id], vectors[by_id]
            probes = probes.sort_by("anchor_id")
            anchors, firsts = np.unique(probes.column("anchor_id").to_numpy(), return_index=True)
            v, vectors = _exact(_matrix(probes.column("v").take(pa.array(firsts)), width), vectors)
            windows = list(zip(*(probes.column(c).to_pylist() for c in ("anchor_id", "positive_id", "label", "low", "high"))))
            bounds = np.append(firsts, len(windows)).tolist()
            for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                for i, row in enumerate(v[at:at + ANCHORS_AT_ONCE] @ vectors.T, at):
                    for anchor, positive, label, low, high in windows[bounds[i]:bounds[i + 1]]:
                        hits = np.flatnonzero((row >= low) & (row <= high) & ((labels == label) == same_label) & (ids != anchor))
                        if len(hits) > k:
                            scores = row[hits]
                            last = np.partition(scores, len(hits) - k)[len(hits) - k]
                            above = hits[scores > last]
                            hits = np.append(above, hits[scores == last][:k - len(above)])
                        found.append((np.full(len(hits), anchor), np.full(len(hits), positive), ids[hits],
                                      row[hits].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns)))

    visits = visits.withColumn("readers", _group("anchor_id", anchor_groups))
    wanted = visits.select(F.col("block").alias("at"), F.col("readers").alias("for")).distinct()
    read = blocks.select("block", "vec_ids", "labels", "numbers").join(wanted, F.col("block") == F.col("at"))
    return visits.groupBy("block", "readers").cogroup(read.groupBy("at", "for")) \
        .applyInArrow(best, "anchor_id long, positive_id long, vec_id long, score long")


def best_in_windows(probes: DataFrame, blocks: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, positive_id, rank, vec_id, score): the k best rows of each probe's window, ties to the smaller id."""
    anchor_groups = max(1, -(-probes.count() // ANCHORS))
    zone_groups = max(1, -(-blocks.count() // ZONES))
    search = (width, k, same_label, anchor_groups)
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    first = stored(_read(_visits(probes, blocks, *search, zone_groups), blocks, *search), "first-hits")
    reached = (first.withColumn("rank", ranked).where(F.col("rank") == k)
               .select("anchor_id", "positive_id", F.col("score").alias("reached")))
    narrowed = probes.join(reached, ["anchor_id", "positive_id"], "left") \
        .withColumn("reached", F.coalesce("reached", F.lit(-NO_LIMIT)))
    more = _read(_visits(narrowed, blocks, *search, zone_groups), blocks, *search)
    return first.union(more).withColumn("rank", ranked).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), all whole numbers.

    Both tables are (vec_id, label, v) from :func:`labelled_vectors`; the anchors are rows
    of ``vectors``.  A negative's score is at least ``least`` and at most ``most`` per cent
    of the positive's.  Anchors without positives, and positives without negatives, give
    no rows; neither does an empty table.
    """
    blocks, width = write_blocks(vectors)
    probes = stored(anchors.select(F.col("vec_id").alias("anchor_id"), F.lit(-1).cast("long").alias("positive_id"), "label",
                                   "v", F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high")), "anchors")
    alike = best_in_windows(probes, blocks, width, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    alike = stored(alike, "positives")
    # Decimals hold the products exactly.
    share = "{}(cast(positive_score AS decimal(20, 0)) * {} / 100)"
    windows = probes.drop("positive_id", "low", "high").join(alike, "anchor_id").select(
        "anchor_id", "positive_id", "label", "v", F.expr(share.format("ceil", least)).cast("long").alias("low"),
        F.expr(share.format("floor", most)).cast("long").alias("high"))
    found = best_in_windows(stored(windows, "windows"), blocks, width, negatives, False)
    return found.join(alike, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
