"""Exact top-k inner-product search through a pivot-distance index.

**Index.**  Vectors are integers.  With one more coordinate, sqrt(M - |x|^2) for the
largest squared length M, all vectors get the same length, and the largest inner
product is the smallest distance.  Each vector is keyed by its nearest pivot and by
the ring (annulus) around it that its distance falls in.  In the order of pivot and
ring, the keys are cut into segments of bounded size; a ring that very many equal
vectors fall into is several segments.

**Search.**  By the triangle inequality, a vector at distance r from pivot p is at
least |d(q, p) - r| away from query q, which bounds what any ring can score.  A query
first visits its most promising segments until they hold k vectors beside its own.
The k-th best score found there is its threshold: it then expands to just those
segments whose bound reaches it.  Bounds only prune; scores are exact integer
products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.session import scratch_path

ship_by_value(__name__)

PIVOTS = 64
RINGS = 32
# Vectors that the pivots are chosen from.  Pivots only steer the search, so a sample serves.
PIVOT_SAMPLE = 4096
# Numbers in the vectors of one segment, and in the queries that meet it in one task.
SEGMENT_VALUES = 1 << 21
QUERIES_AT_ONCE = 128
# Bounds are floating-point numbers; this share of the scale keeps them on the safe side.
SLACK = 1e-6


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(vec_id, v): components floor(scale * x), one row per id.

    Rows take no part when the id or vector is null, or a component is null,
    NaN or infinite.  Repeated ids keep their smallest vector.
    """
    doubles = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("vec_id"), doubles.alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & usable)
            .select("vec_id", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros, which adds nothing to a product."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class PivotIndex:
    """Pivots, ring bounds and the segment of each ring; its size depends on PIVOTS and RINGS alone."""

    def __init__(self, pivots: np.ndarray, longest: float, width: int, reach: float = 1.0):
        self.pivots, self.longest, self.width = pivots, longest, width
        self.ring_width = reach / RINGS or 1.0
        self.rows = max(1, SEGMENT_VALUES // max(1, width))

    def segment(self, sizes: dict[int, int]) -> list[tuple[int, int, int]]:
        """Cut rings, of given sizes, into segments; returns (ring key, first segment, segments)."""
        self.members: list[list[int]] = []
        self.counts: list[int] = []
        cuts = []
        for key, size in sorted(sizes.items()):
            parts = -(-size // self.rows)
            if parts == 1 and self.counts and self.counts[-1] + size <= self.rows:
                self.members[-1].append(key)
                self.counts[-1] += size
            else:
                self.members += [[key]] * parts if parts > 1 else [[key]]
                self.counts += [size // parts] * parts
            cuts.append((key, len(self.members) - parts, parts))
        return cuts

    def distances(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Distance of each vector to each pivot; a query's extra coordinate is zero."""
        squares = (vectors ** 2).sum(1)
        extra = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest - squares, 0))
        full = np.column_stack([vectors, extra])
        gaps = (full ** 2).sum(1)[:, None] + (self.pivots ** 2).sum(1) - 2 * full @ self.pivots.T
        return np.sqrt(np.maximum(gaps, 0))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        gaps = self.distances(vectors)
        pivot = gaps.argmin(1)
        ring = np.minimum(gaps[np.arange(len(gaps)), pivot] / self.ring_width, RINGS - 1).astype(int)
        return pivot * RINGS + ring

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of the inner product of each query with any vector of each ring."""
        gaps = self.distances(queries, queries=True)[:, :, None]
        inner = np.arange(RINGS) * self.ring_width
        outer = np.append(inner[1:], np.inf)
        least = np.maximum(np.maximum(inner - gaps, gaps - outer), 0).reshape(len(queries), -1)
        squares = (queries ** 2).sum(1)[:, None]
        return (squares + self.longest - least ** 2) / 2 + SLACK * (squares + self.longest + 1)


def fit_index(vectors: DataFrame) -> PivotIndex:
    """Choose pivots from a sample, far from each other, and take the longest vector from all rows."""
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest, width = vectors.agg(F.max(squares), F.max(F.size("v"))).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("v").toArrow()
    index = PivotIndex(np.zeros((1, (width or 0) + 1)), longest or 0.0, width or 0)
    if sample.num_rows:
        flat = _matrix(sample.column("v"), index.width)
        full = np.column_stack([flat, np.sqrt(np.maximum(index.longest - (flat ** 2).sum(1), 0))])
        chosen, gap = [0], np.full(len(full), np.inf)
        while len(chosen) < PIVOTS:
            gap = np.minimum(gap, ((full - full[chosen[-1]]) ** 2).sum(1))
            if gap.max() <= 0:
                break
            chosen.append(int(gap.argmax()))
        pivots = full[chosen]
        gaps = (full ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * full @ pivots.T
        reach = np.sqrt(max(0.0, gaps.min(1).max()))
        index = PivotIndex(pivots, index.longest, index.width, reach)
    return index


def hashed(ids: np.ndarray) -> np.ndarray:
    """A non-negative spread of ids, whatever step they have."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def _visits(queries: DataFrame, index: PivotIndex, k: int, query_groups: int) -> DataFrame:
    """(segment, query_group, query_id, q) to score: the first segments, or with ``threshold`` all others that reach it."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(at, QUERIES_AT_ONCE)
                rings = index.best_scores(_matrix(part.column("v"), index.width))
                bound = np.stack([rings[:, keys].max(1) for keys in index.members], axis=1)
                order = np.argsort(-bound, axis=1, kind="stable")
                held = np.cumsum(np.array(index.counts)[order], axis=1)
                first = np.zeros(bound.shape, bool)
                # A query's own vector may be among those counted, so k + 1 are needed; counts of split rings are rough.
                np.put_along_axis(first, order, np.roll(held, 1, axis=1) < 2 * (k + 1), axis=1)
                first[np.arange(len(first)), order[:, 0]] = True
                visit = first
                if "threshold" in part.schema.names:
                    least = part.column("threshold").to_numpy(zero_copy_only=False).astype(float)
                    visit = ~first & ~(bound < np.where(np.isnan(least), -np.inf, least)[:, None])
                row, segment = np.nonzero(visit)
                ids = part.column("vec_id").to_numpy()[row]
                yield pa.RecordBatch.from_pydict({
                    "segment": segment, "query_group": hashed(ids) % query_groups,
                    "query_id": ids, "q": part.column("v").take(pa.array(row))})

    return queries.mapInArrow(run, "segment long, query_group long, query_id long, q array<bigint>")


def _score(visits: DataFrame, segments: DataFrame, index: PivotIndex, k: int) -> DataFrame:
    """(query_id, vec_id, score): the k best of each visited segment for each query."""
    # Doubles hold these sums exactly up to 2^53.
    exact = np.float64 if index.longest < 2 ** 52 else np.int64

    def best(left, right):
        found = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            ids, vectors = right.column("vec_id").to_numpy(), _matrix(right.column("v"), index.width).astype(exact)
            for at in range(0, left.num_rows, QUERIES_AT_ONCE):
                part = left.slice(at, QUERIES_AT_ONCE)
                scores = _matrix(part.column("q"), index.width).astype(exact) @ vectors.T
                for query, row in zip(part.column("query_id").to_numpy(), scores):
                    others = np.flatnonzero(ids != query)
                    row = row[others]
                    if len(row) > k:
                        last = np.partition(row, len(row) - k)[len(row) - k]
                        above = np.flatnonzero(row > last)
                        keep = np.append(above, np.flatnonzero(row == last)[:k - len(above)])
                        row, others = row[keep], others[keep]
                    found.append((np.full(len(row), query), ids[others], row.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    wanted = visits.select(F.col("segment").alias("at"), F.col("query_group").alias("for")).distinct()
    visited = segments.join(wanted, F.col("segment") == F.col("at"))
    return (visits.groupBy("segment", "query_group").cogroup(visited.groupBy("at", "for"))
            .applyInArrow(best, "query_id long, vec_id long, score long"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors of largest inner product, its own excluded.

    Both tables are (vec_id, v) from :func:`integer_vectors`; a query's own
    vector is the one with its id.  Equal scores go to the smaller vec_id.  A
    query with fewer than k other vectors gets them all; an empty table gives none.
    """
    spark = vectors.sparkSession
    index = fit_index(vectors)

    def key(batches):
        for batch in batches:
            keys = index.keys(_matrix(batch.column("v"), index.width)) if batch.num_rows else np.zeros(0, np.int64)
            yield batch.append_column("ring", pa.array(keys.astype(np.int64)))

    path = scratch_path(spark, "rings")
    vectors.select("vec_id", "v").mapInArrow(key, "vec_id long, v array<bigint>, ring long").write.parquet(path)
    keyed = spark.read.parquet(path)
    # One row per ring: at most PIVOTS * RINGS.
    cuts = index.segment({r["ring"]: r["count"] for r in keyed.groupBy("ring").count().collect()})
    if not cuts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed = spark.createDataFrame(cuts, "ring long, first long, parts long")
    segments = keyed.join(F.broadcast(placed), "ring").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).alias("segment"), "vec_id", "v")

    queries = queries.select("vec_id", "v")
    groups = max(1, -(-queries.count() // index.rows))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = scratch_path(spark, "first-scores")
    _score(_visits(queries, index, k, groups), segments, index, k).write.parquet(path)
    first = spark.read.parquet(path)
    threshold = (first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
                 .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("threshold")))
    more = _score(_visits(queries.join(threshold, "vec_id", "left"), index, k, groups), segments, index, k)
    return (first.union(more).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
