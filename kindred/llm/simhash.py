"""SimHash near-duplicates: fingerprints linked at a small Hamming distance, grouped into components.

**Fingerprints.**  A text's A-Z are lower-cased, its words are joined into
shingles, and each shingle votes with the bits of its XXH64; a bit is set when
more than half of the votes have it.

**Links.**  Equal fingerprints are one node.  Two nodes within distance d agree on
one of d + 1 bands of bits, so each node is dealt to its d + 1 bands.  Inside a
band the fingerprints are put in Gray-code order, in which neighbours share most
bits, and a hierarchical index is built over runs of them: a node of the index
holds the bits that all its fingerprints share (a mask and a pattern).  Where two
index nodes differ in more than d shared bits, no pair below them can be linked,
so the whole pair of groups is dropped; what remains is compared bit by bit.  A
band that many nodes share is cut into blocks, and every pair of blocks is a task
of its own.

**Components.**  Each task returns only a spanning forest of the links it found,
never all pairs of a group, and :func:`kindred.operators.components.connected` joins
the forests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.operators.components import connected
from kindred.session import stored

ship_by_value(__name__)

BITS = 64
FANOUT = 16
# Nodes in one block of a band; a larger band becomes pairs of blocks.
BLOCK_NODES = 16_384
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed integer; 0 without words.

    Fewer than ``words`` words count as one shingle; repeated shingles vote again.
    """
    from xxhash import xxh64_intdigest

    # For bytes, lower() changes A-Z only and split() cuts at the six ASCII white-space characters.
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    runs = list(zip(*[parts[i:] for i in range(words)])) or [parts]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(runs), SHINGLES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs[at:at + SHINGLES_AT_ONCE]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(runs), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row; a null text has no words."""
    def run(batches):
        for batch in batches:
            fps = [fingerprint(x.as_py(), words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _index(codes: np.ndarray, band: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Index nodes from the fingerprints up to one root: (mask, pattern) of shared bits, first and last band."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes, band, band)]
    while len(levels[-1][0]) > 1:
        mask, pattern, first, last = levels[-1]
        at = np.arange(0, len(mask), FANOUT)
        ones, any_one = np.bitwise_and.reduceat(pattern, at), np.bitwise_or.reduceat(pattern, at)
        shared = np.bitwise_and.reduceat(mask, at) & ~(ones ^ any_one)
        levels.append((shared, ones & shared, first[at], last[np.append(at[1:], len(last)) - 1]))
    return levels


def close_pairs(left: np.ndarray, left_band: np.ndarray, right: np.ndarray, right_band: np.ndarray, distance: int):
    """Yield (i, j) index arrays of all pairs of codes of one band within ``distance``.

    Both sides are ordered by band, then Gray rank.  Pairs of index nodes are
    followed from the roots down, a bounded number at a time.
    """
    a, b = _index(left, left_band), _index(right, right_band)
    work = [(max(len(a), len(b)) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        level, i, j = work.pop()
        (mask_a, bits_a, first_a, last_a), (mask_b, bits_b, first_b, last_b) = (
            index[min(level, len(index) - 1)] for index in (a, b))
        near = (first_a[i] <= last_b[j]) & (first_b[j] <= last_a[i])
        i, j = i[near], j[near]
        near = np.bitwise_count((bits_a[i] ^ bits_b[j]) & mask_a[i] & mask_b[j]) <= distance
        i, j = i[near], j[near]
        if not level:
            yield i, j
            continue
        if level < len(a):
            i, j = _children(i, j, len(a[level - 1][0]))
        if level < len(b):
            j, i = _children(j, i, len(b[level - 1][0]))
        for at in range(0, len(i), PAIRS_AT_ONCE):
            work.append((level - 1, i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]))


def _children(parent: np.ndarray, other: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each index node's children beside the node it is paired with."""
    child = parent[:, None] * FANOUT + np.arange(FANOUT)
    row, col = np.nonzero(child < size)
    return child[row, col], other[row]


def _forest(nodes: np.ndarray, pairs) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest (child, root) over positions in ``nodes``, from links given in portions."""
    root = np.arange(len(nodes))
    for i, j in pairs:
        while len(i):
            a, b = root[i], root[j]
            open_ = a != b
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[child], nodes[root[child]]


def near_links(nodes: DataFrame, total: int, distance: int = 3) -> DataFrame:
    """(a, b) links between ``node`` ids that connect every pair of fingerprints within ``distance``.

    ``nodes`` has one row (node, fp) per distinct fingerprint, about ``total`` rows.
    """
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    bands = F.array(*[F.shiftleft(F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)), 6)
                      + F.lit(i) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    dealt = nodes.select("node", "fp", F.explode(bands).alias("band"))
    sizes = (dealt.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
             .select("band", F.ceil(F.col("size") / BLOCK_NODES).alias("blocks")))
    # Small bands share a task.  In a large one, block b meets every block: it goes to the pairs (x, b) and (b, y).
    shared = max(1, (distance + 1) * total // BLOCK_NODES)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("x"), F.greatest(other, F.col("block")).alias("y")))
    tiles = (dealt.join(sizes, "band")
             .withColumn("task", F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("band"), F.lit(shared)))
                         .otherwise(F.col("band")))
             .withColumn("block", F.pmod(F.xxhash64("fp"), F.col("blocks")))
             .select("task", "band", "block", "node", "fp", F.explode(pairs).alias("tile"))
             .select("task", "band", "tile.*", "block", "node", "fp"))

    def link(table):
        codes, band, ids, block = (table.column(c).to_numpy() for c in ("fp", "band", "node", "block"))
        codes = codes.view(np.uint64)
        order = np.lexsort((gray_rank(codes), band))
        codes, band, ids, block = codes[order], band[order], ids[order], block[order]
        x, y = (np.flatnonzero(block == table.column(side)[0].as_py()) for side in ("x", "y"))
        found = close_pairs(codes[x], band[x], codes[y], band[y], distance) if len(x) and len(y) else ()
        names, place = np.unique(ids, return_inverse=True)
        a, b = _forest(names, ((place[x[i]], place[y[j]]) for i, j in found))
        return pa.table({"a": a, "b": b})

    return tiles.groupBy("task", "x", "y").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, distance: int = 3, words: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fp, component_id): documents linked, through any number of steps, by close fingerprints.

    ``component_id`` is the smallest doc_id of the component.  Every input row
    gives one row; rows with a null doc_id take the component of their
    fingerprint but never name one.  Texts without words have fingerprint 0
    and are linked like any other.
    """
    marked = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null")
    roots = connected(near_links(nodes, marked.count(), distance))
    # Stored, so that adaptive execution can split the rows of a very common fingerprint in the last join.
    named = stored(nodes.join(roots, "node", "left")
                   .select("fp", F.coalesce("component", "node").alias("component_id")), "components")
    return marked.join(named, "fp", "left").select("doc_id", "fp", "component_id")
