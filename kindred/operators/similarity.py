"""Exact cosine similarity between posts, block by block.

Joining weights on the term would emit one row for every pair of posts that
share a term, so a common term alone produces df^2 rows in one task.  Instead
each post's sparse vector is packed into arrays and stored once in the shared
folder.  The posts to be scored are dealt over tasks, and every task reads all
stored vectors, one block at a time.  So each vector is written and shuffled
once however many blocks there are, a task holds two blocks at most, and for
top-k it returns k rows for each of its posts.  Nothing is collected or broadcast.

With a lowest score, most products of common terms are skipped without losing
a pair (see :class:`Matcher`); for top-k that score rises while a post's list fills.
Scores are rounded to 9 decimals before thresholding and ranking, which
absorbs summation-order noise; ties go to the lower id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred._worker import ship_by_value
from kindred.session import scratch_path
from kindred.sources.content_files import open_folder, qualified

ship_by_value(__name__)

MIN_SCORE = 0.4
TOP_K = 5
SCORE_DECIMALS = 9

# Scores of one chunk of left posts with all posts of the right block (8 bytes each).
CHUNK_CELLS = 1_000_000
# Non-zero weights per block that a task should hold at most.
BLOCK_NNZ = 2_000_000
# The same for the stored vectors, which pass by a block at a time: smaller ones take less memory and no more time.
PASSING_NNZ = 500_000
# Posts per block, whatever their weights.
BLOCK_POSTS = 16_000
# Posts that are read from a file at a time.
READ_POSTS = 4_000
# Parts of the posts per executor core, at least.
TASKS_PER_CORE = 3
# Products of one left and one right weight that a chunk holds at once.
SPARSE_PRODUCTS = 2_000_000
# One such product takes about as long as this many multiply-adds of a dense product.
DENSE_COST_RATIO = 500
# Terms that may be left out of the first products, and the number of ways to choose them.
COMMON_TERMS, LEVELS = 512, 64
# Room for rounding errors in bounds, and the smallest sum that counts as a shared term.
BOUND_MARGIN, TINY = 1e-12, 1e-300

PAIR_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("score", T.DoubleType(), False),
])


def post_vectors(weights: DataFrame, id_col: str = "post_id") -> DataFrame:
    """(id, terms array<int>, weights array<double>) per post, terms ascending."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("term_id").cast("int").alias("t"),
                                                   F.col("weight").alias("w"))))
    return (weights.groupBy(id_col).agg(entries.alias("_kd_e"))
            .select(F.col(id_col).alias("post_id"),
                    F.transform("_kd_e", lambda e: e["t"]).alias("terms"),
                    F.transform("_kd_e", lambda e: e["w"]).alias("weights")))


def _round(x: np.ndarray) -> np.ndarray:
    return np.round(x, SCORE_DECIMALS)


def _products(lr, lc, lw, rr, rc, rw, n_left: int, n_right: int, n_cols: int):
    """Yield (first left row, scores) of a chunk of left rows with all right rows.

    Entries are (row, column, weight) with rows ascending.  Columns that many
    rows of both sides use go through one dense product.  The others, nearly
    all of them, would fill matrices with zeros; each of their left entries
    meets just the right entries of its column, and the products are added up
    by pair.  A chunk has as many rows as its products and scores allow.
    """
    meetings = np.bincount(lc, minlength=n_cols) * np.bincount(rc, minlength=n_cols)
    dense = meetings * DENSE_COST_RATIO > n_left * n_right
    place, n_dense = np.cumsum(dense) - 1, int(dense.sum())
    in_right, in_left = dense[rc], dense[lc]
    right = np.zeros((n_right, n_dense))
    right[rr[in_right], place[rc[in_right]]] = rw[in_right]
    dr, dc, dw = lr[in_left], place[lc[in_left]], lw[in_left]

    lr, lc, lw = lr[~in_left], lc[~in_left], lw[~in_left]
    by_column = np.flatnonzero(~in_right)[np.argsort(rc[~in_right], kind="stable")]
    rr, rw = rr[by_column], rw[by_column]
    ends = np.cumsum(np.bincount(rc[by_column], minlength=n_cols))
    counts = np.diff(ends, prepend=0)[lc]
    firsts = ends[lc] - counts
    cost = np.cumsum(np.bincount(lr, weights=counts, minlength=n_left))
    most_rows = max(1, CHUNK_CELLS // max(n_right, n_dense))
    l0 = 0
    while l0 < n_left:
        spent = cost[l0 - 1] if l0 else 0.0
        l1 = min(l0 + most_rows, n_left, max(l0 + 1, int(np.searchsorted(cost, spent + SPARSE_PRODUCTS, "right"))))
        a, b = np.searchsorted(dr, (l0, l1))
        left = np.zeros((l1 - l0, n_dense))
        left[dr[a:b] - l0, dc[a:b]] = dw[a:b]
        a, b = np.searchsorted(lr, (l0, l1))
        n = counts[a:b]
        partner = np.repeat(firsts[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pair = np.repeat((lr[a:b] - l0) * n_right, n) + rr[partner]
        scores = np.bincount(pair, np.repeat(lw[a:b], n) * rw[partner], minlength=(l1 - l0) * n_right)
        yield l0, left @ right.T + scores.reshape(l1 - l0, n_right)
        l0 = l1


def _local_top_k(a: np.ndarray, b: np.ndarray, r: np.ndarray, k: int):
    """Per a: the k best by (rounded score desc, b asc), at most k rows.

    ``r`` is already rounded and is what the final ranking sees, so this is
    the same total order as the merge; ties never widen the selection, and a
    post with many equal-scoring partners (copies) still emits k rows per tile.
    """
    if len(a) == 0:
        return a, b, r
    order = np.lexsort((b, -r, a))
    a, b, r = a[order], b[order], r[order]
    first = np.r_[True, a[1:] != a[:-1]]
    starts = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    rank = np.arange(len(a)) - starts[group]
    keep = rank < k
    return a[keep], b[keep], r[keep]


class Block:
    """The vectors of some posts as flat arrays: entry i belongs to post ``row[i]``, rows and terms ascending."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        terms, weights = (table.column(name).combine_chunks() for name in ("terms", "weights"))
        self.ids = table.column("post_id").to_numpy()
        self.terms = terms.flatten().to_numpy().astype(np.int64)
        self.weights = weights.flatten().to_numpy().astype(np.float64)
        self.row = np.repeat(np.arange(len(self.ids)), pc.list_value_length(terms).to_numpy())

    def vector(self, post: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.row, (post, post + 1))
        return self.terms[a:b], self.weights[a:b]


def _blocks(batches: Iterable[pa.RecordBatch], block_nnz: int) -> Iterator[Block]:
    """Blocks of about ``block_nnz`` weights and at most about BLOCK_POSTS posts from a stream of batches."""
    waiting, nnz, posts = [], 0, 0
    for batch in batches:
        start = 0
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
        while start < batch.num_rows:
            spent = ends[start - 1] if start else 0
            stop = min(start + BLOCK_POSTS - posts, int(np.searchsorted(ends, spent + block_nnz - nnz)) + 1, batch.num_rows)
            waiting.append(batch.slice(start, stop - start))
            nnz, posts, start = nnz + int(ends[stop - 1] - spent), posts + stop - start, stop
            if nnz >= block_nnz or posts >= BLOCK_POSTS:
                yield Block(waiting)
                waiting, nnz, posts = [], 0, 0
    if posts:
        yield Block(waiting)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Matcher:
    """Finds the posts of other blocks that reach each left post's lowest useful score.

    Terms are ranked from common to rare.  A left post's commonest terms are
    left out of the products as long as their norm stays below its lowest
    useful score.  By Cauchy-Schwarz they add at most the product of both
    posts' norms over these terms, so only pairs whose other products come that
    close get the rest of their score.  No pair is lost, and the common terms,
    which make up nearly all products, are looked at for few pairs only.
    """

    def __init__(self, left: Block, lowest: float):
        self.left, self.lowest = left, np.full(len(left.ids), lowest)
        used = np.bincount(left.terms)
        self.n_terms = int(np.count_nonzero(used))
        self.rank = np.full(len(used), -1)
        self.rank[np.argsort(-used, kind="stable")[:self.n_terms]] = np.arange(self.n_terms)
        # Terms are left out by levels, so that each post needs its norm for few choices only.
        self.n_common = min(self.n_terms, COMMON_TERMS)
        self.firsts = np.unique(np.geomspace(1, self.n_common + 1, LEVELS).astype(int)) - 1
        self.level = np.searchsorted(self.firsts, np.arange(self.n_terms), "right") - 1
        self.terms = self.rank[left.terms]
        self.norms = self._norms(self._common(left.row, self.terms, left.weights, len(left.ids)))

    def _common(self, row, terms, weights, n: int) -> np.ndarray:
        """Weights of the common terms as one row for each post."""
        dense, common = np.zeros((n, self.n_common)), terms < self.n_common
        dense[row[common], terms[common]] = weights[common]
        return dense

    def _norms(self, common: np.ndarray) -> np.ndarray:
        """Norm of each post over the terms before each level."""
        squares = np.add.reduceat(common * common, self.firsts[:-1], axis=1) if len(self.firsts) > 1 else common[:, :0]
        return np.sqrt(np.cumsum(np.c_[np.zeros(len(common)), squares], axis=1))

    def matches(self, right: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (left rows, right rows, rounded scores) of all pairs that share a term and reach the left post's lowest score."""
        left, n_right = self.left, len(right.ids)
        known = right.terms < len(self.rank)
        known[known] = self.rank[right.terms[known]] >= 0
        row, terms, weights = right.row[known], self.rank[right.terms[known]], right.weights[known]
        common = self._common(row, terms, weights, n_right)
        norms = self._norms(common)
        most = norms.max(axis=0, initial=0.0)

        level = np.maximum((self.norms < self.lowest[:, None]).sum(axis=1) - 1, 0)
        skipped = self.norms[np.arange(len(level)), level]
        needed = terms >= self.firsts[level.min()]
        row, terms, weights = row[needed], terms[needed], weights[needed]
        # Stable, so that a term's products come in the order of the rows; short integers sort faster.
        by_term = np.argsort(terms.astype(np.min_scalar_type(self.n_terms)), kind="stable")
        row, weights = row[by_term], weights[by_term]
        df = np.bincount(terms, minlength=self.n_terms)
        first = np.cumsum(df) - df
        omitted = self.level[self.terms] < level[left.row]
        entries = np.flatnonzero(~omitted)
        entry_row, entry_term, entry_weight = left.row[entries], self.terms[entries], left.weights[entries]
        left_row, left_term, left_weight = left.row[omitted], self.terms[omitted], left.weights[omitted]
        counts = df[entry_term]
        cost = np.cumsum(np.bincount(entry_row, counts, minlength=len(level)))
        l0 = 0
        while l0 < len(level):
            spent = cost[l0 - 1] if l0 else 0.0
            l1 = min(l0 + max(1, CHUNK_CELLS // n_right), len(level),
                     max(l0 + 1, int(np.searchsorted(cost, spent + SPARSE_PRODUCTS, "right"))))
            a, b = np.searchsorted(entry_row, (l0, l1))
            n = counts[a:b]
            partner = _ranges(first[entry_term[a:b]], n)
            pair = np.repeat((entry_row[a:b] - l0) * n_right, n) + row[partner]
            scores = np.bincount(pair, np.repeat(entry_weight[a:b], n) * weights[partner], minlength=(l1 - l0) * n_right)
            lowest = self.lowest[l0:l1] - BOUND_MARGIN
            enough = np.maximum(lowest - skipped[l0:l1] * most[level[l0:l1]], TINY)
            near = np.flatnonzero(scores.reshape(l1 - l0, n_right) >= enough[:, None])
            li, ri = np.divmod(near, n_right)
            scores = scores[near]
            close = scores + skipped[l0 + li] * norms[ri, level[l0 + li]] >= lowest[li]
            li, ri, scores = li[close], ri[close], scores[close]
            a, b = np.searchsorted(left_row, (l0, l1))
            rest = self._common(left_row[a:b] - l0, left_term[a:b], left_weight[a:b], l1 - l0)
            step = max(1, CHUNK_CELLS // self.n_common)
            for i in range(0, len(li), step):
                scores[i:i + step] += np.einsum("ij,ij->i", rest[li[i:i + step]], common[ri[i:i + step]])
            reached = scores >= lowest[li]
            li, ri = l0 + li[reached], ri[reached]
            yield li, ri, _settled(left, right, li, ri, scores[reached])
            l0 = l1


def _settled(left: Block, right: Block, li: np.ndarray, ri: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Rounded scores that don't depend on the order of summation.

    The few that lie next to a rounding step are added up again in the order
    of the terms, so both directions of a pair have the same score.
    """
    scaled = scores * 10.0 ** SCORE_DECIMALS
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-4):
        (lt, lw), (rt, rw) = left.vector(li[i]), right.vector(ri[i])
        _, l, r = np.intersect1d(lt, rt, assume_unique=True, return_indices=True)
        scores[i] = np.cumsum(lw[l] * rw[r])[-1]
    return _round(scores)


def _all_scores(left: Block, right: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left rows, right rows, scores) of all pairs that share a term."""
    common = np.intersect1d(left.terms, right.terms)
    if len(common) == 0:
        return
    l, r = np.isin(left.terms, common), np.isin(right.terms, common)
    for l0, s in _products(left.row[l], np.searchsorted(common, left.terms[l]), left.weights[l],
                           right.row[r], np.searchsorted(common, right.terms[r]), right.weights[r],
                           len(left.ids), len(right.ids), len(common)):
        li, ri = np.nonzero(s > 0)
        yield l0 + li, ri, s[li, ri]


def _stored_batches(folder: str) -> Iterator[pa.RecordBatch]:
    """The vectors in a folder of Parquet files, some posts at a time."""
    fs, root = open_folder(folder)
    for info in sorted(fs.get_file_info(pafs.FileSelector(root)), key=lambda i: i.path):
        if info.path.endswith(".parquet"):
            with fs.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(READ_POSTS, columns=["post_id", "terms", "weights"])


def _hits(a, b, s) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(s, pa.float64())],
                                      names=PAIR_SCHEMA.names)


def _scorer(folder: str, min_score: float, k: int | None, include_self: bool, block_nnz: int):
    """Build the function for ``mapInArrow`` that scores a partition's posts against all vectors in ``folder``."""
    cut = min_score - 10.0 ** -SCORE_DECIMALS if min_score > 0 else 0.0

    def run(batches):
        for left in _blocks(batches, block_nnz):
            if len(left.terms) == 0:
                continue
            matcher = None if k is None and min_score <= 0 else Matcher(left, cut)
            best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            for right in _blocks(_stored_batches(folder), min(block_nnz, PASSING_NNZ)):
                found = []
                for li, ri, s in matcher.matches(right) if matcher else _all_scores(left, right):
                    other = slice(None) if include_self else left.ids[li] != right.ids[ri]
                    li, b, s = li[other], right.ids[ri[other]], s[other]
                    if k is None:
                        yield _hits(left.ids[li], b, s)
                    else:
                        # Ranked by rounded scores, exactly as the final ranking sees them.
                        found.append(_local_top_k(li, b, s, k))
                if found:
                    best = _local_top_k(*map(np.concatenate, zip(best, *found)), k)
                    # Whoever has k posts needs no worse ones; equal scores may still win by their id.
                    rows, counts = np.unique(best[0], return_counts=True)
                    full, last = counts == k, np.cumsum(counts) - 1
                    matcher.lowest[rows[full]] = np.maximum(cut, best[2][last[full]] - 10.0 ** -SCORE_DECIMALS)
            if k is not None:
                yield _hits(left.ids[best[0]], *best[1:])

    return run


def _size(vectors: DataFrame) -> tuple[int, int]:
    row = vectors.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("nnz")).first()
    return int(row["n"]), int(row["nnz"])


def symmetric_blocks(n: int, nnz: int, parallelism: int, block_nnz: int = BLOCK_NNZ) -> int:
    """Parts into which the posts to be scored are cut: enough that a part holds about
    ``block_nnz`` weights, and that every core has several."""
    return max(1, min(n, max(math.ceil(nnz / block_nnz), math.ceil(n / BLOCK_POSTS), TASKS_PER_CORE * parallelism)))


def pair_scores(vectors: DataFrame, queries: DataFrame | None = None, min_score: float = MIN_SCORE,
                k: int | None = None, include_self: bool = False, block_nnz: int = BLOCK_NNZ,
                folder: str | None = None) -> DataFrame:
    """Raw cosine scores (post_id, id, score) of ``queries``, by default all posts, with ``vectors``.

    With ``min_score`` > 0 only pairs whose score may reach it are returned;
    with 0 every pair that shares a term.  With ``k`` each post keeps only its
    best k, by rounded scores.  ``folder`` says where ``vectors`` are stored
    already; otherwise they are written to the shared folder.
    """
    spark = vectors.sparkSession
    if folder is None:
        folder = scratch_path(spark, "vectors")
        vectors.select("post_id", "terms", "weights").write.parquet(folder)
    asked = spark.read.parquet(folder) if queries is None else queries
    n, nnz = _size(asked)
    if n == 0:
        return spark.createDataFrame([], PAIR_SCHEMA)
    parts = symmetric_blocks(n, nnz, max(1, spark.sparkContext.defaultParallelism), block_nnz)
    return (asked.select("post_id", "terms", "weights").repartition(parts)
            .mapInArrow(_scorer(qualified(spark, folder), min_score, k, include_self, block_nnz), PAIR_SCHEMA))


def _rounded(df: DataFrame) -> DataFrame:
    return df.withColumn("score", F.round("score", SCORE_DECIMALS))


def cosine_pairs(vectors: DataFrame, queries: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Every (query post, corpus post) pair sharing a kept term, self included."""
    return pair_scores(vectors, queries, min_score=0.0, include_self=True, folder=folder)


def similar_pairs(vectors: DataFrame, min_score: float = MIN_SCORE, folder: str | None = None) -> DataFrame:
    """All ordered pairs of distinct posts with round(score, 9) >= min_score."""
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    return _rounded(pair_scores(vectors, min_score=min_score, folder=folder)).where(F.col("score") >= min_score)


def top_k_from_pairs(pairs: DataFrame, k: int = TOP_K, min_score: float = MIN_SCORE) -> DataFrame:
    """(post_id, rank, id, score): best k per post by rounded score desc, then id."""
    ranked = _rounded(pairs).where(F.col("score") >= min_score)
    w = Window.partitionBy("post_id").orderBy(F.col("score").desc(), F.col("id"))
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("post_id", F.col("rank").cast("int"), "id", "score"))


def top_k_neighbours(vectors: DataFrame, k: int = TOP_K, min_score: float = MIN_SCORE,
                     queries: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """At most k most similar other posts per post, best first, ties to the lower id."""
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    pairs = pair_scores(vectors, queries, min_score=min_score, k=k, folder=folder)
    return top_k_from_pairs(pairs, k, min_score)


def term_join_pairs(weights: DataFrame, vocab: DataFrame, min_score: float = MIN_SCORE,
                    prefix_filter: bool = True) -> DataFrame:
    """All ordered pairs of distinct posts with round(score, 9) >= min_score, by joins only.

    The second exact strategy, written purely as DataFrame joins and
    aggregations.  Candidates are pairs that share a term; with
    ``prefix_filter`` a post's terms are taken in (df desc, term) order and the
    longest leading run whose squared weights sum to less than min_score^2 is
    not indexed.  By Cauchy-Schwarz a pair reaching the threshold shares an
    indexed term, so no pair is lost, while the most common terms - those that
    make a plain term join emit df^2 rows - mostly drop out of the join.
    Candidates are then rescored exactly on their full vectors.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    w = weights.select("post_id", "term_id", "weight")
    if prefix_filter:
        run = (Window.partitionBy("post_id").orderBy(F.col("df").desc(), F.col("term_id"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        # A margin below min_score keeps pairs whose rounded score equals it.
        cut = (min_score - 10.0 ** -SCORE_DECIMALS) ** 2
        indexed = (w.join(vocab.select("term_id", "df"), "term_id")
                   .withColumn("_kd_run", F.sum(F.col("weight") * F.col("weight")).over(run))
                   .where(F.col("_kd_run") >= F.lit(cut)).select("post_id", "term_id"))
    else:
        indexed = w.select("post_id", "term_id")
    a = indexed.select(F.col("post_id").alias("_kd_a"), "term_id")
    b = indexed.select(F.col("post_id").alias("_kd_b"), "term_id")
    candidates = a.join(b, "term_id").where(F.col("_kd_a") < F.col("_kd_b")).select("_kd_a", "_kd_b").distinct()
    wa = w.select(F.col("post_id").alias("_kd_a"), "term_id", F.col("weight").alias("_kd_wa"))
    wb = w.select(F.col("post_id").alias("_kd_b"), "term_id", F.col("weight").alias("_kd_wb"))
    scored = (candidates.join(wa, "_kd_a").join(wb, ["_kd_b", "term_id"])
              .groupBy("_kd_a", "_kd_b").agg(F.sum(F.col("_kd_wa") * F.col("_kd_wb")).alias("score")))
    kept = _rounded(scored).where(F.col("score") >= min_score)
    forward = kept.select(F.col("_kd_a").alias("post_id"), F.col("_kd_b").alias("id"), "score")
    backward = kept.select(F.col("_kd_b").alias("post_id"), F.col("_kd_a").alias("id"), "score")
    return forward.unionByName(backward)
