"""The tiled cosine join equals a brute-force dense product, whatever the blocking."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators import similarity as sim

N_POSTS, N_TERMS = 60, 40


def _weights(spark, seed: int):
    """Random sparse unit vectors with exact copies, a post sharing nothing and an empty post."""
    rng = np.random.default_rng(seed)
    dense = np.where(rng.random((N_POSTS, N_TERMS)) < 0.15, rng.random((N_POSTS, N_TERMS)), 0.0)
    dense[1] = dense[0]
    dense[2] = dense[0]
    dense[3] = 0.0
    dense[3, N_TERMS - 1] = 1.0
    dense[:, N_TERMS - 1] = 0.0
    dense[3, N_TERMS - 1] = 1.0
    dense[4] = 0.0
    norms = np.linalg.norm(dense, axis=1, keepdims=True)
    dense = np.divide(dense, norms, out=np.zeros_like(dense), where=norms > 0)
    rows = [(int(i), int(t), float(dense[i, t])) for i, t in zip(*np.nonzero(dense))]
    df = spark.createDataFrame(rows, "post_id long, term_id long, weight double")
    return dense, sim.post_vectors(df)


def _brute_pairs(dense, min_score):
    s = np.round(dense @ dense.T, 9)
    return {(a, b): s[a, b] for a in range(N_POSTS) for b in range(N_POSTS)
            if a != b and s[a, b] >= min_score}


@pytest.mark.parametrize("block_nnz", [10, 50, 10_000])
def test_similar_pairs_equal_brute_force(spark, block_nnz):
    dense, vectors = _weights(spark, 7)
    got = {(r["post_id"], r["id"]): r["score"]
           for r in sim.pair_scores(vectors, min_score=0.2, block_nnz=block_nnz)
           .withColumn("score", F.round("score", 9)).where(F.col("score") >= 0.2).collect()}
    want = _brute_pairs(dense, 0.2)
    assert set(got) == set(want)
    for key, score in want.items():
        assert abs(got[key] - score) < 1e-9
    assert got[(0, 1)] == pytest.approx(1.0) and got[(1, 0)] == pytest.approx(1.0)


@pytest.mark.parametrize("block_nnz", [10, 10_000])
def test_top_k_equal_brute_force(spark, block_nnz):
    dense, vectors = _weights(spark, 11)
    pairs = sim.pair_scores(vectors, min_score=0.1, k=3, block_nnz=block_nnz)
    got = sorted((r["post_id"], r["rank"], r["id"]) for r in sim.top_k_from_pairs(pairs, 3, 0.1).collect())
    s = np.round(dense @ dense.T, 9)
    want = []
    for a in range(N_POSTS):
        cands = sorted(((-s[a, b], b) for b in range(N_POSTS) if b != a and s[a, b] >= 0.1))[:3]
        want += [(a, rank, b) for rank, (_, b) in enumerate(cands, start=1)]
    assert got == sorted(want)


def test_queries_against_corpus(spark):
    dense, vectors = _weights(spark, 3)
    queries = vectors.where(F.col("post_id") >= 50)
    got = {(r["post_id"], r["id"]) for r in sim.pair_scores(vectors, queries, min_score=0.0, include_self=True,
                                                             block_nnz=20).collect()}
    s = dense @ dense.T
    want = {(a, b) for a in range(50, N_POSTS) for b in range(N_POSTS) if s[a, b] > 0}
    assert got == want


def test_cosine_pairs_symmetric_and_self_one(spark):
    _, vectors = _weights(spark, 5)
    rows = {(r["post_id"], r["id"]): r["score"] for r in sim.cosine_pairs(vectors).collect()}
    for (a, b), score in rows.items():
        assert rows[(b, a)] == pytest.approx(score, abs=1e-12)
        assert 0 < score <= 1 + 1e-9
    assert rows[(0, 0)] == pytest.approx(1.0)
    assert not any(a == 4 or b == 4 for a, b in rows)


def test_partition_count_does_not_change_neighbours(spark):
    _, vectors = _weights(spark, 13)
    a = sim.top_k_neighbours(vectors, 5, 0.2).collect()
    b = sim.top_k_neighbours(vectors.repartition(3), 5, 0.2).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_min_score_must_be_positive(spark):
    _, vectors = _weights(spark, 1)
    with pytest.raises(ValueError):
        sim.similar_pairs(vectors, 0.0)


def _weights_table(spark, seed):
    dense, _ = _weights(spark, seed)
    rows = [(int(i), int(t), float(dense[i, t])) for i, t in zip(*np.nonzero(dense))]
    weights = spark.createDataFrame(rows, "post_id long, term_id long, weight double")
    vocab = weights.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
    return dense, weights, vocab


@pytest.mark.parametrize("prefix_filter", [True, False])
@pytest.mark.parametrize("min_score", [0.2, 0.5])
def test_term_join_equals_brute_force(spark, prefix_filter, min_score):
    dense, weights, vocab = _weights_table(spark, 17)
    got = {(r["post_id"], r["id"]): r["score"]
           for r in sim.term_join_pairs(weights, vocab, min_score, prefix_filter).collect()}
    want = _brute_pairs(dense, min_score)
    assert set(got) == set(want)
    for key, score in want.items():
        assert abs(got[key] - score) < 1e-9


def test_term_join_equals_tiled_on_corpus(spark, data_root):
    import os
    from kindred.plans.recommend import Lexicon, fit_weights, read_corpus
    folder = os.path.join(data_root, "sf0.01")
    w = fit_weights(read_corpus(spark, folder), Lexicon.read(spark, folder))
    tiled = sorted(map(tuple, sim.similar_pairs(w.vectors).collect()))
    joined = sorted(map(tuple, sim.term_join_pairs(w.weights, w.vocab).collect()))
    assert [r[:2] for r in tiled] == [r[:2] for r in joined]
    assert all(abs(x[2] - y[2]) < 1e-9 for x, y in zip(tiled, joined))


def test_copies_emit_at_most_k_per_tile(spark):
    # Forty identical made-up vectors plus a few others: every copy ties with every other at 1.0.
    rows = [(i, t, w) for i in range(40) for t, w in [(0, 0.6), (1, 0.8)]]
    rows += [(40 + i, 2 + i, 1.0) for i in range(5)]
    vectors = sim.post_vectors(spark.createDataFrame(rows, "post_id long, term_id long, weight double"))
    pairs = sim.pair_scores(vectors, min_score=0.4, k=5, block_nnz=10)
    per_post = {r["post_id"]: r["n"] for r in pairs.groupBy("post_id").count().withColumnRenamed("count", "n").collect()}
    # A post meets each of the B blocks in one tile and keeps at most k rows per tile.
    blocks = sim.symmetric_blocks(45, 90, spark.sparkContext.defaultParallelism, 10)
    assert max(per_post.values()) <= 5 * blocks
    top = sim.top_k_from_pairs(pairs, 5, 0.4).collect()
    got = {}
    for r in top:
        got.setdefault(r["post_id"], []).append((r["rank"], r["id"]))
    for post, ranked in got.items():
        expected = [i for i in range(40) if i != post][:5]
        assert [i for _, i in sorted(ranked)] == expected
    assert set(got) == set(range(40))


@pytest.mark.parametrize("ratio", [0, 4, 500])
def test_chunks_of_common_and_rare_terms_equal_full_product(monkeypatch, ratio):
    """No term, some terms and every shared term go through the dense product."""
    rng = np.random.default_rng(21)
    share = np.linspace(0.02, 0.9, 12)
    left, right = (np.where(rng.random((n, 12)) < share, rng.random((n, 12)), 0.0) for n in (30, 25))
    (lr, lc), (rr, rc) = np.nonzero(left), np.nonzero(right)
    monkeypatch.setattr(sim, "DENSE_COST_RATIO", ratio)
    for products, cells in ((1, 1_000_000), (40, 100), (10_000, 1), (10_000, 1_000_000)):
        monkeypatch.setattr(sim, "SPARSE_PRODUCTS", products)
        monkeypatch.setattr(sim, "CHUNK_CELLS", cells)
        chunks = list(sim._products(lr, lc, left[lr, lc], rr, rc, right[rr, rc], 30, 25, 12))
        assert [l0 for l0, _ in chunks] == np.cumsum([0, *[len(s) for _, s in chunks]])[:-1].tolist()
        assert np.allclose(np.concatenate([s for _, s in chunks]), left @ right.T)


def test_top_k_leaves_the_tasks_with_k_rows_a_post(spark):
    # Forty identical made-up vectors in many small blocks.
    vectors = sim.post_vectors(spark.createDataFrame([(i, t, w) for i in range(40) for t, w in [(0, 0.6), (1, 0.8)]],
                                                     "post_id long, term_id long, weight double"))
    pairs = sim.pair_scores(vectors, min_score=0.4, k=5, block_nnz=10)
    assert {r["count"] for r in pairs.groupBy("post_id").count().collect()} == {5}


def test_all_pairs_leave_a_task_in_small_batches(spark, tmp_path, monkeypatch):
    _, vectors = _weights(spark, 9)
    vectors.coalesce(1).write.parquet(str(tmp_path / "vectors"))
    monkeypatch.setattr(sim, "CHUNK_CELLS", 100)
    score = sim._scorer(str(tmp_path / "vectors"), 0.0, None, True, 10_000)
    sizes = [batch.num_rows for batch in score(sim._stored_batches(str(tmp_path / "vectors")))]
    assert sum(sizes) == sim.cosine_pairs(vectors).count() and max(sizes) <= 100


def test_stored_vectors_pass_in_smaller_blocks_than_a_task_scores(spark, tmp_path, monkeypatch):
    _, vectors = _weights(spark, 9)
    vectors.coalesce(1).write.parquet(str(tmp_path / "vectors"))
    monkeypatch.setattr(sim, "PASSING_NNZ", 20)
    sizes, matches = [], sim.Matcher.matches
    monkeypatch.setattr(sim.Matcher, "matches", lambda self, right: sizes.append(len(right.terms)) or matches(self, right))
    score = sim._scorer(str(tmp_path / "vectors"), 0.4, 5, False, 10_000)
    assert sum(batch.num_rows for batch in score(sim._stored_batches(str(tmp_path / "vectors")))) > 0
    assert len(sizes) > 1 and max(sizes) < 20 + N_TERMS
