"""The recommender on a small hand-made corpus with known answers."""

from __future__ import annotations

import pytest

from kindred.operators.tfidf import token_counts
from kindred.plans.recommend import Lexicon, fit_weights, recommend_corpus

# Six made-up posts: 'post' is in every post (above max_df), 'unique' in one (below min_df),
# 'go' is too short, post 5 keeps no term at all.
POSTS = [(0, "t0", "Post: Spark, spark and the cluster!"), (1, "t1", "post spark cluster"),
         (2, "t2", "post spark cluster"), (3, "t3", "post spark python go"),
         (4, "t4", "post python unique"), (5, "t5", "post of it")]
EXPECTED = {
    0: [(1, 0.944702), (2, 0.944702), (3, 0.506277)],
    1: [(2, 1.0), (0, 0.944702)],
    2: [(1, 1.0), (0, 0.944702)],
    3: [(4, 0.810198), (0, 0.506277)],
    4: [(3, 0.810198)],
    5: [],
}


def _lexicon(spark):
    return Lexicon(spark.createDataFrame([(w,) for w in ["the", "and", "of", "it"]], "word string"),
                   spark.createDataFrame([], "lemma string"),
                   spark.createDataFrame([], "token string, lemma string"))


def _corpus(spark, rows):
    return spark.createDataFrame(rows, "post_id long, title string, content_text string")


def _as_dict(records):
    return {r["post_id"]: [(n["id"], round(n["score"], 6)) for n in r["recommendations"]]
            for r in records.collect()}


def test_small_corpus(spark):
    assert _as_dict(recommend_corpus(_corpus(spark, POSTS), _lexicon(spark))) == EXPECTED


def test_weights_and_shape(spark):
    w = fit_weights(_corpus(spark, POSTS), _lexicon(spark))
    assert w.n_posts.first()["n_posts"] == 6
    assert sorted(r["term"] for r in w.vocab.collect()) == ["cluster", "python", "spark"]
    got = {(r["post_id"], r["term"]): round(r["weight"], 6) for r in w.weights.collect()}
    assert got[(0, "spark")] == pytest.approx(0.863723) and got[(4, "python")] == pytest.approx(1.0)


def test_k_one_breaks_ties_by_id(spark):
    got = _as_dict(recommend_corpus(_corpus(spark, POSTS), _lexicon(spark), k=1))
    assert got[0] == [(1, 0.944702)]


def test_upper_bound_is_inclusive(spark):
    got = _as_dict(recommend_corpus(_corpus(spark, POSTS[:5]), _lexicon(spark)))
    # Without post 5, 'spark' has df = 4 = 0.8 * 5 and stays.
    assert got[0][0][0] in (1, 2)


def test_no_term_survives(spark):
    got = _as_dict(recommend_corpus(_corpus(spark, POSTS[:2]), _lexicon(spark)))
    assert got == {0: [], 1: []}


def test_tokens_are_counted_without_a_shuffle(spark, tmp_path):
    texts = _corpus(spark, [(0, "", "spark Spark, the cluster spark"), (1, "", "of it"), (2, "", None)])
    _lexicon(spark).stop_words.write.parquet(str(tmp_path / "stop_words"))
    counts = token_counts(texts, spark.read.parquet(str(tmp_path / "stop_words")))
    assert sorted(map(tuple, counts.collect())) == [(0, "cluster", 1), (0, "spark", 3)]
    assert "Exchange hashpartitioning" not in counts._jdf.queryExecution().toString()


def test_vocabulary_and_lemmas_do_not_shuffle_all_terms(spark):
    w = fit_weights(_corpus(spark, POSTS), _lexicon(spark))
    # The one shuffle left brings the terms of each post together.
    assert w.weights._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
