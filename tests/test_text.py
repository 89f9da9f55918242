"""Text normalisation and lemmas on hand-made strings, including awkward ones."""

from __future__ import annotations

import pytest

from kindred.functions import text as T
from kindred.operators import lexicon
from kindred.operators.lexicon import build_lemma_table, map_token_arrays


def _one(spark, column, value):
    return spark.createDataFrame([(value,)], "s string").select(column("s").alias("out")).first()["out"]


def test_strip_punctuation_deletes_without_spaces(spark):
    assert _one(spark, T.strip_punctuation, "node.js, c++ & don't R&D ação_x²") == "nodejs c  dont RD ação_x²"


def test_lowercase_is_unicode(spark):
    assert _one(spark, T.lowercase, "ÀÉÎ Straße ΣΑΣ") == "ÀÉÎ Straße ΣΑΣ".lower()


def test_tokenize_and_short_tokens(spark):
    text = " a\tbb ccc dddd \n eeeee  "
    assert _one(spark, T.tokenize, text) == ["a", "bb", "ccc", "dddd", "eeeee"]
    assert _one(spark, T.normalized_tokens, "Go is a fun LANGUAGE, isn't it? Ünï") == \
        ["fun", "language", "isnt", "ünï"]
    assert _one(spark, T.normalized_tokens, None) == []


def test_trim_whitespace(spark):
    assert _one(spark, T.trim_whitespace, "\t\r\n https://x.example/a 　\r") == "https://x.example/a"


def test_lemma_table(spark):
    tokens = spark.createDataFrame([(t,) for t in ["cats", "boxes", "wolves", "mice", "glass", "geese",
                                                   "unknownwords", "churches", "women", "ponies"]],
                                   "token string")
    # A tiny noun lexicon made up for the test.
    nouns = spark.createDataFrame([(n,) for n in ["cat", "box", "wolf", "mouse", "glass", "goose", "church",
                                                  "woman", "pony", "ponie"]], "lemma string")
    exceptions = spark.createDataFrame([("mice", "mouse"), ("geese", "goose")], "token string, lemma string")
    got = {r["token"]: r["lemma"] for r in build_lemma_table(tokens, nouns, exceptions).collect()}
    assert got == {"cats": "cat", "boxes": "box", "wolves": "wolf", "mice": "mouse", "glass": "glass",
                   "geese": "goose", "unknownwords": "unknownwords", "churches": "church", "women": "woman",
                   "ponies": "pony"}


@pytest.mark.parametrize("listed", [10_000, 0])
def test_map_token_arrays_keeps_order_repeats_and_empty_rows(spark, monkeypatch, listed):
    monkeypatch.setattr(lexicon, "MOST_LISTED", listed)
    rows = spark.createDataFrame([(1, ["the", "cats", "and", "cats"]), (2, ["the"]), (3, [])],
                                 "id int, tokens array<string>")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    lemmas = spark.createDataFrame([("cats", "cat")], "token string, lemma string")
    got = {r["id"]: r["tokens"] for r in map_token_arrays(rows, ["id"], "tokens", lemmas, stop).collect()}
    assert got == {1: ["cat", "cat"], 2: [], 3: []}


def test_map_token_arrays_with_and_without_other_columns(spark):
    rows = spark.createDataFrame([(1, "a", ["the", "cats"]), (2, "b", None), (3, "c", [])],
                                 "id int, note string, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("cats", "cat")], "token string, lemma string")
    carried = map_token_arrays(rows, ["id"], "tokens", lemmas, stop)
    assert sorted(tuple(r) for r in carried.select("id", "note", "tokens").collect()) == \
        [(1, "a", ["cat"]), (2, "b", []), (3, "c", [])]
    alone = map_token_arrays(rows.drop("note"), ["id"], "tokens", lemmas, stop)
    assert alone.columns == ["id", "tokens"]
    assert sorted(tuple(r) for r in alone.collect()) == [(1, ["cat"]), (2, []), (3, [])]
