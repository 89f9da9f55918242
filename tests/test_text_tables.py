"""Text jobs over the stored bodies equal a plain-Python version of the same rules."""

from __future__ import annotations

import os

import duckdb
import pytest
import regex

from kindred.plans import text

WS = "\\t-\\r\\x1c-\\x20\\x85\\p{Z}"
NON_WORD = regex.compile("[^\\p{L}\\p{N}_" + WS + "]")
WS_RUN = regex.compile("[" + WS + "]+")
RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"),
         ("men", "man"), ("ies", "y")]


def _table(folder, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()


class Expected:
    def __init__(self, folder):
        self.bodies = dict(_table(folder, "post_bodies"))
        self.stop = {w for (w,) in _table(folder, "stop_words")}
        self.nouns = {n for (n,) in _table(folder, "lemma_nouns")}
        self.irregular: dict[str, set] = {}
        for token, lemma in _table(folder, "lemma_exceptions"):
            self.irregular.setdefault(token, set()).add(lemma)

    def stripped(self, body):
        return NON_WORD.sub("", body.lower())

    def tokens(self, body):
        return [t for t in WS_RUN.split(self.stripped(body)) if t]

    def kept(self, body):
        return [t for t in self.tokens(body) if len(t) >= 3 and t not in self.stop]

    def lemma(self, token):
        if token in self.irregular:
            cands = {token} | self.irregular[token]
        else:
            cands = {token} | {token[:-len(s)] + r for s, r in RULES if token.endswith(s)}
        known = sorted((len(c), c) for c in cands if c in self.nouns)
        return known[0][1] if known else token


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _by_path(df, col):
    return {r["content_path"]: r[col] for r in df.collect()}


def test_lowercase_and_strip(spark, folder):
    e = Expected(folder)
    assert _by_path(text.lowercase(spark, folder), "text") == {p: b.lower() for p, b in e.bodies.items()}
    assert _by_path(text.strip_punctuation(spark, folder), "text") == \
        {p: e.stripped(b) for p, b in e.bodies.items()}


def test_tokens_short_and_stop_words(spark, folder):
    e = Expected(folder)
    assert _by_path(text.tokenize(spark, folder), "tokens") == {p: e.tokens(b) for p, b in e.bodies.items()}
    assert _by_path(text.drop_short_tokens(spark, folder), "tokens") == \
        {p: [t for t in e.tokens(b) if len(t) >= 3] for p, b in e.bodies.items()}
    assert _by_path(text.drop_stopwords(spark, folder), "tokens") == {p: e.kept(b) for p, b in e.bodies.items()}


def test_lemmas_and_preprocess(spark, folder):
    e = Expected(folder)
    table = {r["token"]: r["lemma"] for r in text.build_lemma_table(spark, folder).collect()}
    distinct = {t for b in e.bodies.values() for t in e.kept(b)}
    assert table == {t: e.lemma(t) for t in distinct}
    assert _by_path(text.preprocess_text(spark, folder), "text") == \
        {p: " ".join(e.lemma(t) for t in e.kept(b)) for p, b in e.bodies.items()}
