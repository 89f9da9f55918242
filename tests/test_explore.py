"""Search, topics, readers and settings against plain-Python versions, on a small made-up corpus."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from kindred.operators.versions import post_versions
from kindred.plans.recommend import Lexicon, fit_weights, read_corpus

WORDS = [f"wort{chr(97 + i)}" for i in range(16)]
T0 = dt.datetime(2026, 1, 1)


def _texts() -> list[str]:
    rng = random.Random(11)
    texts = [" ".join(rng.choices(WORDS, k=5)) for _ in range(45)]
    # Copies, a post without words and one whose words no other post has.
    return texts + [texts[0], texts[0], "", "alone", "The"]


def _title(i: int) -> str | None:
    return None if i % 9 == 4 else f"{WORDS[i % 16]} {WORDS[i * 5 % 16]}!" if i % 3 else f"{WORDS[i * 5 % 16]} unknown {WORDS[i % 16]}"


def _tags(i: int) -> str | None:
    return None if i % 11 == 0 else ["#a", "#a/#b", "#c//#d", "", "#b//"][i % 5]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    meta = [(i, f"https://h.example/{i}", _title(i), "", "", f"posts/{i}.txt", _tags(i)) for i in range(len(_texts()))]
    tables = {
        "post_meta": (meta, "row_no long, url string, title string, author string, published_at string, content_path string, tags string"),
        "post_bodies": ([(f"posts/{i}.txt", t) for i, t in enumerate(_texts())], "content_path string, body string"),
        "stop_words": ([("the",)], "word string"), "lemma_nouns": ([("river",)], "lemma string"),
        "lemma_exceptions": ([], "token string, lemma string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def fitted(spark, folder):
    corpus = read_corpus(spark, folder).checkpoint()
    return corpus, fit_weights(corpus, Lexicon.read(spark, folder))


def _weigher(min_df: int = 2, max_df: float = 0.8):
    texts = _texts()
    df = Counter(w for t in texts for w in set(t.lower().split()) - {"the"})
    idf = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in df.items() if min_df <= n <= max_df * len(texts)}

    def weigh(text: str) -> dict[str, float]:
        raw = {w: n * idf[w] for w, n in Counter(text.lower().replace("!", "").split()).items() if w in idf}
        length = math.sqrt(sum(x * x for x in raw.values()))
        return {w: x / length for w, x in raw.items()}
    return idf, weigh


def _scores(min_score: float, **bounds) -> dict[int, dict[int, float]]:
    weights = [_weigher(**bounds)[1](t) for t in _texts()]
    found = defaultdict(dict)
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            score = round(sum(x * b.get(w, 0) for w, x in a.items()), 9)
            if i != j and score >= min_score:
                found[i][j] = score
    return found


def test_versions_of_repeatedly_fetched_posts(spark):
    rng = random.Random(4)
    schema = ("fetch_id long, url string, fetched_at timestamp, title string, author string, published_at string, "
              "tags array<string>, body string")
    # One url holds most fetches; fetches at one time follow their ids.
    rows = [(i, "hot" if i % 3 else f"u{i % 4}", T0 + dt.timedelta(seconds=rng.randrange(40)), rng.choice(["", "A"]), "", "",
             rng.choice([["#a", "#b"], ["#a#b"], []]), "text") for i in range(150)]
    got = {(r["url"], r["version"]): tuple(r)[2:] for r in post_versions(spark.createDataFrame(rows, schema)).collect()}
    want = {}
    for url in {r[1] for r in rows}:
        versions = []
        for row in sorted((r for r in rows if r[1] == url), key=lambda r: (r[2], r[0])):
            if versions and versions[-1][0][3:] == row[3:]:
                versions[-1][1] += 1
            else:
                versions.append([row, 1])
        for n, (row, count) in enumerate(versions):
            names = ["title", "author", "published_at", "tags", "body"]
            changed = [c for c, a, b in zip(names, row[3:], versions[n - 1][0][3:]) if a != b] if n else []
            until = versions[n + 1][0][2] if n + 1 < len(versions) else None
            want[url, n + 1] = (row[2], until, count, *row[3:], changed)
    assert got == want
