"""Streams equal their batch counterparts, across a stop and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from kindred.operators import crawl as ops
from kindred.plans.recommend import Lexicon, fit_weights
from kindred.streaming import jobs, related

T0 = dt.datetime(2026, 1, 1)
LOG_SCHEMA = ("fetch_id long, url string, domain string, attempt int, status int, error string, "
              "fetched_at timestamp, html string")
# A made-up article page.
PAGE = ("<div class='crayons-article__header__meta'><h1>T{}</h1></div>"
        "<div class='crayons-article__main'>body {}</div>")


def _log_rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        url = f"https://h.example/p{rng.randrange(25)}"
        status = rng.choice([200, 200, 500, None])
        rows.append((i, url, "h.example", rng.randint(1, 4), status, None, T0 + dt.timedelta(seconds=i),
                     PAGE.format(i, i) if status == 200 else None))
    return rows


def _run_in_two_parts(spark, rows, schema, start):
    """Deliver rows as files in two halves; run the stream to completion after each half."""
    root = tempfile.mkdtemp(prefix="kindred-stream-")
    src, ckpt = f"{root}/source", f"{root}/checkpoint"
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(spark.createDataFrame([], schema).schema) \
            .option("maxFilesPerTrigger", 1).parquet(src)
        start(stream, root, ckpt).awaitTermination()
    return root


def test_fetch_outcomes_stream_equals_batch(spark):
    rows = _log_rows(120, 1)
    # Late rows: the second half also carries earlier attempts of the same urls.
    rows[60:60] = [(1000 + i, r[1], r[2], 1, 200, None, T0, PAGE.format("late", i)) for i, r in enumerate(rows[:5])]
    root = _run_in_two_parts(spark, rows, LOG_SCHEMA, lambda s, r, c: jobs.start_fetch_outcomes(
        s, f"{r}/out", c, {"availableNow": True}))
    streamed = sorted(map(tuple, jobs.read_outcomes(spark, f"{root}/out").collect()))
    batch = sorted(map(tuple, ops.fetch_outcomes(spark.createDataFrame(rows, LOG_SCHEMA)).collect()))
    assert streamed == batch


def test_extract_posts_stream_equals_batch(spark):
    rows = _log_rows(80, 2)
    rows += rows[:3]
    root = _run_in_two_parts(spark, rows, LOG_SCHEMA, lambda s, r, c: jobs.start_extract_posts(
        s, f"{r}/sink", c, {"availableNow": True}))
    streamed = sorted(map(tuple, spark.read.parquet(f"{root}/sink").collect()))
    want = [(r[0], r[1], f"T{r[0]}", "", "", [], f"body {r[0]}") for r in {x[0]: x for x in rows}.values()
            if r[4] == 200]
    assert streamed == sorted(want)


def test_new_urls_once_ever(spark):
    schema = "url string, priority int, depth int, domain string, discovered_at timestamp"
    rows = [(f"https://h.example/{i % 7}", 0, i % 3, "h.example", T0 + dt.timedelta(seconds=i)) for i in range(30)]
    root = _run_in_two_parts(spark, rows, schema, lambda s, r, c: jobs.start_new_urls(
        s, f"{r}/sink", c, {"availableNow": True}))
    got = spark.read.parquet(f"{root}/sink")
    assert got.count() == 7
    firsts = {r["url"]: r["discovered_at"] for r in got.collect()}
    assert all(firsts[f"https://h.example/{k}"] == T0 + dt.timedelta(seconds=k) for k in range(7))


def test_url_sink_appends_clean_lines(spark):
    schema = "list_id long, line_no long, line string"
    rows = [(1, i, f"  https://h.example/{i % 4}\r" if i % 5 else " \t ") for i in range(20)]
    root = _run_in_two_parts(spark, rows, schema, lambda s, r, c: jobs.start_url_sink(
        s, f"{r}/sink", c, {"availableNow": True}))
    got = sorted(r["value"] for r in spark.read.text(f"{root}/sink").collect())
    assert got == sorted(f"https://h.example/{i % 4}" for i in range(20) if i % 5)
    assert not spark.read.text(f"{root}/sink").where(F.col("value").contains(" ")).count()


def test_new_urls_hot_key_keeps_its_earliest_arrival(spark):
    schema = "url string, priority int, depth int, domain string, discovered_at timestamp"
    # One url holds most arrivals, newest first, so its earliest row of each half comes last.
    rows = [("https://h.example/hot", 0, 1, "h.example", T0 + dt.timedelta(seconds=100 - i)) for i in range(60)]
    rows += [(f"https://h.example/{i}", 0, 0, "h.example", T0 + dt.timedelta(seconds=i)) for i in range(5)]
    root = _run_in_two_parts(spark, rows, schema, lambda s, r, c: jobs.start_new_urls(
        s, f"{r}/sink", c, {"availableNow": True}))
    got = {r["url"]: r["discovered_at"] for r in spark.read.parquet(f"{root}/sink").collect()}
    half = len(rows) // 2
    want = {"https://h.example/hot": min(r[4] for r in rows[:half])}
    want.update({f"https://h.example/{i}": T0 + dt.timedelta(seconds=i) for i in range(5)})
    assert got == want


def test_streamed_articles_get_their_related_posts(spark):
    # Made-up corpus; urls p0 to p5 are also those of articles, whose own posts don't count.
    rng = random.Random(5)
    words = [f"wort{chr(97 + i)}" for i in range(12)]
    texts = [" ".join(rng.choices(words, k=5)) for _ in range(40)]
    corpus = spark.createDataFrame([(i, f"https://h.example/p{i}", None if i == 3 else f"Title {i}", t)
                                    for i, t in enumerate(texts)], "post_id long, url string, title string, content_text string")
    lexicon = Lexicon(spark.createDataFrame([("worta",)], "word string"), spark.createDataFrame([], "lemma string"),
                      spark.createDataFrame([], "token string, lemma string"))
    bodies = [texts[i] if i < 6 else " ".join(rng.choices([*words, "unknown"], k=6)) for i in range(20)] + ["", "unknown words"]
    page = "<div class='crayons-article__main'>{}</div>"
    rows = [(i, f"https://h.example/p{i if i < 6 else i + 100}", "h.example", 1, 500 if i == 7 else 200, None, T0, page.format(b))
            for i, b in enumerate(bodies)]
    fitted = fit_weights(corpus, lexicon)
    root = _run_in_two_parts(spark, rows + rows[:4], LOG_SCHEMA, lambda s, r, c: related.start_recommend_posts(
        s, corpus, fitted, lexicon, f"{r}/out", c, {"availableNow": True}))
    got = {r["fetch_id"]: [tuple(x) for x in r["recommendations"]]
           for r in spark.read.parquet(f"{root}/out/recommendations").collect()}

    counts = [Counter(w for w in t.split() if w != "worta") for t in texts]
    df = Counter(w for c in counts for w in c)
    idf = {w: math.log(41 / (1 + n)) + 1 for w, n in df.items() if 2 <= n <= 32}

    def weigh(c):
        w = {t: n * idf[t] for t, n in c.items() if t in idf}
        length = math.sqrt(sum(x * x for x in w.values()))
        return {t: x / length for t, x in w.items()}

    posts = [weigh(c) for c in counts]
    want = {}
    for i, body in enumerate(bodies):
        own = weigh(Counter(body.split()))
        scored = [(-round(sum(x * p.get(t, 0) for t, x in own.items()), 9), j) for j, p in enumerate(posts) if i != j or i > 5]
        want[i] = [(j, None if j == 3 else f"Title {j}", -s) for s, j in sorted(scored) if -s >= 0.4][:5]
    del want[7]
    assert got.keys() == want.keys() and got[20] == got[21] == []
    for i, found in got.items():
        assert [x[:2] for x in found] == [x[:2] for x in want[i]]
        assert all(abs(a[2] - b[2]) < 1e-7 for a, b in zip(found, want[i]))


def test_state_has_no_more_parts_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 9))
    try:
        rows = [(f"u{i}", 1, 1, "h.example", T0 + dt.timedelta(seconds=i)) for i in range(20)]
        root = _run_in_two_parts(spark, rows, "url string, priority int, depth int, domain string, discovered_at timestamp",
                                 lambda s, r, c: jobs.start_new_urls(s, f"{r}/sink", c, {"availableNow": True}))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([d for d in os.listdir(f"{root}/checkpoint/state/0") if d.isdigit()]) <= cores
    assert spark.read.parquet(f"{root}/sink").count() == 20
