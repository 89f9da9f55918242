"""Crawl bookkeeping against brute-force versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from kindred.functions import html
from kindred.operators import crawl as ops

T0 = dt.datetime(2026, 1, 1)


def test_admit_new_urls_first_arrival_and_seen(spark):
    rows = [("https://a.example/x", 1, 1, "a.example", T0 + dt.timedelta(seconds=5)),
            ("https://a.example/x", 0, 0, "a.example", T0 + dt.timedelta(seconds=1)),
            ("https://a.example/y", 0, 0, "a.example", T0),
            ("https://A.example/x", 2, 2, "A.example", T0),
            ("https://b.example/z", 0, 0, "b.example", T0)]
    frontier = spark.createDataFrame(rows, "url string, priority int, depth int, domain string, "
                                           "discovered_at timestamp")
    seen = spark.createDataFrame([("https://b.example/z",), ("https://b.example/z",)], "url string")
    got = {r["url"]: (r["depth"], r["discovered_at"]) for r in ops.admit_new_urls(frontier, seen).collect()}
    assert got == {"https://a.example/x": (0, T0 + dt.timedelta(seconds=1)), "https://a.example/y": (0, T0),
                   "https://A.example/x": (2, T0)}


def test_fetch_outcomes_match_brute_force(spark):
    rng = random.Random(4)
    log = []
    for i in range(400):
        url = f"https://h.example/p{rng.randrange(60)}"
        status = rng.choice([200, 200, 404, 500, 204, 302, None])
        error = rng.choice([None, None, None, "timeout", "unexpected EOF"])
        log.append((i, url, "h.example", rng.randint(1, 4), status, error, T0, None))
    log += log[:20]
    df = spark.createDataFrame(log, "fetch_id long, url string, domain string, attempt int, status int, "
                                    "error string, fetched_at timestamp, html string")
    got = {r["url"]: (r["outcome"], r["ok_attempt"], r["retry_after_ms"])
           for r in ops.fetch_outcomes(df).collect()}
    want = {}
    for url in {r[1] for r in log}:
        counted = [r for r in log if r[1] == url and r[3] <= 3]
        ok = [r[3] for r in counted if r[4] == 200 and r[5] is None]
        m = max((r[3] for r in counted), default=None)
        if ok:
            want[url] = ("ok", min(ok), None)
        elif m is not None and m >= 3:
            want[url] = ("failed", None, None)
        else:
            want[url] = ("retry", None, {None: 0, 1: 2000, 2: 3000}[m])
    assert got == want


def test_host_fetch_slots_space_each_host(spark):
    rows = [(i + 1, f"https://{h}/p{i}", 0, 0, h, T0) for i, h in
            enumerate(["a.example", "b.example", "a.example", "a.example", "c.example"])]
    batch = spark.createDataFrame(rows, "rank long, url string, priority int, depth int, domain string, "
                                        "discovered_at timestamp")
    policies = spark.createDataFrame([("a.example", 2000, None), ("b.example", None, T0)],
                                     "domain string, delay_ms long, last_request_at timestamp")
    got = {r["url"]: r for r in ops.host_fetch_slots(batch, policies, seed=1).collect()}
    assert [got[f"https://a.example/p{i}"]["offset_ms"] for i in (0, 2, 3)] == [0, 2000, 4000]
    assert got["https://b.example/p1"]["delay_ms"] == 1000
    assert got["https://c.example/p4"]["delay_ms"] == 1000
    for r in got.values():
        assert -0.1 * r["delay_ms"] <= r["jitter_ms"] < 0.1 * r["delay_ms"]


def test_extract_post_fields():
    # A made-up article page with unclosed tags, entities, a script and a second author.
    page = ("<html><body><h1>Outside</h1><div class='crayons-article__header__meta'><h1>Title &amp; more</h1>"
            "<a class='crayons-link'>Ann</a><a class='crayons-link'> &amp; Bob</a><time>no attr</time>"
            "<time datetime='2026-01-01'>x</time><a class='crayons-tag'> #go </a><a class='crayons-tag'>#go</a>"
            "</div><div class='crayons-article__main'><p>One<p>Two &lt;3<script>s()</script></div>")
    title, author, published, tags, body = html.extract_post(page)
    assert title == "Title & more"
    assert author == "Ann & Bob"
    assert published == ""
    assert tags == ["#go", "#go"]
    assert body == "OneTwo <3s()"
    assert html.extract_post(None) == ("", "", "", [], "")


def test_extract_links_kinds():
    page = ("<a href='/t/go#top'>g</a><a href='/x'>x</a><a aria-labelledby='l' href=' ../p '>p</a>"
            "<a aria-labelledby='m'>none</a><a href='/t/'>t</a>")
    assert html.extract_links(page, "tag") == ["/t/go#top", "/t/"]
    assert html.extract_links(page, "post") == [" ../p "]
    assert html.extract_links(page, "any") == ["/t/go#top", "/x", " ../p ", "/t/"]


def test_only_pages_that_may_repeat_are_shuffled(spark):
    log = "fetch_id long, url string, status int, error string, html string"
    rows = [(i, f"u{i}", 200, None, None if i % 7 == 0 else f"page {i}") for i in range(500)]
    copies = rows[::50] * 3 + [rows[7]] * 200
    table = spark.createDataFrame(rows + copies, log)
    got = ops.distinct_fetches(table)
    assert sorted(map(tuple, got.collect())) == rows
    assert ops.distinct_fetches(table.limit(0)).count() == 0
    # Pages enter a shuffle only behind the test for a marked bit.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    page_aggregates = [line for line in plan.splitlines() if "Aggregate" in line and "html" in line]
    assert len(page_aggregates) == 1 and "getbit" in plan.split(page_aggregates[0])[1]
