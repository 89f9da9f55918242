"""Jobs that continue earlier work, on small pages and posts made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from kindred.operators import crawl as ops
from kindred.plans import  fetch, recommend

T0 = dt.datetime(2026, 1, 1)
LOG = "fetch_id long, url string, domain string, attempt int, status int, error string, fetched_at timestamp, html string"


def _page(title: str, body: str = "river stone cloud") -> str:
    return (f"<div class='crayons-article__header__meta'><h1>{title}</h1></div>"
            f"<div class='crayons-article__main'>{body}</div>")


def _fetch(i, url, attempt=1, status=200, html=None):
    return (i, url, "h.example", attempt, status, None, T0 + dt.timedelta(seconds=i), html)


def _lexicon(spark):
    words = spark.createDataFrame([("the",)], "word string")
    return recommend.Lexicon(words, words.select(words.word.alias("lemma")).limit(0),
                             spark.createDataFrame([], "token string, lemma string"))


def test_refresh_tells_whose_neighbours_changed(spark, tmp_path):
    corpus, table, lexicon = str(tmp_path / "corpus"), str(tmp_path / "table"), _lexicon(spark)
    rows = [(0, "A", "river stone"), (1, "B", "river stone"), (2, "C", "cloud wind"), (3, "D", "leaf"), (4, "E", "cloud wind")]
    frame = lambda part: spark.createDataFrame(part, "post_id long, title string, content_text string")
    frame(rows[:4]).write.parquet(corpus)
    changes = lambda: {r["post_id"]: r["change"] for r in
                       recommend.refresh_recommendations(spark, corpus, table, lexicon).collect()}
    assert set(changes().values()) == {"new"}
    frame(rows[4:]).write.mode("append").parquet(corpus)
    assert changes() == {0: "same", 1: "same", 2: "changed", 3: "same", 4: "new"}
    assert set(changes().values()) == {"same"} and spark.read.parquet(table).count() == 9


def test_admission_touches_only_the_parts_of_its_urls(spark, tmp_path):
    seen, rounds = str(tmp_path / "seen"), []
    urls = [f"https://h.example/{i}" for i in range(3000)]
    ops.write_seen(spark.createDataFrame([(u,) for u in urls[:2000]], "url string"), seen)
    files = lambda: {str(f.relative_to(seen)) for f in (tmp_path / "seen").rglob("*.parquet")}
    before = files()
    for batch in (urls[1995:2003] * 2, urls[2000:2005]):
        frontier = spark.createDataFrame([(u, 0, 0, "h.example", T0 + dt.timedelta(seconds=i)) for i, u in enumerate(batch)],
                                         "url string, priority int, depth int, domain string, discovered_at timestamp")
        rounds.append({r["url"]: r["discovered_at"] for r in
                       ops.admit_into_table(frontier, seen, str(tmp_path / f"round{len(rounds)}")).collect()})
    assert rounds[0] == {u: T0 + dt.timedelta(seconds=i) for i, u in enumerate(urls[1995:2003]) if i >= 5}
    assert set(rounds[1]) == set(urls[2003:2005])
    # Earlier files stay as they are; five urls add at most five.
    assert before <= files() and len(files() - before) <= 5


def test_monthly_rounds_keep_ids_fields_and_files(spark, tmp_path):
    site, folder, out = "https://h.example", str(tmp_path / "tables"), str(tmp_path / "out")

    def fetched(i, month, url, *args, **kwargs):
        return (*_fetch(i, site + url, *args, **kwargs)[:6], dt.datetime(2026, month, 1 + i), kwargs.get("html"))

    log = [fetched(5, 1, "/x/a", 2, html=_page("First")), fetched(1, 1, "/b", html=_page("")),
           # A lower attempt that succeeds later changes nothing; a url that failed before joins in its own month.
           fetched(2, 2, "/x/a", 1, html=_page("Changed")), fetched(3, 1, "/late", 1, 500), fetched(4, 2, "/late", 2, html=_page("Late", "leaf")),
           fetched(6, 2, "/y/a", html=_page("Second")), fetched(7, 3, "/lost", 3, 404)]
    tables = {"fetch_log": spark.createDataFrame(log + log[:2], LOG)}
    lexicon = _lexicon(spark)
    tables |= {"stop_words": lexicon.stop_words, "lemma_nouns": lexicon.nouns, "lemma_exceptions": lexicon.exceptions}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    rows = fetch.refresh_in_rounds(spark, folder, out).orderBy("post_id").collect()
    assert [tuple(r)[:5] for r in rows] == [
        (0, dt.date(2026, 1, 1), site + "/b", "", "posts/b.txt"), (1, dt.date(2026, 1, 1), site + "/x/a", "First", "posts/a.txt"),
        (2, dt.date(2026, 2, 1), site + "/late", "Late", "posts/late.txt"), (3, dt.date(2026, 2, 1), site + "/y/a", "Second", "posts/a_1.txt")]
    assert [[x["id"] for x in r["recommendations"]] for r in rows] == [[1, 3], [0, 3], [], [0, 1]]
    assert fetch.extract_new_posts(spark, tables["fetch_log"], out).count() == 0


def test_listed_urls_get_their_outcome_and_post(spark, tmp_path):
    site, folder, out = "https://h.example", str(tmp_path), str(tmp_path / "out")
    log = [_fetch(1, site + "/a", 2, html=_page("Second try")), _fetch(2, site + "/a", 1, html=_page("First try", "one")),
           _fetch(3, site + "/b", 1, 500), _fetch(4, site + "/c", 3, 404), _fetch(5, site + "/unlisted", html=_page("No"))]
    spark.createDataFrame(log + log[:1], LOG).write.parquet(f"{folder}/fetch_log.parquet")
    lines = [f" {site}/a\r", site + "/a", site + "/b", site + "/c", site + "/new", "  ", None]
    spark.createDataFrame([(1, i, x) for i, x in enumerate(lines)], "list_id long, line_no long, line string") \
        .write.parquet(f"{folder}/url_list_lines.parquet")
    got = {tuple(r) for r in fetch.extract_listed_posts(spark, folder, out).drop("tags").collect()}
    empty = (None,) * 4
    not_ok = {(site + "/b", "retry"), (site + "/c", "failed"), (site + "/new", "missing")}
    assert got == {(site + "/a", "ok", "First try", "", "", "one")} | {(*x, *empty) for x in not_ok}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/not_ok").collect()} == not_ok


def test_other_site_by_its_own_selectors(spark, tmp_path):
    folder, lexicon = str(tmp_path), _lexicon(spark)
    page = "<nav>river cloud</nav><article><h1>{}</h1><p>{}</p></article>"
    rows = [(3, "https://o.example/a", page.format("A", "river stone")), (1, "https://o.example/b", page.format("B", "river stone")),
            (7, "https://o.example/a", page.format("Later copy", "leaf")), (4, "https://o.example/c", page.format("C", "wind")),
            (5, None, page.format("D", "river stone")), (6, "https://o.example/e", None)]
    tables = {"pages": spark.createDataFrame(rows, "page_id long, url string, html string"), "stop_words": lexicon.stop_words,
              "lemma_nouns": lexicon.nouns, "lemma_exceptions": lexicon.exceptions}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    got = {r["post_id"]: (r["url"][-1], r["title"], [x["id"] for x in r["recommendations"]])
           for r in fetch.recommend_other_site(spark, folder).collect()}
    assert got == {1: ("b", "B", [3]), 3: ("a", "A", [1]), 4: ("c", "C", [])}
