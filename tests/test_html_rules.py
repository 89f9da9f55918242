"""Page parsing where markup is unusual, and jobs over small hand-made fetch logs."""

from __future__ import annotations

import datetime as dt

import pytest

from kindred.functions import html
from kindred.plans import fetch
from kindred.sources.tables import SCHEMAS

HEAD = '<div class="crayons-article__header__meta">'


@pytest.mark.parametrize("href, url", [
    ("/p?a=1&section=3&region=eu&param=x", "/p?a=1&section=3&region=eu&param=x"),
    ("/p?a=1&amp;b=2&#38;c", "/p?a=1&b=2&c"), ("/p?q=&copy;&copy", "/p?q=©©"), ("/p?a&notit;", "/p?a&notit;")])
def test_references_in_links(href, url):
    assert html.extract_links(f"<a aria-labelledby=x href='{href}'>t</a>", "post") == [url]


def test_cut_off_tag_is_dropped_and_unclosed_script_kept():
    main = '<div class="crayons-article__main">'
    assert html.extract_post(HEAD + "<h1>Title</h")[0] == "Title"
    assert html.extract_post(main + "text <a hre")[4] == "text"
    assert html.extract_post(main + "a<script>b < c")[4] == "ab < c"
    assert html.extract_post(main + "a\r\nb\rc")[4] == "a\nb\nc"


def test_link_closes_open_link():
    page = HEAD + '<a class="crayons-tag">#a<a class="crayons-tag">#b</a></div>'
    assert html.extract_post(page)[3] == ["#a", "#b"]


def test_own_selectors():
    chosen = html.Selectors(header="article", title="h2.name", author="span[data-author]", body="section")
    page = '<article><h2 class="name x">T</h2><span data-author>A</span><section>B</section></article><h2 class=name>no</h2>'
    assert html.extract_post(page, chosen) == ("T", "A", "", [], "B")
    with pytest.raises(ValueError):
        html.extract_post(page, html.Selectors(header="div > p"))


def _log(spark, tmp_path, pages):
    """A made-up fetch log of one successful attempt for each page, and a small made-up lexicon."""
    at = dt.datetime(2026, 1, 1)
    rows = [(i, f"https://h.example/u/{slug}", "h.example", 1, 200, None, at + dt.timedelta(minutes=i), page)
            for i, (slug, page) in enumerate(pages)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMAS["fetch_log"]).write.parquet(f"{folder}/fetch_log.parquet")
    for name, values in (("stop_words", [("the",)]), ("lemma_nouns", [("river",)]), ("lemma_exceptions", [("x", "y")])):
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _page(title, body):
    return f'{HEAD}{title}</div><div class="crayons-article__main">{body}</div>'


def test_extracted_files_give_the_same_recommendations(spark, tmp_path):
    folder = _log(spark, tmp_path, [
        ("a", _page("<h1>One, \"two\"\nthree</h1>", "river bank stone")), ("b", _page("", "rivers bank stone")),
        ("b", _page("<h1>late</h1>", "other")), ("c", _page("<h1>NA</h1>", "")), ("d", _page("<h1>D</h1>", "cloud wind"))])
    out = f"{folder}/out"
    rows = {r["url"][-1]: r for r in fetch.extract_post_files(spark, folder, out).collect()}
    assert sorted(rows) == ["a", "b", "c", "d"]
    assert [rows["b"][c] for c in ("title", "author", "published_at", "tags")] == [""] * 4
    assert rows["a"]["title"] == 'One, "two"\nthree'
    with open(f"{out}/files/{rows['a']['content_path']}", "rb") as f:
        assert f.read() == b"river bank stone"
    from_pages = fetch.pages_to_recommendations(spark, folder).select("post_id", "title", "recommendations")
    from_files = fetch.recommend_files_of_log(spark, folder)
    assert sorted(map(str, from_pages.collect())) == sorted(map(str, from_files.collect()))
    first = from_files.where("post_id = 0").first()["recommendations"]
    assert [r["id"] for r in first] == [1]
