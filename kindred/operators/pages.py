"""Pages -> posts and links, parsed once per page inside Arrow batches.

Only the columns the parser needs cross into Python, and callers filter
(status, null html) before this step, since nothing is pushed through a
``mapInArrow``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kindred._worker import ship_by_value
from kindred.functions import html as html_fn
from kindred.functions import rfc3986

ship_by_value(__name__)
ship_by_value(html_fn.__name__)
ship_by_value(rfc3986.__name__)

# Pages whose text and parsed fields a task holds at a time.
PARSED_AT_ONCE = 64

POST_FIELDS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("body", T.StringType()),
])


def _post_batches(html_col: str, selectors: html_fn.Selectors):
    def run(batches):
        for batch in (b.slice(i, PARSED_AT_ONCE) for b in batches for i in range(0, b.num_rows, PARSED_AT_ONCE)):
            idx = batch.schema.get_field_index(html_col)
            parsed = [html_fn.extract_post(h, selectors) for h in batch.column(idx).to_pylist()]
            kept = batch.remove_column(idx)
            columns = list(kept.columns) + [
                pa.array([p[0] for p in parsed], pa.string()),
                pa.array([p[1] for p in parsed], pa.string()),
                pa.array([p[2] for p in parsed], pa.string()),
                pa.array([p[3] for p in parsed], pa.list_(pa.string())),
                pa.array([p[4] for p in parsed], pa.string())]
            names = list(kept.schema.names) + ["title", "author", "published_at", "tags", "body"]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def parse_posts(pages: DataFrame, html_col: str = "html",
                selectors: html_fn.Selectors = html_fn.Selectors()) -> DataFrame:
    """Replace ``html_col`` by title, author, published_at, tags (array) and body.

    Every input row yields exactly one output row (missing elements give '');
    the other columns pass through unchanged.  Works on streaming DataFrames too.
    """
    kept = [f for f in pages.schema.fields if f.name != html_col]
    schema = T.StructType(kept + POST_FIELDS.fields)
    return pages.mapInArrow(_post_batches(html_col, selectors), schema)


def _link_batches(kind: str, against_root: bool, keep_invalid: bool, with_domain: bool):
    def run(batches):
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            bases = batch.column("url").to_pylist()
            htmls = batch.column("html").to_pylist()
            out_id, out_pos, out_href, out_url, out_domain = [], [], [], [], []
            for page_id, page_url, page in zip(ids, bases, htmls):
                base = rfc3986.site_root(page_url) if against_root else page_url
                pos = 0
                for href in html_fn.extract_links(page, kind):
                    url = rfc3986.resolve(base, href)
                    if url is None and not keep_invalid:
                        continue
                    out_id.append(page_id)
                    out_pos.append(pos)
                    out_href.append(href)
                    out_url.append(url)
                    if with_domain:
                        out_domain.append(rfc3986.host(url, lower=True))
                    pos += 1
            arrays = [pa.array(out_id, pa.int64()), pa.array(out_pos, pa.int32()),
                      pa.array(out_href, pa.string()), pa.array(out_url, pa.string())]
            if with_domain:
                arrays.append(pa.array(out_domain, pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=LINK_COLUMNS[:len(arrays)])
    return run


LINK_COLUMNS = ["page_id", "pos", "href", "url", "domain"]
LINK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType())])


def page_links(pages: DataFrame, kind: str, against_root: bool = False, keep_invalid: bool = False,
               with_domain: bool = False) -> DataFrame:
    """(page_id, pos, href, url[, domain]) for the selected links of each page, in document order.

    Each page is parsed once and its links are resolved in the same pass
    (against the page url, or its site root), so ``pos`` numbers the emitted
    links of a page without a shuffle.  Unresolvable links are skipped unless
    ``keep_invalid``, in which case their url is null.  ``domain`` is the
    lower-case host of the resolved url.
    """
    fields = LINK_SCHEMA.fields[:5 if with_domain else 4]
    return pages.select("page_id", "url", "html").mapInArrow(
        _link_batches(kind, against_root, keep_invalid, with_domain), T.StructType(fields))


def extract_tag_links(index_pages: DataFrame, with_domain: bool = False) -> DataFrame:
    """(page_id, pos, url[, domain]): links whose href starts with '/t/', resolved against the site root."""
    links = page_links(index_pages, "tag", against_root=True, with_domain=with_domain)
    return links.drop("href")


def extract_post_links(tag_pages: DataFrame) -> DataFrame:
    """(page_id, pos, url): hrefs of links with an aria-labelledby attribute, resolved; repeats kept."""
    return page_links(tag_pages, "post").select("page_id", "pos", "url")


def all_links_resolved(pages: DataFrame) -> DataFrame:
    """(page_id, pos, href, url) for every link with an href; invalid ones have a null url."""
    return page_links(pages, "any", keep_invalid=True)


def rejected_links(pages: DataFrame, kind: str, against_root: bool = False) -> DataFrame:
    """(page_url, href) of every selected link that forms no valid url, repeats kept."""
    def run(batches):
        for batch in batches:
            found = []
            for page_url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
                base = rfc3986.site_root(page_url) if against_root else page_url
                found += [(page_url, href) for href in html_fn.extract_links(page, kind) if rfc3986.resolve(base, href) is None]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["page_url", "href"])

    return pages.select("url", "html").mapInArrow(run, "page_url string, href string")


def rejected_urls(rows: DataFrame) -> DataFrame:
    """(href) of every ``url`` that is not absolute, has no host or is invalid; nulls are no urls."""
    def run(batches):
        for batch in batches:
            urls = batch.column("url").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([u for u in urls if not (rfc3986.resolve(u, u) and rfc3986.host(u))], pa.string())], ["href"])

    return rows.select("url").where("url is not null").mapInArrow(run, "href string")


def at_resolved_urls(rows: DataFrame) -> DataFrame:
    """``rows`` with each url resolved against itself, so spellings that differ in escapes or fragment meet.

    Rows whose url is invalid are dropped.
    """
    place = rows.columns.index("url")

    def run(batches):
        for batch in batches:
            urls = [rfc3986.resolve(u, u) for u in batch.column(place).to_pylist()]
            yield batch.set_column(place, "url", pa.array(urls, pa.string()))

    return rows.mapInArrow(run, rows.schema).where("url is not null")
