"""Extract jobs over the fetch log: outcomes, retries, winning pages and posts.

Stored pages stand in for live requests: the log holds every attempt of an
outside fetcher.  Status is always checked before any parsing, and only the
columns the parser needs cross into Python.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import crawl as ops
from kindred.operators import pages
from kindred.operators.ordering import with_dense_index
from kindred.operators.paths import assign_content_paths
from kindred.operators.versions import post_versions as versions_of
from kindred.functions.html import Selectors
from kindred.operators.corpus import assemble_corpus, missing_bodies
from kindred.plans.recommend import Lexicon, recommend_corpus
from kindred.session import scratch_path, stored
from kindred.sources import content_files, posts_csv
from kindred.sources import recommendations as rec_io
from kindred.sources.tables import read_table, table_path
from kindred.sources.url_list import clean_url_lines

ROUND_SCHEMA = ("post_id long, month date, url string, title string, content_path string, "
                "recommendations array<struct<id: long, title: string, score: double>>")
POST_COLUMNS = ["fetch_id", "url", "fetched_at", "title", "author", "published_at", "tags", "body"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fetches as pages: one row per fetch_id, text unchanged, no status filter."""
    return ops.distinct_fetches(_log(spark, data_dir)
                                .select("fetch_id", "url", "status", "error", "fetched_at", "html"))


def successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches with status exactly 200 and no error, one row per fetch_id."""
    return ops.successful_fetches(_log(spark, data_dir))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per url: ok at the first success within three attempts, retry with its wait, or failed."""
    return ops.fetch_outcomes(_log(spark, data_dir))


def digest_fetch_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-URL digest; writes the retry list and the failed URLs to their own folders."""
    out = out_dir or scratch_path(spark, "digest")
    digest = ops.digest_fetch_log(_log(spark, data_dir))
    digest.write.mode("overwrite").parquet(f"{out}/digest")
    written = spark.read.parquet(f"{out}/digest")
    ops.retry_schedule(written).write.mode("overwrite").parquet(f"{out}/retry")
    written.where(F.col("outcome") == "failed").select("url").write.mode("overwrite").parquet(f"{out}/failed")
    return written.select("url", "outcome", "attempts_seen", "ok_attempt", "retry_after_ms", "fetch_id", "html")


def host_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: attempts, distinct urls and how many urls are ok, waiting for a retry or failed."""
    return ops.host_fetch_summary(_log(spark, data_dir))


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls to fetch again with their next attempt number and earliest start time."""
    return ops.retry_schedule(ops.outcome_digest(_log(spark, data_dir)))


def posts_from_log(log: DataFrame) -> DataFrame:
    """One post row per successful fetch (status 200, no error), parsed once."""
    return pages.parse_posts(ops.successful_fetches(log).drop("attempt")).select(*POST_COLUMNS)


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One post row per successful fetch: title, author, date, tags and body parsed from its page."""
    return posts_from_log(_log(spark, data_dir))


def post_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each successfully fetched article: text of the header's h1."""
    return extract_posts(spark, data_dir).select("fetch_id", "title")


def post_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author of each successfully fetched article: the header's crayons-link text run together."""
    return extract_posts(spark, data_dir).select("fetch_id", "author")


def post_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication time string of each article: datetime of the header's first time element."""
    return extract_posts(spark, data_dir).select("fetch_id", "published_at")


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of each article in page order, as a list and joined by '/'."""
    return extract_posts(spark, data_dir).select("fetch_id", "tags", F.array_join("tags", "/").alias("tags_joined"))


def post_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body text of each successfully fetched article: all text of the article main block."""
    return extract_posts(spark, data_dir).select("fetch_id", "body")


def post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change history of articles: each version of an article's content, when it applied and what changed."""
    return versions_of(stored(extract_posts(spark, data_dir), "posts"))


def numbered_winners(log: DataFrame, id_col: str) -> DataFrame:
    """The winning fetch of every URL whose outcome is ok, numbered from 0 by time; no page is read."""
    return with_dense_index(ops.winning_fetches(log), ["fetched_at", "fetch_id"], id_col)


def extract_post_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The extract program: metadata CSV and one body file per post, with unique paths.

    Writes <out>/posts.csv, <out>/files/<content_path>, and <out>/not_ok (URLs that
    failed or wait for a retry).  Returns the CSV rows as read back.
    """
    out = out_dir or scratch_path(spark, "extract")
    log = _log(spark, data_dir)
    # Numbers and paths need only the URL; each page joins afterwards and is parsed once.
    placed = assign_content_paths(numbered_winners(log, "seq"), "seq")
    posts = stored(pages.parse_posts(ops.with_pages(placed, log)), "posts")
    rows = posts.select("seq", "url", "title", "author", "published_at", "content_path",
                        F.array_join("tags", "/").alias("tags"))
    posts_csv.write_posts_csv(rows, f"{out}/posts.csv", order_col="seq")
    report = content_files.write_content_files(posts.select("content_path", "body"), f"{out}/files")
    report.where(~F.col("ok")).write.mode("overwrite").parquet(f"{out}/write_failed")
    ops.fetch_outcomes(log).where(F.col("outcome") != "ok").write.mode("overwrite").parquet(f"{out}/not_ok")
    return posts_csv.read_posts_csv(spark, f"{out}/posts.csv").drop("row_no")


def _posts_so_far(spark: SparkSession, out: str) -> DataFrame:
    """The metadata rows of an extraction; none before its first run."""
    try:
        return posts_csv.read_posts_csv(spark, f"{out}/posts.csv")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], posts_csv.CSV_SCHEMA)


def extract_new_posts(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Continue an extraction in the folder ``out`` with the posts that its CSV lacks; returns their CSV rows.

    Known URLs keep their row and file, whatever the log says about them now.
    New posts get paths that no earlier post holds, so no body file is
    overwritten.  Bodies are written before the CSV rows that name them; the
    same log adds nothing the second time.
    """
    earlier = _posts_so_far(spark, out).select("url", "content_path")
    fresh = ops.winning_fetches(log).join(earlier, "url", "left_anti")
    placed = assign_content_paths(with_dense_index(fresh, ["fetched_at", "fetch_id"], "seq"), "seq", held=earlier)
    posts = stored(pages.parse_posts(ops.with_pages(placed, log)), "posts")
    report = stored(content_files.write_content_files(posts.select("content_path", "body"), f"{out}/files"), "report")
    report.where(~F.col("ok")).write.mode("append").parquet(f"{out}/write_failed")
    rows = posts.withColumn("tags", F.array_join("tags", "/"))
    posts_csv.write_posts_csv(rows, f"{out}/posts.csv", order_col="seq", mode="append")
    return rows.select(*posts_csv.CSV_COLUMNS)


def extract_listed_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract driven by a URL list: each distinct listed URL gets its outcome and, if ok, its post."""
    out = out_dir or scratch_path(spark, "listed")
    listed = clean_url_lines(read_table(spark, data_dir, "url_list_lines")).select("url").distinct()
    log = _log(spark, data_dir).join(listed, "url", "left_semi")
    digest = stored(ops.digest_fetch_log(log), "digest")
    ok = pages.parse_posts(digest.where(F.col("outcome") == "ok").select("url", "html"))
    result = (listed.join(digest.select("url", "outcome"), "url", "left")
              .withColumn("outcome", F.coalesce("outcome", F.lit("missing")))
              .join(ok.select("url", "title", "author", "published_at", "tags", "body"), "url", "left"))
    result.write.mode("overwrite").parquet(f"{out}/listed")
    written = spark.read.parquet(f"{out}/listed")
    written.where(F.col("outcome") == "ok").write.mode("overwrite").parquet(f"{out}/posts")
    written.where(F.col("outcome") != "ok").select("url", "outcome").write.mode("overwrite").parquet(f"{out}/not_ok")
    return written


def pages_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning article fetches -> posts -> related-post recommendations, no files in between."""
    log = _log(spark, data_dir)
    posts = pages.parse_posts(ops.with_pages(numbered_winners(log, "post_id"), log))
    corpus = stored(posts.select("post_id", "url", "title", F.col("body").alias("content_text")), "corpus")
    return recommend_corpus(corpus, Lexicon.read(spark, data_dir)) \
        .join(corpus.select("post_id", "url"), "post_id").select("post_id", "url", "title", "recommendations")


def recommend_from_files(spark: SparkSession, csv_path: str, base: str, lexicon: Lexicon,
                         out_dir: str | None = None) -> DataFrame:
    """The recommender over a metadata CSV and its body files, written as JSON Lines.

    Relative content paths start at ``base``.  Posts whose body file is missing
    count as empty text and are listed in <out>/missing_bodies.
    """
    out = out_dir or scratch_path(spark, "recommend-files")
    bodies = content_files.read_content_files(spark, base, lower=False).withColumnRenamed("text", "body")
    corpus = stored(assemble_corpus(posts_csv.read_posts_csv(spark, csv_path), bodies), "corpus")
    missing_bodies(corpus).write.mode("overwrite").parquet(f"{out}/missing_bodies")
    rec_io.write_recommendations(recommend_corpus(corpus, lexicon), f"{out}/recommendations")
    return rec_io.read_recommendations(spark, f"{out}/recommendations")


def refresh_in_rounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replays the fetch log month after month: each month's new posts join the files, then recommendations are renewed.

    A post's id is its position in <out>/posts.csv and never changes, nor do its
    fields and file.  ``month`` is the month (UTC) that added the post.  A month
    without new posts leaves the recommendations as they are.
    """
    out, lexicon = out_dir or scratch_path(spark, "rounds"), Lexicon.read(spark, data_dir)
    log, month = _log(spark, data_dir), F.trunc(F.to_utc_timestamp("fetched_at", F.current_timezone()), "month")
    records, added, size = None, F.lit(None).cast("date"), 0
    for current in sorted(r["month"] for r in log.select(month.alias("month")).distinct().collect()):
        if extract_new_posts(spark, log.where(month <= F.lit(current)), out).isEmpty():
            continue
        records = recommend_from_files(spark, f"{out}/posts.csv", f"{out}/files", lexicon, out)
        added = F.when(F.col("post_id") >= size, F.lit(current)).otherwise(added)
        size = records.count()
    if records is None:
        return spark.createDataFrame([], ROUND_SCHEMA)
    rows = posts_csv.read_posts_csv(spark, f"{out}/posts.csv").select(F.col("row_no").alias("post_id"), "url", "content_path")
    return (records.join(rows, "post_id").withColumn("month", added)
            .select("post_id", "month", "url", "title", "content_path", "recommendations"))


def recommend_files_of_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the fetch log's posts to files and recommends from those files alone."""
    out = scratch_path(spark, "extract")
    extract_post_files(spark, data_dir, out)
    return recommend_from_files(spark, f"{out}/posts.csv", f"{out}/files", Lexicon.read(spark, data_dir))


def recommend_other_site(spark: SparkSession, data_dir: str,
                         selectors: Selectors = Selectors(header="article", body="article")) -> DataFrame:
    """Related posts among another site's stored pages, found by the caller's own selectors.

    Of pages with one URL the smallest page_id stays, and is the post's id.
    """
    stored_pages = spark.read.parquet(table_path(data_dir, "pages")).where("url is not null and html is not null")
    first = stored_pages.groupBy("url").agg(F.min("page_id").alias("page_id"))
    posts = pages.parse_posts(stored_pages.join(first, ["url", "page_id"]).select("page_id", "url", "html"),
                              selectors=selectors)
    corpus = stored(posts.select(F.col("page_id").alias("post_id"), "url", "title",
                                 F.col("body").alias("content_text")), "corpus")
    return recommend_corpus(corpus, Lexicon.read(spark, data_dir)) \
        .join(corpus.select("post_id", "url"), "post_id").select("post_id", "url", "title", "recommendations")
