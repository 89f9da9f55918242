"""Streaming jobs: first-arrival URL dedup, URL list sink, post extraction,
post-URL discovery and per-URL fetch outcomes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.operators import crawl as crawl_ops
from kindred.operators import pages
from kindred.sources.url_list import clean_url_lines

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Parts of the outcome table; a micro-batch rewrites only those that its urls belong to.
OUTCOME_PARTS = 512


def first_arrivals(stream: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Each key's first row ever, for update mode; inside one micro-batch the smallest ``order`` wins.

    The current time is one value for a whole micro-batch, also when that is
    replayed, so a key is new exactly when all its rows so far carry the same
    time.  It is a plain aggregation, combined before the shuffle, and its
    state never expires: a key seen before a restart is never emitted again.
    """
    _keep_state_on_disk(stream)
    rest = [c for c in stream.columns if c != key and c not in order]
    found = stream.withColumn("_kd_now", F.current_timestamp()).groupBy(key).agg(
        F.min(F.struct(*order, *rest)).alias("_kd_best"),
        F.min("_kd_now").alias("_kd_first"), F.max("_kd_now").alias("_kd_last"))
    return found.where("_kd_first = _kd_last").select(
        *[F.col(c) if c == key else F.col(f"_kd_best.{c}").alias(c) for c in stream.columns])


def _keep_state_on_disk(stream: DataFrame) -> None:
    """State that never expires belongs in RocksDB, not in the executors' heap."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


@contextmanager
def one_state_part_per_core(spark: SparkSession) -> Iterator[None]:
    """For the start of a query: its state gets no more parts than the cluster has cores.

    Every micro-batch opens and commits each part of the state, however few rows
    it has, so hundreds of parts take longer than the data.  A query takes its
    settings over when it starts and keeps the number of parts in its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), max(1, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    with one_state_part_per_core(df.sparkSession):
        return (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
                .trigger(**trigger).start(path))


def _start_updates(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    """Hands the rows that each micro-batch changed to ``write``, which must give the same result when replayed."""
    with one_state_part_per_core(df.sparkSession):
        return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).foreachBatch(write).start())


def start_new_urls(frontier_stream: DataFrame, sink: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Frontier arrivals -> each exact URL once ever, as Parquet under ``sink``, in a folder for each micro-batch."""
    firsts = first_arrivals(frontier_stream.select(*crawl_ops.FRONTIER_COLUMNS), "url",
                            ["discovered_at", "depth", "priority"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _start_updates(firsts, write, checkpoint, trigger)


def start_url_sink(lines_stream: DataFrame, sink: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """URL list lines -> trimmed, non-empty URLs appended as text, one per line."""
    urls = clean_url_lines(lines_stream).select(F.col("url").alias("value"))
    return _start(urls, "text", sink, checkpoint, trigger or {"processingTime": "1 second"})


STREAM_POST_COLUMNS = ["fetch_id", "url", "title", "author", "published_at", "tags", "body"]


def successful_posts(log_stream: DataFrame) -> DataFrame:
    """Post rows of the successful fetches of a streamed log; a repeated fetch_id yields one post."""
    _keep_state_on_disk(log_stream)
    ok = (log_stream.where(crawl_ops.is_success()).select("fetch_id", "url", "html")
          .dropDuplicates(["fetch_id"]))
    return pages.parse_posts(ok).select(*STREAM_POST_COLUMNS)


def start_extract_posts(log_stream: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Successful fetches -> post rows as they arrive."""
    return _start(successful_posts(log_stream), "parquet", sink, checkpoint, trigger or {"processingTime": "1 second"})


def post_link_stream(tag_pages_stream: DataFrame) -> DataFrame:
    """(url, first_page_id) rows of resolved post links, before dedup."""
    links = pages.page_links(tag_pages_stream, "post")
    return links.select("url", F.col("page_id").alias("first_page_id"))


def start_discover_post_urls(tag_pages_stream: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Each resolved post URL once ever, to ``out/found`` (Parquet) and ``out/urls`` (URL list)."""
    firsts = first_arrivals(post_link_stream(tag_pages_stream), "url", ["first_page_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        found = f"{out}/found/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(found)
        # Read back what was written: the pages behind the batch are parsed once.
        urls = batch.sparkSession.read.schema(batch.schema).parquet(found)
        urls.select(F.col("url").alias("value")).write.mode("overwrite").text(f"{out}/urls/batch_id={batch_id}")

    return _start_updates(firsts, write, checkpoint, trigger)


def read_discovered(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/found").select("url", "first_page_id")


def start_fetch_outcomes(log_stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keeps a table of outcomes with one row per URL, updated as attempts arrive, late ones included.

    The table is split by a hash of the URL, and each part has two copies.  A
    micro-batch reads the parts that its URLs belong to and writes each to the
    copy that isn't current; all others stay as they are.  A replayed batch
    leaves out what it wrote itself, so it starts from the same rows.
    """
    _keep_state_on_disk(log_stream)
    counted = F.col("attempt") <= crawl_ops.MAX_ATTEMPTS
    state = log_stream.groupBy("url").agg(
        F.min(F.when(counted & crawl_ops.is_success(), F.col("attempt"))).alias("ok_attempt"),
        F.max(F.when(counted, F.col("attempt"))).alias("max_attempt"))
    table = f"{out}/outcomes"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64("url"), F.lit(OUTCOME_PARTS)).cast("int")
        changes = batch.withColumn("part", part).persist()
        touched = changes.select("part").distinct()
        if batch_id:
            before = _current_parts(spark.read.schema(OUTCOME_TABLE).parquet(table)
                                    .where(F.col("as_of") < batch_id).join(F.broadcast(touched), "part", "left_semi"))
            kept = before.join(changes.select("url"), "url", "left_anti").select(*changes.columns)
            copies = before.groupBy("part").agg((1 - F.max("copy")).alias("copy"))
            rows = kept.unionByName(changes).join(F.broadcast(copies), "part", "left").fillna(0, ["copy"])
        else:
            rows = changes.withColumn("copy", F.lit(0))
        (rows.withColumn("as_of", F.lit(batch_id).cast("long")).repartition("part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part", "copy").parquet(table))
        changes.unpersist()

    return _start_updates(state, write, checkpoint, trigger)


OUTCOME_TABLE = "url string, ok_attempt int, max_attempt int, as_of long, part int, copy int"


def _current_parts(table: DataFrame) -> DataFrame:
    """The rows of each part's latest copy."""
    # One row for each part, so the broadcast is bounded.
    latest = table.groupBy("part").agg(F.max("as_of").alias("as_of"))
    return table.join(F.broadcast(latest), ["part", "as_of"])


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcome table as of the last finished micro-batch."""
    outcome, retry_after = crawl_ops.outcome_columns(F.col("ok_attempt"), F.col("max_attempt"))
    return _current_parts(spark.read.schema(OUTCOME_TABLE).parquet(f"{out}/outcomes")).select(
        "url", outcome.alias("outcome"), "ok_attempt", retry_after.alias("retry_after_ms"))
