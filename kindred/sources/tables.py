"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its schema declared rather than inferred, so a
missing or retyped column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "fetch_log": _schema(("fetch_id", L), ("url", S), ("domain", S), ("attempt", I), ("status", I),
                         ("error", S), ("fetched_at", TS), ("html", S)),
    "index_pages": _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS)),
    "tag_pages": _schema(("page_id", L), ("url", S), ("tag", S), ("html", S), ("fetched_at", TS)),
    "crawl_tag_pages": _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS)),
    "frontier": _schema(("url", S), ("priority", I), ("depth", I), ("domain", S), ("discovered_at", TS)),
    "seen_urls": _schema(("url", S)),
    "host_policies": _schema(("domain", S), ("delay_ms", L), ("last_request_at", TS)),
    "url_list_lines": _schema(("list_id", L), ("line_no", L), ("line", S)),
    "post_meta": _schema(("row_no", L), ("url", S), ("title", S), ("author", S), ("published_at", S),
                         ("content_path", S), ("tags", S)),
    "post_bodies": _schema(("content_path", S), ("body", S)),
    "lemma_nouns": _schema(("lemma", S)),
    "lemma_exceptions": _schema(("token", S), ("lemma", S)),
    "stop_words": _schema(("word", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy per-row work (regex normalisation, HTML parsing).

    A file with a single row group is read by one task, so the work after it
    would run on one core.  When the scan yields fewer partitions than the
    cluster has cores, its rows are spread round-robin over that many
    partitions; a scan large enough to split on its own is returned as it
    is, so big inputs take no extra shuffle.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
