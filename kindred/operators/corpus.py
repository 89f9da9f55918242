"""Corpus assembly: deduplicate metadata by URL, number posts, attach bodies.

Deduplication happens before any body is touched, so a repeated URL never
costs a body read.  The first row of a URL is the one with the smallest
file position; it is found with an aggregation (``min`` over a struct led by
the position), which combines map-side and so copes with a URL repeated
millions of times, unlike a window over the URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.ordering import with_dense_index


def dedup_by_url(meta: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Keep the row with the smallest ``order_col`` for every exact URL string."""
    others = [c for c in meta.columns if c not in (order_col, "url")]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_kd_first")
    return (meta.groupBy("url").agg(first)
            .select(F.col(f"_kd_first.{order_col}").alias(order_col), "url",
                    *[F.col(f"_kd_first.{c}").alias(c) for c in others]))


def assign_post_ids(posts: DataFrame, order_col: str = "row_no", id_col: str = "post_id",
                    start: int = 0) -> DataFrame:
    """Number posts start, start+1, ... in ``order_col`` order, without gaps."""
    return with_dense_index(posts, [order_col], id_col, start=start)


def attach_content(posts: DataFrame, bodies: DataFrame) -> DataFrame:
    """Left-join each post to the body stored under its exact content path.

    ``content_text`` is null and ``body_found`` false when no body exists.
    """
    found = bodies.select("content_path", F.col("body").alias("content_text"),
                          F.lit(True).alias("_kd_found"))
    return (posts.join(found, "content_path", "left")
            .withColumn("body_found", F.coalesce(F.col("_kd_found"), F.lit(False)))
            .drop("_kd_found"))


def split_tags(tags_col: str = "tags") -> "F.Column":
    """'#a/#b' -> ['#a', '#b']; null or empty gives []."""
    c = F.col(tags_col)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, "/"))


CORPUS_COLUMNS = ["post_id", "url", "title", "author", "published_at", "content_path", "tags",
                  "content_text", "body_found"]


def assemble_corpus(meta: DataFrame, bodies: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Metadata rows -> one corpus row per distinct URL with its body.

    Post ids are 0..N-1 in file order; with ``keep_ids`` the file position
    itself is the id.
    """
    posts = dedup_by_url(meta)
    if keep_ids:
        posts = posts.withColumn("post_id", F.col("row_no"))
    else:
        posts = assign_post_ids(posts)
    corpus = attach_content(posts, bodies).withColumn("tags", split_tags())
    return corpus.select(*CORPUS_COLUMNS)


def missing_bodies(corpus: DataFrame) -> DataFrame:
    """Posts whose body file was not found, for reporting."""
    return corpus.where(~F.col("body_found")).select("post_id", "url", "content_path")


def new_corpus_rows(existing: DataFrame, batch_meta: DataFrame, bodies: DataFrame) -> DataFrame:
    """Corpus rows for the URLs of a metadata batch that the corpus lacks.

    They are deduplicated and numbered after the current largest id in file
    order.  URLs already in the corpus keep their row and id (first arrival
    wins), so the same batch adds nothing the second time.
    """
    fresh = dedup_by_url(batch_meta).join(existing.select("url"), "url", "left_anti")
    next_id = existing.agg(F.coalesce(F.max("post_id") + 1, F.lit(0)).alias("n")).first()["n"]
    added = assign_post_ids(fresh, start=int(next_id))
    return attach_content(added, bodies).withColumn("tags", split_tags()).select(*existing.columns)


def upsert_corpus_table(spark: SparkSession, path: str, batch_meta: DataFrame, bodies: DataFrame) -> None:
    """Merge a metadata batch into the corpus table at ``path``, keyed by URL.

    Known URLs never change, so merging appends the new rows in one committed write.
    """
    new_corpus_rows(spark.read.parquet(path), batch_meta, bodies).write.mode("append").parquet(path)
