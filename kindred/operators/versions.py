"""Change history of posts that were fetched repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.ordering import rank_within_group
from kindred.session import stored

CONTENT = ["title", "author", "published_at", "tags", "body"]
FETCH_ORDER = ["fetched_at", "fetch_id"]


def post_versions(posts: DataFrame) -> DataFrame:
    """One row per url and version of its content: when it applied, in how many fetches, and what changed.

    ``posts`` has one row per fetch_id.  Consecutive fetches of a url with equal
    content form one version, so content that comes back is a new one.  Each
    fetch gets its place within its url and meets the one before it by a join on
    url and place, so a url holding very many fetches is split over tasks.  Only
    digests of the contents travel; the contents join the versions at the end.
    """
    digests = [F.sha2(F.to_json(F.struct(c)), 256).alias(f"_kd_{c}") for c in CONTENT]
    fetches = stored(rank_within_group(posts.select("fetch_id", "url", "fetched_at", *digests), ["url"], FETCH_ORDER, "place"), "fetches")
    before = fetches.select("url", (F.col("place") + 1).alias("place"), F.struct(*[f"_kd_{c}" for c in CONTENT]).alias("_kd_before"))
    differs = [F.when(F.col(f"_kd_{c}") != F.col(f"_kd_before._kd_{c}"), F.lit(c)) for c in CONTENT]
    firsts = (fetches.join(before, ["url", "place"], "left")
              .select("fetch_id", "url", "fetched_at", "place", F.array_compact(F.array(*differs)).alias("changed"))
              .where("place = 1 or size(changed) > 0"))
    versions = stored(rank_within_group(firsts, ["url"], FETCH_ORDER, "version"), "versions")
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("fetched_at").alias("valid_to"),
                                F.col("place").alias("_kd_next"))
    ends = fetches.groupBy("url").agg((F.max("place") + 1).alias("_kd_end"))
    return (versions.join(following, ["url", "version"], "left").join(ends, "url")
            .join(posts.select("fetch_id", *CONTENT), "fetch_id")
            .select("url", F.col("version").cast("int").alias("version"), F.col("fetched_at").alias("valid_from"), "valid_to",
                    (F.coalesce("_kd_next", "_kd_end") - F.col("place")).alias("n_fetches"), *CONTENT, "changed"))
