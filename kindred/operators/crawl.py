"""Crawl bookkeeping as table operators: admission, fetch lists, politeness, fetch-log digestion.

Nothing here sleeps or touches the network.  The frontier becomes a fetch list
for an outside fetcher (admit -> order -> per-host start offsets), and the
fetcher's log becomes per-URL outcomes, retry lists and winning pages.

"First row per URL" is always an aggregation (``min`` over a struct led by
the ordering fields), which combines map-side, so a URL or host holding a
large share of the rows does not end up whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators.ordering import rank_by_position, with_dense_index

MAX_ATTEMPTS = 3
# Wait before retrying after the n-th failed attempt (n = 1, 2), in milliseconds.
RETRY_WAIT_MS = {1: 2000, 2: 3000}
DEFAULT_DELAY_MS = 1000
JITTER_FRACTION = 0.1
FRONTIER_COLUMNS = ["url", "priority", "depth", "domain", "discovered_at"]
ADMISSION_ORDER = ["discovered_at", "depth", "priority", "domain"]
# Parts of the seen table; a round touches at most as many as it has urls.
SEEN_PARTS = 512
# Rows of 64 bits that tell which fetches may be repeated: bounds what is broadcast, whatever the size of the log.
REPEAT_WORDS = 1 << 20
BATCH_ORDER = ["priority", "depth", "discovered_at", "url"]


def first_per_key(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each ``key``, columns ``keep``."""
    rest = [c for c in keep if c not in order and c != key]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_kd_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_kd_best.{c}").alias(c) for c in keep if c != key])


def admit_new_urls(frontier: DataFrame, seen: DataFrame,
                   order: tuple[str, ...] = tuple(ADMISSION_ORDER)) -> DataFrame:
    """One row per exact URL: the earliest arrival, unless the URL was already seen."""
    first = first_per_key(frontier, "url", list(order), FRONTIER_COLUMNS)
    return first.join(seen.select("url").distinct(), "url", "left_anti").select(*FRONTIER_COLUMNS)


def next_seen_set(seen: DataFrame, admitted: DataFrame) -> DataFrame:
    """Distinct old seen URLs plus the newly admitted ones."""
    return seen.select("url").unionByName(admitted.select("url")).distinct()


def seen_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with the part of the seen table that each url belongs to."""
    return urls.withColumn("part", F.pmod(F.xxhash64("url"), F.lit(SEEN_PARTS)).cast("int"))


def admit_into_table(frontier: DataFrame, seen_path: str, out: str) -> DataFrame:
    """:func:`admit_new_urls` against the seen table at ``seen_path``, which then gets the admitted urls.

    The table is split by a hash of the url.  Only the parts that the frontier's urls
    belong to are read, and only those get new files; nothing is rewritten.  A url that
    a repeated run adds twice counts once.  The admitted rows are written to ``out`` first.
    """
    spark = frontier.sparkSession
    first = seen_parts(first_per_key(frontier, "url", ADMISSION_ORDER, FRONTIER_COLUMNS))
    parts = [r["part"] for r in seen_parts(frontier.select("url")).select("part").distinct().collect()]
    seen = spark.read.schema("url string, part int").parquet(seen_path).where(F.col("part").isin(parts))
    first.join(seen, ["url", "part"], "left_anti").write.mode("overwrite").parquet(out)
    admitted = spark.read.schema(first.schema).parquet(out)
    write_seen(admitted, seen_path)
    return admitted.select(*FRONTIER_COLUMNS)


def write_seen(urls: DataFrame, seen_path: str) -> None:
    """Add urls to the seen table, one file for each part that gets any."""
    seen_parts(urls.select("url")).repartition("part").write.mode("append").partitionBy("part").parquet(seen_path)


def next_fetch_batch(admitted: DataFrame, n: int | None = 1000) -> DataFrame:
    """The first n admitted items by (priority, depth, discovered_at, url), rank 1..n.

    With n the head is a bounded top-n (``TakeOrderedAndProject``); without n
    every item is ranked through a range partitioning.
    """
    if n is None:
        return with_dense_index(admitted, BATCH_ORDER, "rank", start=1) \
            .select("rank", *FRONTIER_COLUMNS)
    head = admitted.orderBy(*BATCH_ORDER).limit(n)
    # At most n rows remain, so one ordered window over them is bounded.
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*BATCH_ORDER)).cast("long")) \
        .select("rank", *FRONTIER_COLUMNS)


def jitter_ms(url: Column, delay_ms: Column, seed: int) -> Column:
    """Deterministic jitter in [-10%, +10%) of the delay from md5(seed:url), truncated."""
    unit = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), url)), 1, 8), 16, 10).cast("double") / 4294967296.0
    return ((unit * 2 * JITTER_FRACTION - JITTER_FRACTION) * delay_ms).cast("long")


def host_fetch_slots(batch: DataFrame, policies: DataFrame, seed: int = 0,
                     batch_start: Column | None = None) -> DataFrame:
    """Per host, space items one delay apart in batch order; hosts are independent.

    ``batch`` has rank and the frontier columns.  delay_ms comes from the
    host's policy (exact domain match), else the default.  offset_ms of the
    k-th item of a host (k from 0) is k delays.  not_before = max(last request
    + delay, batch start) + offset.  Without ``batch_start`` it is the latest
    discovery time of the batch.
    """
    pol = policies.select("domain", F.col("delay_ms").alias("_kd_delay"), "last_request_at")
    items = batch.join(pol, "domain", "left").withColumn(
        "delay_ms", F.coalesce(F.col("_kd_delay"), F.lit(DEFAULT_DELAY_MS)).cast("long"))
    ranked = rank_by_position(items, ["domain"], "rank", "_kd_k")
    if batch_start is None:
        # Read once as a literal.
        latest = batch.agg(F.max("discovered_at").alias("t")).first()["t"]
        batch_start = F.lit(latest).cast("timestamp")
    start = batch_start
    ready = plus_ms(F.col("last_request_at"), F.col("delay_ms"))
    first_slot = F.when(F.col("last_request_at").isNull(), start).otherwise(F.greatest(ready, start))
    offset = ((F.col("_kd_k") - 1) * F.col("delay_ms")).cast("long")
    return ranked.select(
        "rank", "url", "domain", "delay_ms", offset.alias("offset_ms"),
        jitter_ms(F.col("url"), F.col("delay_ms"), seed).alias("jitter_ms"),
        plus_ms(first_slot, offset).alias("not_before"))


# ---------------------------------------------------------------- fetch log

def plus_ms(ts: Column, ms: Column) -> Column:
    """Timestamp plus a number of milliseconds, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + ms.cast("long") * 1000)


def is_success() -> Column:
    return (F.col("status") == 200) & F.col("error").isNull()


def distinct_fetches(log: DataFrame) -> DataFrame:
    """One row per fetch_id; rows repeated under one fetch_id are exact copies.

    Few fetches are delivered twice.  A first pass over the ids alone marks a bit
    for each repeated one in a table of at most ``REPEAT_WORDS`` rows.  Only pages
    whose bit is marked are shuffled and compared; all others stay where they are.
    """
    spot = F.xxhash64("fetch_id")
    word = F.pmod(spot, F.lit(REPEAT_WORDS))
    bit = F.pmod(F.shiftrightunsigned(spot, 32), F.lit(64)).cast("int")
    marks = (log.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_kd_n")).where("_kd_n > 1")
             .groupBy(word.alias("_kd_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_kd_bits")))
    marked = log.withColumn("_kd_word", word).join(F.broadcast(marks), "_kd_word", "left")
    may_repeat = F.coalesce(F.getbit("_kd_bits", bit), F.lit(0)) == 1
    return (marked.where(~may_repeat).select(*log.columns)
            .unionByName(marked.where(may_repeat).select(*log.columns).distinct()))


def successful_fetches(log: DataFrame) -> DataFrame:
    """Fetches with status exactly 200 and no error, one row per fetch_id."""
    return distinct_fetches(log.where(is_success()).select("fetch_id", "url", "attempt", "fetched_at", "html"))


def outcome_columns(ok_attempt: Column, max_counted: Column) -> tuple[Column, Column]:
    outcome = (F.when(ok_attempt.isNotNull(), F.lit("ok"))
               .when(max_counted >= MAX_ATTEMPTS, F.lit("failed"))
               .otherwise(F.lit("retry")))
    wait = F.lit(0)
    for attempt, ms in sorted(RETRY_WAIT_MS.items()):
        wait = F.when(max_counted == attempt, F.lit(ms)).otherwise(wait)
    retry_after = F.when(outcome == "retry", F.when(max_counted.isNull(), F.lit(0)).otherwise(wait)).cast("long")
    return outcome, retry_after


def outcome_digest(log: DataFrame) -> DataFrame:
    """Per URL: outcome, attempts seen, ok attempt, retry wait, and which fetch won; no page is read.

    Only attempts 1..3 count; later attempts never change the outcome.  The
    winner is the lowest successful attempt, then the earliest fetch, then the
    lowest fetch_id.
    """
    counted = F.col("attempt") <= MAX_ATTEMPTS
    win = F.when(counted & is_success(), F.struct("attempt", "fetched_at", "fetch_id"))
    agg = log.groupBy("url").agg(
        F.count_distinct(F.when(counted, F.col("attempt"))).cast("int").alias("attempts_seen"),
        F.max(F.when(counted, F.col("attempt"))).alias("_kd_max"),
        F.max(F.when(counted, F.col("fetched_at"))).alias("_kd_last"),
        F.min(win).alias("_kd_win"))
    outcome, retry_after = outcome_columns(F.col("_kd_win.attempt"), F.col("_kd_max"))
    return agg.select(
        "url", outcome.alias("outcome"), "attempts_seen",
        F.col("_kd_win.attempt").cast("int").alias("ok_attempt"), retry_after.alias("retry_after_ms"),
        F.col("_kd_win.fetch_id").alias("fetch_id"), F.col("_kd_win.fetched_at").alias("fetched_at"),
        F.col("_kd_max").cast("int").alias("max_attempt"), F.col("_kd_last").alias("last_fetched_at"))


def with_pages(fetches: DataFrame, log: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``html`` to rows with a fetch_id.

    Only successful fetches within the counted attempts are read.  Their
    copies are dropped by a hash aggregation, which never sorts pages.
    """
    pages = log.where(is_success() & (F.col("attempt") <= MAX_ATTEMPTS)).select("fetch_id", "html")
    wanted = fetches.select("fetch_id").where("fetch_id is not null")
    return fetches.join(pages.join(wanted, "fetch_id", "left_semi").distinct(), "fetch_id", how)


def digest_fetch_log(log: DataFrame) -> DataFrame:
    """:func:`outcome_digest` with the winning fetch's page, null where no fetch won."""
    return with_pages(outcome_digest(log), log, "left")


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """(url, outcome, ok_attempt, retry_after_ms) per distinct URL of the log."""
    counted = F.col("attempt") <= MAX_ATTEMPTS
    agg = log.groupBy("url").agg(
        F.min(F.when(counted & is_success(), F.col("attempt"))).alias("_kd_ok"),
        F.max(F.when(counted, F.col("attempt"))).alias("_kd_max"))
    outcome, retry_after = outcome_columns(F.col("_kd_ok"), F.col("_kd_max"))
    return agg.select("url", outcome.alias("outcome"), F.col("_kd_ok").cast("int").alias("ok_attempt"),
                      retry_after.alias("retry_after_ms"))


def winning_fetches(log: DataFrame) -> DataFrame:
    """(url, fetch_id, fetched_at) of the fetch that won each URL whose outcome is ok."""
    ok = log.where(is_success() & (F.col("attempt") <= MAX_ATTEMPTS))
    return (ok.groupBy("url").agg(F.min(F.struct("attempt", "fetched_at", "fetch_id")).alias("win"))
            .select("url", "win.fetch_id", "win.fetched_at"))


def retry_schedule(digest: DataFrame) -> DataFrame:
    """URLs to fetch again: next attempt number and the earliest time it may run."""
    due = plus_ms(F.col("last_fetched_at"), F.col("retry_after_ms"))
    return digest.where((F.col("outcome") == "retry") & F.col("max_attempt").isNotNull()) \
        .select("url", (F.col("max_attempt") + 1).cast("int").alias("next_attempt"), due.alias("not_before"))


def fetches_due(urls: DataFrame, digest: DataFrame) -> DataFrame:
    """(url, next_attempt, not_before) for those of ``urls`` that are neither fetched nor given up.

    ``digest`` is their history (:func:`outcome_digest`).  A url without a
    counted attempt may be fetched at once, so its not_before is null.
    """
    return (urls.join(digest, "url", "left").where("outcome is null or outcome = 'retry'")
            .select("url", (F.coalesce("max_attempt", F.lit(0)) + 1).cast("int").alias("next_attempt"),
                    plus_ms(F.col("last_fetched_at"), F.col("retry_after_ms")).alias("not_before")))


def frontier_items(urls: DataFrame) -> DataFrame:
    """Items from url, depth, discovered_at and the recomputed ``domain`` (null when the URL is invalid)."""
    return urls.select("url", "depth", F.col("depth").alias("priority"), "domain",
                       "discovered_at", F.col("domain").isNotNull().alias("valid"))


def host_fetch_summary(log: DataFrame) -> DataFrame:
    """Per host: attempts delivered, distinct urls, and urls per outcome.

    Outcomes are those of :func:`fetch_outcomes`.  Rows are first reduced per
    url (with map-side combine), then per host, so a host holding a large
    share of the log is summed in partial aggregates rather than in one task.
    """
    counted = F.col("attempt") <= MAX_ATTEMPTS
    fetches = log.select("fetch_id", "domain", "url", "attempt", "status", "error").distinct()
    per_url = fetches.groupBy("domain", "url").agg(
        F.count(F.lit(1)).alias("_kd_rows"),
        F.min(F.when(counted & is_success(), F.col("attempt"))).alias("_kd_ok"),
        F.max(F.when(counted, F.col("attempt"))).alias("_kd_max"))
    outcome, _ = outcome_columns(F.col("_kd_ok"), F.col("_kd_max"))
    per_url = per_url.withColumn("_kd_outcome", outcome)

    def n_with(value: str):
        return F.count(F.when(F.col("_kd_outcome") == value, F.lit(1))).cast("long").alias(f"n_{value}")

    return per_url.groupBy("domain").agg(
        F.sum("_kd_rows").cast("long").alias("n_attempts"), F.count(F.lit(1)).cast("long").alias("n_urls"),
        n_with("ok"), n_with("retry"), n_with("failed"))
