"""Round trips of the exchange formats: metadata CSV, body files, JSON Lines, URL lists."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from kindred.sources import content_files

# Metadata rows made up for the test, with quotes, commas, line breaks, spaces, 'NA' and nulls.
META = [
    (0, "https://h.example/a", 'He said "hi", twice', "Ann", "2026-01-02T03:04:05Z", "posts/a.txt", "#x/#y"),
    (1, "https://h.example/b", "line one\nline two", None, None, "posts/b.txt", None),
    (2, "https://h.example/c", "  padded\t", "Bob, Jr.", "", "/abs/c.txt", "#z"),
    (3, "https://h.example/d", "NA", "", "2026-02-01", "posts/_d.txt", ""),
    (4, "https://h.example/e", None, "Zoë", "2026-03-01", "posts/.e.txt", "#ü"),
]
META_SCHEMA = "row_no long, url string, title string, author string, published_at string, " \
              "content_path string, tags string"


def test_content_files_round_trip_keeps_empty_and_hidden(spark):
    base = tempfile.mkdtemp(prefix="kindred-files-")
    bodies = spark.createDataFrame([("posts/a/é.txt", "Ação\nSecond"), ("posts/_hidden.txt", "x"),
                                    ("posts/.dot.txt", "y"), ("posts/empty.txt", ""),
                                    ("top.txt", "TOP")], "content_path string, body string")
    report = content_files.write_content_files(bodies, base).collect()
    assert all(r["ok"] for r in report)
    got = {r["content_path"]: r["text"] for r in content_files.read_content_files(spark, base).collect()}
    assert got == {"posts/a/é.txt": "ação\nsecond", "posts/_hidden.txt": "x", "posts/.dot.txt": "y",
                   "posts/empty.txt": "", "top.txt": "top"}
    # Writing again truncates the old content.
    content_files.write_content_files(bodies.withColumn("body", F.lit("new")), base).collect()
    assert open(os.path.join(base, "posts/a/é.txt"), encoding="utf-8").read() == "new"


def test_failed_write_is_reported(spark):
    base = tempfile.mkdtemp(prefix="kindred-files-")
    open(os.path.join(base, "blocker"), "w").close()
    bodies = spark.createDataFrame([("blocker/x.txt", "a"), ("ok.txt", "b")], "content_path string, body string")
    report = {r["content_path"]: r["ok"] for r in content_files.write_content_files(bodies, base).collect()}
    assert report == {"blocker/x.txt": False, "ok.txt": True}


def test_files_are_read_in_few_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        (tmp_path / "a" / "b").mkdir(parents=True)
        (tmp_path / "a" / "b" / "c.txt").write_text("One")
        texts = content_files.read_content_files(spark, str(tmp_path))
        assert texts.rdd.getNumPartitions() <= content_files.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        assert [tuple(r) for r in texts.collect()] == [("a/b/c.txt", "one")]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
