"""Plan shape: the text and weighting path stays in the JVM, with no Cartesian product and
no window without a partition key over corpus-sized data."""

from __future__ import annotations

import os
import re

import pytest

from kindred.operators import similarity as sim
from kindred.plans import fetch, recommend, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsIn")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_partitioned(plan: str) -> bool:
    # Every physical Window node lists its partition keys as a non-empty list.
    return all(spec.strip() for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [text.preprocess_text
                                 ])
def test_text_and_weights_stay_in_jvm(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES + CARTESIAN)
    assert _windows_partitioned(plan)


def test_weights_plan(spark, folder):
    w = recommend.fit_weights(recommend.read_corpus(spark, folder), recommend.Lexicon.read(spark, folder))
    plan = _plan(w.weights)
    assert not any(node in plan for node in PYTHON_NODES + CARTESIAN)
    assert _windows_partitioned(plan)
    scoring = _plan(sim.top_k_neighbours(w.vectors))
    assert not any(node in scoring for node in CARTESIAN)
    assert _windows_partitioned(scoring)


def test_scan_prunes_columns_and_pushes_filters(spark, folder):
    plan = _plan(fetch.fetch_outcomes(spark, folder))
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert scans and all("html" not in s and "fetched_at" not in s for s in scans)
    ok = _plan(fetch.successful_fetches(spark, folder))
    assert "EqualTo(status,200)" in ok and "IsNull(error)" in ok
    assert "SortAggregate" not in ok


def test_cpu_heavy_reads_are_spread_over_the_cores(spark, folder, tmp_path):
    from kindred.sources.tables import SCHEMAS, read_table, read_table_spread
    cores = spark.sparkContext.defaultParallelism
    plain = read_table(spark, folder, "post_bodies")
    spread = read_table_spread(spark, folder, "post_bodies")
    assert spread.rdd.getNumPartitions() >= min(cores, max(1, plain.count()))
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, plain.collect()))
    # A scan that already yields enough partitions is returned as it is.
    many = str(tmp_path / "many")
    plain.repartition(cores + 1).write.parquet(f"{many}/post_bodies.parquet")
    # Small files are packed into shared partitions; a tiny split size keeps one per file.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        split = read_table_spread(spark, many, "post_bodies")
        assert split.rdd.getNumPartitions() >= cores
        assert "Exchange" not in _plan(split)
        assert split.schema == SCHEMAS["post_bodies"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
