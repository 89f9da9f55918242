"""Dense numbering follows the order, and a small table doesn't become many tasks."""

from __future__ import annotations

from kindred.operators.ordering import with_dense_index


def test_small_table_is_numbered_in_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        numbered = with_dense_index(spark.range(500, 0, -1), ["id"], "n", start=3)
        assert numbered.rdd.getNumPartitions() < 60
        assert sorted(map(tuple, numbered.collect())) == [(i, i + 2) for i in range(1, 501)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
