"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from kindred.session import DEFAULT_CONF

TABLES = ["fetch_log", "index_pages", "tag_pages", "frontier", "seen_urls", "host_policies",
          "url_list_lines", "post_meta", "post_bodies", "lemma_nouns", "lemma_exceptions", "stop_words"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kindred-test-ckpt-"))
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Comparable form of a cell: structs as tuples, lists kept in order, naive timestamps."""
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _without_floats(value):
    if isinstance(value, float):
        return None
    if isinstance(value, tuple):
        return tuple(_without_floats(v) for v in value)
    return value


def _sort_key(row):
    return repr(_without_floats(row)), repr(row)


def spark_rows(df) -> list:
    return sorted((normalise(tuple(r)) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql: str) -> list:
    return sorted((normalise(tuple(r)) for r in con.execute(sql).fetchall()), key=_sort_key)


def same_value(a, b, tol: float = 1e-7) -> bool:
    """Equal, with floats compared to an absolute tolerance."""
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, want: list) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert same_value(g, w), f"{g!r} != {w!r}"
