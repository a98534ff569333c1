"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB oracle over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDED_TABLES = ["order_lines", "order_csv_lines", "order_json_files"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesmesh-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(_data_root(), request.param)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _is_float(v) -> bool:
    return isinstance(v, float)


def _sort_key(row):
    return tuple(
        ((2, 0.0) if math.isnan(v) else (1, round(v, 4))) if _is_float(v) else (0, repr(v))
        for v in row
    )


def _same(a, b) -> bool:
    if _is_float(a) or _is_float(b):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), (x, y)


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result of ``sql`` as a multiset
    (doubles within 1e-9 relative); with ``ordered`` the row order too."""
    actual = [tuple(r) for r in df.collect()]
    expected = [tuple(r) for r in duck(data_dir).execute(sql).fetchall()]
    if ordered:
        assert len(actual) == len(expected)
        for x, y in zip(actual, expected):
            assert all(_same(p, q) for p, q in zip(x, y)), (x, y)
    else:
        assert_rows_equal(actual, expected)
