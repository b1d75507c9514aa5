"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB reference."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="benefitlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("benefitlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


TABLES = (
    "members employers contributions employments applications payments tax_income "
    "task_history task_log query_history metering lineage pipeline_history user_department_access"
).split()


def duckdb_connection(raw_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(raw_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _equal(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, ordered: bool = False):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_float_safe_key)
        expected = sorted(expected, key=_float_safe_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"width differs at row {i}: {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _equal(x, y), f"row {i} column {j}: {x!r} != {y!r}\n  actual   {a}\n  expected {e}"


def _float_safe_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((1, ""))
        elif isinstance(v, float):
            key.append((0, f"{v:.6e}"))
        elif isinstance(v, decimal.Decimal):
            key.append((0, f"{float(v):.6e}"))
        else:
            key.append((0, str(v)))
    return tuple(key)


def compare_with_sql(df, raw_dir, sql, ordered: bool = False):
    con = duckdb_connection(raw_dir)
    expected = duck_rows(con, sql)
    actual = spark_rows(df)
    assert_same_rows(actual, expected, ordered=ordered)
    return actual
