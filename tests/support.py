"""Shared helpers for the tests: sessions, table folders, SQL comparison."""

import math
import os
import sys
import tempfile
import time

import duckdb
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("delivery_slots", "landing_files", "usage_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def make_spark():
    """A local session for tests, with its own scratch folders."""
    scratch = tempfile.mkdtemp(prefix="netusage-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("netusage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, ordered: bool = False):
    """Compare a Spark result with a DuckDB query over the same tables."""
    con = duck(data_dir)
    expected_rel = con.execute(sql)
    expected_cols = [d[0] for d in expected_rel.description]
    expected = [tuple(_norm(v) for v in row) for row in expected_rel.fetchall()]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    actual = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, want in zip(actual, expected):
        assert _close(got, want, rel), (got, want)
