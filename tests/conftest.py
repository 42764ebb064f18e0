"""Shared fixtures: a local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("scalelab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scalelab-test-"))
    yield session
    session.stop()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def rows_of(df_rows, columns, digits):
    out = []
    for r in df_rows:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=repr)


def duckdb_rows(sql: str, scale_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(scale_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(scale_dir, name)}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, row)) for row in cur.fetchall()]


def assert_matches_sql(df, sql: str, scale_dir: str, digits: int = 9):
    """The Spark result equals the SQL result as a multiset, floats rounded."""
    cols, expected = duckdb_rows(sql, scale_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [r.asDict() for r in df.collect()]
    a, b = rows_of(got, cols, digits), rows_of(expected, cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
