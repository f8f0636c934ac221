"""Shared fixtures: a local Spark session and the input folders.

The folder holding the sf0.001, sf0.01 and sf0.1 input folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="lakestar-test-ck-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("lakestar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", ck)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(ck)
    yield s


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR is not set")
    return value


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples: floats rounded, ints and floats comparable, NULLs marked."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()
