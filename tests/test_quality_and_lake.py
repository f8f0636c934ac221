"""Declared checks, the lake's stage/check/publish cycle, and reruns of loads."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.operators.quality import CheckFailed, foreign_key, not_empty, not_null, require_passed, run_checks, unique
from lakestar.sources.lake import Dataset, Lake


def report(df, checks, parents=None):
    return {(r["check_name"], r["column_name"]): r["violations"] for r in run_checks(df, checks, "t", parents).collect()}


def test_declared_checks_count_violations(spark):
    # Made-up gates and flights, with one fault of each kind.
    gates = spark.createDataFrame([("NOR", "Northport"), ("SUD", None), ("SUD", "Southport")], "port_id string, name string")
    flights = spark.createDataFrame([("N1", "NOR"), ("S7", "SUD"), ("X0", "XXX"), ("X9", None)], "flight string, port_id string")
    checks = [not_empty(), *not_null("port_id", "name"), unique("port_id"), unique("port_id", "name")]
    assert report(gates, checks) == {
        ("not_empty", None): 0, ("not_null", "port_id"): 0, ("not_null", "name"): 1,
        ("unique", "port_id"): 1, ("unique", "port_id,name"): 0,
    }
    assert report(flights, [foreign_key("port_id", "gates")], {"gates": gates}) == {("foreign_key", "port_id"): 2}
    require_passed(run_checks(flights, [not_empty(), unique("flight")], "flights"))
    with pytest.raises(CheckFailed):
        require_passed(run_checks(flights.where("flight = 'none'"), [not_empty()], "flights"))


def test_uniqueness_is_counted_without_shuffling_the_keys(spark, capsys):
    # Made-up seats: one pair is repeated, NULLs are values, and values may not change places.
    rows = [("a", "b"), ("a", "b"), ("b", "a"), ("a", None), (None, "a"), (None, None), (None, None)]
    checked = run_checks(spark.createDataFrame(rows, "row string, seat string"), [unique("row", "seat")], "seats")
    assert [r.violations for r in checked.collect()] == [2]
    capsys.readouterr()
    checked.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\((row|seat)#", plan)


def test_staging_holds_one_load_only(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-stage-", dir="/tmp"))
    ds = Dataset("gates", "production", partition_by=("month",))
    both = spark.createDataFrame([("NOR", 1), ("SUD", 2)], "port_id string, month int")
    lake.stage(both, ds)
    lake.publish(ds)
    lake.stage(both.where("month = 2").withColumn("port_id", F.lit("EST")), ds)
    assert [tuple(r) for r in lake.read_staged(ds).collect()] == [("EST", 2)]
    lake.publish(ds)
    assert sorted(tuple(r) for r in lake.read(ds).collect()) == [("EST", 2), ("NOR", 1)]
    home = Dataset("scratch", "staging")
    lake.stage(both, home)
    lake.publish(home)
    assert lake.read(home).count() == 2
    with pytest.raises(PermissionError):
        lake.save(both, Dataset("fixed", writable=False))


def test_lake_round_trips(spark):
    root = tempfile.mkdtemp(prefix="lake-test-", dir="/tmp")
    lake = Lake(spark, root)
    schema = T.StructType([T.StructField("col0", T.StringType()), T.StructField("col1", T.IntegerType())])
    ds = Dataset("test", "curated", schema, mode="append")
    lake.init(ds)
    assert lake.read(ds).count() == 0
    row = spark.createDataFrame([("x", 1)], schema)
    lake.save(row, ds)
    lake.save(row, ds)
    assert lake.read(ds).count() == 2
    lake.init(ds)
    assert lake.read(ds).count() == 2
    part = Dataset("parted", "production", schema, partition_by=("col1",))
    lake.stage(spark.createDataFrame([("a", 1), ("b", 2)], schema), part)
    lake.publish(part)
    lake.stage(spark.createDataFrame([("c", 2)], schema), part)
    lake.publish(part)
    assert sorted(tuple(r) for r in lake.read(part).collect()) == [("a", 1), ("c", 2)]
    # Nothing staged: the published copy is read.
    published_only = Dataset("published_only", "curated", schema)
    lake.save(row, published_only)
    assert [tuple(r) for r in lake.read_staged_first(published_only).collect()] == [("x", 1)]


def test_lookup_checks_report_every_declared_check(spark):
    import os

    from lakestar import queries as Q
    from lakestar.plans import catalog

    from .conftest import data_dir

    rows = Q.lookup_checks(spark, os.path.join(data_dir(), "sf0.01")).collect()
    assert len(rows) == sum(len(ds.checks) for ds in catalog.LOOKUPS) == 51
    assert {r["table_name"] for r in rows} == {ds.name for ds in catalog.LOOKUPS}
    assert all(r["passed"] == (r["violations"] == 0) for r in rows)
