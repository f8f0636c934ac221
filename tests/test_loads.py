"""Loads into a lake: reruns and resumes leave the same tables as one clean load."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakestar import queries
from lakestar.plans import catalog
from lakestar.plans.loads import StarLoader
from lakestar.sources.lake import Lake
from lakestar.sources.tables import Inputs

from .conftest import data_dir, normalized


def snapshot(loader):
    return {ds.name: normalized(loader.lake.read(ds).collect()) for ds in catalog.STAR}


def test_rerun_and_resume(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    inputs = Inputs(spark, folder)
    a = StarLoader(spark, Lake(spark, tempfile.mkdtemp(prefix="lake-a-", dir="/tmp")), inputs)
    a.initial_load()
    a.load_months([1, 2, 3])
    clean = snapshot(a)
    # Loading month 2 and 3 again changes nothing.
    a.load_month(2)
    a.load_month(3)
    assert snapshot(a) == clean
    # A backfill stopped after month 1 and resumed gives the same star.
    b = StarLoader(spark, Lake(spark, tempfile.mkdtemp(prefix="lake-b-", dir="/tmp")), inputs)
    b.initial_load()
    b.load_months([1])
    b.load_months([1, 2, 3])
    assert snapshot(b) == clean
    # Visitors stored equal the air rows dated in their file's month.
    summary = {r["month_id"]: r for r in a.month_summary().collect()}
    for m in (1, 2, 3):
        s = summary[m]
        assert s["visitors"] + s["late_rows"] == s["air_rows"]
    fact = a.lake.read(catalog.FLIGHT_FACT)
    assert fact.where(F.col("month_id") > 3).count() == 0


def test_months_loaded_in_one_go_share_a_pass(spark, monkeypatch):
    folder, gate, staged = os.path.join(data_dir(), "sf0.001"), StarLoader.gate, []

    def counted(loader, ds, *args, **kwargs):
        staged.append(ds.name)
        return gate(loader, ds, *args, **kwargs)

    inputs = ChangingInputs(spark, folder)
    every = inputs.arrivals = Inputs(spark, folder).arrivals
    single, joint = (StarLoader(spark, Lake(spark, tempfile.mkdtemp(prefix="lake-j-", dir="/tmp")), inputs) for _ in range(2))
    for loader in (single, joint):
        loader.initial_load()
    for month in (1, 2, 3):
        single.load_month(month)
    monkeypatch.setattr(StarLoader, "gate", counted)
    assert list(joint.load_months([1, 2, 3])) == [1, 2, 3]
    assert staged.count("immigration") == 3 and staged.count("visitor_dim") == staged.count("flight_fact") == 1
    assert snapshot(joint) == snapshot(single)

    # A made-up gap: no arrival of May's file is dated in May, so the load stops there and keeps the months before.
    inputs.arrivals = every.withColumn("arrdate", F.when(F.col("i94mon") == 5, 20454.0).otherwise(F.col("arrdate")))
    with pytest.raises(AnalysisException):
        joint.load_months([1, 2, 3, 4, 5, 6])
    assert {r.month_id for r in joint.finished_months().collect()} == {1, 2, 3, 4}


def test_lake_wide_view_matches_lookup_view(spark):
    from lakestar.plans import star
    from lakestar.plans.arrivals import loaded_arrivals

    folder = os.path.join(data_dir(), "sf0.001")
    inputs = Inputs(spark, folder)
    loader = StarLoader(spark, Lake(spark, tempfile.mkdtemp(prefix="lake-w-", dir="/tmp")), inputs)
    loader.initial_load()
    loader.load_months(range(1, 13))
    via_keys = normalized(loader.wide_view().collect())
    lk = star.LookupSet(inputs)
    via_lookups = normalized(star.wide_view(star.fact_rows(loaded_arrivals(inputs.arrivals)), lk).collect())
    assert via_keys == via_lookups
    by_state = loader.group_star(["month", "dst_state_name", "residence"], "stay_id <> 9")
    want = loader.wide_view().where("stay is not null").groupBy(F.date_format("date", "MMM"), "dst_state_name", "residence").agg(F.sum("num_visitors"))
    assert normalized(by_state.collect()) == normalized(want.collect())


def test_monthly_load_counts_match_declarative_jobs(spark):
    from lakestar import queries as Q

    folder = os.path.join(data_dir(), "sf0.001")
    got = {r["table_name"]: r["rows"] for r in Q.monthly_load(spark, folder, month=3).collect()}
    want = {
        "time_dim": Q.extend_time_dim(spark, folder, month=3).count(),
        "route_dim": Q.extend_route_dim(spark, folder, month=3).count(),
        "visitor_dim": Q.extend_visitor_dim(spark, folder, month=3).count(),
        "flight_fact": sum(Q.build_flight_fact(spark, folder, month=m).count() for m in (1, 2, 3)),
    }
    assert got == want


def assert_keys_complete(loader):
    fact = loader.lake.read(catalog.FLIGHT_FACT)
    for ds in (catalog.TIME_DIM, catalog.ROUTE_DIM, catalog.VISITOR_DIM):
        key = ds.name.replace("_dim", "_id")
        dim = loader.lake.read(ds).select(key)
        assert fact.join(dim, key, "left_anti").isEmpty()
        assert dim.count() == dim.distinct().count()


class ChangingInputs(Inputs):
    arrivals = None


def test_corrected_months_and_any_order_keep_the_star_whole(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    inputs = ChangingInputs(spark, folder)
    every = inputs.arrivals = Inputs(spark, folder).arrivals
    loader = StarLoader(spark, Lake(spark, tempfile.mkdtemp(prefix="lake-o-", dir="/tmp")), inputs)
    loader.initial_load()
    loader.load_months([1, 3])
    loader.load_months([2])
    assert_keys_complete(loader)
    whole = snapshot(loader)
    inputs.arrivals = every.where("i94mon > 1 or cicid % 2 = 0")
    loader.load_month(1)
    assert_keys_complete(loader)
    assert len(snapshot(loader)["flight_fact"]) < len(whole["flight_fact"])
    inputs.arrivals = every
    loader.load_month(1)
    assert snapshot(loader) == whole


def test_corrected_file_replaces_its_month_only(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    inputs = Inputs(spark, folder)

    def loaded(name, records):
        own = ChangingInputs(spark, folder)
        own.arrivals = records
        loader = StarLoader(spark, Lake(spark, tempfile.mkdtemp(prefix=f"lake-{name}-", dir="/tmp")), own)
        loader.initial_load()
        loader.land()
        loader.load_months([1, 2, 3])
        return loader

    # A made-up correction of February: half of its records, filed with an airline that no month had before.
    old = inputs.arrivals.where("i94mon <= 3")
    corrected = old.where("i94mon = 2 and cicid % 2 = 0").withColumn("airline", F.lit("NEW"))
    loader = loaded("c", old)
    before, routes = snapshot(loader), loader.lake.read(catalog.ROUTE_DIM).select("route_id").collect()
    assert loader.load_months([1, 2, 3]) == {}  # nothing has changed

    # The load stops after the file has landed, and goes on in another session.
    loader.land(corrected)
    resumed = StarLoader(spark, loader.lake, loader.inputs)
    assert list(resumed.correct_month(corrected, 2)) == [2]
    assert_keys_complete(resumed)
    after = snapshot(resumed)
    assert resumed.correct_month(corrected.repartition(3), 2) == {} and snapshot(resumed) == after

    fresh = loaded("d", old.where("i94mon <> 2").unionByName(corrected))
    assert after["flight_fact"] == snapshot(fresh)["flight_fact"] != before["flight_fact"]
    assert set(routes) < set(resumed.lake.read(catalog.ROUTE_DIM).select("route_id").collect())
    assert normalized(resumed.month_totals().collect()) == normalized(fresh.month_totals().collect())


def test_stopped_monthly_load_goes_on_in_its_folder(spark):
    folder, root = os.path.join(data_dir(), "sf0.001"), tempfile.mkdtemp(prefix="lake-m-", dir="/tmp")
    queries.monthly_load(spark, folder, month=1, root=root)
    resumed = normalized(queries.monthly_load(spark, folder, month=2, root=root).collect())
    assert resumed == normalized(queries.monthly_load(spark, folder, month=2).collect())


def test_fact_is_published_by_month(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    found = queries.build_flight_fact(spark, folder, month=3)
    root = found.inputFiles()[0].split("/staging/")[0]
    published = Lake(spark, root).read(catalog.FLIGHT_FACT)
    assert published.select("year", "month_id").distinct().collect() == [(2016, 3)]
    assert normalized(found.collect()) == normalized(published.select(found.columns).collect())


def test_failed_check_leaves_published_copy(spark):
    from pyspark.sql import types as T

    from lakestar.operators.quality import not_null
    from lakestar.sources.lake import Dataset

    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-f-", dir="/tmp"))
    loader = StarLoader(spark, lake, Inputs(spark, os.path.join(data_dir(), "sf0.001")))
    schema = T.StructType([T.StructField("k", T.StringType())])
    ds = Dataset("gated", "curated", schema, checks=tuple(not_null("k")))
    assert loader.gate(ds, spark.createDataFrame([("a",)], schema)).published
    res = loader.gate(ds, spark.createDataFrame([("b",), (None,)], schema))
    assert not res.passed and not res.published
    assert [r["k"] for r in lake.read(ds).collect()] == ["a"]


def test_dimension_job_publishes_what_it_staged(spark):
    found = queries.extend_time_dim(spark, os.path.join(data_dir(), "sf0.001"))
    root = found.inputFiles()[0].split("/staging/")[0]
    published = Lake(spark, root).read(catalog.TIME_DIM).select(found.columns)
    rows = normalized(found.collect())
    assert rows and rows == normalized(published.collect())
