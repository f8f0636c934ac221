"""Approximate jobs and samplers against exact answers and their stated bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from lakestar import queries as Q
from lakestar.plans.arrivals import ROUTE_KEY, loaded_arrivals
from lakestar.sources.tables import Inputs

from .conftest import data_dir


def folder(name="sf0.1"):
    return os.path.join(data_dir(), name)


def test_approx_distinct_visitors_within_bound(spark):
    raw = Inputs(spark, folder()).arrivals
    exact = (
        raw.where((F.col("i94mode") == 1) & F.col("admnum").isNotNull())
        .groupBy("i94port", "i94mon")
        .agg(F.count_distinct("admnum").alias("exact"))
    )
    est = Q.approx_distinct_visitors(spark, folder())
    rows = est.join(exact, ["i94port", "i94mon"], "full").collect()
    for r in rows:
        assert r["visitors_est"] is not None and r["exact"] is not None
        if r["exact"] < 100:
            assert abs(r["visitors_est"] - r["exact"]) <= 5
        else:
            assert abs(r["visitors_est"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_stay_quantiles_rank_bounds(spark):
    loaded = loaded_arrivals(Inputs(spark, folder()).arrivals)
    est = {r["residence_id"]: r for r in Q.approx_stay_quantiles(spark, folder()).collect()}
    stays = {}
    for r in loaded.where(F.col("stay").isNotNull()).select("residence_id", "stay").collect():
        stays.setdefault(r[0], []).append(r[1])
    assert set(est) == set(stays)
    for rid, values in stays.items():
        n = len(values)
        assert est[rid]["n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = est[rid][col]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_heavy_hitters(spark):
    loaded = loaded_arrivals(Inputs(spark, folder()).arrivals)
    n = loaded.count()
    exact = {tuple(r[:3]): r[3] for r in loaded.groupBy(*ROUTE_KEY).count().collect()}
    got = {tuple(r[:3]): r[3] for r in Q.heavy_hitter_routes(spark, folder()).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * n


def test_sample_rows(spark):
    raw = Inputs(spark, folder()).arrivals
    pop = raw.where((F.col("i94yr") == 2016) & (F.col("i94mon") == 4) & (F.col("i94mode") == 1))
    n = pop.count()
    f = 1 / 50
    s1 = Q.sample_rows(spark, folder(), fraction=f)
    kept = s1.count()
    assert abs(kept - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 4
    again = Q.sample_rows(spark, folder(), fraction=f)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, again.repartition(7).collect()))
    other = Q.sample_rows(spark, folder(), fraction=f, seed=1)
    assert sorted(map(tuple, s1.collect())) != sorted(map(tuple, other.collect()))
    # Rows of the sample are population rows, unchanged.
    cols = s1.columns
    assert s1.subtract(pop.select(*cols)).count() == 0


def test_sample_flights(spark):
    raw = Inputs(spark, folder()).arrivals
    pop = raw.where((F.col("i94yr") == 2016) & (F.col("i94mon") == 4) & (F.col("i94mode") == 1))
    flights = pop.where(F.col("airline").isNotNull() & F.col("fltno").isNotNull()).select(
        "airline", "fltno", "arrdate").distinct()
    nf = flights.count()
    f = 1 / 20
    s = Q.sample_flights(spark, folder(), fraction=f)
    kept = s.select("airline", "fltno", "arrdate").distinct()
    k = kept.count()
    assert abs(k - nf * f) <= 4 * math.sqrt(nf * f * (1 - f)) + 4
    # Every row of each kept flight is there, copies included.
    full = pop.join(kept, ["airline", "fltno", "arrdate"], "left_semi")
    assert full.count() == s.count()
