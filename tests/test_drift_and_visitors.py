"""Drift between monthly files and visitor summaries, on the tables and on small made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakestar import queries as Q
from lakestar.operators.profiling import duplicate_identities
from lakestar.plans import visitors
from lakestar.plans.raw import stage_raw_arrivals
from lakestar.sources.lake import Lake

from .conftest import data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_of_every_span(spark, folder):
    path = os.path.join(data_dir(), folder)
    exact = {r[:3]: r[3] for r in duck_rows(path, visitors.DISTINCT_VISITORS_BY_SPAN_SQL)}
    found = {tuple(r)[:3]: r.visitors_est for r in Q.distinct_visitors_by_span(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(5, 0.05 * n) for k, n in exact.items())


def test_only_replaced_months_are_summarized_again(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    schema = "i94yr double, i94mon double, i94mode double, i94port string, admnum double, cicid double"
    rows = [(2016.0, float(m), 1.0, port, float(v), float(v)) for m in (1, 2) for port, v in (("A", 1), ("A", 1), ("A", m), ("B", 1), (None, 9))]
    stage_raw_arrivals(lake, spark.createDataFrame([*rows, (2016.0, 3.0, 3.0, "A", 5.0, 5.0), (2016.0, 3.0, 1.0, "A", None, 6.0)], schema))
    assert visitors.update_visitor_summaries(lake) == [1, 2, 3]

    def answers():
        spans = visitors.distinct_visitors_by_span(lake.read(visitors.VISITOR_SUMMARIES)).collect()
        return {(r.i94port, r.first_month, r.last_month): r.visitors_est for r in spans}

    first = answers()
    assert (first["A", 1, 1], first["A", 2, 2], first["A", 1, 2], first["A", 1, 12], first["B", 1, 2]) == (1, 2, 2, 2, 1)
    assert (first[None, 1, 1], first[None, 1, 2]) == (2, 3) and ("A", 3, 3) not in first and (None, 3, 12) not in first
    assert visitors.update_visitor_summaries(lake) == []
    stage_raw_arrivals(lake, spark.createDataFrame([(2016.0, 2.0, 2.0, "C", 1.0, 1.0)], schema))  # month 2 without air visitors
    assert visitors.update_visitor_summaries(lake) == [2]
    assert answers().keys() == {k for k in first if k[1] == 1} and answers()["A", 1, 2] == 1
    stored = lake.read(visitors.VISITOR_SUMMARIES)
    assert stored.agg(F.max(F.length("visitors"))).first()[0] < 20_000


def test_copies_are_told_from_rows_with_other_nulls(spark):
    rows = [(1, None, 0.0), (1, 0.0, None), (2, None, None), (2, None, None), (3, 1.0, 2.0), (3, 2.0, 1.0), (None, 0.0, 1.0), (None, -0.0, 1.0), (4, 0.0, 0.0)]
    found = duplicate_identities(spark.createDataFrame(rows, "id int, a double, b double"), ["id"]).collect()
    assert {tuple(r) for r in found} == {(1, 2, False), (2, 2, True), (3, 2, False), (None, 2, True)}
