"""Physical plans: what the optimizer must do for the jobs to hold at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from lakestar import queries as Q
from lakestar.plans.arrivals import clean_arrivals
from lakestar.plans.loads import StarLoader
from lakestar.sources.lake import Lake, lake_root
from lakestar.sources.tables import Inputs

from .conftest import data_dir

BATCH_JOBS = [
    "top_origin_by_state", "arrivals_by_month_state", "busiest_routes", "top_airlines_per_port",
    "visitor_mix_by_residence", "stay_profile_by_visa", "weekend_share_by_state", "arrivals_by_climate",
    "arrivals_by_city_size", "daily_port_trend", "residence_month_growth", "citizenship_residence_mismatch",
    "flight_load_distribution", "repeat_visitors", "arrivals_rollup", "late_records_report",
    "duplicate_records_report", "unmatched_port_traffic", "overstays_by_visatype", "visitor_trip_gaps",
    "dimension_growth", "extract_code_lists", "clean_ports", "clean_airports", "match_ports", "match_ports_lsh",
    "segment_cities", "segment_climates", "global_aggregates", "profile_nulls", "profile_duplicates",
    "profile_numeric", "profile_value_counts", "profile_funnel", "coverage_gap", "sample_rows", "sample_flights",
    "clean_arrivals", "extend_time_dim", "extend_route_dim", "extend_visitor_dim", "build_flight_fact",
    "star_wide_view", "approx_distinct_visitors", "approx_stay_quantiles", "heavy_hitter_routes",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian(spark, folder, name):
    text = plan(getattr(Q, name)(spark, folder))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text, f"{name} plans {op}"


def test_month_filter_reaches_the_scan(spark, folder):
    text = plan(clean_arrivals(Inputs(spark, folder).arrivals, 4))
    assert "EqualTo(i94mon,4.0)" in text and "EqualTo(i94mode,1.0)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "visapost" not in scan and "delete_days" not in scan


def test_landed_months_are_read_from_their_partition(spark, folder):
    loader = StarLoader(spark, Lake(spark, lake_root(spark, "plans")), Inputs(spark, folder))
    loader.land()
    text = plan(clean_arrivals(loader.month_records(4), 4))
    partitions = [line for line in text.splitlines() if line.startswith("PartitionFilters")][0]
    assert "year" in partitions and "month" in partitions


def test_fact_deals_arrivals_out_before_it_groups_them(spark, folder):
    lines = plan(Q.reconcile_totals(spark, folder)).splitlines()
    grouped = [i for i, line in enumerate(lines) if line.startswith("Keys [") and "visa_id" in line]
    dealt = [i for i, line in enumerate(lines) if "hashpartitioning(" in line and "visa_id" in line]
    assert len(dealt) == 1 and dealt[0] < min(grouped)


def test_top_k_limits_before_the_shuffle(spark, folder):
    text = plan(Q.busiest_routes(spark, folder))
    assert text.count("WindowGroupLimit") >= 2


def test_reports_aggregate_before_joining_lookups(spark, folder):
    text = plan(Q.top_origin_by_state(spark, folder))
    # Arrivals are counted map-side, and the small lookups join by broadcast.
    assert "partial_count" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
