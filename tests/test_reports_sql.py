"""Each report against the SQL that states its result, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from lakestar import queries as Q
from lakestar.plans import arrivals, reports, star

from .conftest import data_dir, duck_rows, normalized

CASES = {
    "clean_arrivals": arrivals.CLEAN_ARRIVALS_APRIL_SQL,
    "busiest_routes": reports.BUSIEST_ROUTES_SQL,
    "top_airlines_per_port": reports.TOP_AIRLINES_PER_PORT_SQL,
    "citizenship_residence_mismatch": reports.CITIZENSHIP_RESIDENCE_MISMATCH_SQL,
    "stay_profile_by_visa": reports.STAY_PROFILE_BY_VISA_SQL,
    "daily_port_trend": reports.DAILY_PORT_TREND_SQL,
    "residence_month_growth": reports.RESIDENCE_MONTH_GROWTH_SQL,
    "flight_load_distribution": reports.FLIGHT_LOAD_DISTRIBUTION_SQL,
    "dimension_growth": reports.DIMENSION_GROWTH_SQL,
    "repeat_visitors": reports.REPEAT_VISITORS_SQL,
    "late_records_report": reports.LATE_RECORDS_REPORT_SQL,
    "duplicate_records_report": reports.DUPLICATE_RECORDS_REPORT_SQL,
    "overstays_by_visatype": reports.OVERSTAYS_BY_VISATYPE_SQL,
    "visitor_trip_gaps": reports.VISITOR_TRIP_GAPS_SQL,
    "global_aggregates": reports.GLOBAL_AGGREGATES_SQL,
    "visa_code_consistency": reports.VISA_CODE_CONSISTENCY_SQL,
    "age_birth_year_check": reports.AGE_BIRTH_YEAR_CHECK_SQL,
    "monthly_temperature_matrix": reports.MONTHLY_TEMPERATURE_MATRIX_SQL,
    "reconcile_totals": reports.RECONCILE_TOTALS_SQL,
    "profile_nulls": Q.PROFILE_NULLS_SQL,
    "profile_duplicates": Q.PROFILE_DUPLICATES_SQL,
    "profile_numeric": Q.PROFILE_NUMERIC_SQL,
    "profile_value_counts": Q.PROFILE_VALUE_COUNTS_SQL,
    "profile_completeness": Q.PROFILE_COMPLETENESS_SQL,
    "extend_time_dim": star.EXTEND_TIME_DIM_SQL,
    "build_flight_fact": star.BUILD_FLIGHT_FACT_APRIL_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    path = os.path.join(data_dir(), folder)
    df = getattr(Q, name)(spark, path)
    got = normalized(df.collect())
    want = normalized(duck_rows(path, CASES[name]))
    assert len(got) == len(want)
    assert got == want


def test_reports_survive_repartitioning(spark):
    from lakestar.plans.arrivals import loaded_arrivals
    from lakestar.sources.tables import Inputs

    raw = Inputs(spark, os.path.join(data_dir(), "sf0.01")).arrivals
    for shuffled in (raw.repartition(13), raw.repartition(3, "i94port")):
        for fn in (reports.busiest_routes, reports.flight_load_distribution, reports.daily_port_trend,
                   reports.stay_profile_by_visa):
            assert normalized(fn(loaded_arrivals(shuffled)).collect()) == normalized(fn(loaded_arrivals(raw)).collect())
        assert normalized(reports.visitor_trip_gaps(shuffled).collect()) == normalized(
            reports.visitor_trip_gaps(raw).collect())
