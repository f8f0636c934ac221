"""Daily presence and flight segments, on the tables and on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lakestar import queries as Q
from lakestar.plans.flights import segment_flights
from lakestar.plans.presence import VISITORS_PRESENT_DAILY_SQL, visitors_present_daily

from .conftest import data_dir, duck_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_presence_equals_counting_every_day(spark, folder):
    path = os.path.join(data_dir(), folder)
    found = normalized(Q.visitors_present_daily(spark, path).collect())
    assert found and found == normalized(duck_rows(path, VISITORS_PRESENT_DAILY_SQL))


def test_presence_of_odd_stays(spark):
    first = 20454.0  # 2016-01-01 as days since 1960
    stays = [
        (1.0, "NY", first - 5, first + 1), (1.0, "NY", first + 1, first), (1.0, "ny", first + 365, None), (1.0, None, first + 365, 0.0),
        (2.0, "NY", first, first), (1.0, "NY", first - 9, first - 1), (1.0, "NY", first + 366, None), (1.0, "NY", first + 3, first + 900),
    ]
    raw = spark.createDataFrame(stays, "i94mode double, i94addr string, arrdate double, depdate double")
    states = spark.createDataFrame([("NY",), ("NY",), (None,)], "state_id string")
    found = {(str(r.date), r.state_id): r[2:] for r in visitors_present_daily(raw, states).collect()}
    assert found.pop(("2016-12-31", None)) == (2, 2, 0)
    assert [found[f"2016-01-0{d}", "NY"] for d in (1, 2, 4)] == [(1, 0, 0), (2, 1, 2), (1, 1, 0)]
    assert ("2016-01-03", "NY") not in found and len(found) == 2 + 363
    assert visitors_present_daily(raw.limit(0), states).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flights_lie_nearest_to_their_segment(spark, folder):
    flights = Q.segment_flights(spark, os.path.join(data_dir(), folder)).toPandas()
    mixes, segments = np.stack(flights.mix), flights.segment.to_numpy()
    centres = np.stack([mixes[segments == s].mean(axis=0) for s in range(7)])
    distances = ((mixes[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (distances[np.arange(len(mixes)), segments] > distances.min(axis=1) + 1e-9).mean() <= 0.01
    assert np.allclose(mixes[:, 7:].sum(axis=1), 1) or folder == "odd"
    assert flights.groupby(flights.mix.map(tuple)).segment.nunique().max() == 1


def test_few_flights(spark):
    schema = "arrival_date date, airline string, flight_number string, port_id string, age_id int, visa_id int"
    rows = [(None, "A", str(n), "P", n % 3, 1) for n in range(9)] + [(None, "UNKNOWN", "1", "P", 1, 1)]
    found = segment_flights(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 9 and len({(r.mix[0], r.mix[1], r.segment) for r in found}) == 3
    assert segment_flights(spark.createDataFrame([], schema)).isEmpty()
