"""Grouping of the star by any attributes, and route attributes of ports and airports made up for the tests."""

from __future__ import annotations

import pytest

from lakestar.plans.star import ROUTE_COLUMNS, fact_rows, group_star, port_destinations, route_changes


@pytest.fixture(scope="module")
def small_star(spark):
    fact = spark.createDataFrame(
        [("t1", "r1", "v1", 1, 5), ("t1", "r1", "v2", 1, 2), ("t2", "r2", "v1", 2, 7), ("t2", "r3", "v3", 2, 1), ("t2", "r3", "v1", 2, 4)],
        "time_id string, route_id string, visitor_id string, month_id int, num_visitors long",
    )
    time = spark.createDataFrame([("t1", 1, "Jan"), ("t2", 2, "Feb")], "time_id string, month_id int, month string")
    route = spark.createDataFrame([("r1", "Texas"), ("r2", None), ("r3", "Texas ")], "route_id string, dst_state_name string")
    visitor = spark.createDataFrame(
        [("v1", "FR", "FR"), ("v2", "DE", "FR"), ("v3", None, "FR")], "visitor_id string, citizenship string, residence string"
    )
    return fact, [(time, "time_id"), (route, "route_id"), (visitor, "visitor_id")]


def grouped(star, *args):
    return {tuple(r[:-1]): r["count"] for r in group_star(*star, *args).collect()}


def test_any_attributes(small_star):
    assert grouped(small_star, ["month_id", "dst_state_name"]) == {(1, "Texas"): 7, (2, None): 7, (2, "Texas "): 5}
    assert grouped(small_star, ["dst_state_name", "month"]) == {("Texas", "Jan"): 7, (None, "Feb"): 7, ("Texas ", "Feb"): 5}
    assert grouped(small_star, []) == {(): 19}
    assert grouped(small_star, ["month"], "citizenship <> residence") == {("Jan",): 2}  # NULL is neither
    assert grouped(small_star, ["citizenship"], "month_id = 2 or DST_STATE_NAME = 'Texas'") == {("FR",): 16, ("DE",): 2, (None,): 1}


def test_only_needed_dimensions_are_joined(small_star):
    def joins(*args):
        return group_star(*small_star, *args)._jdf.queryExecution().analyzed().toString().count("Join")

    assert [joins(["month_id"]), joins(["month_id"], "residence = 'FR'"), joins(["month", "citizenship"])] == [0, 1, 2]


def test_unknown_attributes_are_errors(small_star):
    with pytest.raises(ValueError, match="dst_planet"):
        group_star(*small_star, ["month", "dst_planet"])
    with pytest.raises(Exception, match="planet"):
        group_star(*small_star, ["month"], "planet = 'Mars'")


@pytest.fixture(scope="module")
def destinations(spark):
    """Attributes of five ports: two share an airport list entry, one lies in a city without figures, one has no match."""
    bridge = spark.createDataFrame([("P1", "A1"), ("P2", "A2"), ("P3", "A1"), ("P4", "A4")], "port_id string, airport_id string")
    airports = spark.createDataFrame(
        [("A1", "AAA", "NY", "Albany", "Albany Intl", True, 3, "large_airport", "-73.8, 42.7"), ("A2", "BBB", "TX", "Waco", "Waco", False, 1, "small_airport", "-97")],
        "airport_id string, airport_iata string, state_id string, city string, name string, international boolean, type_id int, type string, coordinates string",
    )
    figures = "asian double, black double, latino double, native double, white double, ethnicity_id int, ethnicity string"
    cities = spark.createDataFrame(
        [("NY", "Albany", .1, .2, .1, .0, .6, 4, "white", 900, 1, "small"), ("NY", "Albany", .5, .1, .1, .1, .2, 1, "asian", 50, 0, "tiny"), ("TX", "Albany", .1, .1, .6, .1, .1, 3, "latino", 7, 0, "tiny")],
        f"state_id string, city string, {figures}, population int, size_id int, size string",
    )
    states = spark.createDataFrame([("NY", "New York", 1, "State"), ("TX", "Texas", 1, "State")], "state_id string, name string, type_id int, type string")
    climates = spark.createDataFrame([("NY", 0, "coldest")], "state_id string, climate_id int, climate string")
    return port_destinations(bridge, airports, cities, states, climates)


def test_destination_attributes(destinations):
    found = {r.port_id: r for r in destinations.collect()}
    assert found["P1"].asDict() == found["P3"].asDict() | {"port_id": "P1"}
    albany, waco, unlisted = found["P1"], found["P2"], found["P4"]
    assert (albany.dst_longitude, albany.dst_latitude, albany.dst_population, albany.dst_ethnicity) == (-73.8, 42.7, 900, "white")
    assert (albany.dst_state_name, albany.dst_state_climate, albany.dst_airport_international) == ("New York", "coldest", True)
    assert (waco.dst_state_name, waco.dst_city, waco.dst_population, waco.dst_state_climate, waco.dst_latitude) == ("Texas", "Waco", None, None, None)
    assert {v for k, v in unlisted.asDict().items() if k not in ("port_id", "dst_airport_id")} == {None}


def test_each_kind_of_route_change(spark, destinations):
    now = {r.port_id: r.asDict() for r in destinations.collect()}
    nothing = dict.fromkeys(ROUTE_COLUMNS)
    stored = [
        nothing | now["P1"] | {"airline": "same"},
        nothing | now["P1"] | {"airline": "revised", "dst_city": "albany", "dst_airport_iata": None},
        nothing | now["P2"] | {"airline": "moved", "port_id": "P1"},
        nothing | {"airline": "gained", "port_id": "P2"},
        nothing | now["P2"] | {"airline": "lost", "port_id": "P9"},
        nothing | {"airline": "never", "port_id": "P9"},
    ]
    types = {f.name: f.dataType.simpleString() for f in destinations.schema}
    routes = spark.createDataFrame([tuple(r[c] for c in ROUTE_COLUMNS) for r in stored], ", ".join(f"{c} {types.get(c, 'string')}" for c in ROUTE_COLUMNS))
    found = {r.airline: r for r in route_changes(routes, destinations).collect()}
    assert {airline: r.change for airline, r in found.items()} == {c: c for c in ("revised", "moved", "gained", "lost")}
    assert found["revised"].changed == ["dst_airport_iata", "dst_city"]
    assert (found["moved"].old_airport_id, found["moved"].new_airport_id) == ("A2", "A1")
    assert (found["lost"].old_city, found["lost"].new_city, found["gained"].new_state_name) == ("Waco", None, "Texas")


def test_deviation_of_single_visitors_can_be_filled(spark):
    columns = {"year": 2016, "month_id": 1, "arrival_date": None, "airline": "A", "flight_number": "1", "port_id": "P", "citizenship_id": 1,
               "residence_id": 1, "age_id": 1, "gender_id": "F", "visa_id": 1, "stay_id": 1, "address_id": "NY"}
    rows = [(*(columns | {"port_id": port}).values(), age, stay) for port, age, stay in (("P", 30, 4), ("Q", 20, 1), ("Q", 22, None))]
    kinds = ", ".join(f"{c} {'date' if v is None else 'string' if isinstance(v, str) else 'int'}" for c, v in columns.items())
    loaded = spark.createDataFrame(rows, kinds + ", age int, stay int")
    plain, filled = ({r.port_id: (r.age_std, r.stay_std) for r in fact_rows(loaded, fill_std=f).collect()} for f in (None, 0))
    assert plain == {"P": (None, None), "Q": (pytest.approx(2**0.5), None)}
    assert filled == {"P": (0.0, 0.0), "Q": (pytest.approx(2**0.5), 0.0)}
