"""Edge cases of the column functions and bands, on small rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from lakestar.functions import bands, columns, keys


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_age_band(spark):
    ages = [(-1,), (1,), (7,), (8,), (22,), (23,), (38,), (39,), (54,), (55,), (75,), (76,), (None,), (0,)]
    got = one(spark, bands.age_band("a"), ages, "a int")
    assert got == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 9, 9]
    labels = one(spark, bands.age_label(bands.age_band("a")), [(39,), (None,)], "a int")
    assert labels == ["Gen X (40-54)", "UNKNOWN"]


def test_stay_band(spark):
    rows = [(100.0, 97.0), (100.0, 100.0), (100.0, 101.0), (100.0, 102.0), (100.0, 107.0), (100.0, 108.0),
            (100.0, 130.0), (100.0, 131.0), (100.0, None), (100.0, 0.0), (None, 5.0), (0.0, 5.0)]
    got = one(spark, bands.stay_band("a", "d"), rows, "a double, d double")
    assert got == [0, 0, 0, 1, 1, 2, 2, 3, 4, 4, 9, 9]


def test_population_band(spark):
    rows = [(199999,), (200000,), (500000,), (500001,), (1500000,), (1500001,), (None,)]
    got = one(spark, bands.population_band("p"), rows, "p int")
    assert got == [0, 1, 1, 2, 2, 3, None]


def test_text_repairs(spark):
    assert one(spark, columns.strip_footnote("s"), [("Westland[B]",), ("Isle",), (" Ohio [12] ",)], "s string") == [
        "Westland", "Isle", "Ohio "]
    assert one(spark, columns.region_code("r"), [("US-CA",), ("PR-U-A",)], "r string") == ["CA", "PR"]
    assert one(spark, columns.strip_annotation("l"), [("GREEN HARBOR, ME (FERRY)",), ("SNOWTOP, UT #STRIP",), ("X, Y",)],
               "l string") == ["GREEN HARBOR, ME", "SNOWTOP, UT", "X, Y"]
    name, state = columns.split_place("l")
    df = spark.createDataFrame([("OLD FORD,TX",), ("A, B, CD",)], "l string").select(name, state)
    assert [tuple(r) for r in df.collect()] == [("OLD FORD", "TX"), ("A, B", "CD")]


def test_decode_and_coordinates(spark):
    from lakestar.plans.star import GENDERS, VISAS

    assert one(spark, columns.decode_labels("v", VISAS), [(2,), (9999,)], "v int") == ["Pleasure", "9999"]
    assert one(spark, columns.decode_labels("g", GENDERS), [("X",), ("F",)], "g string") == ["X", "Female"]
    lon, lat = columns.split_coordinates("c")
    df = spark.createDataFrame([("-73.5, 40.25",), ("x",), ("1.5",)], "c string").select(lon, lat)
    assert [tuple(r) for r in df.collect()] == [(-73.5, 40.25), (None, None), (1.5, None)]


def test_dates(spark):
    d = one(spark, columns.epoch_days_to_date("a"), [(20545.0,), (20545.9,), (None,)], "a double")
    assert d == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), None]
    attrs = columns.calendar_attributes(columns.epoch_days_to_date("a"))
    row = spark.createDataFrame([(20545.0,)], "a double").select(*[v.alias(k) for k, v in attrs.items()]).first()
    assert (row["weekday_id"], row["month"], row["weekday"], row["weekend"]) == (4, "Apr", "Fri", False)
    assert one(spark, columns.parse_mmddyyyy("s"), [("04302016",), ("D/S",), ("13302016",), (None,)], "s string") == [
        dt.date(2016, 4, 30), None, None, None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("AA", "12", "NYC"), ("AA1", "2", "NYC")], "a string, b string, c string")
    safe = [r[0] for r in df.select(keys.surrogate_key("a", "b", "c")).collect()]
    plain = [r[0] for r in df.select(keys.surrogate_key("a", "b", "c", plain=True)).collect()]
    assert safe[0] != safe[1] and plain[0] == plain[1]
    assert all(len(k) == 32 and k == k.lower() for k in safe)
    nulls = spark.createDataFrame([(None, "x"), ("", "x")], "a string, b string").select(keys.surrogate_key("a", "b"))
    k = [r[0] for r in nulls.collect()]
    assert k[0] is not None and k[0] != k[1]
    for text in ("", "x" * 99, "x" * 100, "é" * 1234):
        key = spark.createDataFrame([(text, 7)], "a string, b int").select(keys.surrogate_key("a", "b")).first()[0]
        assert key == hashlib.md5(f"{len(text)}:{text}|1:7".encode()).hexdigest()


def test_tokenize(spark):
    from lakestar.operators.text import tokenize

    got = one(spark, tokenize("s"), [("St. John's-Bay [North]",), ("a|[bcd|efg",)], "s string")
    assert got == [["john's", "bay", "[north"], ["bcd|efg"]]


def test_fact_measures(spark):
    from lakestar.plans.star import fact_rows

    base = dict(year=2016, month_id=4, arrival_date=dt.date(2016, 4, 1), airline="A", flight_number="1",
                port_id="P", citizenship_id=1, residence_id=1, age_id=2, gender_id="F", visa_id=1, stay_id=1,
                address_id="X")
    rows = [dict(base, age=30, stay=3), dict(base, age=34, stay=None), dict(base, age=None, stay=None),
            dict(base, airline="B", age=30, stay=None)]
    df = spark.createDataFrame(rows)
    got = {r["airline"]: r for r in fact_rows(df).collect()}
    a, b = got["A"], got["B"]
    assert (a["num_visitors"], a["age_avg"], round(a["age_std"] ** 2, 9), a["stay_avg"], a["stay_std"]) == (
        3, 32.0, 8.0, 3.0, None)
    assert (b["num_visitors"], b["age_avg"], b["age_std"]) == (1, 30.0, None)


def test_normalize_text_and_terms(spark):
    from lakestar.operators.text import hash_terms, tokenize

    got = one(spark, columns.normalize_text("a", "b"), [(" Big ", "CITY "), ("x", None)], "a string, b string")
    assert got == ["big city", None]
    df = spark.createDataFrame([("Lake Lake Port",)], "s string").select(tokenize("s").alias("tokens"))
    v = hash_terms(df, num_features=64).first()["terms"]
    assert sorted(v.values.tolist()) == [1.0, 2.0] and v.size == 64


def test_new_keys(spark):
    from lakestar.operators.relational import new_keys

    cand = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, n int")
    old = spark.createDataFrame([("a", 1), ("b", None)], "k string, n int")
    assert [tuple(r) for r in new_keys(cand, old, ["k", "n"]).collect()] == [("c", 3)]


def test_exact_quantiles_distributed(spark):
    import random

    from lakestar.operators.profiling import exact_quantiles

    rnd = random.Random(5)
    rows = [("a", float(rnd.randint(0, 500))) for _ in range(3000)] + [("b", 7.0)] + [(None, 1.0), (None, 3.0)]
    rows += [("c", float(x)) for x in (1, 2, 2, 2, 9)] + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)], buckets=7).collect()}

    def q(values, p):
        s = sorted(values)
        pos = p * (len(s) - 1)
        lo, hi = int(pos // 1), -int(-pos // 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    for g in ("a", "b", None, "c"):
        vals = [v for k, v in rows if k == g and v is not None]
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert abs(got[g][name] - q(vals, p)) < 1e-9
        assert got[g]["_n"] == len(vals)
    assert "d" not in got


def test_checked_lookup_falls_back_to_a_shuffle_join(spark):
    import contextlib
    import io

    from lakestar.operators.relational import CheckedLookup

    big = spark.range(1000).withColumnRenamed("id", "k")
    lookup = spark.range(50).withColumnRenamed("id", "k")
    small, over = CheckedLookup(lookup), CheckedLookup(lookup, max_rows=10)
    assert small.small and small.rows == 50 and not over.small

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(small.side(), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(over.side(), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    small.unpersist()
    over.unpersist()
