"""Alias chains, k-means segments, and the label-file parser on text built here."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from lakestar.operators.codelists import (
    code_list_documents,
    code_list_rejects,
    extract_code_lists,
    write_code_list_documents,
)
from lakestar.operators.graph import resolve_chains
from lakestar.plans import lookups as L
from lakestar.sources.tables import Inputs
from .conftest import data_dir


def test_alias_chains(spark):
    nodes = spark.createDataFrame(
        [
            ("A", "B"), ("B", "C"), ("C", None),  # A -> B -> C
            ("D", "X"),  # X unknown
            ("E", "F"), ("F", "E"),  # loop
            ("G", "H"), ("H", "I"), ("I", "H"),  # loop after one hop
        ],
        "code string, target string",
    )
    got = {r["code"]: (r["final_code"], r["hops"]) for r in resolve_chains(nodes).collect()}
    assert got == {
        "A": ("C", 2), "B": ("C", 1), "D": (None, 1), "E": (None, 2), "F": (None, 2),
        "G": (None, 3), "H": (None, 2), "I": (None, 2),
    }


def test_climates_recover_planted_clusters(spark):
    # Made-up temperatures: five groups of states, one per climate, well apart.
    states = spark.createDataFrame(
        [("State", f"Name{i}", f"S{i:02d}", None, None, None, None) for i in range(20)],
        "type string, name string, abbreviation string, capital string, population_2015 string, "
        "population_2019 string, area_sq_miles string",
    )
    rows = []
    for i in range(20):
        group = i % 5
        for m in range(1, 13):
            rows.append((f"2012-{m:02d}-01", 10.0 * group + m / 10 + i / 100, None, f"Name{i}", "United States"))
    temps = spark.createDataFrame(rows, "dt string, average_temperature double, average_temperature_uncertainty string, "
                                  "state string, country string").withColumn("dt", F.to_date("dt"))
    got = {r["state_id"]: (r["climate_id"], r["climate"]) for r in L.segment_climates(temps, L.clean_states(states)).collect()}
    assert len(got) == 20
    for i in range(20):
        assert got[f"S{i:02d}"] == (i % 5, L.CLIMATES[i % 5])


def test_segment_cities_runs_and_names(spark):
    inputs = Inputs(spark, os.path.join(data_dir(), "sf0.01"))
    df = L.segment_cities(inputs.demographics, L.clean_states(inputs.states))
    rows = df.collect()
    assert len(rows) == df.select("city", "state_id", "population").distinct().count()
    ids = {r["ethnicity_id"] for r in rows}
    assert ids <= set(range(7))
    names = {}
    for r in rows:
        names.setdefault(r["ethnicity_id"], set()).add(r["ethnicity"])
    assert all(len(v) == 1 for v in names.values())
    # A converged k-means: centroids are members' means, every city sits with its nearest centroid.
    feats = ["native", "asian", "black", "latino", "white"]
    members = {}
    for r in rows:
        members.setdefault(r["ethnicity_id"], []).append([r[f] for f in feats])
    cents = {k: [sum(col) / len(v) for col in zip(*v)] for k, v in members.items()}
    for r in rows:
        x = [r[f] for f in feats]
        d = {k: sum((a - b) ** 2 for a, b in zip(x, c)) for k, c in cents.items()}
        assert d[r["ethnicity_id"]] <= min(d.values()) + 1e-12


LABEL_TEXT = [
    "libname demo 'here' ;",
    "",
    "/* YEARCOL - a section with no data */",
    "",
    "/* ORIGIN & HOME - a comment on two lines",
    "   7 = inside the comment */",
    "  value origin",
    "   101 =  'NORTHLAND'",
    "   102 =  'SOUTHLAND' ;",
    "",
    "/* GATE - quoted codes */",
    "  value $gate",
    "   'AAA' = 'ALPHA, SA   '",
    "   'BBB' = 'BETA'",
    "   'AAA' = 'ALPHA AGAIN'",
    "not a pair",
    ";",
    "",
    "/* GATE - repeated section replaces the first */",
    "  value $gate",
    "   'CCC' = 'GAMMA'",
]


def test_label_parser_on_made_up_file(spark):
    lines = spark.createDataFrame(
        [("demo.sas", i + 1, v) for i, v in enumerate(LABEL_TEXT)], "file_name string, line_no int, value string"
    )
    pairs = sorted(tuple(r) for r in extract_code_lists(lines).collect())
    assert pairs == [
        ("demo.sas", "GATE", 1, "CCC", "GAMMA"),
        ("demo.sas", "ORIGIN", 1, "101", "NORTHLAND"),
        ("demo.sas", "ORIGIN", 2, "102", "SOUTHLAND"),
    ]
    rejects = [(r["line_no"], r["value"]) for r in code_list_rejects(lines).collect()]
    assert rejects == [(16, "not a pair")]


def test_export_documents_round_trip(spark):
    lines = spark.createDataFrame(
        [("demo.sas", i + 1, v) for i, v in enumerate(LABEL_TEXT[:15])], "file_name string, line_no int, value string"
    )
    docs = code_list_documents(extract_code_lists(lines))
    gate = docs.where(F.col("section") == "GATE").first()
    assert gate["pairs"] == [["AAA", "ALPHA, SA   "], ["BBB", "BETA"], ["AAA", "ALPHA AGAIN"]]
    assert gate["codes"] == {"AAA": "ALPHA AGAIN", "BBB": "BETA"}
    out = tempfile.mkdtemp(prefix="codelists-", dir="/tmp")
    write_code_list_documents(docs, os.path.join(out, "docs"))
    text = spark.read.text(os.path.join(out, "docs")).collect()
    assert len(text) == 1
    parsed = json.loads(text[0]["value"])
    assert parsed["ORIGIN"] == [["101", "NORTHLAND"], ["102", "SOUTHLAND"]]
    assert parsed["GATE"][0] == ["AAA", "ALPHA, SA   "]


def test_segment_climates_on_tables(spark):
    inputs = Inputs(spark, os.path.join(data_dir(), "sf0.01"))
    states = L.clean_states(inputs.states)
    vectors = {r["state_id"]: [r[f"m{m}"] for m in range(1, 13)] for r in
               L.climate_vectors(inputs.temperatures, states).where("complete").collect()}
    rows = L.segment_climates(inputs.temperatures, states).collect()
    assert {r["state_id"] for r in rows} == set(vectors)
    left_out = {r["state_id"] for r in L.incomplete_climate_states(inputs.temperatures, states).collect()}
    assert not left_out & set(vectors)
    members = {}
    for r in rows:
        assert r["climate"] == L.CLIMATES[r["climate_id"]]
        members.setdefault(r["climate_id"], []).append(vectors[r["state_id"]])
    cents = {k: [sum(c) / len(v) for c in zip(*v)] for k, v in members.items()}
    means = [sum(cents[k]) / 12 for k in sorted(cents)]
    assert means == sorted(means)
    for r in rows:
        x = vectors[r["state_id"]]
        d = {k: sum((a - b) ** 2 for a, b in zip(x, c)) for k, c in cents.items()}
        assert d[r["climate_id"]] <= min(d.values()) + 1e-9
