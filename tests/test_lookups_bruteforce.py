"""Lookup jobs against plain-Python versions on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakestar.plans import lookups as L
from lakestar.sources.tables import Inputs
from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def inputs(request, spark):
    return Inputs(spark, os.path.join(data_dir(), request.param))


@pytest.mark.parametrize("n_stop", [5, 50])
def test_match_ports_lsh_recall(inputs, n_stop):
    states = L.clean_states(inputs.states)
    ports = L.clean_ports(L.code_list(inputs.label_lines), states)
    airports = L.clean_airports(inputs.airports, states)
    cands = {(r["port_id"], r["airport_id"]): r["distance"] for r in L.match_candidates(ports, airports, n_stop).collect()}
    exact = {r["port_id"]: r["airport_id"] for r in L.match_ports(ports, airports, n_stop).collect()}
    lsh = L.match_ports_lsh(ports, airports, n_stop, seed=3).collect()
    assert len({r["port_id"] for r in lsh}) == len(lsh)
    for r in lsh:
        assert (r["port_id"], r["airport_id"]) in cands
        assert abs(cands[(r["port_id"], r["airport_id"])] - r["distance"]) < 1e-12
    got = {r["port_id"]: r["airport_id"] for r in lsh}
    if exact:
        assert sum(p in got for p in exact) >= 0.9 * len(exact)
        assert sum(got.get(p) == a for p, a in exact.items()) >= 0.8 * len(exact)
    again = sorted(tuple(r) for r in L.match_ports_lsh(ports, airports, n_stop, seed=3).collect())
    assert again == sorted(tuple(r) for r in lsh)


def test_clean_countries(inputs):
    pairs = L.code_list(inputs.label_lines)
    got = sorted(tuple(r) for r in L.clean_countries(pairs).collect())
    want = []
    for r in pairs.where(F.col("section") == "I94CIT").collect():
        cid = int(r["code"]) if r["code"].lstrip("-").isdigit() else None
        want.append((cid, "MEXICO" if cid == 582 else r["label"]))
    assert got == sorted(want)


def test_match_agreement_rows(inputs):
    states = L.clean_states(inputs.states)
    ports = L.clean_ports(L.code_list(inputs.label_lines), states)
    airports = L.clean_airports(inputs.airports, states)
    rows = L.match_agreement(ports, airports, settings=((8, 1), (160, 1))).collect()
    exact = L.match_ports(ports, airports).count()
    assert [r["bands"] for r in rows] == [8, 160]
    for r in rows:
        assert r["exact_matched"] == exact
        assert r["same_airport"] <= r["approx_matched"] <= exact
    if exact:
        assert rows[1]["recall"] >= 0.9
