"""Files in declared formats: every accepted value comes back, the rest is kept apart.  All odd texts are made up for the test."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from dataclasses import replace

import pytest

from lakestar import queries as Q
from lakestar.plans.source_files import SOURCE_FILES, store_source
from lakestar.sources.formats import Csv
from lakestar.sources.lake import Lake
from lakestar.sources.tables import read_table

from .conftest import data_dir

SOURCES = {d.name: d for d in SOURCE_FILES}
ODD = [
    None, "", " ", "  outer  ", "\t", '"', '""', '"quoted"', "a,b;c", "\\", "\\N", "\\n", "\\\\n", "line\nbreak", "\r", "\r\n", "end\\",
    '\\"', "null", "é ÿ", "#comment", "\0", "a\0b", "'", '",', "\x85", "\x1a",
]


def stored(spark, tmp_path, dataset, rows):
    lake = Lake(spark, str(tmp_path))
    df = spark.createDataFrame(rows, dataset.schema)
    result = store_source(lake, dataset, df)
    return lake, result


@pytest.mark.parametrize("name", ["state_list", "city_demographics", "airport_list"])
def test_odd_texts_come_back(spark, tmp_path, name):
    dataset = SOURCES[name]
    rows = []
    for i, text in enumerate(ODD):
        cells = [ODD[(i + j) % len(ODD)] for j in range(len(dataset.schema))]
        rows += [tuple(c if f.dataType.typeName() == "string" else i - 5 for c, f in zip(cells, dataset.schema))] * (1 + i % 2)
        rows.append(tuple(text if f.dataType.typeName() == "string" else None for f in dataset.schema))
    lake, result = stored(spark, tmp_path, dataset, rows)
    assert result == (len(rows), 0)
    assert Counter(map(tuple, lake.read(dataset).collect())) == Counter(rows)


def test_numbers_and_dates_come_back(spark, tmp_path):
    days = [datetime.date(1, 1, 1), datetime.date(1582, 10, 4), datetime.date(9999, 12, 31), None]
    numbers = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, float("inf"), None]
    rows = [(d, n, "0", "s", None) for d in days for n in numbers]
    lake, result = stored(spark, tmp_path, SOURCES["state_temperatures"], rows)
    assert result == (len(rows), 0)
    assert Counter(map(tuple, lake.read(SOURCES["state_temperatures"]).collect())) == Counter(rows)


def test_characters_that_the_encoding_lacks_go_to_quarantine(spark, tmp_path):
    state = SOURCES["state_list"]
    good, bad = ("State", "Añasco", None, "ÿ", "", "1", "2"), ("State", "Łódź", None, None, None, None, "😀")
    lake, result = stored(spark, tmp_path, state, [good, bad, bad])
    assert result == (1, 2) and [tuple(r) for r in lake.read_quarantine(state).collect()] == [bad, bad]
    raw = b"".join(open(os.path.join(lake.path(state), f), "rb").read() for f in os.listdir(lake.path(state)) if f.endswith(".csv"))
    assert "Añasco".encode("latin-1") in raw
    assert store_source(lake, state, spark.createDataFrame([], state.schema)) == (0, 0)  # replaces the files and the quarantine
    assert lake.read(state).isEmpty() and lake.read_quarantine(state).isEmpty()


def test_lines_keep_their_file_and_order(spark, tmp_path):
    labels = SOURCES["label_lines"]
    texts = ["", "  x ", "a\\nb", '"', "last", "\t"]
    rows = [(name, i, text) for name in ("007", "b c=d/e.sas") for i, text in enumerate(texts, 1)]
    odd = [("007", 9, "a\nb"), ("007", 10, "a\r"), ("007", 11, None)]
    lake, result = stored(spark, tmp_path, labels, [*reversed(rows), *odd])
    assert result == (len(rows), 3)
    files = spark.read.text(lake.path(labels), wholetext=True)
    whole = "\n".join([*texts, ""])
    assert [(r.file_name, r.value) for r in files.orderBy("file_name").collect()] == [("007", whole), ("b c=d/e.sas", whole)]
    assert Counter(map(tuple, lake.read(labels).collect())) == Counter((f, v) for f, _, v in rows)


def test_published_files_take_the_declared_format(spark, tmp_path):
    lake, ds = Lake(spark, str(tmp_path)), replace(SOURCES["state_list"], format=Csv(sep="|"))
    assert not lake.exists(ds)
    lake.init(ds)
    assert lake.exists(ds) and lake.read(ds).isEmpty()
    lake.stage(spark.createDataFrame([("a|b", None, "", "d", "e", "f", "g")], ds.schema), ds)
    lake.publish(ds)
    assert [tuple(r) for r in lake.read(ds).collect()] == [("a|b", None, "", "d", "e", "f", "g")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_source_row_is_stored_or_rejected(spark, tmp_path, folder):
    path = os.path.join(data_dir(), folder)
    for _ in range(2):
        found = {r.dataset: r for r in Q.source_file_formats(spark, path, root=str(tmp_path)).collect()}
        for name, dataset in SOURCES.items():
            rows = read_table(spark, path, name)
            rejected = rows.where(~dataset.format.accepts(rows)).count()
            assert (found[name].rows_read, found[name].rejected) == (rows.count() - rejected, rejected)
        assert found["label_lines"].format == "text" and found["state_list"].format == "csv"
