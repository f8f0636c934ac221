"""Raw-format readers: each source table written in its original format and read back."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lakestar.operators.codelists import code_list_documents, extract_code_lists, write_code_list_documents
from lakestar.sources import files
from lakestar.sources.tables import Inputs

from .conftest import data_dir, normalized


@pytest.fixture(scope="module")
def src():
    return os.path.join(data_dir(), "odd")


def frame(src, name):
    return pq.read_table(os.path.join(src, f"{name}.parquet")).to_pandas()


def test_csv_sources(spark, src):
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    inputs = Inputs(spark, src)
    cases = [
        ("airport_list", None, ",", "utf-8", files.read_airport_csv),
        ("state_temperatures", files.TEMPERATURE_HEADERS, ",", "utf-8", files.read_temperature_csv),
        ("city_demographics", files.DEMOGRAPHICS_HEADERS, ";", "utf-8", files.read_demographics_csv),
        ("state_list", files.STATE_HEADERS, ",", "iso-8859-1", files.read_state_csv),
    ]
    for name, headers, sep, enc, reader in cases:
        pdf = frame(src, name)
        if headers:
            pdf.columns = headers
        path = os.path.join(out, f"{name}.csv")
        pdf.to_csv(path, index=False, sep=sep, encoding=enc, na_rep="")
        got = reader(spark, path)
        want = inputs.table(name)
        assert got.columns == want.columns
        # CSV has no NULL/empty distinction: compare with empty strings read as NULL.
        assert normalized(got.collect()) == normalized(
            [tuple(None if v == "" else v for v in r) for r in want.collect()]
        )


def test_label_text_files(spark, src):
    out = tempfile.mkdtemp(prefix="labels-", dir="/tmp")
    lines = frame(src, "label_lines").sort_values(["file_name", "line_no"])
    for name, group in lines.groupby("file_name"):
        with open(os.path.join(out, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(group["value"].fillna("")) + "\n")
    got = files.read_label_files(spark, out)
    want = Inputs(spark, src).label_lines
    assert normalized(got.collect()) == normalized(want.collect())


def test_code_list_json_round_trip(spark, src):
    pairs = extract_code_lists(Inputs(spark, src).label_lines)
    out = os.path.join(tempfile.mkdtemp(prefix="json-", dir="/tmp"), "docs")
    write_code_list_documents(code_list_documents(pairs), out)
    back = files.read_code_list_json(spark, out)
    assert normalized(back.collect()) == normalized(pairs.collect())
