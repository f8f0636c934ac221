"""The lookup sources as files in the formats that their publishers use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakestar.sources import tables as t
from lakestar.sources.formats import Csv, Lines
from lakestar.sources.lake import Dataset, Lake

SOURCE_FILES = tuple(
    Dataset(name, "raw", t.SCHEMAS[name], format=file_format)
    for name, file_format in {
        t.AIRPORT_LIST: Csv(),
        t.STATE_TEMPERATURES: Csv(),
        t.CITY_DEMOGRAPHICS: Csv(sep=";"),
        t.STATE_LIST: Csv(encoding="ISO-8859-1"),
        t.LABEL_LINES: Lines(file="file_name", order="line_no", value="value"),
    }.items()
)


def contents(df: DataFrame) -> Row:
    """Number of rows and two sums of row hashes: equal for equal rows in any order, copies included."""
    cells = [c for name in sorted(df.columns) for c in (F.col(name), F.isnull(name))]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("rows"), *hashes).first()


def store_source(lake: Lake, dataset: Dataset, rows: DataFrame) -> tuple[int, int]:
    """Replace a source's files; rows read back from them, and rows in quarantine.

    Raises an error unless the files give back exactly the rows that their format accepts.
    """
    lake.save(rows, dataset)
    back = lake.read(dataset)
    found = contents(back)
    if found != contents(rows.where(dataset.format.accepts(rows)).select(back.columns)):
        raise RuntimeError(f"{dataset.name}: the files written do not hold the same rows as their source")
    return found.rows, lake.read_quarantine(dataset).count()


def store_sources(lake: Lake, inputs: t.Inputs) -> DataFrame:
    """Store every lookup source in its format; one row per source."""
    rows = [(d.name, d.format.name, *store_source(lake, d, inputs.table(d.name))) for d in SOURCE_FILES]
    return lake.spark.createDataFrame(rows, "dataset string, format string, rows_read long, rejected long")
