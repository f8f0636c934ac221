"""Landing the monthly admission files in the raw zone.

Each monthly file becomes one Parquet partition ``year=YYYY/month=M`` (the
file's own year and month, not the arrival date), written with the full
34-column schema so that months whose file lacks the drift columns hold NULLs
there.  Landing a month again replaces exactly its partition if the file changed,
and leaves it alone otherwise, so a stopped run can be repeated as a whole.  The
column ``landed`` tells one landing of a month from the next: loads see by it that
a month has changed, and streams that its earlier rows no longer hold.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.sources.lake import Dataset, Lake
from lakestar.sources.tables import ARRIVAL_SCHEMA

RAW_ARRIVALS = Dataset(
    "arrival_records",
    "raw",
    T.StructType(
        [*ARRIVAL_SCHEMA.fields, T.StructField("landed", T.LongType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    ),
    partition_by=("year", "month"),
)


def with_file_partition(records: DataFrame) -> DataFrame:
    """The records with the full schema, the time of this call as ``landed``, and their file's ``year`` and ``month``."""
    cols = [
        (F.col(f.name) if f.name in records.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in ARRIVAL_SCHEMA.fields
    ]
    return records.select(
        *cols,
        F.lit(time.time_ns()).alias("landed"),
        F.col("i94yr").try_cast("int").alias("year"),
        F.col("i94mon").try_cast("int").alias("month"),
    )


def month_contents(records: DataFrame) -> DataFrame:
    """Per file month: number of rows and two sums of row hashes, equal for equal rows in any order."""
    cells = [c for f in ARRIVAL_SCHEMA.fieldNames() for c in (F.col(f), F.isnull(f))]
    return records.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cells).cast("decimal(20,0)")).alias("sum"),
        F.sum(F.hash(*cells).cast("long")).alias("second_sum"),
    )


def stage_raw_arrivals(lake: Lake, records: DataFrame) -> DataFrame:
    """Land the monthly files that are new or changed; return the raw zone as written.

    One job writes them with dynamic partition overwrite.  Months that ``records``
    lacks stay as they are.
    """
    staged = with_file_partition(records)
    if lake.exists(RAW_ARRIVALS):
        # One row per monthly file; only the stored months that the records hold are read.
        brought = month_contents(staged).collect()
        stored = month_contents(lake.read(RAW_ARRIVALS).where(_in_months(brought)))
        known = set(map(tuple, stored.collect()))
        staged = staged.where(_in_months([r for r in brought if tuple(r) not in known]))
    lake.save(staged.hint("rebalance", F.col("year"), F.col("month")), RAW_ARRIVALS, mode="overwrite")
    return lake.read(RAW_ARRIVALS)


def _in_months(files: list[Row]) -> Column:
    """Whether a row belongs to one of the monthly files."""
    same = (F.col("year").eqNullSafe(F.lit(r.year)) & F.col("month").eqNullSafe(F.lit(r.month)) for r in files)
    return reduce(Column.__or__, same, F.lit(False))
