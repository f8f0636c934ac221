"""How many different visitors came, over any span of months, from small stored summaries.

A summary is a HyperLogLog sketch of the admission numbers that one monthly file holds for one port.  Sketches of
several months or ports merge into that of all their visitors, so nobody is counted twice, and questions about months
read a few kilobytes per port instead of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.plans.arrivals import AIR, YEAR
from lakestar.plans.raw import RAW_ARRIVALS
from lakestar.sources.lake import Dataset, Lake

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB however many visitors there are.
SKETCH_BITS = 14

VISITOR_SUMMARIES = Dataset(
    "visitor_summaries",
    "curated",
    T.StructType(
        [
            T.StructField("i94port", T.StringType()),
            T.StructField("visitors", T.BinaryType()),
            T.StructField("landed", T.LongType()),
            T.StructField("month", T.IntegerType()),
        ]
    ),
    partition_by=("month",),
)


def summarize_visitors(records: DataFrame) -> DataFrame:
    """One sketch per port and file month of landed records.

    Ports without air visitors get an empty sketch, so that a corrected month always replaces its former summaries.
    """
    visitor = F.when(F.col("i94mode") == AIR, F.col("admnum").cast("string"))
    return records.groupBy("month", "i94port").agg(
        F.hll_sketch_agg(visitor, F.lit(SKETCH_BITS)).alias("visitors"), F.max("landed").alias("landed")
    )


def update_visitor_summaries(lake: Lake, year: int = YEAR) -> list[int]:
    """Summarize the months of the raw zone that are new or were replaced; return them."""

    def landings(df: DataFrame) -> set[tuple]:
        return set(map(tuple, df.groupBy("month").agg(F.max("landed")).collect()))  # a row per monthly file

    raw = lake.read(RAW_ARRIVALS).where((F.col("year") == year) & F.col("month").between(1, 12))
    known = landings(lake.read(VISITOR_SUMMARIES)) if lake.exists(VISITOR_SUMMARIES) else set()
    months = sorted(month for month, _ in landings(raw) - known)
    if months:
        lake.save(summarize_visitors(raw.where(F.col("month").isin(months))), VISITOR_SUMMARIES)
    return months


def distinct_visitors_by_span(summaries: DataFrame) -> DataFrame:
    """Estimated distinct visitors of each port, and of all ports (NULL), for every span of months that has any.

    Reads the summaries only.  A port's twelve sketches are merged in place, in one row, for each span.
    """
    stored = summaries.where(F.hll_sketch_estimate("visitors") > 0)
    ports = stored.where(F.col("i94port").isNotNull()).select(F.lit(False).alias("all"), "i94port", "month", "visitors")
    every = stored.groupBy("month").agg(F.hll_union_agg("visitors").alias("visitors"))
    every = every.select(F.lit(True).alias("all"), F.lit(None).cast("string").alias("i94port"), "month", "visitors")
    rows = ports.unionByName(every).groupBy("all", "i94port").agg(F.collect_list(F.struct("month", "visitors")).alias("months"))

    def estimate(first, last):
        within = F.filter("months", lambda m: m["month"].between(first, last))
        rest = F.slice(within, 2, 12)
        merged = F.aggregate(rest, F.get(within, F.lit(0))["visitors"], lambda a, m: F.hll_union(a, m["visitors"]))
        return F.struct(first.alias("first_month"), last.alias("last_month"), F.hll_sketch_estimate(merged).alias("visitors_est"))

    months = F.sequence(F.lit(1), F.lit(12))
    spans = F.flatten(F.transform(months, lambda first: F.transform(F.sequence(first, F.lit(12)), lambda last: estimate(first, last))))
    return rows.select("i94port", F.inline(spans)).where("visitors_est > 0")


# DuckDB SQL over the input tables: the exact counts that the estimates stand for.
DISTINCT_VISITORS_BY_SPAN_SQL = """
WITH air AS (SELECT DISTINCT i94port, CAST(i94mon AS INTEGER) AS m, admnum FROM arrival_records
             WHERE i94yr = 2016 AND i94mode = 1 AND admnum IS NOT NULL),
spans AS (SELECT CAST(a AS INTEGER) AS first_month, CAST(b AS INTEGER) AS last_month FROM range(1, 13) x(a), range(1, 13) y(b) WHERE a <= b)
SELECT i94port, first_month, last_month, count(DISTINCT admnum) AS visitors FROM air JOIN spans ON m BETWEEN first_month AND last_month
WHERE i94port IS NOT NULL GROUP BY ALL
UNION ALL
SELECT NULL, first_month, last_month, count(DISTINCT admnum) FROM air JOIN spans ON m BETWEEN first_month AND last_month GROUP BY ALL
"""
