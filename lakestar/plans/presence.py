"""How many visitors are in the country, day by day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.plans.arrivals import AIR, YEAR

EPOCH = datetime.date(1960, 1, 1)


def visitors_present_daily(raw: DataFrame, states: DataFrame, year: int = YEAR) -> DataFrame:
    """Air visitors present, arriving and on their last day, per day of ``year`` and state of stay.

    Each stay adds one to a running sum on its first day and takes it away behind its last, so no visitor is
    repeated for the days between.  Stays without a departure never end, and those that end before they begin last
    one day.  Addresses that are no ``state_id`` form a group of their own, with NULL.  Days without anybody
    in a state have no row.
    """
    opening, closing = ((datetime.date(year, m, d) - EPOCH).days for m, d in ((1, 1), (12, 31)))
    arrival, departure = F.col("arrdate").try_cast("int"), F.col("depdate").try_cast("int")
    last = F.when(F.coalesce("depdate", F.lit(0)) == 0, closing + 1).otherwise(F.greatest(arrival, departure))
    stays = (
        raw.where((F.col("i94mode") == AIR) & arrival.isNotNull())
        .groupBy("i94addr", arrival.alias("arrival"), F.least(last, F.lit(closing + 1)).alias("last"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("arrival") <= closing) & (F.col("last") >= opening))
    )
    known = states.where("state_id is not null").select(F.col("state_id").alias("i94addr"), "state_id").distinct()
    stays = stays.join(F.broadcast(known), "i94addr", "left")  # a row per state

    def event(day, change=0, arrived=0, leaving=0):
        names = {"day": day, "change": change, "arrived": arrived, "leaving": leaving}
        return F.struct(*((v if not isinstance(v, int) else F.lit(v)).cast("long").alias(k) for k, v in names.items()))

    n = F.col("n")
    events = F.array(
        event(F.greatest("arrival", F.lit(opening)), change=n, arrived=F.when(F.col("arrival") >= opening, n).otherwise(0)),
        event(F.col("last"), leaving=n),
        event(F.col("last") + 1, change=-n),
    )
    days = stays.select("state_id", F.inline(events)).where(F.col("day") <= closing)
    days = days.groupBy("state_id", "day").agg(*(F.sum(c).alias(c) for c in ("change", "arrived", "leaving")))
    in_state = Window.partitionBy("state_id").orderBy("day")
    until = F.lead("day", 1, closing + 1).over(in_state) - 1
    present = days.withColumns({"present": F.sum("change").over(in_state), "until": until}).where("present > 0")
    # Between two days with events nothing changes: one row stands for all of them until here.
    every = present.withColumn("on", F.explode(F.sequence("day", "until")))
    first = F.col("on") == F.col("day")
    return every.select(
        F.date_add(F.lit(EPOCH), F.col("on").cast("int")).alias("date"),
        "state_id",
        "present",
        *(F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("arrived", "leaving")),
    )


# DuckDB SQL over the input tables: each stay counted on every day that it covers.
VISITORS_PRESENT_DAILY_SQL = """
WITH stays AS (
  SELECT CASE WHEN i94addr IN (SELECT trim(abbreviation) FROM state_list WHERE abbreviation IS NOT NULL) THEN i94addr END AS state_id,
         CAST(trunc(arrdate) AS INTEGER) AS first_day,
         CASE WHEN coalesce(depdate, 0) = 0 THEN 1000000 ELSE greatest(trunc(arrdate), trunc(depdate)) END AS last_day
  FROM arrival_records WHERE i94mode = 1),
days AS (SELECT CAST(d AS DATE) AS date, CAST(d AS DATE) - DATE '1960-01-01' AS day
         FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2016-12-31', INTERVAL 1 DAY) t(d))
SELECT date, state_id, count(*) AS present, count(*) FILTER (WHERE first_day = day) AS arrived, count(*) FILTER (WHERE last_day = day) AS leaving
FROM days JOIN stays ON day BETWEEN first_day AND last_day GROUP BY date, state_id
"""
