"""Analytic reports over the loaded arrivals and the raw records.

Every report aggregates the (large) arrival rows first, on the columns it
needs, and only then joins the (small) lookups: the destination state of a
row depends only on its port, its residence name only on its residence code,
and so on.  The joins therefore see a few thousand pre-aggregated rows instead
of the raw records, and the big shuffle is a partial-aggregated group-by that
is immune to hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.bands import age_label
from lakestar.functions.columns import epoch_days_to_date, is_weekend, parse_mmddyyyy
from lakestar.operators.profiling import exact_quantiles, row_variants
from lakestar.operators.relational import attach_totals, top_n_per_group
from lakestar.plans.arrivals import AIR, CLEAN_ARRIVALS_CTE_SQL, ROUTE_KEY, VISITOR_KEY, YEAR
from lakestar.plans.star import LookupSet

def _rows():
    return F.count(F.lit(1))


def _count(alias: str = "visitors"):
    return _rows().alias(alias)


def _port_states(lookups: LookupSet, *cols: str) -> DataFrame:
    """Port to destination attributes; state columns come from the slim port-state lookup."""
    if all(c in ("dst_state_id", "dst_state_name") for c in cols):
        return lookups.side("port_states", "port_id", *cols)
    return lookups.side("port_destinations", "port_id", *cols)


def arrivals_by_month_state(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Visitors per month and destination state, with the state's share of the month."""
    per_port = loaded.groupBy("month_id", "port_id").agg(_count())
    df = per_port.join(_port_states(lookups, "dst_state_name"), "port_id", "left")
    per_state = df.groupBy("month_id", "dst_state_name").agg(F.sum("visitors").alias("visitors"))
    totals = per_port.groupBy("month_id").agg(F.sum("visitors").alias("_month_total"))
    return attach_totals(per_state, totals, on=["month_id"]).select(
        "month_id", "dst_state_name", F.col("visitors").cast("long"),
        (F.col("visitors") / F.col("_month_total")).alias("share"),
    )


def busiest_routes(loaded: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with most visitors in each month (ties broken by route, byte order)."""
    routes = loaded.groupBy("month_id", *ROUTE_KEY).agg(_count())
    top = top_n_per_group(
        routes, ["month_id"], [F.desc("visitors"), *[F.asc(c) for c in ROUTE_KEY]], n
    )
    return top.select("month_id", F.col("rank").cast("int"), *ROUTE_KEY, F.col("visitors").cast("long"))


def top_airlines_per_port(loaded: DataFrame, n: int = 3) -> DataFrame:
    """Per port, the airlines bringing most visitors over the year; tied airlines share a rank."""
    per = loaded.groupBy("port_id", "airline").agg(_count())
    top = top_n_per_group(per, ["port_id"], [F.desc("visitors")], n, ties=True)
    return top.select("port_id", "airline", F.col("visitors").cast("long"), F.col("rank").cast("int"))


def _residence_names(lookups: LookupSet) -> DataFrame:
    c = lookups.checked("countries")
    df = c.df.where(F.col("country_id").isNotNull()).groupBy("country_id").agg(F.min("country").alias("residence"))
    df = df.select(F.col("country_id").alias("residence_id"), "residence")
    return F.broadcast(df) if c.small else df


def visitor_mix_by_residence(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Age-band mix of visitors per residence country (unknown codes form one NULL group)."""
    per = loaded.groupBy("residence_id", "age_id").agg(_count())
    named = per.join(_residence_names(lookups), "residence_id", "left")
    mix = named.groupBy("residence", "age_id").agg(F.sum("visitors").alias("visitors"))
    w = Window.partitionBy("residence")
    return mix.select(
        "residence", F.col("age_id").cast("int"), age_label("age_id").alias("age"),
        F.col("visitors").cast("long"), (F.col("visitors") / F.sum("visitors").over(w)).alias("share"),
    )


def stay_profile_by_visa(loaded: DataFrame) -> DataFrame:
    """Per visa purpose: visitors, rows with a stay, not departed, mean, deviation and median stay."""
    base = loaded.groupBy("visa_id").agg(
        _count(),
        F.count("stay").alias("with_stay"),
        F.count_if(F.col("stay_id") == 4).alias("not_departed"),
        F.avg("stay").alias("stay_mean"),
        F.stddev_samp("stay").alias("stay_std"),
    )
    med = exact_quantiles(loaded, ["visa_id"], "stay", [("stay_median", 0.5)]).drop("_n")
    return base.join(med, "visa_id", "left").select(
        "visa_id", F.col("visitors").cast("long"), F.col("with_stay").cast("long"),
        F.col("not_departed").cast("long"), "stay_mean", "stay_std", "stay_median",
    )


def weekend_share_by_state(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Share of each destination state's visitors arriving on a Saturday or Sunday."""
    per = loaded.groupBy("port_id").agg(_count(), F.count_if(is_weekend("arrival_date")).alias("weekend_visitors"))
    df = per.join(_port_states(lookups, "dst_state_name"), "port_id", "left")
    agg = df.groupBy("dst_state_name").agg(
        F.sum("visitors").alias("visitors"), F.sum("weekend_visitors").alias("weekend_visitors")
    )
    return agg.select(
        "dst_state_name", F.col("visitors").cast("long"), F.col("weekend_visitors").cast("long"),
        (F.col("weekend_visitors") / F.col("visitors")).alias("weekend_share"),
    )


def arrivals_by_climate(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Visitors by the climate of the state they stay in and by age band."""
    per = loaded.groupBy("address_id", "age_id").agg(_count())
    cl = lookups.side("climates").select(F.col("state_id").alias("address_id"), F.col("climate").alias("address_climate"))
    agg = per.join(cl, "address_id", "left").groupBy("address_climate", "age_id").agg(F.sum("visitors").alias("visitors"))
    return agg.select("address_climate", F.col("age_id").cast("int"), F.col("visitors").cast("long"))


def arrivals_by_city_size(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Visitors and their mean age by the size band of the destination city."""
    per = loaded.groupBy("port_id").agg(_count(), F.sum("age").alias("_age_sum"), F.count("age").alias("_age_n"))
    df = per.join(_port_states(lookups, "dst_size_id", "dst_size"), "port_id", "left")
    agg = df.groupBy("dst_size_id").agg(
        F.first("dst_size", ignorenulls=True).alias("dst_size"),
        F.sum("visitors").alias("visitors"),
        F.sum("_age_sum").alias("_age_sum"),
        F.sum("_age_n").alias("_age_n"),
    )
    return agg.select(
        F.col("dst_size_id").cast("int"), "dst_size", F.col("visitors").cast("long"),
        F.try_divide(F.col("_age_sum").cast("double"), F.col("_age_n")).alias("age_avg"),
    )


def daily_port_trend(loaded: DataFrame, days: int = 7) -> DataFrame:
    """Daily visitors per port with a trailing ``days``-day average (missing days count as zero)."""
    per = loaded.groupBy("port_id", "arrival_date").agg(_count())
    day_no = F.datediff("arrival_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("port_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return per.select(
        "port_id", "arrival_date", F.col("visitors").cast("long"),
        (F.sum("visitors").over(w) / F.lit(float(days))).alias("avg_7d"),
    )


def residence_month_growth(loaded: DataFrame, months: int = 12) -> DataFrame:
    """Month-over-month change in visitors per residence code, every month present."""
    per = loaded.groupBy("residence_id", "month_id").agg(_count())
    grid = per.select("residence_id").distinct().select(
        "residence_id", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month_id")
    )
    full = grid.join(per, ["residence_id", "month_id"], "left").select(
        "residence_id", "month_id", F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors")
    )
    w = Window.partitionBy("residence_id").orderBy("month_id")
    prev = F.lag("visitors").over(w)
    return full.select(
        "residence_id", F.col("month_id").cast("int"), "visitors", prev.alias("prev_visitors")
    ).select(
        "*",
        F.when(F.col("prev_visitors") > 0, (F.col("visitors") - F.col("prev_visitors")) / F.col("prev_visitors")).alias(
            "growth"
        ),
    )


def citizenship_residence_mismatch(loaded: DataFrame) -> DataFrame:
    """Visitors per (citizenship, residence) pair where the two differ."""
    return (
        loaded.where(F.col("citizenship_id") != F.col("residence_id"))
        .groupBy("citizenship_id", "residence_id")
        .agg(_count())
        .select("citizenship_id", "residence_id", F.col("visitors").cast("long"))
    )


def flight_load_distribution(loaded: DataFrame) -> DataFrame:
    """Per month: flights and the mean, median, 90th percentile and maximum visitors per flight."""
    flights = (
        loaded.where((F.col("airline") != "UNKNOWN") & (F.col("flight_number") != "UNKNOWN"))
        .groupBy("month_id", "arrival_date", *ROUTE_KEY)
        .agg(_rows().alias("load"))
    )
    base = flights.groupBy("month_id").agg(
        _rows().alias("flights"), F.avg("load").alias("load_mean"), F.max("load").alias("load_max")
    )
    qs = exact_quantiles(flights, ["month_id"], "load", [("load_p50", 0.5), ("load_p90", 0.9)]).drop("_n")
    return base.join(qs, "month_id", "left").select(
        F.col("month_id").cast("int"), F.col("flights").cast("long"), "load_mean", "load_p50", "load_p90",
        F.col("load_max").cast("long"),
    )


def repeat_visitors(raw: DataFrame) -> DataFrame:
    """How many admission numbers made one, two or more distinct trips (air records, all files)."""
    trips = (
        raw.where((F.col("i94mode") == AIR) & F.col("admnum").isNotNull())
        .select("admnum", "arrdate")
        .distinct()
        .groupBy("admnum")
        .agg(_rows().alias("trips"))
    )
    return trips.groupBy("trips").agg(_rows().alias("visitors")).select(
        F.col("trips").cast("long"), F.col("visitors").cast("long")
    )


def arrivals_rollup(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Visitors by destination state, visa and age band with every subtotal; ``level`` marks rolled-up columns."""
    per = loaded.groupBy("port_id", "visa_id", "age_id").agg(_count())
    df = per.join(_port_states(lookups, "dst_state_id"), "port_id", "left")
    cube = df.cube("dst_state_id", "visa_id", "age_id").agg(
        F.grouping_id().alias("level"), F.sum("visitors").alias("visitors")
    )
    return cube.select(
        F.col("level").cast("int"), "dst_state_id", F.col("visa_id").cast("int"), F.col("age_id").cast("int"),
        F.col("visitors").cast("long"),
    )


def _file_month_start() -> F.Column:
    valid = F.col("i94mon").between(1, 12) & F.col("i94yr").between(1, 9999)
    return F.when(valid, F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1)))


def late_records_report(raw: DataFrame) -> DataFrame:
    """Records whose arrival month differs from their file's month, with the largest lag in days."""
    arrival = epoch_days_to_date("arrdate")
    df = raw.select(
        F.col("i94yr").try_cast("int").alias("file_year"),
        F.col("i94mon").try_cast("int").alias("file_month"),
        F.year(arrival).alias("arrival_year"),
        F.month(arrival).alias("arrival_month"),
        F.datediff(_file_month_start(), arrival).alias("_lag"),
    ).where(
        ~((F.col("arrival_year") == F.col("file_year")) & (F.col("arrival_month") == F.col("file_month")))
    )
    return df.groupBy("file_year", "file_month", "arrival_year", "arrival_month").agg(
        _rows().cast("long").alias("records"), F.max("_lag").cast("int").alias("max_lag_days")
    )


def duplicate_records_report(raw: DataFrame) -> DataFrame:
    """One scan: rows grouped by identity and a digest of their content, then rolled up per identity and per file."""
    variants = row_variants(raw, ["i94yr", "i94mon", "cicid"])
    per_file = variants.groupBy("i94yr", "i94mon").agg(
        F.sum("_n").alias("records"), _rows().alias("distinct_records")
    )
    ids = (
        variants.groupBy("i94yr", "i94mon", "cicid")
        .agg(F.sum("_n").alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("i94yr", "i94mon")
        .agg(_rows().alias("copied_identities"))
    )
    df = per_file.join(ids, [per_file["i94yr"].eqNullSafe(ids["i94yr"]), per_file["i94mon"].eqNullSafe(ids["i94mon"])], "left")
    return df.select(
        per_file["i94yr"], per_file["i94mon"], F.col("records").cast("long"), F.col("distinct_records").cast("long"),
        (F.col("records") - F.col("distinct_records")).cast("long").alias("copies"),
        F.coalesce("copied_identities", F.lit(0)).cast("long").alias("copied_identities"),
    )


def unmatched_port_traffic(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Visitors arriving through ports without a matched airport, and why (unknown port or no airport)."""
    per = loaded.groupBy("port_id").agg(_count())
    total = per.agg(F.sum("visitors").alias("_total"))
    matched = lookups.side("ports_to_airports", "port_id")
    known = lookups.side("ports", "port_id").distinct().withColumn("_known", F.lit(True))
    un = per.join(matched, "port_id", "left_anti").join(known, "port_id", "left")
    un = attach_totals(un, total)
    return un.select(
        "port_id",
        F.when(F.col("_known"), F.lit("no_airport")).otherwise(F.lit("unknown_port")).alias("reason"),
        F.col("visitors").cast("long"),
        (F.col("visitors") / F.col("_total")).alias("share"),
    )


def overstays_by_visatype(raw: DataFrame) -> DataFrame:
    """Per class of admission, the share of checked departures after the admitted-until date."""
    air = raw.where(F.col("i94mode") == AIR)
    until = parse_mmddyyyy("dtaddto")
    departure = epoch_days_to_date("depdate")
    checked = departure.isNotNull() & until.isNotNull()
    agg = air.groupBy("visatype").agg(
        _rows().alias("records"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (departure > until)).alias("overstays"),
    )
    return agg.select(
        "visatype", F.col("records").cast("long"), F.col("checked").cast("long"), F.col("overstays").cast("long"),
        F.try_divide(F.col("overstays").cast("double"), F.col("checked")).alias("share"),
    )


def visitor_trip_gaps(raw: DataFrame) -> DataFrame:
    """For admission numbers with two or more trips: each trip in order and the days since the last departure."""
    trips = (
        raw.where((F.col("i94mode") == AIR) & F.col("admnum").isNotNull())
        .groupBy("admnum", "arrdate")
        .agg(F.max("depdate").alias("depdate"))
    )
    by_visitor = Window.partitionBy("admnum")
    ordered = by_visitor.orderBy("arrdate")
    df = trips.select(
        "admnum",
        _rows().over(by_visitor).alias("_trips"),
        F.row_number().over(ordered).alias("trip_no"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
        epoch_days_to_date("depdate").alias("departure_date"),
        F.lag(epoch_days_to_date("depdate")).over(ordered).alias("_prev_departure"),
    ).where(F.col("_trips") >= 2)
    return df.select(
        "admnum", F.col("trip_no").cast("int"), "arrival_date", "departure_date",
        F.datediff("arrival_date", "_prev_departure").cast("int").alias("gap_days"),
    )


def dimension_growth(loaded: DataFrame) -> DataFrame:
    """Keys first seen per month in the calendar, route and visitor dimensions, with running totals."""
    spark = loaded.sparkSession

    def first_seen(keys: list[str], name: str) -> DataFrame:
        firsts = loaded.groupBy(*keys).agg(F.min("month_id").alias("month_id"))
        return firsts.groupBy("month_id").agg(_rows().alias(name))

    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month_id"))
    df = (
        months.join(first_seen(["arrival_date"], "new_dates"), "month_id", "left")
        .join(first_seen(ROUTE_KEY, "new_routes"), "month_id", "left")
        .join(first_seen(VISITOR_KEY, "new_visitor_categories"), "month_id", "left")
        .fillna(0, ["new_dates", "new_routes", "new_visitor_categories"])
    )
    w = Window.orderBy("month_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "month_id",
        F.col("new_dates").cast("long"),
        F.col("new_routes").cast("long"),
        F.col("new_visitor_categories").cast("long"),
        F.sum("new_routes").over(w).cast("long").alias("total_routes"),
        F.sum("new_visitor_categories").over(w).cast("long").alias("total_visitor_categories"),
    )


def reconcile_totals(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Air records of the year beside the visitors stored in the fact, and the difference (late rows)."""
    detail = raw.where((F.col("i94yr") == YEAR) & (F.col("i94mode") == AIR)).agg(
        _rows().cast("long").alias("detail_rows")
    )
    visitors = fact.agg(F.coalesce(F.sum("num_visitors"), F.lit(0)).cast("long").alias("fact_visitors"))
    return attach_totals(detail, visitors).select(
        "detail_rows", "fact_visitors", (F.col("detail_rows") - F.col("fact_visitors")).alias("difference")
    )


def global_aggregates(raw: DataFrame) -> DataFrame:
    """One scan; the flight tuple is counted as a struct so NULL parts are values of their own."""
    return raw.agg(
        _rows().cast("long").alias("rows"),
        F.sum("count").alias("total_count"),
        epoch_days_to_date(F.max("arrdate")).alias("latest_arrival"),
        F.count_distinct(F.struct("airline", "fltno", "i94port", "arrdate")).cast("long").alias("flights"),
        F.count_distinct("admnum").cast("long").alias("visitors"),
    )


def visa_code_consistency(raw: DataFrame) -> DataFrame:
    """Records per (visa purpose, class of admission) pair and their share of the purpose."""
    per = raw.groupBy("i94visa", "visatype").agg(_rows().alias("records"))
    w = Window.partitionBy("i94visa")
    return per.select(
        "i94visa", "visatype", F.col("records").cast("long"),
        (F.col("records") / F.sum("records").over(w)).alias("share_of_visa"),
    )


def age_birth_year_check(raw: DataFrame) -> DataFrame:
    """How far reported age disagrees with file year minus birth year, as a count per difference."""
    df = raw.where(F.col("i94bir").isNotNull() & F.col("biryear").isNotNull() & F.col("i94yr").isNotNull())
    diff = (F.col("i94yr") - F.col("biryear") - F.col("i94bir")).try_cast("int")
    return df.groupBy(diff.alias("difference")).agg(_rows().cast("long").alias("records"))


def monthly_temperature_matrix(temperatures: DataFrame) -> DataFrame:
    """One row per region and year with the twelve monthly maxima and how many are present."""
    months = list(range(1, 13))
    wide = (
        temperatures.select("country", "state", F.year("dt").alias("year"), F.month("dt").alias("_m"), "average_temperature")
        .groupBy("country", "state", "year")
        .pivot("_m", months)
        .agg(F.max("average_temperature"))
    )
    cols = [F.col(str(m)).alias(f"m{m:02d}") for m in months]
    present = sum((F.col(str(m)).isNotNull().cast("int") for m in months), F.lit(0))
    return wide.select("country", "state", F.col("year").cast("int"), *cols, present.cast("int").alias("months_present"))


def top_origin_by_state(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """For each destination state, the residence country sending the most air visitors (ties kept)."""
    per = loaded.groupBy("port_id", "residence_id").agg(_count())
    df = per.join(_port_states(lookups, "dst_state_name"), "port_id", "left").join(
        _residence_names(lookups), "residence_id", "left"
    )
    agg = df.groupBy("dst_state_name", "residence").agg(F.sum("visitors").alias("count"))
    top = top_n_per_group(agg, ["dst_state_name"], [F.desc("count")], 1, ties=True)
    return top.select("dst_state_name", "residence", F.col("count").cast("long"), F.col("rank").cast("int"))


def coverage_gap(raw: DataFrame, lookups: LookupSet) -> DataFrame:
    """Codes used by air records that the cleaned lookups lack, with how many records use each."""
    air = raw.where(F.col("i94mode") == AIR)

    def as_int_text(c: str):
        return F.col(c).try_cast("int").cast("string")

    long = air.select(
        F.col("i94port").alias("i94port"),
        as_int_text("i94cit").alias("i94cit"),
        as_int_text("i94res").alias("i94res"),
        F.col("i94addr").alias("i94addr"),
    ).unpivot([], ["i94port", "i94cit", "i94res", "i94addr"], "column_name", "code")
    counts = long.where(F.col("code").isNotNull()).groupBy("column_name", "code").agg(_rows().alias("records"))
    country_codes = lookups.checked("countries").df.select(F.col("country_id").cast("string").alias("code"))
    known = (
        lookups.checked("ports").df.select(F.lit("i94port").alias("column_name"), F.col("port_id").alias("code"))
        .unionByName(country_codes.select(F.lit("i94cit").alias("column_name"), "code"))
        .unionByName(country_codes.select(F.lit("i94res").alias("column_name"), "code"))
        .unionByName(lookups.checked("states").df.select(F.lit("i94addr").alias("column_name"), F.col("state_id").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    small = all(lookups.checked(n).small for n in ("countries", "ports", "states"))
    known = F.broadcast(known) if small else known
    return counts.join(known, ["column_name", "code"], "left_anti").select(
        "column_name", "code", F.col("records").cast("long")
    )


# ---------------------------------------------------------------------------
# Result SQL (DuckDB over the input tables as views) stating what the
# reports above compute; the tests compare the Spark jobs with it.
_LOADED = "WITH " + CLEAN_ARRIVALS_CTE_SQL

BUSIEST_ROUTES_SQL = _LOADED + """
, r AS (SELECT month_id, airline, flight_number, port_id, count(*) AS visitors FROM loaded GROUP BY ALL)
SELECT month_id, CAST(rk AS INTEGER) AS rank, airline, flight_number, port_id, CAST(visitors AS BIGINT) AS visitors
FROM (SELECT *, row_number() OVER (PARTITION BY month_id ORDER BY visitors DESC, airline COLLATE "C",
      flight_number COLLATE "C", port_id COLLATE "C") AS rk FROM r) WHERE rk <= 10
"""

TOP_AIRLINES_PER_PORT_SQL = _LOADED + """
, r AS (SELECT port_id, airline, count(*) AS visitors FROM loaded GROUP BY ALL)
SELECT port_id, airline, CAST(visitors AS BIGINT) AS visitors, CAST(rk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY port_id ORDER BY visitors DESC) AS rk FROM r) WHERE rk <= 3
"""

CITIZENSHIP_RESIDENCE_MISMATCH_SQL = _LOADED + """
SELECT citizenship_id, residence_id, CAST(count(*) AS BIGINT) AS visitors
FROM loaded WHERE citizenship_id <> residence_id GROUP BY ALL
"""

STAY_PROFILE_BY_VISA_SQL = _LOADED + """
SELECT visa_id, CAST(count(*) AS BIGINT) AS visitors, CAST(count(stay) AS BIGINT) AS with_stay,
       CAST(count(*) FILTER (WHERE stay_id = 4) AS BIGINT) AS not_departed,
       avg(stay) AS stay_mean, stddev_samp(stay) AS stay_std, quantile_cont(stay, 0.5) AS stay_median
FROM loaded GROUP BY visa_id
"""

DAILY_PORT_TREND_SQL = _LOADED + """
, d AS (SELECT port_id, arrival_date, count(*) AS visitors FROM loaded GROUP BY ALL)
SELECT port_id, arrival_date, CAST(visitors AS BIGINT) AS visitors,
       sum(visitors) OVER (PARTITION BY port_id ORDER BY arrival_date
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM d
"""

RESIDENCE_MONTH_GROWTH_SQL = _LOADED + """
, per AS (SELECT residence_id, month_id, count(*) AS visitors FROM loaded GROUP BY ALL),
grid AS (SELECT r.residence_id, CAST(m.range AS INTEGER) AS month_id
         FROM (SELECT DISTINCT residence_id FROM per) r, range(1, 13) m),
full_ AS (SELECT g.residence_id, g.month_id, CAST(COALESCE(p.visitors, 0) AS BIGINT) AS visitors
          FROM grid g LEFT JOIN per p USING (residence_id, month_id)),
lagged AS (SELECT *, lag(visitors) OVER (PARTITION BY residence_id ORDER BY month_id) AS prev_visitors FROM full_)
SELECT residence_id, month_id, visitors, prev_visitors,
       CASE WHEN prev_visitors > 0 THEN (visitors - prev_visitors) / prev_visitors END AS growth
FROM lagged
"""

FLIGHT_LOAD_DISTRIBUTION_SQL = _LOADED + """
, f AS (SELECT month_id, count(*) AS load FROM loaded
        WHERE airline <> 'UNKNOWN' AND flight_number <> 'UNKNOWN'
        GROUP BY month_id, arrival_date, airline, flight_number, port_id)
SELECT month_id, CAST(count(*) AS BIGINT) AS flights, avg(load) AS load_mean,
       quantile_cont(load, 0.5) AS load_p50, quantile_cont(load, 0.9) AS load_p90, CAST(max(load) AS BIGINT) AS load_max
FROM f GROUP BY month_id
"""

DIMENSION_GROWTH_SQL = _LOADED + """
, d AS (SELECT month_id, count(*) AS n FROM (SELECT arrival_date, min(month_id) AS month_id FROM loaded GROUP BY ALL) GROUP BY ALL),
r AS (SELECT month_id, count(*) AS n FROM (SELECT airline, flight_number, port_id, min(month_id) AS month_id
      FROM loaded GROUP BY ALL) GROUP BY ALL),
v AS (SELECT month_id, count(*) AS n FROM (SELECT citizenship_id, residence_id, age_id, gender_id, visa_id, stay_id,
      address_id, min(month_id) AS month_id FROM loaded GROUP BY ALL) GROUP BY ALL),
m AS (SELECT CAST(range AS INTEGER) AS month_id FROM range(1, 13)),
j AS (SELECT m.month_id, COALESCE(d.n, 0) AS nd, COALESCE(r.n, 0) AS nr, COALESCE(v.n, 0) AS nv
      FROM m LEFT JOIN d USING (month_id) LEFT JOIN r USING (month_id) LEFT JOIN v USING (month_id))
SELECT month_id, CAST(nd AS BIGINT) AS new_dates, CAST(nr AS BIGINT) AS new_routes,
       CAST(nv AS BIGINT) AS new_visitor_categories,
       CAST(sum(nr) OVER (ORDER BY month_id) AS BIGINT) AS total_routes,
       CAST(sum(nv) OVER (ORDER BY month_id) AS BIGINT) AS total_visitor_categories
FROM j
"""

REPEAT_VISITORS_SQL = """
SELECT CAST(trips AS BIGINT) AS trips, CAST(count(*) AS BIGINT) AS visitors
FROM (SELECT admnum, count(DISTINCT arrdate) AS trips FROM arrival_records
      WHERE i94mode = 1 AND admnum IS NOT NULL GROUP BY admnum)
GROUP BY trips
"""

LATE_RECORDS_REPORT_SQL = """
WITH r AS (
  SELECT TRY_CAST(i94yr AS INTEGER) AS file_year, TRY_CAST(i94mon AS INTEGER) AS file_month,
         DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date
  FROM arrival_records)
SELECT file_year, file_month, CAST(year(arrival_date) AS INTEGER) AS arrival_year,
       CAST(month(arrival_date) AS INTEGER) AS arrival_month, CAST(count(*) AS BIGINT) AS records,
       CAST(max(make_date(file_year, file_month, 1) - arrival_date) AS INTEGER) AS max_lag_days
FROM r WHERE NOT (year(arrival_date) = file_year AND month(arrival_date) = file_month)
GROUP BY ALL
"""

DUPLICATE_RECORDS_REPORT_SQL = """
WITH d AS (SELECT i94yr, i94mon, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM arrival_records) GROUP BY ALL),
a AS (SELECT i94yr, i94mon, count(*) AS records FROM arrival_records GROUP BY ALL),
c AS (SELECT i94yr, i94mon, count(*) AS copied_identities FROM
      (SELECT i94yr, i94mon, cicid FROM arrival_records GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT a.i94yr, a.i94mon, CAST(records AS BIGINT) AS records, CAST(distinct_records AS BIGINT) AS distinct_records,
       CAST(records - distinct_records AS BIGINT) AS copies, CAST(COALESCE(copied_identities, 0) AS BIGINT) AS copied_identities
FROM a JOIN d ON a.i94yr IS NOT DISTINCT FROM d.i94yr AND a.i94mon IS NOT DISTINCT FROM d.i94mon
LEFT JOIN c ON a.i94yr IS NOT DISTINCT FROM c.i94yr AND a.i94mon IS NOT DISTINCT FROM c.i94mon
"""

OVERSTAYS_BY_VISATYPE_SQL = """
WITH r AS (
  SELECT visatype,
         DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS dep,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS until
  FROM arrival_records WHERE i94mode = 1)
SELECT visatype, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE dep IS NOT NULL AND until IS NOT NULL) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE dep IS NOT NULL AND until IS NOT NULL AND dep > until) AS BIGINT) AS overstays,
       CAST(count(*) FILTER (WHERE dep IS NOT NULL AND until IS NOT NULL AND dep > until) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE dep IS NOT NULL AND until IS NOT NULL), 0) AS share
FROM r GROUP BY visatype
"""

VISITOR_TRIP_GAPS_SQL = """
WITH t AS (SELECT admnum, arrdate, max(depdate) AS dep FROM arrival_records
           WHERE i94mode = 1 AND admnum IS NOT NULL GROUP BY ALL),
n AS (SELECT *, count(*) OVER (PARTITION BY admnum) AS trips,
             row_number() OVER (PARTITION BY admnum ORDER BY arrdate) AS trip_no,
             lag(dep) OVER (PARTITION BY admnum ORDER BY arrdate) AS prev FROM t)
SELECT admnum, CAST(trip_no AS INTEGER) AS trip_no,
       DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
       DATE '1960-01-01' + TRY_CAST(trunc(dep) AS INTEGER) AS departure_date,
       CAST((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))
            - (DATE '1960-01-01' + TRY_CAST(trunc(prev) AS INTEGER)) AS INTEGER) AS gap_days
FROM n WHERE trips >= 2
"""

GLOBAL_AGGREGATES_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM arrival_records) AS rows,
       (SELECT sum(count) FROM arrival_records) AS total_count,
       (SELECT DATE '1960-01-01' + TRY_CAST(trunc(max(arrdate)) AS INTEGER) FROM arrival_records) AS latest_arrival,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT airline, fltno, i94port, arrdate FROM arrival_records)) AS flights,
       (SELECT CAST(count(DISTINCT admnum) AS BIGINT) FROM arrival_records) AS visitors
"""

VISA_CODE_CONSISTENCY_SQL = """
SELECT i94visa, visatype, CAST(count(*) AS BIGINT) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY i94visa) AS share_of_visa
FROM arrival_records GROUP BY i94visa, visatype
"""

AGE_BIRTH_YEAR_CHECK_SQL = """
SELECT TRY_CAST(trunc(i94yr - biryear - i94bir) AS INTEGER) AS difference, CAST(count(*) AS BIGINT) AS records
FROM arrival_records WHERE i94bir IS NOT NULL AND biryear IS NOT NULL AND i94yr IS NOT NULL GROUP BY ALL
"""

MONTHLY_TEMPERATURE_MATRIX_SQL = """
WITH p AS (
  SELECT country, state, CAST(year(dt) AS INTEGER) AS year,
""" + ",\n".join(
    f"    max(average_temperature) FILTER (WHERE month(dt) = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
  FROM state_temperatures GROUP BY ALL)
SELECT *, CAST(""" + " + ".join(f"(m{m:02d} IS NOT NULL)::INTEGER" for m in range(1, 13)) + """ AS INTEGER) AS months_present
FROM p
"""

RECONCILE_TOTALS_SQL = _LOADED + """
SELECT d.detail_rows, f.fact_visitors, d.detail_rows - f.fact_visitors AS difference
FROM (SELECT CAST(count(*) AS BIGINT) AS detail_rows FROM arrival_records WHERE i94yr = 2016 AND i94mode = 1) d,
     (SELECT CAST(count(*) AS BIGINT) AS fact_visitors FROM loaded) f
"""


def arrivals_by_mode_month(raw: DataFrame, code_pairs: DataFrame, year: int = YEAR) -> DataFrame:
    """Records per file month and travel mode, with the mode's label from the I94MODE code list.

    A code listed by several label files takes the label of the last file in
    name order (supplements sort after the file they amend); codes no list
    has get a NULL label.  ``code_pairs`` is the extracted code-list table.
    """
    modes = (
        code_pairs.where(F.col("section") == "I94MODE")
        .groupBy(F.col("code").try_cast("int").alias("mode"))
        .agg(F.max_by("label", F.struct("file_name", "position")).alias("mode_label"))
        .where(F.col("mode").isNotNull())
    )
    per = (
        raw.where(F.col("i94yr") == year)
        .groupBy(F.col("i94mon").try_cast("int").alias("month_id"), F.col("i94mode").try_cast("int").alias("mode"))
        .agg(_rows().alias("records"))
    )
    df = per.join(F.broadcast(modes), "mode", "left")  # bounded by the code list
    totals = per.groupBy("month_id").agg(F.sum("records").alias("_total"))
    return attach_totals(df, totals, on=["month_id"]).select(
        "month_id", "mode", F.trim("mode_label").alias("mode_label"), F.col("records").cast("long"),
        (F.col("records") / F.col("_total")).alias("share"),
    )


def arrivals_by_airport_type(loaded: DataFrame, lookups: LookupSet) -> DataFrame:
    """Air visitors by the type of their destination airport and whether it is international."""
    per = loaded.groupBy("port_id").agg(_count())
    dest = _port_states(lookups, "dst_airport_type_id", "dst_airport_type", "dst_airport_international")
    df = per.join(dest, "port_id", "left")
    return df.groupBy("dst_airport_type_id", "dst_airport_type", "dst_airport_international").agg(
        F.sum("visitors").cast("long").alias("visitors")
    )
