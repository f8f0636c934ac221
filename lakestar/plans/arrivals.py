"""Cleaning of the monthly admission records into typed air arrivals.

The cleaning is a single shuffle-free projection: a filter on the file's year,
month and travel mode (pushed into the Parquet scan) followed by built-in
expressions.  Columns are selected by name, so the six columns that only one
month's file carries never reach the output.

*Loaded* arrivals are the rows the star actually holds: for each month m, the
rows of month m's file whose arrival date lies in month m.  Late rows (filed in
a later month) are cleaned with their file but never loaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.bands import age_band, stay_band
from lakestar.functions.columns import epoch_days_to_date, fill_number_key, fill_text_key

YEAR = 2016
AIR = 1
MONTHS = tuple(range(1, 13))

CLEAN_COLUMNS = [
    "year", "month_id", "day", "arrival_date", "airline", "flight_number", "port_id",
    "citizenship_id", "residence_id", "age", "age_id", "gender_id", "visa_id", "address_id",
    "stay", "stay_id", "count",
]

ROUTE_KEY = ["airline", "flight_number", "port_id"]
VISITOR_KEY = ["citizenship_id", "residence_id", "age_id", "gender_id", "visa_id", "stay_id", "address_id"]


def _file_filter(year: int | None, months: Iterable[int] | None, air_only: bool = True) -> Column:
    cond = F.lit(True)
    if air_only:
        cond = cond & (F.col("i94mode") == AIR)
    if year is not None:
        cond = cond & (F.col("i94yr") == year)
    if months is not None:
        months = list(months)
        cond = cond & (F.col("i94mon") == months[0] if len(months) == 1 else F.col("i94mon").isin(months))
    return cond


def clean_columns(raw: DataFrame) -> list[Column]:
    """The cleaned arrival columns, plus ``file_year`` and ``file_month``."""
    arrival = epoch_days_to_date("arrdate")
    age = F.col("i94bir").try_cast("int")
    stay = (F.col("depdate") - F.col("arrdate")).try_cast("int")
    return [
        F.year(arrival).alias("year"),
        F.month(arrival).alias("month_id"),
        F.dayofmonth(arrival).alias("day"),
        arrival.alias("arrival_date"),
        fill_text_key("airline").alias("airline"),
        fill_text_key("fltno").alias("flight_number"),
        fill_text_key("i94port").alias("port_id"),
        fill_number_key("i94cit").alias("citizenship_id"),
        fill_number_key("i94res").alias("residence_id"),
        age.alias("age"),
        age_band(age).cast("int").alias("age_id"),
        fill_text_key("gender").alias("gender_id"),
        fill_number_key("i94visa").alias("visa_id"),
        fill_text_key("i94addr").alias("address_id"),
        stay.alias("stay"),
        stay_band("arrdate", "depdate").cast("int").alias("stay_id"),
        F.lit(1).alias("count"),
        F.col("i94yr").try_cast("int").alias("file_year"),
        F.col("i94mon").try_cast("int").alias("file_month"),
    ]


def clean_arrival_rows(raw: DataFrame, year: int | None = YEAR, months: Iterable[int] | None = None) -> DataFrame:
    """Cleaned air rows of the given files, with ``file_year``/``file_month`` kept."""
    return raw.where(_file_filter(year, months)).select(*clean_columns(raw))


def clean_arrivals(raw: DataFrame, month: int, year: int = YEAR) -> DataFrame:
    """One month's file cleaned: every air row, copies kept, late rows kept."""
    return clean_arrival_rows(raw, year, [month]).select(*CLEAN_COLUMNS)


def loaded_arrivals(raw: DataFrame, months: Iterable[int] = MONTHS, year: int = YEAR) -> DataFrame:
    """Rows the star holds after loading ``months``: each file's rows dated in its own month."""
    rows = clean_arrival_rows(raw, year, months)
    return rows.where((F.col("year") == F.col("file_year")) & (F.col("month_id") == F.col("file_month"))).select(
        *CLEAN_COLUMNS
    )


# Result SQL (DuckDB, over the input tables as views) stating what the
# cleaning computes; used by the tests to check the Spark jobs.
CLEAN_ARRIVALS_CTE_SQL = """
clean AS (
  SELECT
    TRY_CAST(i94yr AS INTEGER) AS file_year,
    TRY_CAST(i94mon AS INTEGER) AS file_month,
    DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
    COALESCE(airline, 'UNKNOWN') AS airline,
    COALESCE(fltno, 'UNKNOWN') AS flight_number,
    COALESCE(i94port, 'UNKNOWN') AS port_id,
    COALESCE(TRY_CAST(trunc(i94cit) AS INTEGER), 9999) AS citizenship_id,
    COALESCE(TRY_CAST(trunc(i94res) AS INTEGER), 9999) AS residence_id,
    TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
    CASE WHEN TRY_CAST(trunc(i94bir) AS INTEGER) IS NULL OR TRY_CAST(trunc(i94bir) AS INTEGER) = 0 THEN 9
         WHEN TRY_CAST(trunc(i94bir) AS INTEGER) <= 7 THEN 0
         WHEN TRY_CAST(trunc(i94bir) AS INTEGER) <= 22 THEN 1
         WHEN TRY_CAST(trunc(i94bir) AS INTEGER) <= 38 THEN 2
         WHEN TRY_CAST(trunc(i94bir) AS INTEGER) <= 54 THEN 3
         WHEN TRY_CAST(trunc(i94bir) AS INTEGER) <= 75 THEN 4
         ELSE 5 END AS age_id,
    COALESCE(gender, 'UNKNOWN') AS gender_id,
    COALESCE(TRY_CAST(trunc(i94visa) AS INTEGER), 9999) AS visa_id,
    COALESCE(i94addr, 'UNKNOWN') AS address_id,
    TRY_CAST(trunc(depdate - arrdate) AS INTEGER) AS stay,
    CASE WHEN arrdate IS NULL OR arrdate = 0 THEN 9
         WHEN depdate IS NULL OR depdate = 0 THEN 4
         WHEN depdate - arrdate <= 1 THEN 0
         WHEN depdate - arrdate <= 7 THEN 1
         WHEN depdate - arrdate <= 30 THEN 2
         ELSE 3 END AS stay_id,
    1 AS count
  FROM arrival_records
  WHERE i94yr = 2016 AND i94mode = 1
),
clean_dated AS (
  SELECT *, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month_id FROM clean
),
loaded AS (
  SELECT * FROM clean_dated WHERE year = file_year AND month_id = file_month AND file_month BETWEEN 1 AND 12
)
"""

CLEAN_ARRIVALS_APRIL_SQL = (
    "WITH "
    + CLEAN_ARRIVALS_CTE_SQL
    + """
SELECT year, month_id, CAST(day(arrival_date) AS INTEGER) AS day, arrival_date, airline, flight_number, port_id,
       citizenship_id, residence_id, age, age_id, gender_id, visa_id, address_id, stay, stay_id, count
FROM clean_dated WHERE file_month = 4
"""
)
