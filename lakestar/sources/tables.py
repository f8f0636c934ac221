"""Raw input tables of the arrivals lake.

Inputs are Parquet files or folders named ``<name>.parquet`` inside one input
folder.  Readers apply the declared schema (so a file whose own schema drifts is
still read by name) and return lazy scans; Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARRIVAL_RECORDS = "arrival_records"
AIRPORT_LIST = "airport_list"
STATE_LIST = "state_list"
LABEL_LINES = "label_lines"
CITY_DEMOGRAPHICS = "city_demographics"
STATE_TEMPERATURES = "state_temperatures"

_D = T.DoubleType()
_S = T.StringType()

# The 34 columns of a monthly admissions file; the last six occur in one
# month's file only and are NULL elsewhere.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField(n, t)
        for n, t in [
            ("cicid", _D), ("i94yr", _D), ("i94mon", _D), ("i94cit", _D), ("i94res", _D),
            ("i94port", _S), ("arrdate", _D), ("i94mode", _D), ("i94addr", _S), ("depdate", _D),
            ("i94bir", _D), ("i94visa", _D), ("count", _D), ("dtadfile", _S), ("visapost", _S),
            ("occup", _S), ("entdepa", _S), ("entdepd", _S), ("entdepu", _S), ("matflag", _S),
            ("biryear", _D), ("dtaddto", _S), ("gender", _S), ("insnum", _S), ("airline", _S),
            ("admnum", _D), ("fltno", _S), ("visatype", _S), ("validres", _D), ("delete_days", _D),
            ("delete_mexl", _D), ("delete_dup", _D), ("delete_visa", _D), ("delete_recdup", _D),
        ]
    ]
)
DRIFT_COLUMNS = ["validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa", "delete_recdup"]

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField(n, _S)
        for n in [
            "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
            "municipality", "gps_code", "iata_code", "local_code", "coordinates",
        ]
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField(n, _S)
        for n in ["type", "name", "abbreviation", "capital", "population_2015", "population_2019", "area_sq_miles"]
    ]
)

LABEL_LINE_SCHEMA = T.StructType(
    [T.StructField("file_name", _S), T.StructField("line_no", T.IntegerType()), T.StructField("value", _S)]
)

DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("city", _S), T.StructField("state", _S), T.StructField("median_age", _S),
        T.StructField("male_population", _S), T.StructField("female_population", _S),
        T.StructField("total_population", T.IntegerType()), T.StructField("number_of_veterans", _S),
        T.StructField("foreign_born", _S), T.StructField("average_household_size", _S),
        T.StructField("state_code", _S), T.StructField("race", _S), T.StructField("count", _S),
    ]
)

TEMPERATURE_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()), T.StructField("average_temperature", _D),
        T.StructField("average_temperature_uncertainty", _S), T.StructField("state", _S),
        T.StructField("country", _S),
    ]
)

SCHEMAS = {
    ARRIVAL_RECORDS: ARRIVAL_SCHEMA,
    AIRPORT_LIST: AIRPORT_SCHEMA,
    STATE_LIST: STATE_SCHEMA,
    LABEL_LINES: LABEL_LINE_SCHEMA,
    CITY_DEMOGRAPHICS: DEMOGRAPHICS_SCHEMA,
    STATE_TEMPERATURES: TEMPERATURE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one input table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Inputs:
    """The raw inputs of one input folder, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def arrivals(self) -> DataFrame:
        return self.table(ARRIVAL_RECORDS)

    @property
    def airports(self) -> DataFrame:
        return self.table(AIRPORT_LIST)

    @property
    def states(self) -> DataFrame:
        return self.table(STATE_LIST)

    @property
    def label_lines(self) -> DataFrame:
        return self.table(LABEL_LINES)

    @property
    def demographics(self) -> DataFrame:
        return self.table(CITY_DEMOGRAPHICS)

    @property
    def temperatures(self) -> DataFrame:
        return self.table(STATE_TEMPERATURES)
