"""Readers for the raw source formats, returning the tables of :mod:`.tables`.

* Airport list and state temperatures: headed CSV with a positional schema.
* City demographics: headed CSV separated by ``;``.
* State list: headed CSV in ISO-8859-1.
* Label files: text, turned into ``(file_name, line_no, value)`` lines.
* Exported code lists: one multi-line JSON document per file.

Every reader applies a declared schema (no inference) and renames the source's
headers to the column names the jobs use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.sources.tables import (
    AIRPORT_SCHEMA,
    DEMOGRAPHICS_SCHEMA,
    STATE_SCHEMA,
    TEMPERATURE_SCHEMA,
)

# Source headers, in file order, of the CSV exports.
STATE_HEADERS = ["Type", "Name", "Abbreviation", "Capital", "Population (2015)", "Population (2019)", "area (square miles)"]
DEMOGRAPHICS_HEADERS = [
    "City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
    "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count",
]
TEMPERATURE_HEADERS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "State", "Country"]


def _positional(schema: T.StructType) -> T.StructType:
    """The same types under placeholder names, so the CSV header is matched by position."""
    return T.StructType([T.StructField(f"_c{i}", f.dataType) for i, f in enumerate(schema.fields)])


def _renamed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"_c{i}").alias(f.name) for i, f in enumerate(schema.fields)])


def read_csv(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType, sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Headed CSV read by position with a declared schema."""
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .schema(_positional(schema))
        .csv(path)
    )
    return _renamed(df, schema)


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, AIRPORT_SCHEMA)


def read_temperature_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, TEMPERATURE_SCHEMA)


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, DEMOGRAPHICS_SCHEMA, sep=";")


def read_state_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, STATE_SCHEMA, encoding="ISO-8859-1")


def read_label_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Text files to lines: file_name (base name), line_no (from 1), value (without the line break).

    Each label file is read whole (they are short, fixed documents), so line
    numbers follow the file exactly.  A final line break does not make an extra
    empty line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.regexp_replace("value", r"\n\z", "").alias("_text"),
    )
    lines = files.select("file_name", F.posexplode(F.split("_text", "\n")).alias("_pos", "value"))
    return lines.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("value"),
    )


CODE_LIST_JSON_SCHEMA = T.MapType(T.StringType(), T.ArrayType(T.ArrayType(T.StringType())))


def read_code_list_json(spark: SparkSession, path: str) -> DataFrame:
    """Exported code-list documents back to (file_name, section, position, code, label)."""
    docs = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"file_name=([^/]+)/", 1).alias("file_name"),
        F.from_json("value", CODE_LIST_JSON_SCHEMA).alias("_doc"),
    )
    sections = docs.select("file_name", F.explode("_doc").alias("section", "_pairs"))
    pairs = sections.select("file_name", "section", F.posexplode("_pairs").alias("_pos", "_pair"))
    return pairs.select(
        "file_name",
        "section",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_pair")[0].alias("code"),
        F.col("_pair")[1].alias("label"),
    )
