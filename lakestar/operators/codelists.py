"""Code lists from SAS format (label) files, parsed as a Spark job.

Input: one row per line, ``(file_name, line_no, value)``.  The grammar:

* Lines before the first line containing ``/`` are a header and skipped.
* A section opens at a line starting ``/* NAME`` (NAME = letters, digits,
  underscore).  Its comment runs to the first line holding ``*/`` (possibly the
  opening line itself); anything inside the comment is ignored.
* If the line after the comment holds only spaces and semicolons the section
  has no data.  Otherwise that line (the ``value ...`` statement) is skipped and
  ``code = label`` pairs follow until the first line that is not a pair.
* Code: the first run of characters that are neither space nor quote; the
  split is at the last ``=``; the label starts after spaces and an optional
  opening quote and runs to the next quote or the line end, padding kept.
* A section name repeated in one file replaces the earlier pairs.

Instead of a line-by-line state machine the parser marks every line with its
section through running windows over each file (a label file is one window
partition, and label files are small, fixed-size documents), so the work is a
few sorts and aggregates that Spark runs for all files in parallel.
Lines the grammar cannot place after a data block are returned as rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\r\n\f"


def _section_name(line: Column) -> Column:
    """The name behind the comment mark that starts a section, or an empty string."""
    return F.when(line.startswith("/* "), F.regexp_extract(F.substring(line, 4, 1000), "^[A-Za-z0-9_]+", 0)).otherwise("")


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS + ";")) == ""


def _code_and_label(line: Column) -> tuple[Column, Column]:
    """Both sides of the last equals sign; the code is empty if the line is not a pair."""
    right = F.substring_index(line, "=", -1)
    left = F.substring(line, F.lit(1), F.length(line) - F.length(right) - 1)
    code = F.split(F.btrim(left, F.lit(BLANKS + "'")), f"[{BLANKS}']")[0]
    label = F.ltrim(right, F.lit(BLANKS))
    return code, F.get(F.split(label, "'"), F.when(label.startswith("'"), 1).otherwise(0))


def _marked_lines(lines: DataFrame) -> DataFrame:
    """Every line of every file with its section and role."""
    by_file = Window.partitionBy("file_name")
    running = by_file.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = by_file.orderBy("line_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    line = F.col("value")
    df = lines.select("file_name", "line_no", F.coalesce(line, F.lit("")).alias("value"))
    df = df.withColumn("_name", _section_name(line))
    # Of the openers before one comment end, the first counts; the others are inside its comment.
    df = df.withColumn("_closed_at", F.min(F.when(line.contains("*/"), F.col("line_no"))).over(ahead))
    opener = F.when(F.col("_name") != "", F.col("line_no"))
    df = df.withColumn("_opener", opener == F.min(opener).over(Window.partitionBy("file_name", "_closed_at")))
    df = df.withColumn("section_start", F.max(F.when(F.col("_opener"), F.col("line_no"))).over(running))
    df = df.where(F.col("section_start").isNotNull())

    by_section = Window.partitionBy("file_name", "section_start")
    df = df.withColumn(
        "section",
        F.first(F.when(F.col("_opener"), F.col("_name")), ignorenulls=True).over(by_section),
    )
    df = df.withColumn("_comment_end", F.min(F.when(F.col("value").contains("*/"), F.col("line_no"))).over(by_section))
    df = df.withColumn(
        "_value_line",
        F.first(
            F.when(F.col("line_no") == F.col("_comment_end") + 1, F.col("value")), ignorenulls=True
        ).over(by_section),
    )
    df = df.withColumn(
        "has_data",
        F.col("_value_line").isNotNull() & ~_is_blank(F.col("_value_line")),
    )
    in_body = F.col("has_data") & (F.col("line_no") >= F.col("_comment_end") + 2)
    df = df.withColumn("_is_pair", _code_and_label(line)[0] != "")
    df = df.withColumn("_break", F.min(F.when(in_body & ~F.col("_is_pair"), F.col("line_no"))).over(by_section))
    df = df.withColumn(
        "role",
        F.when(in_body & (F.col("_break").isNull() | (F.col("line_no") < F.col("_break"))), F.lit("pair"))
        .when(in_body & ~_is_blank(line), F.lit("reject"))
        .otherwise(F.lit("other")),
    )
    # The last occurrence (with data) of a section name in a file wins.
    by_name = Window.partitionBy("file_name", "section")
    df = df.withColumn("_winner", F.max(F.when(F.col("has_data"), F.col("section_start"))).over(by_name))
    return df


def extract_code_lists(lines: DataFrame) -> DataFrame:
    """Long table of code pairs: file_name, section, position, code, label."""
    df = _marked_lines(lines).where(
        (F.col("role") == "pair") & (F.col("section_start") == F.col("_winner"))
    )
    w = Window.partitionBy("file_name", "section_start").orderBy("line_no")
    code, label = _code_and_label(F.col("value"))
    return df.select(
        "file_name",
        "section",
        F.row_number().over(w).cast("int").alias("position"),
        code.alias("code"),
        label.alias("label"),
    )


def code_list_rejects(lines: DataFrame) -> DataFrame:
    """Lines inside or after a data block that are not pairs: file_name, line_no, section, value."""
    df = _marked_lines(lines).where(F.col("role") == "reject")
    return df.select("file_name", "line_no", "section", "value")


def code_list_documents(pairs: DataFrame) -> DataFrame:
    """One row per (file_name, section): ordered ``pairs`` and a ``codes`` map.

    In the map a code occurring several times takes the label of its highest
    position.  Sections without pairs get no row.
    """
    ordered = pairs.groupBy("file_name", "section").agg(
        F.sort_array(F.collect_list(F.struct("position", F.array("code", "label").alias("pair")))).alias("_p")
    )
    ordered = ordered.select("file_name", "section", F.transform("_p", lambda s: s["pair"]).alias("pairs"))
    last = pairs.groupBy("file_name", "section", "code").agg(F.max_by("label", "position").alias("label"))
    codes = last.groupBy("file_name", "section").agg(
        F.map_from_entries(F.collect_list(F.struct("code", "label"))).alias("codes")
    )
    return ordered.join(codes, ["file_name", "section"])


def write_code_list_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON document per file: one field per section holding its pair list.

    Output is partitioned by ``file_name``; each partition holds a single JSON
    object such as ``{"I94CIT": [["101", "NORTHLAND"], ...], ...}``.
    """
    per_file = documents.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("section", "pairs"))).alias("sections")
    )
    (
        per_file.select("file_name", F.to_json("sections").alias("value"))
        .repartition("file_name")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(path)
    )
