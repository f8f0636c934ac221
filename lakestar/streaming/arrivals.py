"""Streaming jobs over monthly admission files as they land in the raw zone.

The source is a file stream over the raw zone (``year=YYYY/month=M``
partitions written by :mod:`lakestar.plans.raw`), read with the declared
schema.  Every job keeps its progress in a checkpoint folder and writes
through an exactly-once sink, so a job stopped at any point and restarted
with the same checkpoint ends with the same rows: nothing lost, nothing
written twice.

When a month's file is replaced by a corrected one, the stream brings the new file's rows beside
those of the old.  Each row says which landing it came from, so readers of ``clean``,
``daily_port_counts`` and ``unknown_codes`` take each month's latest landing and no other: what they
return equals a fresh run over the files in force.  (A correction without any row
leaves no trace in the stream, so it withdraws nothing.)

* ``clean``        -- typed air arrivals, file sink partitioned by arrival
  year and month (the file sink's commit log makes it exactly-once).
* ``daily_port_counts`` -- running counts per (landing, day, port) kept in the state
  store; each micro-batch's updated counts are written to a folder named by
  the batch id (a replayed batch overwrites its own folder), and the current
  count of a key is the one from its latest batch.  No watermark, so late
  records from later files are still counted in their arrival day.
* ``dedup``        -- one row per record identity; the state store remembers the
  identities only, and the file sink gets the first copy of each.
* ``unknown_codes`` -- stream-static joins with the port and country lookups
  split each micro-batch into good rows and a quarantine, both written per
  batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestar.functions.columns import epoch_days_to_date
from lakestar.plans.arrivals import AIR, clean_columns
from lakestar.plans.raw import RAW_ARRIVALS

IDENTITY = ["i94yr", "i94mon", "cicid"]

STREAM_CLEAN_COLUMNS = [
    "file_year", "file_month", "arrival_date", "airline", "flight_number", "port_id", "citizenship_id",
    "residence_id", "age_id", "gender_id", "visa_id", "address_id", "stay_id",
]


def arrival_stream(spark: SparkSession, raw_zone: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw zone's files as a stream, with the declared schema."""
    reader = spark.readStream.schema(RAW_ARRIVALS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_zone)


#: What tells one delivery of a monthly file from others.
LANDING = ["year", "month", "landed"]


def in_force(rows: DataFrame, months: list[str], among: DataFrame | None = None) -> DataFrame:
    """Rows of each month's latest landing ``among`` some rows, by default these; ``months`` names the file's year and month."""
    latest = (rows if among is None else among).groupBy(*months).agg(F.max("landed").alias("_latest"))
    latest = latest.select(*(F.col(m).alias(f"_{m}") for m in months), "_latest")  # a row per monthly file
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in months]
    return rows.join(F.broadcast(latest), [*same, F.col("landed") == F.col("_latest")], "left_semi")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def clean(
    spark: SparkSession, raw_zone: str, sink: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    src = arrival_stream(spark, raw_zone, max_files_per_trigger)
    rows = src.where(F.col("i94mode") == AIR).select(*clean_columns(src), "landed")
    out = rows.select(*STREAM_CLEAN_COLUMNS, "landed", "year", "month_id")
    w = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month_id")
        .outputMode("append")
    )
    return _trigger(w, available_now).start()


def read_clean(spark: SparkSession, sink: str) -> DataFrame:
    """The sink's rows from the monthly files in force."""
    return in_force(spark.read.parquet(sink), ["file_year", "file_month"]).select(*STREAM_CLEAN_COLUMNS)


def _per_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def daily_port_counts(
    spark: SparkSession, raw_zone: str, sink: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    src = arrival_stream(spark, raw_zone, max_files_per_trigger)
    counts = (
        src.where(F.col("i94mode") == AIR)
        .select(*LANDING, epoch_days_to_date("arrdate").alias("arrival_date"), F.col("i94port").alias("port_id"))
        .groupBy(*LANDING, "arrival_date", "port_id")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    w = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_per_batch_writer(sink))
    )
    return _trigger(w, available_now).start()


def read_port_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current count per (file_year, file_month, arrival_date, port_id): that of the key's latest batch, in the files in force."""
    keys = [*LANDING, "arrival_date", "port_id"]
    counts = spark.read.parquet(sink).groupBy(*keys).agg(F.max_by("visitors", "batch_id").cast("long").alias("visitors"))
    return in_force(counts, ["year", "month"]).select(
        F.col("year").alias("file_year"), F.col("month").alias("file_month"), "arrival_date", "port_id", "visitors"
    )


def read_daily_port_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current count per (day, port) over all monthly files."""
    counts = read_port_counts(spark, sink).groupBy("arrival_date", "port_id")
    return counts.agg(F.sum("visitors").alias("visitors"))


def dedup(
    spark: SparkSession, raw_zone: str, sink: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One row per identity; a copy is dropped however late it arrives."""
    src = arrival_stream(spark, raw_zone, max_files_per_trigger)
    w = (
        src.dropDuplicates(IDENTITY)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(w, available_now).start()


def unknown_codes(
    spark: SparkSession,
    raw_zone: str,
    ports: DataFrame,
    countries: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Quarantine air rows whose port or residence code the lookups lack.

    ``ports`` and ``countries`` are the (small, static) cleaned lookups.
    """
    src = arrival_stream(spark, raw_zone, max_files_per_trigger)
    # Both lookups are bounded by the code lists, so they are broadcast to every micro-batch.
    port_ids = F.broadcast(ports.select(F.col("port_id").alias("i94port")).distinct().withColumn("_port", F.lit(True)))
    country_ids = F.broadcast(
        countries.where(F.col("country_id").isNotNull())
        .select(F.col("country_id").alias("_res_id"))
        .distinct()
        .withColumn("_res", F.lit(True))
    )
    rows = (
        src.where(F.col("i94mode") == AIR)
        .withColumn("_res_id", F.col("i94res").try_cast("int"))
        .join(port_ids, "i94port", "left")
        .join(country_ids, "_res_id", "left")
    )
    bad_port = F.col("_port").isNull()
    bad_res = F.col("_res").isNull()
    reason = (
        F.when(bad_port & bad_res, F.lit("both"))
        .when(bad_port, F.lit("unknown_port"))
        .when(bad_res, F.lit("unknown_residence"))
    )
    tagged = rows.withColumn("reason", reason).drop("_port", "_res", "_res_id")
    good_path, bad_path = os.path.join(sink, "good"), os.path.join(sink, "quarantine")

    # Each write reads the batch's files again: that takes less than keeping every column of them in memory.
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            os.path.join(good_path, f"batch_id={batch_id}")
        )
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(bad_path, f"batch_id={batch_id}")
        )

    w = tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now).start()


def _read_split(spark: SparkSession, sink: str, part: str) -> DataFrame:
    good, bad = (spark.read.parquet(os.path.join(sink, name)) for name in ("good", "quarantine"))
    landings = good.select(*LANDING).unionByName(bad.select(*LANDING))
    return in_force(good if part == "good" else bad, ["year", "month"], landings).drop("batch_id", "landed")


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return _read_split(spark, sink, "quarantine")


def read_good(spark: SparkSession, sink: str) -> DataFrame:
    return _read_split(spark, sink, "good")
