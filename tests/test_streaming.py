"""Streaming jobs stopped after half the files and restarted end with the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lakestar.functions.columns import epoch_days_to_date
from lakestar.plans import lookups as L
from lakestar.plans.arrivals import clean_columns
from lakestar.plans.raw import RAW_ARRIVALS, stage_raw_arrivals, with_file_partition
from lakestar.sources.lake import Lake
from lakestar.sources.tables import Inputs
from lakestar.streaming import arrivals as S

from .conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_resume_exactly_once(spark):
    inputs = Inputs(spark, os.path.join(data_dir(), "sf0.001"))
    raw = inputs.arrivals
    lake = Lake(spark, tempfile.mkdtemp(prefix="stream-lake-", dir="/tmp"))
    zone = lake.path(RAW_ARRIVALS)
    states = L.clean_states(inputs.states)
    pairs = L.code_list(inputs.label_lines)
    ports, countries = L.clean_ports(pairs, states), L.clean_countries(pairs)

    def run_all(stage: str) -> None:
        for name, start in [
            ("clean", lambda s, c: S.clean(spark, zone, s, c, max_files_per_trigger=2)),
            ("counts", lambda s, c: S.daily_port_counts(spark, zone, s, c, max_files_per_trigger=2)),
            ("dedup", lambda s, c: S.dedup(spark, zone, s, c, max_files_per_trigger=2)),
            ("codes", lambda s, c: S.unknown_codes(spark, zone, ports, countries, s, c, max_files_per_trigger=2)),
        ]:
            start(os.path.join(lake.root, name, "sink"), os.path.join(lake.root, name, "ck")).awaitTermination()

    stage_raw_arrivals(lake, raw.where(F.col("i94mon") <= 6))
    run_all("first")
    stage_raw_arrivals(lake, raw)
    run_all("second")
    run_all("again")  # no new files: nothing may be added

    air = raw.where(F.col("i94mode") == 1)
    want_clean = air.select(*clean_columns(air)).select(*S.STREAM_CLEAN_COLUMNS)
    assert rows(S.read_clean(spark, os.path.join(lake.root, "clean", "sink"))) == rows(want_clean)

    want_counts = air.groupBy(epoch_days_to_date("arrdate").alias("arrival_date"), F.col("i94port").alias("port_id")).agg(
        F.count(F.lit(1)).alias("visitors"))
    assert rows(S.read_daily_port_counts(spark, os.path.join(lake.root, "counts", "sink"))) == rows(want_counts)

    dedup = spark.read.parquet(os.path.join(lake.root, "dedup", "sink"))
    assert dedup.count() == raw.select(*S.IDENTITY).distinct().count()
    assert dedup.select(*S.IDENTITY).distinct().count() == dedup.count()
    assert dedup.select(*raw.columns).subtract(raw).count() == 0

    q = S.read_quarantine(spark, os.path.join(lake.root, "codes", "sink"))
    good = S.read_good(spark, os.path.join(lake.root, "codes", "sink"))
    assert q.count() + good.count() == air.count()
    known_ports = {r[0] for r in ports.select("port_id").collect()}
    known_res = {r[0] for r in countries.select("country_id").collect() if r[0] is not None}
    for r in q.select("i94port", "i94res", "reason").collect():
        bad_port = r["i94port"] not in known_ports
        res = r["i94res"]
        bad_res = res is None or res != res or int(res) not in known_res
        want = "both" if bad_port and bad_res else "unknown_port" if bad_port else "unknown_residence"
        assert r["reason"] == want


def test_landing_replaces_changed_months_only(spark):
    raw = Inputs(spark, os.path.join(data_dir(), "sf0.001")).arrivals.where("i94mon <= 2")
    lake = Lake(spark, tempfile.mkdtemp(prefix="landing-", dir="/tmp"))
    first = stage_raw_arrivals(lake, raw)
    files = set(first.inputFiles())
    assert rows(first.select("month", "cicid")) == rows(raw.select(F.col("i94mon").cast("int"), "cicid"))
    assert set(stage_raw_arrivals(lake, raw).inputFiles()) == files
    corrected = raw.where("i94mon = 1").limit(5)
    again = stage_raw_arrivals(lake, corrected)
    assert again.where("month = 1").count() == 5
    assert again.where("month = 2").count() == raw.where("i94mon = 2").count()


def test_dedup_sink_holds_each_identity_once(spark):
    raw = Inputs(spark, os.path.join(data_dir(), "sf0.001")).arrivals.where("i94mon = 1")
    zone, sink, ck = (tempfile.mkdtemp(prefix="stream-dedup-", dir="/tmp") + "/data" for _ in range(3))
    for _ in range(2):  # the second batch brings copies only
        with_file_partition(raw).write.mode("append").partitionBy("year", "month").parquet(zone)
        S.dedup(spark, zone, sink, ck).awaitTermination()
    assert rows(spark.read.parquet(sink).select(*S.IDENTITY)) == rows(raw.select(*S.IDENTITY).distinct())


def test_corrected_months_replace_streamed_rows(spark):
    raw = Inputs(spark, os.path.join(data_dir(), "sf0.001")).arrivals.where("i94mon <= 3")
    inputs = Inputs(spark, os.path.join(data_dir(), "sf0.001"))
    pairs = L.code_list(inputs.label_lines)
    ports, countries = L.clean_ports(pairs, L.clean_states(inputs.states)), L.clean_countries(pairs)
    # A made-up correction of February: half of the records withdrawn, all others moved to a port that no list knows.
    corrected = raw.where("i94mon = 2 and cicid % 2 = 0").withColumn("i94port", F.lit("ZZZ"))
    in_force = raw.where("i94mon <> 2").unionByName(corrected)

    def run(lake: Lake) -> list:
        zone, own = lake.path(RAW_ARRIVALS), lambda name: (os.path.join(lake.root, name, "sink"), os.path.join(lake.root, name, "ck"))
        S.clean(spark, zone, *own("clean")).awaitTermination()
        S.daily_port_counts(spark, zone, *own("counts")).awaitTermination()
        S.unknown_codes(spark, zone, ports, countries, *own("codes")).awaitTermination()
        results = S.read_clean(spark, own("clean")[0]), S.read_port_counts(spark, own("counts")[0])
        results += S.read_good(spark, own("codes")[0]), S.read_quarantine(spark, own("codes")[0])
        return [sorted(map(str, df.collect())) for df in results]

    lake, fresh = (Lake(spark, tempfile.mkdtemp(prefix="stream-corrected-", dir="/tmp")) for _ in range(2))
    stage_raw_arrivals(lake, raw)
    before = run(lake)
    stage_raw_arrivals(lake, corrected)
    after = run(lake)
    stage_raw_arrivals(lake, corrected)  # delivered again
    stage_raw_arrivals(fresh, in_force)
    assert before != after == run(lake) == run(fresh)


def test_unknown_codes_keep_no_batch_in_memory(spark, monkeypatch):
    records = Inputs(spark, os.path.join(data_dir(), "sf0.001")).arrivals
    lake = Lake(spark, tempfile.mkdtemp(prefix="stream-lake-", dir="/tmp"))
    stage_raw_arrivals(lake, records)
    ports = spark.createDataFrame([("NYC",)], "port_id string")
    countries = spark.createDataFrame([(135,)], "country_id int")
    kept = []
    monkeypatch.setattr(type(records), "persist", lambda df, *level: kept.append(df) or df)
    sink = os.path.join(lake.root, "sink")
    S.unknown_codes(spark, lake.path(RAW_ARRIVALS), ports, countries, sink, os.path.join(lake.root, "ck")).awaitTermination()
    good, bad = S.read_good(spark, sink).count(), S.read_quarantine(spark, sink).count()
    assert good == records.where("i94mode = 1 and i94port = 'NYC' and int(i94res) = 135").count()
    assert good + bad == records.where("i94mode = 1").count() and kept == []
