"""Runnable jobs: each takes a SparkSession and the input folder.

Every function here reads the raw tables of ``folder`` (see
:mod:`lakestar.sources.tables`) and returns a DataFrame; nothing is collected.
Jobs that publish to the lake (loads, staging, exports) write under a fresh
folder inside the session's ``spark.checkpoint.dir`` and return a DataFrame
read back from what they wrote.

Parameters with defaults (the month, sampling fraction and seed) can be passed
as keyword arguments.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.columns import STATE_SUFFIX, epoch_days_to_date
from lakestar.operators import codelists, profiling, sketches
from lakestar.operators.graph import resolve_chains
from lakestar.operators.quality import run_checks
from lakestar.operators.sampling import bernoulli_by_key, cluster_sample
from lakestar.plans import arrivals as A
from lakestar.plans import catalog, flights, presence, reports, source_files, visitors
from lakestar.plans import lookups as L
from lakestar.plans import star
from lakestar.plans.loads import StarLoader, batch_name
from lakestar.plans.raw import RAW_ARRIVALS
from lakestar.plans.raw import stage_raw_arrivals as land
from lakestar.sources.lake import Dataset, Lake, lake_root
from lakestar.sources.tables import ARRIVAL_SCHEMA, Inputs, table_path
from lakestar.streaming import arrivals as S

# The month single-month jobs use unless told otherwise.
DEFAULT_MONTH = 4
# Exploration sample of a month: 1 in 2500 records, seed 0.
SAMPLE_FRACTION = 1 / 2500
SAMPLE_SEED = 0


def _setup(spark: SparkSession, folder: str) -> tuple[Inputs, star.LookupSet]:
    inputs = Inputs(spark, folder)
    return inputs, star.LookupSet(inputs)


def _loaded(inputs: Inputs, months=A.MONTHS) -> DataFrame:
    return A.loaded_arrivals(inputs.arrivals, months)


# ----------------------------------------------------------------- code lists
def extract_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every label file's code pairs as one long table."""
    return codelists.extract_code_lists(Inputs(spark, folder).label_lines)


def code_list_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the label files that could not be parsed inside or after data blocks."""
    return codelists.code_list_rejects(Inputs(spark, folder).label_lines)


def export_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and section: ordered pair list and code map; also writes one JSON document per file."""
    docs = codelists.code_list_documents(codelists.extract_code_lists(Inputs(spark, folder).label_lines))
    path = lake_root(spark, "code-lists")
    codelists.write_code_list_documents(docs, path)
    return docs


# ----------------------------------------------------------------- lookups
def _checked_lookup(spark: SparkSession, folder: str, dataset: Dataset, name: str) -> DataFrame:
    """Stage a lookup, run its declared checks, publish it if they pass; the staged rows."""
    loader = _loader(spark, folder, "lookups")
    lk = star.LookupSet(loader.inputs)
    parents = {c.parent: lk.countries if c.parent == "country" else getattr(lk, c.parent) for c in dataset.checks if c.parent}
    loader.gate(dataset, getattr(lk, name), parents)
    lk.release()
    return loader.lake.read_staged(dataset)


def clean_states(spark: SparkSession, folder: str) -> DataFrame:
    return _checked_lookup(spark, folder, catalog.STATES, "states")


def clean_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _checked_lookup(spark, folder, catalog.COUNTRY, "countries")


def clean_ports(spark: SparkSession, folder: str) -> DataFrame:
    return _checked_lookup(spark, folder, catalog.PORTS, "ports")


def clean_airports(spark: SparkSession, folder: str) -> DataFrame:
    return _checked_lookup(spark, folder, catalog.AIRPORTS, "airports")


def segment_cities(spark: SparkSession, folder: str) -> DataFrame:
    return _checked_lookup(spark, folder, catalog.DEMOGRAPHICS, "demographics")


def segment_climates(spark: SparkSession, folder: str) -> DataFrame:
    return _checked_lookup(spark, folder, catalog.TEMPERATURES, "climates")


def incomplete_climate_states(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return L.incomplete_climate_states(inputs.temperatures, lk.checked("states").df)


def match_ports(spark: SparkSession, folder: str) -> DataFrame:
    with_distance = replace(catalog.PORTS_TO_AIRPORTS, schema=None)
    return _checked_lookup(spark, folder, with_distance, "ports_to_airports").select("port_id", "airport_id", "distance")


def match_ports_lsh(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    _, lk = _setup(spark, folder)
    return L.match_ports_lsh(lk.checked("ports").df, lk.airports, seed=seed)


def port_alias_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed port codes followed to their final port, to any depth."""
    pairs = codelists.extract_code_lists(Inputs(spark, folder).label_lines).where(F.col("section") == "I94PORT")
    label = F.trim("label")
    target = F.when(label.rlike(L.ALIAS_PATTERN), F.regexp_extract(label, L.ALIAS_PATTERN, 1))
    # One row per code; a code listed twice keeps its last listing.
    nodes = pairs.groupBy("code").agg(F.max_by(target, F.struct("file_name", "position")).alias("target"))
    res = resolve_chains(nodes)
    return res.select(F.col("code").alias("port_id"), F.col("final_code").alias("final_port_id"), "hops")


def lookup_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All declared checks of the seven lookups, as the publishing gate runs them."""
    _, lk = _setup(spark, folder)
    tables = catalog.lookup_tables(lk)
    report = None
    for ds, df in tables:
        r = run_checks(df, ds.checks, ds.name, parents=catalog.lookup_parents(lk))
        report = r if report is None else report.unionByName(r)
    return report


# ----------------------------------------------------------------- arrivals and star
def clean_arrivals(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """One monthly file, cleaned into staging, where its declared checks run before anything reads it."""
    loader = _loader(spark, folder, "arrivals")
    lk = star.LookupSet(loader.inputs)
    clean = A.clean_arrivals(loader.inputs.arrivals, month)
    batch = batch_name(A.YEAR, month)
    loader.gate(catalog.IMMIGRATION, clean, {"country": lk.countries}, batch=batch, publish=False)
    return loader.lake.read_staged(catalog.IMMIGRATION, batch).select(clean.columns)


def arrival_checks(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    df = A.clean_arrivals(inputs.arrivals, month)
    ds = catalog.IMMIGRATION
    return run_checks(df, ds.checks, ds.name, parents={"country": lk.checked("countries").df}).select(
        "check_name", "column_name", "violations", "passed"
    )


def _extended(spark: SparkSession, folder: str, dataset: Dataset, build, month: int) -> DataFrame:
    """Add the keys of months 1..month to an empty dimension: staged, checked, published if the checks pass; the staged rows."""
    loader = _loader(spark, folder, dataset.name)
    lk = star.LookupSet(loader.inputs)
    rows = build(_loaded(loader.inputs, range(1, month + 1)), lk)
    batch = batch_name(A.YEAR, month)
    loader.gate(dataset, rows.withColumn("batch", F.lit(A.YEAR * 100 + month)), batch=batch)
    lk.release()
    return loader.lake.read_staged(dataset, batch).select(rows.columns)


def extend_time_dim(spark: SparkSession, folder: str, month: int = 12) -> DataFrame:
    """Calendar dimension after loading months 1..month."""
    return _extended(spark, folder, catalog.TIME_DIM, lambda loaded, _: star.time_rows(loaded), month)


def extend_route_dim(spark: SparkSession, folder: str, month: int = 12) -> DataFrame:
    """Route dimension after loading months 1..month."""
    return _extended(spark, folder, catalog.ROUTE_DIM, star.route_rows, month)


def extend_visitor_dim(spark: SparkSession, folder: str, month: int = 12) -> DataFrame:
    """Visitor dimension after loading months 1..month."""
    return _extended(spark, folder, catalog.VISITOR_DIM, star.visitor_rows, month)


def build_flight_fact(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """One month's fact, staged, checked against the keys that months 1..month bring, and published; the staged rows."""
    loader = _loader(spark, folder, "flight-fact")
    fact = star.fact_rows(_loaded(loader.inputs, [month]))
    keys = star.dimension_keys(_loaded(loader.inputs, range(1, month + 1)))
    batch = batch_name(A.YEAR, month)
    loader.gate(catalog.FLIGHT_FACT, fact, keys, batch=batch)
    return loader.lake.read_staged(catalog.FLIGHT_FACT, batch).select(fact.drop("year", "month_id").columns)


def star_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded year's fact, denormalised with its date, route and visitor attributes."""
    inputs, lk = _setup(spark, folder)
    return star.wide_view(star.fact_rows(_loaded(inputs)), lk)


# ----------------------------------------------------------------- reports on loaded arrivals
def top_origin_by_state(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.top_origin_by_state(_loaded(inputs), lk)


def arrivals_by_month_state(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.arrivals_by_month_state(_loaded(inputs), lk)


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_routes(_loaded(Inputs(spark, folder)))


def top_airlines_per_port(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_airlines_per_port(_loaded(Inputs(spark, folder)))


def visitor_mix_by_residence(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.visitor_mix_by_residence(_loaded(inputs), lk)


def stay_profile_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stay_profile_by_visa(_loaded(Inputs(spark, folder)))


def weekend_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.weekend_share_by_state(_loaded(inputs), lk)


def arrivals_by_climate(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.arrivals_by_climate(_loaded(inputs), lk)


def arrivals_by_city_size(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.arrivals_by_city_size(_loaded(inputs), lk)


def daily_port_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_port_trend(_loaded(Inputs(spark, folder)))


def residence_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.residence_month_growth(_loaded(Inputs(spark, folder)))


def citizenship_residence_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.citizenship_residence_mismatch(_loaded(Inputs(spark, folder)))


def flight_load_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flight_load_distribution(_loaded(Inputs(spark, folder)))


def arrivals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.arrivals_rollup(_loaded(inputs), lk)


def unmatched_port_traffic(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.unmatched_port_traffic(_loaded(inputs), lk)


def dimension_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dimension_growth(_loaded(Inputs(spark, folder)))


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return reports.reconcile_totals(inputs.arrivals, star.fact_rows(_loaded(inputs)))


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_quantiles_per_group(
        _loaded(Inputs(spark, folder)), ["residence_id"], "stay", [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]
    )


def heavy_hitter_routes(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    return sketches.heavy_hitters(_loaded(Inputs(spark, folder)), A.ROUTE_KEY, support, "visitors_est")


# ----------------------------------------------------------------- reports on raw records
def repeat_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_visitors(Inputs(spark, folder).arrivals)


def late_records_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_records_report(Inputs(spark, folder).arrivals)


def duplicate_records_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_records_report(Inputs(spark, folder).arrivals)


def overstays_by_visatype(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overstays_by_visatype(Inputs(spark, folder).arrivals)


def visitor_trip_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.visitor_trip_gaps(Inputs(spark, folder).arrivals)


def global_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.global_aggregates(Inputs(spark, folder).arrivals)


def visa_code_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.visa_code_consistency(Inputs(spark, folder).arrivals)


def age_birth_year_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.age_birth_year_check(Inputs(spark, folder).arrivals)


def monthly_temperature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_temperature_matrix(Inputs(spark, folder).temperatures)


def coverage_gap(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    return reports.coverage_gap(inputs.arrivals, lk)


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).arrivals
    air = raw.where((F.col("i94mode") == A.AIR) & F.col("admnum").isNotNull())
    return sketches.approx_distinct_per_group(air, ["i94port", "i94mon"], "admnum", "visitors_est")


# ----------------------------------------------------------------- profiling
def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).arrivals
    return profiling.null_profile(raw, ARRIVAL_SCHEMA.fieldNames())


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_identities(Inputs(spark, folder).arrivals, ["i94yr", "i94mon", "cicid"])


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).arrivals
    cols = {c: F.col(c) for c in ["i94bir", "arrdate", "depdate", "biryear"]}
    cols["stay_days"] = F.col("depdate") - F.col("arrdate")
    return profiling.numeric_profile(raw, cols)


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).arrivals
    return profiling.value_counts(raw, ["gender", "visatype", "entdepa", "entdepd", "matflag", "airline", "i94addr"])


def profile_pattern(spark: SparkSession, folder: str) -> DataFrame:
    pairs = codelists.extract_code_lists(Inputs(spark, folder).label_lines).where(F.col("section") == "I94PORT")
    per = pairs.select(F.trim("label").rlike(STATE_SUFFIX).alias("matches"), "code")
    by_code = per.groupBy("matches", "code").agg(F.count(F.lit(1)).alias("_n"))
    return by_code.groupBy("matches").agg(
        F.sum("_n").cast("long").alias("labels"), F.count(F.lit(1)).cast("long").alias("distinct_codes")
    )


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).temperatures
    present = F.col("average_temperature").isNotNull()
    per_state = t.groupBy("country", F.year("dt").alias("year"), "state").agg(
        F.count_distinct(F.when(present, F.month("dt"))).alias("_months"),
        F.max(F.when(present, F.col("dt"))).alias("_latest"),
    )
    agg = per_state.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("_months").alias("months_present"),
        F.count_if(F.col("_months") == 12).alias("complete_regions"),
        F.max("_latest").alias("latest_dt"),
    )
    return agg.select(
        "country", F.col("year").cast("int"), F.col("regions").cast("long"), F.col("months_present").cast("long"),
        (F.col("regions") * 12).cast("long").alias("expected"), F.col("complete_regions").cast("long"), "latest_dt",
    )


def profile_funnel(spark: SparkSession, folder: str) -> DataFrame:
    inputs, lk = _setup(spark, folder)
    raw = inputs.arrivals.where(F.col("i94yr") == A.YEAR)
    ports = lk.side("ports", "port_id").distinct().select(F.col("port_id").alias("i94port"), F.lit(True).alias("_port"))
    countries = lk.checked("countries")
    cids = countries.df.select(F.col("country_id").alias("_res_id")).where(F.col("_res_id").isNotNull()).distinct()
    cids = F.broadcast(cids.withColumn("_res", F.lit(True))) if countries.small else cids.withColumn("_res", F.lit(True))
    states = lk.side("states", "state_id").distinct().select(F.col("state_id").alias("i94addr"), F.lit(True).alias("_addr"))
    df = (
        raw.withColumn("_res_id", F.col("i94res").try_cast("int"))
        .join(ports, "i94port", "left")
        .join(cids, "_res_id", "left")
        .join(states, "i94addr", "left")
    )
    arrival = epoch_days_to_date("arrdate")
    in_month = (F.year(arrival) == F.col("i94yr")) & (F.month(arrival) == F.col("i94mon"))
    steps = [
        ("all", F.lit(True)),
        ("air", F.col("i94mode") == A.AIR),
        ("in_month", in_month),
        ("has_flight", F.col("airline").isNotNull() & F.col("fltno").isNotNull()),
        ("known_port", F.col("_port").isNotNull()),
        ("known_residence", F.col("_res").isNotNull()),
        ("known_address", F.col("_addr").isNotNull()),
    ]
    return profiling.cumulative_funnel(df, steps)


# ----------------------------------------------------------------- sampling
def sample_rows(
    spark: SparkSession, folder: str, month: int = DEFAULT_MONTH, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    raw = Inputs(spark, folder).arrivals
    pop = raw.where((F.col("i94yr") == A.YEAR) & (F.col("i94mon") == month) & (F.col("i94mode") == A.AIR))
    s = bernoulli_by_key(pop, ["i94yr", "i94mon", "cicid"], fraction, seed)
    return s.select("cicid", "i94port", "arrdate", "airline", "fltno", "i94res", "i94bir", "admnum")


def sample_flights(
    spark: SparkSession, folder: str, month: int = DEFAULT_MONTH, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    raw = Inputs(spark, folder).arrivals
    pop = raw.where((F.col("i94yr") == A.YEAR) & (F.col("i94mon") == month) & (F.col("i94mode") == A.AIR))
    s = cluster_sample(pop, ["airline", "fltno", "arrdate"], fraction, seed)
    return s.select("airline", "fltno", "arrdate", "cicid", "i94port", "i94res", "i94bir")


# ----------------------------------------------------------------- lake loads (write to the lake)
# ``root`` names the lake's folder: a stopped job called again with the same root goes on where it was.
def _loader(spark: SparkSession, folder: str, name: str, root: str | None = None) -> StarLoader:
    return StarLoader(spark, Lake(spark, root or lake_root(spark, name)), Inputs(spark, folder))


def initial_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the empty star and publish the seven checked lookups; one status row per lookup."""
    loader = _loader(spark, folder, "initial-load", root)
    results = loader.initial_load()
    rows = [(r.table_name, r.rows, r.passed, r.published) for r in results]
    return spark.createDataFrame(rows, "table_name string, rows bigint, passed boolean, published boolean")


def monthly_load(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    """Load months 1..month in order, by default into an empty star; rows stored per star table."""
    loader = _loader(spark, folder, "monthly-load", root)
    loader.initial_load()
    loader.land()
    loader.load_months(range(1, month + 1))
    return loader.star_counts()


def load_year(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Backfill the twelve months of the year, resuming after a stop; one row per month."""
    loader = _loader(spark, folder, "load-year", root)
    loader.initial_load()
    loader.land()
    loader.load_months(A.MONTHS)
    return loader.month_summary()


def group_star(
    spark: SparkSession, folder: str, attributes: Sequence[str] = ("month_id", "dst_state_name", "address_state"), condition: str | None = None
) -> DataFrame:
    """Visitors of the loaded year by any attributes of the star, by default from the state of landing to the state of stay."""
    loader = _loader(spark, folder, "group-star")
    loader.initial_load()
    loader.land()
    loader.load_months(A.MONTHS)
    return loader.group_star(attributes, condition)


class DatedExport(Inputs):
    """Inputs whose airport list is the first or last of several dated exports."""

    def export(self, last: bool) -> DataFrame:
        exports = self.spark.read.parquet(table_path(self.folder, "airport_exports"))
        date = exports.agg((F.max if last else F.min)("exported").alias("exported"))
        return exports.join(F.broadcast(date), "exported", "left_semi").drop("exported")

    @property
    def airports(self) -> DataFrame:
        return self.export(last=False)


def route_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Routes loaded with the first airport export whose destination attributes the latest export would change."""
    inputs = DatedExport(spark, folder)
    loader = StarLoader(spark, Lake(spark, lake_root(spark, "route-history")), inputs)
    loader.initial_load()
    loader.land()
    loader.load_months(A.MONTHS)
    return loader.outdated_routes(inputs.export(last=True))


def stage_raw_arrivals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land each monthly file as Parquet partitioned by file year and month."""
    lake = Lake(spark, root or lake_root(spark, "raw"))
    raw = land(lake, Inputs(spark, folder).arrivals)
    return raw.select("year", "month", "cicid", "i94port", "arrdate", "i94mode", "admnum")


# ----------------------------------------------------------------- streaming
def _stream_dirs(spark: SparkSession, folder: str, name: str, root: str | None) -> tuple[str, str, str]:
    """Land the monthly files in the raw zone; return (raw zone, sink, checkpoint) folders."""
    lake = Lake(spark, root or lake_root(spark, name))
    land(lake, Inputs(spark, folder).arrivals)
    return lake.path(RAW_ARRIVALS), os.path.join(lake.root, "stream", "sink"), os.path.join(lake.root, "stream", "checkpoint")


def stream_clean_arrivals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Clean air arrivals continuously from landed files (run here until all landed files are done)."""
    raw, sink, ck = _stream_dirs(spark, folder, "stream-clean", root)
    S.clean(spark, raw, sink, ck).awaitTermination()
    return S.read_clean(spark, sink)


def stream_daily_port_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running daily air-arrival counts per port, late records included."""
    raw, sink, ck = _stream_dirs(spark, folder, "stream-port-counts", root)
    S.daily_port_counts(spark, raw, sink, ck).awaitTermination()
    return S.read_daily_port_counts(spark, sink)


def stream_dedup_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per record identity of the streamed records."""
    raw, sink, ck = _stream_dirs(spark, folder, "stream-dedup", root)
    S.dedup(spark, raw, sink, ck).awaitTermination()
    return spark.read.parquet(sink).select("i94yr", "i94mon", "cicid", "i94port", "arrdate", "admnum")


def stream_unknown_codes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantined streamed air rows whose port or residence code the lookups lack."""
    _, lk = _setup(spark, folder)
    raw, sink, ck = _stream_dirs(spark, folder, "stream-unknown-codes", root)
    S.unknown_codes(spark, raw, lk.checked("ports").df, lk.checked("countries").df, sink, ck).awaitTermination()
    return S.read_quarantine(spark, sink).select("i94yr", "i94mon", "cicid", "i94port", "i94res", "reason")


# ----------------------------------------------------------------- result SQL for the profiles
# DuckDB SQL over the input tables (as views) stating what the profiling jobs
# above compute; the tests compare the Spark jobs with it.
PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) > 0 AS has_nulls, "
    f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_pct FROM arrival_records"
    for c in ARRIVAL_SCHEMA.fieldNames()
)

PROFILE_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM arrival_records GROUP BY ALL)
SELECT i94yr, i94mon, cicid, CAST(sum(n) AS BIGINT) AS occurrences, count(*) = 1 AS identical
FROM v GROUP BY i94yr, i94mon, cicid HAVING sum(n) > 1
"""

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM arrival_records)"""
    for name, expr in [
        ("i94bir", "i94bir"), ("arrdate", "arrdate"), ("depdate", "depdate"), ("biryear", "biryear"),
        ("stay_days", "depdate - arrdate"),
    ]
)

PROFILE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER () AS share FROM arrival_records WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ["gender", "visatype", "entdepa", "entdepd", "matflag", "airline", "i94addr"]
)

PROFILE_COMPLETENESS_SQL = """
WITH s AS (
  SELECT country, CAST(year(dt) AS INTEGER) AS year, state,
         count(DISTINCT month(dt)) FILTER (WHERE average_temperature IS NOT NULL) AS months,
         max(dt) FILTER (WHERE average_temperature IS NOT NULL) AS latest
  FROM state_temperatures GROUP BY ALL)
SELECT country, year, CAST(count(*) AS BIGINT) AS regions, CAST(sum(months) AS BIGINT) AS months_present,
       CAST(count(*) * 12 AS BIGINT) AS expected, CAST(count(*) FILTER (WHERE months = 12) AS BIGINT) AS complete_regions,
       max(latest) AS latest_dt
FROM s GROUP BY country, year
"""


# ----------------------------------------------------------------- further reports
def arrivals_by_mode_month(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each monthly file by travel mode (air, sea, land, not reported), with mode labels."""
    inputs, lk = _setup(spark, folder)
    return reports.arrivals_by_mode_month(inputs.arrivals, lk.shared_code_pairs)


def arrivals_by_airport_type(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded air visitors by destination airport type and international flag."""
    inputs, lk = _setup(spark, folder)
    return reports.arrivals_by_airport_type(_loaded(inputs), lk)


def match_ports_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Recall and agreement of MinHash port matching against exact matching, per band setting."""
    _, lk = _setup(spark, folder)
    return L.match_agreement(lk.checked("ports").df, lk.airports)


def visitors_present_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Air visitors in each state on each day of the year, with those who arrive and those on their last day."""
    inputs, lk = _setup(spark, folder)
    return presence.visitors_present_daily(inputs.arrivals, lk.states)


def segment_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight of the loaded year with the mix of its passengers and the segment of flights like it."""
    return flights.segment_flights(_loaded(Inputs(spark, folder)))


def distinct_visitors_by_span(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Estimated distinct visitors per port and span of months, from summaries stored per port and month."""
    lake = Lake(spark, root or lake_root(spark, "visitor-summaries"))
    land(lake, Inputs(spark, folder).arrivals)
    visitors.update_visitor_summaries(lake)
    return visitors.distinct_visitors_by_span(lake.read(visitors.VISITOR_SUMMARIES))


def source_file_formats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the lookup sources as CSV and text files; rows read back and rows in quarantine per source."""
    lake = Lake(spark, root or lake_root(spark, "source-files"))
    return source_files.store_sources(lake, Inputs(spark, folder))
