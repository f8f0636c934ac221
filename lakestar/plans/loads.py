"""Loading the star: stage, check, publish -- safe to stop and rerun.

* ``initial_load`` creates the empty star tables (unless they exist) and
  publishes the seven lookups, each only if all its declared checks pass on
  the staged copy.  A lookup that fails stays in staging; its published copy is
  untouched.
* ``load_month`` cleans one monthly file into staging (its 12 checks are run
  and reported; clean arrivals are never published), adds the month's new keys
  to the three insert-only dimensions, each gated by its checks, then builds
  and publishes the month's fact partition.  Dimensions keep one partition per
  loading month (``batch`` = yyyymm) holding the keys that this month brought.  A
  month loaded again keeps its partition and adds what no partition holds yet, so a
  rerun leaves every table as after one clean load, and a corrected month never
  takes away a key that another month's facts use.  Months may come in any order.
* ``land`` puts monthly files into the raw zone; months are then loaded from their
  partition alone.
* ``load_months`` records each finished month with the landing that it was loaded from.
  A restarted backfill so resumes at the first unfinished month, and a month whose file has
  changed since is loaded again.  Months that are loaded in one go share one pass: the
  stored dimensions are read, extended and checked once for all of them, not once a month.
* ``correct_month`` puts a corrected file in a month's place, from the raw zone to the fact.

Only the per-check reports (one row per check) are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.operators.quality import run_checks
from lakestar.operators.relational import new_keys
from lakestar.plans import arrivals as A
from lakestar.plans import catalog, star
from lakestar.plans.raw import stage_raw_arrivals
from lakestar.sources.lake import Dataset, Lake
from lakestar.sources.tables import Inputs

PROGRESS = Dataset(
    "load_progress",
    "production",
    T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month_id", T.IntegerType()), T.StructField("landed", T.LongType())]),
    mode="append",
)


@dataclass
class GateResult:
    table_name: str
    rows: int
    passed: bool
    published: bool
    failures: list


def run_concurrently(steps: list[Callable[[], GateResult]]) -> list[GateResult]:
    """Run independent steps as concurrent Spark jobs (one driver thread each), in order of the list."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _refused(results: Iterable[GateResult]) -> list[GateResult]:
    """The tables that a load should have published and did not."""
    return [r for r in results if r.table_name != catalog.IMMIGRATION.name and not r.published]


def batch_name(year: int, month: int) -> str:
    """Name of a monthly load's staging folder (``load=2016m04``)."""
    return f"{year:04d}m{month:02d}"


class StarLoader:
    """Runs the lake's loads for one input folder into one lake."""

    def __init__(self, spark: SparkSession, lake: Lake, inputs: Inputs):
        self.spark = spark
        self.lake = lake
        self.inputs = inputs
        self.zone: DataFrame | None = None

    # -- the raw zone --------------------------------------------------------
    def land(self, records: DataFrame | None = None) -> None:
        """Land monthly files (default: the input table); from then on months are loaded from the raw zone."""
        self.zone = stage_raw_arrivals(self.lake, self.inputs.arrivals if records is None else records)

    def month_records(self, *months: int, year: int = A.YEAR) -> DataFrame:
        """Records that hold these monthly files."""
        if self.zone is None:
            return self.inputs.arrivals
        return self.zone.where((F.col("year") == year) & F.col("month").isin(*months)).drop("year", "month")

    def _landings(self, year: int) -> dict[int, int]:
        """The landing in force of each monthly file."""
        if self.zone is None:
            return {}
        months = self.zone.where(F.col("year") == year).groupBy("month").agg(F.max("landed").alias("landed"))
        return {r.month: r.landed for r in months.collect()}

    # -- the gate ------------------------------------------------------------
    def gate(
        self,
        ds: Dataset,
        df: DataFrame,
        parents: Mapping[str, DataFrame] | None = None,
        batch: str | None = None,
        publish: bool = True,
        checked=None,
        count_rows: bool = False,
    ) -> GateResult:
        """Stage ``df``, run the dataset's checks, publish only if all pass.

        ``checked`` maps the staged data to what the checks see (default: the
        staged data itself); dimensions check their earlier rows plus the staged
        new ones.  ``count_rows`` also counts the staged rows (otherwise -1).
        """
        self.lake.stage(df, ds, batch)
        staged = self.lake.read_staged(ds, batch)
        target = checked(staged) if checked is not None else staged
        report = run_checks(target, ds.checks, ds.name, parents).collect()
        failures = [r for r in report if not r["passed"]]
        rows = staged.count() if count_rows else -1
        passed = not failures
        if passed and publish:
            self.lake.publish(ds, batch)
        return GateResult(ds.name, rows, passed, passed and publish, failures)

    # -- initial load ----------------------------------------------------------
    def init_star(self) -> None:
        for ds in catalog.STAR:
            self.lake.init(ds)

    def initial_load(self) -> list[GateResult]:
        self.init_star()
        lk = star.LookupSet(self.inputs)
        results = []

        def staged_or_published(name: str) -> DataFrame:
            ds = {d.name: d for d in catalog.LOOKUPS}[name]
            return self.lake.read_staged_first(ds)

        def step(ds: Dataset, build, parent_names) -> Callable[[], GateResult]:
            def run() -> GateResult:
                parents = {p: staged_or_published(p) for p in parent_names}
                return self.gate(ds, build(), parents, count_rows=True)

            return run

        # Waves of independent lookups; each wave needs the ones staged before it.
        waves = [
            [step(catalog.STATES, lambda: lk.states, ()), step(catalog.COUNTRY, lambda: lk.countries, ())],
            [
                step(catalog.PORTS, lambda: lk.ports, ("states",)),
                step(catalog.AIRPORTS, lambda: lk.airports, ("states",)),
                step(catalog.DEMOGRAPHICS, lambda: lk.demographics, ("states",)),
                step(catalog.TEMPERATURES, lambda: lk.climates, ()),
            ],
            [step(catalog.PORTS_TO_AIRPORTS, lambda: lk.ports_to_airports, ("ports", "airports"))],
        ]
        lk.checked("states")
        for wave in waves:
            results.extend(run_concurrently(wave))
        lk.release()
        return results

    # -- monthly load ------------------------------------------------------------
    def load_month(
        self, month: int, year: int = A.YEAR, lookups: star.PublishedLookups | None = None
    ) -> list[GateResult]:
        """Load one month; ``lookups`` lets a backfill share one set of lookups across months."""
        lk = lookups if lookups is not None else star.PublishedLookups(self.lake, self.inputs)
        results = self._load_together([month], year, lk)[month]
        if lookups is None:
            lk.release()
        return results

    def _load_together(self, months: Sequence[int], year: int, lk: star.PublishedLookups) -> dict[int, list[GateResult]]:
        """Load monthly files in one pass; the results of each month's clean arrivals, the dimensions and the fact."""

        def clean(month: int) -> Callable[[], GateResult]:
            def run() -> GateResult:
                rows = A.clean_arrivals(self.month_records(month, year=year), month, year)
                return self.gate(catalog.IMMIGRATION, rows, {"country": lk.countries}, batch=batch_name(year, month), publish=False)

            return run

        # Clean arrivals live in staging only: their checks are reported, and
        # the steps that publish (dimensions, fact) carry their own gates.
        cleaned = run_concurrently([clean(m) for m in months])
        loaded = self._staged_arrivals(months, year)
        b = batch_name(year, months[0]) + (f"to{months[-1]:02d}" if len(months) > 1 else "")
        batches = [year * 100 + m for m in months]

        dims = [
            (catalog.TIME_DIM, ["date"], lambda keys: star.time_rows(keys, "date", keep=["batch"])),
            (catalog.ROUTE_DIM, A.ROUTE_KEY, lambda keys: star.route_rows(keys, lk, keep=["batch"])),
            (catalog.VISITOR_DIM, A.VISITOR_KEY, lambda keys: star.visitor_rows(keys, lk, keep=["batch"])),
        ]
        source = loaded.withColumn("date", F.col("arrival_date")).withColumn("batch", F.lit(year * 100) + F.col("month_id"))

        def extend(ds, key, build) -> Callable[[], GateResult]:
            def run() -> GateResult:
                stored = self.lake.read(ds)
                cols = [f.name for f in ds.schema.fields if f.name != "batch"]
                added = build(new_keys(source, stored, key, first="batch")).select(*cols, "batch")
                own = F.col("batch").isin(batches)
                own_rows = stored.where(own).select(*cols, "batch").unionByName(added)
                others = stored.where(~own)

                def old_and_new(staged: DataFrame) -> DataFrame:
                    return others.select(*cols).unionByName(staged.select(*cols))

                return self.gate(ds, own_rows, batch=b, checked=old_and_new)

            return run

        # The three dimensions are independent of each other: extend them concurrently.
        for name in ("port_destinations", "countries", "states", "climates"):
            lk.checked(name)
        results = run_concurrently([extend(*d) for d in dims])
        if all(r.passed for r in results):
            parents = {d.name: self.lake.read(d) for d in (catalog.TIME_DIM, catalog.ROUTE_DIM, catalog.VISITOR_DIM)}
            results.append(self.gate(catalog.FLIGHT_FACT, star.fact_rows(loaded), parents, batch=b))
        return {m: [own, *results] for m, own in zip(months, cleaned)}

    def _staged_arrivals(self, months: Sequence[int], year: int) -> DataFrame:
        """Staged clean arrivals of these monthly files that are dated in their file's month."""
        paths = [self.lake.staging_path(catalog.IMMIGRATION, batch_name(year, m)) for m in months]
        staged = self.spark.read.option("basePath", self.lake.path(catalog.IMMIGRATION, "staging")).parquet(*paths)
        own = F.col("load") == F.format_string("%04dm%02d", "year", "month_id")
        return staged.where((F.col("year") == year) & F.col("month_id").isin(list(months)) & own).drop("load")

    # -- progress and resume -------------------------------------------------------
    def finished_months(self, year: int = A.YEAR) -> DataFrame:
        if not self.lake.exists(PROGRESS):
            return self.spark.createDataFrame([], PROGRESS.schema)
        return self.lake.read(PROGRESS).where(F.col("year") == year)

    def _mark_finished(self, year: int, landings: Mapping[int, int | None]) -> None:
        rows = [(year, month, landed) for month, landed in landings.items()]
        self.lake.save(self.spark.createDataFrame(rows, PROGRESS.schema).coalesce(1), PROGRESS)

    def load_months(self, months: Iterable[int], year: int = A.YEAR) -> dict[int, list[GateResult]]:
        """Load months in order, skipping those recorded as finished unless their file has changed since."""
        done: dict[int, list[GateResult]] = {}
        lookups = star.PublishedLookups(self.lake, self.inputs)
        try:
            self._load_in_order(months, year, lookups, done)
        finally:
            lookups.release()
        return done

    def _load_in_order(self, months, year, lookups, done) -> None:
        finished = {(r["month_id"], r["landed"]) for r in self.finished_months(year).collect()}
        landings = self._landings(year)
        pending = [m for m in dict.fromkeys(months) if (m, landings.get(m)) not in finished]
        if together := self._loadable(pending, year):
            results = self._load_together(together, year, lookups)
            if not any(_refused(r) for r in results.values()):
                done.update(results)
                self._mark_finished(year, {m: landings.get(m) for m in together})
        # What is left fails a check: one month at a time, those before the faulty one still get in.
        for m in pending:
            if m in done:
                continue
            results = self.load_month(m, year, lookups)
            done[m] = results
            if refused := _refused(results):
                detail = "; ".join(
                    f"{r.table_name}: " + ", ".join(f"{f['check_name']}({f['column_name']})" for f in r.failures)
                    for r in refused
                )
                raise RuntimeError(f"month {m} not published, checks failed: {detail}")
            self._mark_finished(year, {m: landings.get(m)})

    def _loadable(self, months: Sequence[int], year: int) -> list[int]:
        """The months before the first whose file has no air arrival dated in it; none if there are fewer than two."""
        if len(months) < 2:
            return []
        found = A.loaded_arrivals(self.month_records(*months, year=year), months, year).select("month_id").distinct().collect()
        dated = {r.month_id for r in found}
        ready = list(takewhile(dated.__contains__, months))
        return ready if len(ready) > 1 else []

    def correct_month(self, records: DataFrame, month: int, year: int = A.YEAR) -> dict[int, list[GateResult]]:
        """Put a corrected monthly file in the place of the one that was loaded.

        The raw zone and the fact hold the new file's rows afterwards, and only those, for this month; other
        months stay as they are.  Dimensions gain the new file's keys and lose none.  Correcting with the same
        file again changes nothing, and after a stop it finishes what was left.
        """
        self.land(records.where((F.col("i94yr") == year) & (F.col("i94mon") == month)))
        return self.load_months([month], year)

    # -- what is stored ------------------------------------------------------------
    def star_counts(self) -> DataFrame:
        parts = [
            self.lake.read(ds).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(ds.name).alias("table_name"), "rows"
            )
            for ds in catalog.STAR
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def month_totals(self, year: int = A.YEAR) -> DataFrame:
        """Per month, the facts that find their date, route and visitor category: month_id, fact_rows, visitors."""
        fact = self.lake.read(catalog.FLIGHT_FACT).where(F.col("year") == year)
        for ds, key in ((catalog.TIME_DIM, "time_id"), (catalog.ROUTE_DIM, "route_id"), (catalog.VISITOR_DIM, "visitor_id")):
            fact = fact.join(self.lake.read(ds).select(key), key, "left_semi")
        return fact.groupBy("month_id").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("num_visitors").alias("visitors"))

    def month_summary(self, year: int = A.YEAR) -> DataFrame:
        """Per loaded month: fact rows and visitors stored, air rows and late rows of the file."""
        fact = (
            self.lake.read(catalog.FLIGHT_FACT)
            .where(F.col("year") == year)
            .groupBy("month_id")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("num_visitors").alias("visitors"))
        )
        staged = self.spark.read.parquet(self.lake.path(catalog.IMMIGRATION, "staging"))
        load = F.col("load").cast("string")
        air = (
            staged.select(
                F.substring(load, 1, 4).cast("int").alias("_fy"),
                F.substring(load, 6, 2).cast("int").alias("_fm"),
                "year",
                "month_id",
            )
            .where(F.col("_fy") == year)
            .groupBy(F.col("_fm").alias("month_id"))
            .agg(
                F.count(F.lit(1)).alias("air_rows"),
                F.count_if(~((F.col("year") == F.col("_fy")) & (F.col("month_id") == F.col("_fm")))).alias("late_rows"),
            )
        )
        return air.join(fact, "month_id", "left").select(
            F.lit(year).alias("year"),
            F.col("month_id").cast("int"),
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
            F.col("air_rows").cast("long"),
            F.col("late_rows").cast("long"),
        )

    def group_star(self, attributes: Sequence[str], condition: str | None = None) -> DataFrame:
        """Visitors of the published fact, summed over any attributes of the published dimensions."""
        named = [(catalog.TIME_DIM, "time_id"), (catalog.ROUTE_DIM, "route_id"), (catalog.VISITOR_DIM, "visitor_id")]
        dimensions = [(self.lake.read(ds).drop("batch"), key) for ds, key in named]
        keys = ["time_id", "route_id", "visitor_id", "year", "month_id", *A.ROUTE_KEY, *A.VISITOR_KEY]
        return star.group_star(self.lake.read(catalog.FLIGHT_FACT).select(*keys, "num_visitors"), dimensions, attributes, condition)

    def outdated_routes(self, airport_list: DataFrame) -> DataFrame:
        """Stored routes that would have other destination attributes with this airport list, and their visitors."""
        lookups = star.RenewedAirports(self.lake, self.inputs, airport_list)
        found = star.route_changes(self.lake.read(catalog.ROUTE_DIM), lookups.side("port_destinations"))
        visitors = self.lake.read(catalog.FLIGHT_FACT).groupBy("route_id").agg(F.sum("num_visitors").alias("visitors"))
        return found.join(visitors, "route_id", "left").drop("route_id")

    def wide_view(self) -> DataFrame:
        """The published fact joined to the published dimensions on their surrogate keys."""
        fact = self.lake.read(catalog.FLIGHT_FACT).select("time_id", "route_id", "visitor_id", "num_visitors")
        df = star.star_join(
            fact,
            [
                (self.lake.read(catalog.TIME_DIM), "time_id", ["date", "weekday", "weekend"]),
                (self.lake.read(catalog.ROUTE_DIM), "route_id", ["airline", "flight_number", "port_id", "dst_state_name"]),
                (self.lake.read(catalog.VISITOR_DIM), "visitor_id", ["residence", "age", "visa", "stay"]),
            ],
        )
        return df.select(
            "date", "weekday", "weekend", "airline", "flight_number", "port_id", "dst_state_name",
            "residence", "age", "visa", "stay", "num_visitors",
        )
