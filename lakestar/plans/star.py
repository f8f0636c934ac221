"""The star: calendar, route and visitor dimensions and the flight fact.

Design points that matter at scale:

* Surrogate keys are content hashes of the natural key, so the fact computes
  its three keys with expressions instead of joining to the dimensions (the
  visitor dimension can reach hundreds of millions of rows).  The fact's
  foreign-key checks still verify every key against its dimension.
* Route attributes depend only on the port, so they are computed once per
  port (a table bounded by the port code list) and joined to the routes.
* Visitor attributes come from four small lookups (countries twice, states,
  climates), each broadcast only after its size is checked.
* The fact aggregates before anything else.  Few arrivals share a date, route and
  visitor category, so they are dealt out by all of these first: a task that reads
  a file then holds no table of its groups, and a busy port spreads over all tasks.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.functions.bands import age_label, stay_label
from lakestar.functions.columns import calendar_attributes, decode_labels, split_coordinates
from lakestar.functions.keys import surrogate_key
from lakestar.operators.codelists import extract_code_lists
from lakestar.operators.relational import CheckedLookup, best_per_group, prefixed
from lakestar.plans import lookups as L
from lakestar.plans.arrivals import ROUTE_KEY, VISITOR_KEY
from lakestar.sources.tables import Inputs

GENDERS = {"F": "Female", "M": "Male"}
VISAS = {1: "Business", 2: "Pleasure", 3: "Student"}

TIME_COLUMNS = ["time_id", "date", "year", "month_id", "day", "weekday_id", "month", "weekday", "weekend"]
ROUTE_COLUMNS = [
    "route_id", "airline", "flight_number", "port_id", "dst_airport_id", "dst_airport_iata",
    "dst_coordinates", "dst_longitude", "dst_latitude", "dst_city", "dst_airport_name",
    "dst_airport_international", "dst_airport_type_id", "dst_airport_type", "dst_asian", "dst_black",
    "dst_latino", "dst_native", "dst_white", "dst_ethnicity_id", "dst_ethnicity", "dst_population",
    "dst_size_id", "dst_size", "dst_state_id", "dst_state_name", "dst_state_type_id", "dst_state_type",
    "dst_state_climate_id", "dst_state_climate",
]
VISITOR_COLUMNS = [
    "visitor_id", "citizenship_id", "residence_id", "age_id", "gender_id", "visa_id", "stay_id",
    "address_id", "citizenship", "residence", "age", "gender", "visa", "stay", "address_state",
    "address_type_id", "address_type", "address_climate_id", "address_climate",
]
FACT_MEASURES = ["num_visitors", "age_avg", "age_std", "stay_avg", "stay_std"]


class LookupSet:
    """The lookups of one input folder, each built once and size-checked on first use."""

    def __init__(self, inputs: Inputs, stop_words: int = L.STOP_WORDS):
        self.inputs = inputs
        self.stop_words = stop_words
        self._checked: dict[str, CheckedLookup] = {}
        self._lock = threading.RLock()

    @cached_property
    def code_pairs(self) -> DataFrame:
        return extract_code_lists(self.inputs.label_lines)

    @cached_property
    def states(self) -> DataFrame:
        return L.clean_states(self.inputs.states)

    @cached_property
    def shared_code_pairs(self) -> DataFrame:
        """The parsed code lists, kept for the lookups built from them (never broadcast, so not counted)."""
        return self.code_pairs.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def countries(self) -> DataFrame:
        return L.clean_countries(self.shared_code_pairs)

    @cached_property
    def ports(self) -> DataFrame:
        return L.clean_ports(self.shared_code_pairs, self.checked("states").df)

    @cached_property
    def airports(self) -> DataFrame:
        return L.clean_airports(self.inputs.airports, self.checked("states").df)

    @cached_property
    def demographics(self) -> DataFrame:
        return L.segment_cities(self.inputs.demographics, self.checked("states").df)

    @cached_property
    def climates(self) -> DataFrame:
        return L.segment_climates(self.inputs.temperatures, self.checked("states").df)

    @cached_property
    def ports_to_airports(self) -> DataFrame:
        """port_id, airport_id, distance, and the state_id port and airport share."""
        return L.match_ports(self.checked("ports").df, self.airports, self.stop_words, keep_state=True)

    @cached_property
    def port_states(self) -> DataFrame:
        """Per matched port, its airport's state: port_id, dst_state_id, dst_state_name."""
        return port_states(self.checked("ports_to_airports").df, self.checked("states").df)

    @cached_property
    def port_destinations(self) -> DataFrame:
        return port_destinations(
            self.checked("ports_to_airports").df,
            self.airports,
            self.checked("demographics").df,
            self.checked("states").df,
            self.checked("climates").df,
        )

    def checked(self, name: str) -> CheckedLookup:
        """The lookup persisted once, with its row count checked for broadcasting."""
        with self._lock:
            if name not in self._checked:
                self._checked[name] = CheckedLookup(getattr(self, name))
            return self._checked[name]

    def side(self, name: str, *cols: str) -> DataFrame:
        return self.checked(name).side(*cols)

    def release(self) -> None:
        for c in self._checked.values():
            c.unpersist()
        self._checked.clear()
        if "shared_code_pairs" in self.__dict__:
            self.shared_code_pairs.unpersist()


class PublishedLookups(LookupSet):
    """The lookups of a lake, staged copy first (what monthly loads enrich from).

    A lookup whose checks failed stays in staging; loads still use that staged
    copy, and fall back to the published one when nothing is staged.
    """

    def __init__(self, lake, inputs: Inputs):
        super().__init__(inputs)
        self.lake = lake

    def _published(self, name: str) -> DataFrame:
        from lakestar.plans import catalog

        ds = {d.name: d for d in catalog.LOOKUPS}[name]
        return self.lake.read_staged_first(ds)

    @cached_property
    def states(self) -> DataFrame:
        return self._published("states")

    @cached_property
    def countries(self) -> DataFrame:
        return self._published("country")

    @cached_property
    def ports(self) -> DataFrame:
        return self._published("ports")

    @cached_property
    def airports(self) -> DataFrame:
        return self._published("airports")

    @cached_property
    def demographics(self) -> DataFrame:
        return self._published("demographics")

    @cached_property
    def climates(self) -> DataFrame:
        return self._published("temperatures")

    @cached_property
    def ports_to_airports(self) -> DataFrame:
        """The published bridge, with the state of each matched airport."""
        bridge = self._published("ports_to_airports")
        return bridge.join(self.airports.select("airport_id", "state_id"), "airport_id", "left")


class RenewedAirports(PublishedLookups):
    """The lookups of a lake as they would be with another airport list: ports are matched anew, all else stays."""

    def __init__(self, lake, inputs: Inputs, airport_list: DataFrame):
        super().__init__(lake, inputs)
        self.airport_list = airport_list

    @cached_property
    def airports(self) -> DataFrame:
        return L.clean_airports(self.airport_list, self.checked("states").df)

    @cached_property
    def ports_to_airports(self) -> DataFrame:
        return L.match_ports(self.checked("ports").df, self.airports, self.stop_words, keep_state=True)


def _one_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Guard against repeated lookup keys: keep one row per key, deterministically."""
    return best_per_group(df, [key], [F.col(order).asc_nulls_last()])


def port_states(ports_to_airports: DataFrame, states: DataFrame) -> DataFrame:
    """Per matched port, the state of its airport (one row per port).

    Matching only pairs a port with airports of its own state, so the match's
    ``state_id`` is the airport's state.
    """
    st = _one_per_key(states, "state_id", "name").select(
        "state_id", F.col("state_id").alias("dst_state_id"), F.col("name").alias("dst_state_name")
    )
    return (
        ports_to_airports.select("port_id", "state_id")
        .join(F.broadcast(st), "state_id", "left")  # bounded by the state list
        .select("port_id", "dst_state_id", "dst_state_name")
    )


def port_destinations(
    ports_to_airports: DataFrame,
    airports: DataFrame,
    demographics: DataFrame,
    states: DataFrame,
    climates: DataFrame,
) -> DataFrame:
    """Per matched port, every ``dst_`` attribute of its route (one row per port)."""
    lon, lat = split_coordinates("coordinates")
    ap = airports.select(
        F.col("airport_id").alias("dst_airport_id"),
        F.col("airport_iata").alias("dst_airport_iata"),
        F.col("coordinates").alias("dst_coordinates"),
        lon.alias("dst_longitude"),
        lat.alias("dst_latitude"),
        F.col("city").alias("dst_city"),
        F.col("name").alias("dst_airport_name"),
        F.col("international").alias("dst_airport_international"),
        F.col("type_id").alias("dst_airport_type_id"),
        F.col("type").alias("dst_airport_type"),
        F.col("state_id").alias("_airport_state"),
    )
    dest = ports_to_airports.select("port_id", F.col("airport_id").alias("dst_airport_id")).join(
        ap, "dst_airport_id", "left"
    )
    demo = prefixed(
        demographics.select(
            F.col("state_id").alias("_airport_state"), F.col("city").alias("dst_city"),
            "asian", "black", "latino", "native", "white", "ethnicity_id", "ethnicity",
            "population", "size_id", "size",
        ),
        "dst_",
        keep=("_airport_state", "dst_city"),
    )
    # Exact (state, city) match; a repeated (state, city) keeps its largest population.
    demo = best_per_group(demo, ["_airport_state", "dst_city"], [F.col("dst_population").desc_nulls_last()])
    # The lookups joined below are bounded by fixed-size sources (demographics, state list).
    dest = dest.join(F.broadcast(demo), ["_airport_state", "dst_city"], "left")
    st = _one_per_key(states, "state_id", "name").select(
        F.col("state_id").alias("_airport_state"),
        F.col("state_id").alias("dst_state_id"),
        F.col("name").alias("dst_state_name"),
        F.col("type_id").alias("dst_state_type_id"),
        F.col("type").alias("dst_state_type"),
    )
    dest = dest.join(F.broadcast(st), "_airport_state", "left")
    cl = climates.select(
        F.col("state_id").alias("_airport_state"),
        F.col("climate_id").alias("dst_state_climate_id"),
        F.col("climate").alias("dst_state_climate"),
    )
    dest = dest.join(F.broadcast(cl), "_airport_state", "left")
    return dest.drop("_airport_state")


def time_rows(dates: DataFrame, date_col: str = "arrival_date", keep: Sequence[str] = ()) -> DataFrame:
    """Calendar rows for the distinct dates of ``dates``, with the columns to ``keep``."""
    d = dates.select(F.col(date_col).alias("date"), *keep).distinct()
    attrs = calendar_attributes("date")
    return d.select(
        surrogate_key("date").alias("time_id"),
        "date",
        *[v.alias(k) for k, v in attrs.items()],
        *keep,
    )


def route_rows(route_keys: DataFrame, lookups: LookupSet, keep: Sequence[str] = ()) -> DataFrame:
    """Route dimension rows for distinct ``(airline, flight_number, port_id)`` keys, with the columns to ``keep``."""
    keys = route_keys.select(*ROUTE_KEY, *keep).distinct()
    dest = lookups.side("port_destinations")
    df = keys.join(dest, "port_id", "left")
    return df.select(surrogate_key(*ROUTE_KEY).alias("route_id"), *ROUTE_COLUMNS[1:], *keep)


def visitor_rows(visitor_keys: DataFrame, lookups: LookupSet, keep: Sequence[str] = ()) -> DataFrame:
    """Visitor dimension rows for distinct visitor-category keys, with the columns to ``keep``."""
    keys = visitor_keys.select(*VISITOR_KEY, *keep).distinct()
    countries = lookups.checked("countries")
    one_country = _one_per_key(countries.df.where(F.col("country_id").isNotNull()), "country_id", "country")
    one_country = F.broadcast(one_country) if countries.small else one_country
    cit = one_country.select(F.col("country_id").alias("citizenship_id"), F.col("country").alias("citizenship"))
    res = one_country.select(F.col("country_id").alias("residence_id"), F.col("country").alias("residence"))
    states = lookups.checked("states")
    st = _one_per_key(states.df, "state_id", "name").select(
        F.col("state_id").alias("address_id"),
        F.col("name").alias("address_state"),
        F.col("type_id").alias("address_type_id"),
        F.col("type").alias("address_type"),
    )
    st = F.broadcast(st) if states.small else st
    cl = lookups.side("climates").select(
        F.col("state_id").alias("address_id"),
        F.col("climate_id").alias("address_climate_id"),
        F.col("climate").alias("address_climate"),
    )
    df = (
        keys.join(cit, "citizenship_id", "left")
        .join(res, "residence_id", "left")
        .join(st, "address_id", "left")
        .join(cl, "address_id", "left")
    )
    return df.select(
        surrogate_key(*VISITOR_KEY).alias("visitor_id"),
        *VISITOR_KEY,
        "citizenship",
        "residence",
        age_label("age_id").alias("age"),
        decode_labels("gender_id", GENDERS).alias("gender"),
        decode_labels("visa_id", VISAS).alias("visa"),
        stay_label("stay_id").alias("stay"),
        "address_state",
        "address_type_id",
        "address_type",
        "address_climate_id",
        "address_climate",
        *keep,
    )


def fact_rows(loaded: DataFrame, fill_std: float | None = None) -> DataFrame:
    """Flight fact: one row per (arrival_date, route key, visitor key) with visitor measures.

    Keeps ``year`` and ``month_id`` of the arrival date as partition columns.
    Deviations of fewer than two values are NULL unless ``fill_std`` gives a
    value to put there instead.
    """
    dealt = loaded.repartition("arrival_date", *ROUTE_KEY, *VISITOR_KEY)
    grouped = dealt.groupBy("year", "month_id", "arrival_date", *ROUTE_KEY, *VISITOR_KEY).agg(
        F.count(F.lit(1)).alias("num_visitors"),
        F.avg("age").alias("age_avg"),
        F.stddev_samp("age").alias("age_std"),
        F.avg("stay").alias("stay_avg"),
        F.stddev_samp("stay").alias("stay_std"),
    )
    if fill_std is not None:
        grouped = grouped.fillna(float(fill_std), ["age_std", "stay_std"])
    return grouped.select(
        "year",
        "month_id",
        "arrival_date",
        *ROUTE_KEY,
        *VISITOR_KEY,
        surrogate_key("arrival_date").alias("time_id"),
        surrogate_key(*ROUTE_KEY).alias("route_id"),
        surrogate_key(*VISITOR_KEY).alias("visitor_id"),
        *FACT_MEASURES,
    )


def dimension_keys(loaded: DataFrame) -> dict[str, DataFrame]:
    """The surrogate keys that these arrivals put into each dimension, by dimension."""
    return {
        "time_dim": loaded.select(surrogate_key("arrival_date").alias("time_id")).distinct(),
        "route_dim": loaded.select(*ROUTE_KEY).distinct().select(surrogate_key(*ROUTE_KEY).alias("route_id")),
        "visitor_dim": loaded.select(*VISITOR_KEY).distinct().select(surrogate_key(*VISITOR_KEY).alias("visitor_id")),
    }


def wide_view(fact: DataFrame, lookups: LookupSet) -> DataFrame:
    """The fact denormalised with date, route and visitor attributes.

    Surrogate keys are hashes of the natural keys the fact also carries, and
    dimension attributes are functions of those natural keys and the lookups,
    so the attributes are taken from the (small) lookups directly instead of
    joining the fact to the two large dimensions.
    """
    states = lookups.side("port_destinations", "port_id", "dst_state_name")
    countries = lookups.checked("countries")
    res = _one_per_key(countries.df.where(F.col("country_id").isNotNull()), "country_id", "country").select(
        F.col("country_id").alias("residence_id"), F.col("country").alias("residence")
    )
    res = F.broadcast(res) if countries.small else res
    df = fact.join(states, "port_id", "left").join(res, "residence_id", "left")
    return df.select(
        F.col("arrival_date").alias("date"),
        F.date_format("arrival_date", "E").alias("weekday"),
        (F.weekday("arrival_date") >= 5).alias("weekend"),
        *ROUTE_KEY,
        "dst_state_name",
        "residence",
        age_label("age_id").alias("age"),
        decode_labels("visa_id", VISAS).alias("visa"),
        stay_label("stay_id").alias("stay"),
        "num_visitors",
    )


def star_join(fact: DataFrame, dimensions: list[tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Join the fact to each ``(dimension, key, columns)`` on the key; rows without a match vanish."""
    df = fact
    for dim, key, cols in dimensions:
        df = df.join(dim.select(key, *cols), key)
    return df


def group_star(
    fact: DataFrame, dimensions: list[tuple[DataFrame, str]], attributes: Sequence[str], condition: str | None = None
) -> DataFrame:
    """Sum of ``num_visitors`` as ``count`` over any attributes of the fact and of its dimensions.

    ``dimensions`` pairs each dimension with the fact's key to it.  ``condition`` is SQL on such attributes, which need not
    be grouped by; rows for which it is NULL are left out.  Attributes that the fact has itself are taken from
    there, and only dimensions that the others need are joined, after the fact has been summed over their keys.
    """
    owners = {c: key for dim, key in reversed(dimensions) for c in dim.columns if c != key} | dict.fromkeys(fact.columns)
    unknown = [a for a in attributes if a not in owners]
    if unknown:
        raise ValueError(f"no dimension has the attributes {unknown}")
    needed = list(dict.fromkeys([*attributes, *_columns_used(condition, fact, dimensions)]))
    joined = [(dim, key) for dim, key in dimensions if key in {owners[c] for c in needed}]
    own = list(dict.fromkeys([c for c in needed if owners[c] is None] + [key for _, key in joined]))
    rows = fact.groupBy(*own).agg(F.sum("num_visitors").alias("_visitors"))
    for dim, key in joined:
        rows = rows.join(dim.select(key, *(c for c in needed if owners[c] == key)), key, "left")
    if condition is not None:
        rows = rows.where(condition)
    return rows.groupBy(*attributes).agg(F.sum("_visitors").alias("count"))


def _columns_used(condition: str | None, fact: DataFrame, dimensions: list[tuple[DataFrame, str]]) -> list[str]:
    """The attributes that a condition names: those without which it cannot be resolved."""
    if condition is None:
        return []
    fields = {f.name: f for df in (*(dim for dim, _ in dimensions), fact) for f in df.schema.fields}
    every = fact.sparkSession.createDataFrame([], T.StructType(list(fields.values())))
    every.select(F.expr(condition)).schema  # an attribute that no dimension has is an error here

    def resolves_without(name: str) -> bool:
        try:
            every.drop(name).select(F.expr(condition)).schema
        except AnalysisException:
            return False
        return True

    return [name for name in fields if re.search(rf"\b{re.escape(name)}\b", condition, re.IGNORECASE) and not resolves_without(name)]


def route_changes(routes: DataFrame, destinations: DataFrame) -> DataFrame:
    """Stored routes whose destination attributes differ from those that ``destinations`` gives their port.

    NULL equals NULL; everything else is compared exactly.  ``changed`` names the attributes that differ, in alphabetical order,
    ``change`` says whether the port has gained or lost its airport, moved to another one, or kept it ("revised").
    ``old_`` and ``new_`` columns hold the airport before and after.
    """
    attributes = sorted(c for c in ROUTE_COLUMNS if c.startswith("dst_"))
    now = destinations.select("port_id", *(F.col(c).alias(f"_new_{c}") for c in attributes))
    rows = routes.join(now, "port_id", "left")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in attributes]
    old, new = F.col("dst_airport_id"), F.col("_new_dst_airport_id")
    change = F.when(old.eqNullSafe(new), "revised").when(old.isNull(), "gained").when(new.isNull(), "lost").otherwise("moved")
    shown = ("airport_id", "airport_name", "airport_type", "city", "state_name")
    both = [F.col(f"{prefix}dst_{c}").alias(f"{age}_{c}") for c in shown for age, prefix in (("old", ""), ("new", "_new_"))]
    changed = rows.withColumn("changed", F.array_compact(F.array(*differs))).where(F.size("changed") > 0)
    return changed.select("route_id", *ROUTE_KEY, change.alias("change"), "changed", *both)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB over the input tables as views) for the calendar
# dimension and the fact; keys restate :func:`lakestar.functions.keys.surrogate_key`.
def _key_sql(*parts: str) -> str:
    enc = [f"COALESCE(concat(CAST(length(CAST({p} AS VARCHAR)) AS VARCHAR), ':', CAST({p} AS VARCHAR)), '-')" for p in parts]
    return "md5(concat(" + ", '|', ".join(enc) + "))"


def _loaded_sql() -> str:
    from lakestar.plans.arrivals import CLEAN_ARRIVALS_CTE_SQL

    return "WITH " + CLEAN_ARRIVALS_CTE_SQL


EXTEND_TIME_DIM_SQL = _loaded_sql() + f"""
SELECT {_key_sql('d')} AS time_id, d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_id,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS weekday_id, strftime(d, '%b') AS month,
       strftime(d, '%a') AS weekday, isodow(d) >= 6 AS weekend
FROM (SELECT DISTINCT arrival_date AS d FROM loaded)
"""

BUILD_FLIGHT_FACT_APRIL_SQL = _loaded_sql() + f"""
SELECT arrival_date, airline, flight_number, port_id, citizenship_id, residence_id, age_id, gender_id, visa_id,
       stay_id, address_id,
       {_key_sql('arrival_date')} AS time_id,
       {_key_sql('airline', 'flight_number', 'port_id')} AS route_id,
       {_key_sql('citizenship_id', 'residence_id', 'age_id', 'gender_id', 'visa_id', 'stay_id', 'address_id')} AS visitor_id,
       CAST(count(*) AS BIGINT) AS num_visitors, avg(age) AS age_avg, stddev_samp(age) AS age_std,
       avg(stay) AS stay_avg, stddev_samp(stay) AS stay_std
FROM loaded WHERE month_id = 4
GROUP BY arrival_date, airline, flight_number, port_id, citizenship_id, residence_id, age_id, gender_id, visa_id,
         stay_id, address_id
"""
