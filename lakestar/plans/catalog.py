"""Declared datasets of the arrivals lake: schema, area, layout and checks.

Every table carries a not-empty check; dimensions also check that their
natural key is unique.  Foreign keys name the parent dataset and its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakestar.operators.quality import foreign_key, not_empty, not_null, unique
from lakestar.sources.lake import Dataset

S, I, D, B, L, DT = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


STATES = Dataset(
    "states",
    "curated",
    _schema(("state_id", S), ("name", S), ("type_id", I), ("type", S)),
    checks=(
        not_empty(), *not_null("state_id", "name", "type_id", "type"),
        unique("state_id"), unique("name"), unique("state_id", "name", "type_id", "type"),
    ),
)
COUNTRY = Dataset(
    "country",
    "curated",
    _schema(("country_id", I), ("country", S)),
    checks=(not_empty(), *not_null("country_id", "country"), unique("country_id"), unique("country_id", "country")),
)
PORTS = Dataset(
    "ports",
    "curated",
    _schema(("port_id", S), ("state_id", S), ("name", S)),
    files=1,
    checks=(not_empty(), *not_null("port_id", "state_id", "name"), unique("port_id"), foreign_key("state_id", "states")),
)
AIRPORTS = Dataset(
    "airports",
    "curated",
    _schema(
        ("airport_id", S), ("airport_iata", S), ("state_id", S), ("city", S), ("name", S),
        ("international", B), ("type_id", I), ("type", S), ("coordinates", S),
    ),
    checks=(
        not_empty(),
        *not_null("airport_id", "airport_iata", "state_id", "city", "name", "international", "type_id", "type", "coordinates"),
        unique("airport_id"), unique("airport_iata"), foreign_key("state_id", "states"),
    ),
)
DEMOGRAPHICS = Dataset(
    "demographics",
    "curated",
    _schema(
        ("state_id", S), ("city", S), ("asian", D), ("black", D), ("latino", D), ("native", D), ("white", D),
        ("ethnicity_id", I), ("ethnicity", S), ("population", I), ("size_id", I), ("size", S),
    ),
    checks=(
        not_empty(), *not_null("state_id", "city", "ethnicity_id", "size_id"),
        unique("state_id", "city"), foreign_key("state_id", "states"),
    ),
)
TEMPERATURES = Dataset(
    "temperatures",
    "curated",
    _schema(("state_id", S), ("climate_id", I), ("climate", S)),
    checks=(not_empty(), *not_null("state_id", "climate_id", "climate"), unique("state_id")),
)
PORTS_TO_AIRPORTS = Dataset(
    "ports_to_airports",
    "curated",
    _schema(("port_id", S), ("airport_id", S)),
    checks=(
        not_empty(), *not_null("port_id", "airport_id"), unique("port_id"), unique("port_id", "airport_id"),
        foreign_key("port_id", "ports"), foreign_key("airport_id", "airports"),
    ),
)

IMMIGRATION = Dataset(
    "immigration",
    "staging",
    _schema(
        ("year", I), ("month_id", I), ("day", I), ("arrival_date", DT), ("airline", S), ("flight_number", S),
        ("port_id", S), ("citizenship_id", I), ("residence_id", I), ("age", I), ("age_id", I), ("gender_id", S),
        ("visa_id", I), ("address_id", S), ("stay", I), ("stay_id", I), ("count", I),
    ),
    partition_by=("year", "month_id"),
    checks=(
        not_empty(),
        *not_null(
            "year", "month_id", "day", "arrival_date", "airline", "flight_number", "port_id",
            "citizenship_id", "residence_id", "count",
        ),
        foreign_key("residence_id", "country", "country_id"),
    ),
)

# Dimensions are insert-only: each monthly load adds its new keys as one
# partition (``batch`` = yyyymm), overwritten when the same month is loaded again.
TIME_DIM = Dataset(
    "time_dim",
    "production",
    _schema(
        ("time_id", S), ("date", DT), ("year", I), ("month_id", I), ("day", I), ("weekday_id", I),
        ("month", S), ("weekday", S), ("weekend", B), ("batch", I),
    ),
    partition_by=("batch",),
    checks=(not_empty(), *not_null("time_id", "date"), unique("time_id"), unique("date")),
)
ROUTE_DIM = Dataset(
    "route_dim",
    "production",
    _schema(
        ("route_id", S), ("airline", S), ("flight_number", S), ("port_id", S), ("dst_airport_id", S),
        ("dst_airport_iata", S), ("dst_coordinates", S), ("dst_longitude", D), ("dst_latitude", D),
        ("dst_city", S), ("dst_airport_name", S), ("dst_airport_international", B), ("dst_airport_type_id", I),
        ("dst_airport_type", S), ("dst_asian", D), ("dst_black", D), ("dst_latino", D), ("dst_native", D),
        ("dst_white", D), ("dst_ethnicity_id", I), ("dst_ethnicity", S), ("dst_population", I),
        ("dst_size_id", I), ("dst_size", S), ("dst_state_id", S), ("dst_state_name", S),
        ("dst_state_type_id", I), ("dst_state_type", S), ("dst_state_climate_id", I), ("dst_state_climate", S),
        ("batch", I),
    ),
    partition_by=("batch",),
    checks=(not_empty(), *not_null("route_id"), unique("route_id"), unique("airline", "flight_number", "port_id")),
)
VISITOR_DIM = Dataset(
    "visitor_dim",
    "production",
    _schema(
        ("visitor_id", S), ("citizenship_id", I), ("residence_id", I), ("age_id", I), ("gender_id", S),
        ("visa_id", I), ("stay_id", I), ("address_id", S), ("citizenship", S), ("residence", S), ("age", S),
        ("gender", S), ("visa", S), ("stay", S), ("address_state", S), ("address_type_id", I),
        ("address_type", S), ("address_climate_id", I), ("address_climate", S), ("batch", I),
    ),
    partition_by=("batch",),
    checks=(
        not_empty(), *not_null("visitor_id"), unique("visitor_id"),
        unique("citizenship_id", "residence_id", "age_id", "gender_id", "visa_id", "stay_id", "address_id"),
    ),
)
FLIGHT_FACT = Dataset(
    "flight_fact",
    "production",
    _schema(
        ("arrival_date", DT), ("airline", S), ("flight_number", S), ("port_id", S), ("citizenship_id", I),
        ("residence_id", I), ("age_id", I), ("gender_id", S), ("visa_id", I), ("stay_id", I), ("address_id", S),
        ("time_id", S), ("route_id", S), ("visitor_id", S), ("num_visitors", L), ("age_avg", D), ("age_std", D),
        ("stay_avg", D), ("stay_std", D), ("year", I), ("month_id", I),
    ),
    partition_by=("year", "month_id"),
    mode="overwrite",
    checks=(
        not_empty(), *not_null("time_id", "route_id", "visitor_id"), unique("time_id", "route_id", "visitor_id"),
        foreign_key("time_id", "time_dim"), foreign_key("route_id", "route_dim"), foreign_key("visitor_id", "visitor_dim"),
    ),
)

LOOKUPS = (STATES, COUNTRY, PORTS, AIRPORTS, DEMOGRAPHICS, TEMPERATURES, PORTS_TO_AIRPORTS)
STAR = (TIME_DIM, ROUTE_DIM, VISITOR_DIM, FLIGHT_FACT)


def lookup_tables(lookups) -> list[tuple[Dataset, DataFrame]]:
    """The seven lookups of a :class:`~lakestar.plans.star.LookupSet`, with their datasets."""
    return [
        (STATES, lookups.states),
        (COUNTRY, lookups.countries),
        (PORTS, lookups.ports),
        (AIRPORTS, lookups.airports),
        (DEMOGRAPHICS, lookups.demographics),
        (TEMPERATURES, lookups.climates),
        (PORTS_TO_AIRPORTS, lookups.ports_to_airports),
    ]


def lookup_parents(lookups) -> dict[str, DataFrame]:
    return {"states": lookups.states, "ports": lookups.ports, "airports": lookups.airports, "country": lookups.countries}
