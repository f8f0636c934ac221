"""The seven lookup tables of the star, cleaned from their raw sources.

* ``clean_states``      state list export -> states (code, name, type)
* ``clean_countries``   I94CIT code list -> country
* ``clean_ports``       I94PORT code list + states -> US ports with a state
* ``clean_airports``    airport list + states -> open US-area airports
* ``segment_cities``    city demographics + states -> ethnicity and size segments
* ``segment_climates``  state temperatures + states -> five climates
* ``match_ports``       ports + airports -> at most one airport per port

All are plain DataFrame functions of their inputs.  The lookups built from
code lists and the state list are bounded by those fixed-size sources; the
airport list grows with the data, so nothing here broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.bands import population_band, size_label
from lakestar.functions.columns import (
    STATE_SUFFIX,
    encode_ordinal,
    join_present,
    keyword_flag,
    region_code,
    replace_literals,
    safe_ratio,
    split_place,
    strip_annotation,
    strip_footnote,
)
from lakestar.operators import clustering, text
from lakestar.operators.codelists import extract_code_lists
from lakestar.operators.relational import best_per_group

# Ordered state types (type_id is the position).
STATE_TYPES = ["State", "Federal District", "Territory"]

# The one country-name fix: code 582 is Mexico.
COUNTRY_NAME_FIXES = {582: "MEXICO"}

# Port labels marking codes without a usable port.
PORT_DROP_LABEL_WORDS = ["No PORT Code", "UNKNOWN", "UNIDENTIFED"]
PORT_DROP_CODES = ["INT", "ZZZ"]
# Literal label repairs, applied in this order.
PORT_LABEL_REPAIRS = [
    ("MARIPOSA AZ", "MARIPOSA, AZ"),
    ("WASHINGTON DC", "WASHINGTON, DC"),
    ("BELLINGHAM, WASHINGTON #INTL", "BELLINGHAM, WA"),
]
# Labels starting 'Collapsed into' stand for this place.
COLLAPSED_INTO_LABEL = "INT, MN"
ALIAS_PATTERN = r"^Collapsed \(([^)]*)\)"

# Countries and territories whose airports count as US-area.
US_AREA_COUNTRIES = ["US", "AS", "FM", "GU", "MH", "MP", "PR", "PW", "VI"]
# Ordered airport types (type_id is the position).
AIRPORT_TYPES = [
    "closed",
    "balloonport",
    "heliport",
    "seaplane_base",
    "small_airport",
    "medium_airport",
    "large_airport",
]

# Race rows of the demographics source and the share column each feeds,
# in feature order.
RACE_SHARES = [
    ("native", "American Indian and Alaska Native"),
    ("asian", "Asian"),
    ("black", "Black or African-American"),
    ("latino", "Hispanic or Latino"),
    ("white", "White"),
]
ETHNICITY_CLUSTERS = 7

# Climate names by ascending centroid mean temperature.
CLIMATES = ["polar", "continental", "temperate", "warm", "tropical"]
CLIMATE_COUNTRY = "United States"
CLIMATE_YEAR = 2012

STOP_WORDS = 50


def code_pairs(pairs: DataFrame, section: str) -> DataFrame:
    """The pairs of one section (all files) of an extracted code-list table."""
    return pairs.where(F.col("section") == section)


def code_list(label_lines: DataFrame) -> DataFrame:
    """All code pairs of the label files (see :mod:`lakestar.operators.codelists`)."""
    return extract_code_lists(label_lines)


# ---------------------------------------------------------------- states
def clean_states(state_list: DataFrame) -> DataFrame:
    """states: state_id, name (footnote removed), type_id, type."""
    typ = F.trim("type")
    return state_list.where(F.col("abbreviation").isNotNull()).select(
        F.trim("abbreviation").alias("state_id"),
        strip_footnote("name").alias("name"),
        encode_ordinal(typ, STATE_TYPES).cast("int").alias("type_id"),
        typ.alias("type"),
    )


# ---------------------------------------------------------------- countries
def clean_countries(pairs: DataFrame) -> DataFrame:
    """country: country_id (int code), country (label, untrimmed; 582 is MEXICO).

    ``pairs`` is the extracted code-list table (:func:`code_list`).
    """
    pairs = code_pairs(pairs, "I94CIT")
    cid = F.col("code").try_cast("int")
    name = F.col("label")
    for code, fixed in COUNTRY_NAME_FIXES.items():
        name = F.when(cid == code, F.lit(fixed)).otherwise(name)
    return pairs.select(cid.alias("country_id"), name.alias("country"))


# ---------------------------------------------------------------- ports
def _port_candidates(pairs: DataFrame) -> DataFrame:
    pairs = code_pairs(pairs, "I94PORT").select(
        F.trim("code").alias("port_id"), F.trim("label").alias("label")
    )
    drop = F.col("port_id").isin(PORT_DROP_CODES)
    for word in PORT_DROP_LABEL_WORDS:
        drop = drop | F.col("label").contains(word)
    return pairs.where(~drop)


def _direct_ports(candidates: DataFrame) -> DataFrame:
    label = strip_annotation("label")
    label = replace_literals(label, PORT_LABEL_REPAIRS)
    df = candidates.select("port_id", label.alias("label")).where(~F.col("label").endswith("MX"))
    df = df.select(
        "port_id",
        F.when(F.col("label").startswith("Collapsed into"), F.lit(COLLAPSED_INTO_LABEL))
        .otherwise(F.col("label"))
        .alias("label"),
    ).where(F.col("label").rlike(STATE_SUFFIX))
    name, state = split_place("label")
    return df.select("port_id", state.alias("state_id"), name.alias("name"))


def clean_ports(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """ports: port_id, state_id, name -- US ports with a known state.

    ``pairs`` is the extracted code-list table (:func:`code_list`).  Codes
    labelled ``Collapsed (X) ...`` take the name and state of X when X
    survived the repairs (one hop).
    """
    candidates = _port_candidates(pairs)
    direct = _direct_ports(candidates)
    aliases = candidates.where(F.col("label").rlike(ALIAS_PATTERN)).select(
        "port_id", F.regexp_extract("label", ALIAS_PATTERN, 1).alias("_target")
    )
    resolved = aliases.join(
        direct.select(F.col("port_id").alias("_target"), "state_id", "name"), "_target"
    ).select("port_id", "state_id", "name")
    ports = direct.unionByName(resolved)
    known = states.select("state_id").distinct()
    return ports.join(known, "state_id", "left_semi").select("port_id", "state_id", "name")


# ---------------------------------------------------------------- airports
def clean_airports(airport_list: DataFrame, states: DataFrame) -> DataFrame:
    """airports: open US-area airports with an IATA code and a known state."""
    df = airport_list.where(
        F.col("iso_country").isin(US_AREA_COUNTRIES)
        & F.col("iata_code").isNotNull()
        & (F.col("type") != "closed")
    ).withColumn("state_id", region_code("iso_region"))
    df = df.join(states.select("state_id").distinct(), "state_id", "left_semi")
    return df.select(
        F.col("ident").alias("airport_id"),
        F.col("iata_code").alias("airport_iata"),
        "state_id",
        F.col("municipality").alias("city"),
        "name",
        keyword_flag("name", "international").alias("international"),
        encode_ordinal("type", AIRPORT_TYPES).cast("int").alias("type_id"),
        "type",
        "coordinates",
    )


# ---------------------------------------------------------------- cities
def city_profiles(demographics: DataFrame, states: DataFrame) -> DataFrame:
    """One row per (city, state, total_population) with race shares, state and size."""
    share = safe_ratio(F.col("count").try_cast("double"), "total_population")
    races = [race for _, race in RACE_SHARES]
    pivoted = (
        demographics.select("city", "state", "total_population", "race", share.alias("_share"))
        .groupBy("city", "state", "total_population")
        .pivot("race", races)
        .agg(F.max("_share"))
    )
    shares = [F.coalesce(F.col(race), F.lit(0.0)).alias(col) for col, race in RACE_SHARES]
    profiles = pivoted.select("city", "state", "total_population", *shares)
    names = states.select(F.col("name").alias("state"), "state_id")
    profiles = profiles.join(F.broadcast(names), "state", "left")  # bounded by the state list
    return profiles.select(
        "state_id",
        "city",
        *[col for col, _ in RACE_SHARES],
        F.col("total_population").cast("int").alias("population"),
        population_band("total_population").cast("int").alias("size_id"),
        size_label(population_band("total_population")).alias("size"),
    )


def _two_largest_name(cols: list[str]):
    """Name a centroid by its two largest shares: '<first>, <second> minority'."""
    arr = F.array(*[F.struct(F.col(c).alias("v"), F.lit(c).alias("n")) for c in cols])
    ranked = F.sort_array(arr, asc=False)
    return F.concat(ranked[0]["n"], F.lit(", "), ranked[1]["n"], F.lit(" minority"))


def segment_cities(demographics: DataFrame, states: DataFrame, k: int = ETHNICITY_CLUSTERS) -> DataFrame:
    """demographics: city profiles with an ethnicity segment from k-means (k = 7).

    Segment ids follow the lexicographic order of the centroids over
    (native, asian, black, latino, white); each segment is named from the two
    largest shares of its centroid.
    """
    feats = [c for c, _ in RACE_SHARES]
    profiles = city_profiles(demographics, states)
    rows, cents = clustering.segment(
        profiles, feats, k, "ethnicity_id", lambda c: [F.col(f) for f in feats]
    )
    names = cents.select("ethnicity_id", _two_largest_name(feats).alias("ethnicity"))
    rows = rows.join(F.broadcast(names), "ethnicity_id")  # k rows
    return rows.select(
        "state_id", "city", "asian", "black", "latino", "native", "white",
        "ethnicity_id", "ethnicity", "population", "size_id", "size",
    )


# ---------------------------------------------------------------- climates
def climate_vectors(temperatures: DataFrame, states: DataFrame, year: int = CLIMATE_YEAR) -> DataFrame:
    """One row per state with m1..m12 (monthly maximum of the mean temperature) and ``complete``."""
    name = F.when(F.col("state").startswith("Georgia"), F.lit("Georgia")).otherwise(F.trim("state"))
    df = temperatures.where(
        (F.col("country") == CLIMATE_COUNTRY) & (F.col("dt") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("dt") <= F.lit(f"{year}-12-31").cast("date"))
    ).select(name.alias("name"), F.month("dt").alias("_m"), "average_temperature")
    df = df.join(F.broadcast(states.select("name", "state_id")), "name")  # bounded by the state list
    months = list(range(1, 13))
    wide = df.groupBy("state_id").pivot("_m", months).agg(F.max("average_temperature"))
    wide = wide.select("state_id", *[F.col(str(m)).alias(f"m{m}") for m in months])
    complete = None
    for m in months:
        e = F.col(f"m{m}").isNotNull()
        complete = e if complete is None else complete & e
    return wide.withColumn("complete", complete)


def incomplete_climate_states(temperatures: DataFrame, states: DataFrame, year: int = CLIMATE_YEAR) -> DataFrame:
    """States left out of the climate clustering because a month is missing."""
    v = climate_vectors(temperatures, states, year)
    missing = F.filter(
        F.array(*[F.when(F.col(f"m{m}").isNull(), F.lit(m)) for m in range(1, 13)]), lambda x: x.isNotNull()
    )
    return v.where(~F.col("complete")).select("state_id", missing.alias("missing_months"))


def segment_climates(temperatures: DataFrame, states: DataFrame, k: int = len(CLIMATES)) -> DataFrame:
    """temperatures: state_id, climate_id (0 coldest .. 4 warmest), climate."""
    v = climate_vectors(temperatures, states).where("complete")
    feats = [f"m{m}" for m in range(1, 13)]
    mean = sum((F.col(f) for f in feats), F.lit(0.0)) / len(feats)
    rows, _ = clustering.segment(v, feats, k, "climate_id", lambda c: [mean, *[F.col(f) for f in feats]])
    label = F.element_at(F.array(*[F.lit(c) for c in CLIMATES]), F.col("climate_id") + 1)
    return rows.select("state_id", F.col("climate_id").cast("int"), label.alias("climate"))


# ---------------------------------------------------------------- matching
def _port_tokens(ports: DataFrame) -> DataFrame:
    return ports.select("port_id", "state_id", text.tokenize(F.lower("name")).alias("tokens"))


def _airport_tokens(airports: DataFrame) -> DataFrame:
    return airports.select(
        "airport_id", "state_id", text.tokenize(F.lower(join_present("city", "name"))).alias("tokens")
    )


def match_candidates(ports: DataFrame, airports: DataFrame, stop_words: int = STOP_WORDS) -> DataFrame:
    """All (port, airport) pairs in one state that share a non-stop-word token, with distance."""
    pt, at = _port_tokens(ports), _airport_tokens(airports)
    stop = text.stop_words(text.word_frequencies(pt, at), stop_words)
    prow = text.token_rows(pt, "port_id", "state_id", stop)
    arow = text.token_rows(at, "airport_id", "state_id", stop)
    return text.exact_similarity_join(prow, arow, "port_id", "airport_id", "state_id")


def _pick_best(candidates: DataFrame, airports: DataFrame, keep_state: bool = False) -> DataFrame:
    prio = airports.select("airport_id", "international", "type_id")
    ranked = candidates.join(prio, "airport_id")
    best = best_per_group(
        ranked,
        ["port_id"],
        [
            F.col("international").desc_nulls_last(),
            F.col("type_id").desc_nulls_last(),
            F.col("distance").asc(),
            F.col("airport_id").asc(),
        ],
    )
    cols = ["port_id", "airport_id", "distance"] + (["state_id"] if keep_state else [])
    return best.select(*cols)


def match_ports(ports: DataFrame, airports: DataFrame, stop_words: int = STOP_WORDS, keep_state: bool = False) -> DataFrame:
    """ports_to_airports: at most one airport per port, by priority then distance.

    ``keep_state`` also returns the state both sides share (the blocking key).
    """
    return _pick_best(match_candidates(ports, airports, stop_words), airports, keep_state)


def match_ports_lsh(
    ports: DataFrame,
    airports: DataFrame,
    stop_words: int = STOP_WORDS,
    seed: int = 7,
    bands: int = 160,
    rows_per_band: int = 1,
) -> DataFrame:
    """Like :func:`match_ports`, with candidates from a seeded MinHash join."""
    pt, at = _port_tokens(ports), _airport_tokens(airports)
    stop = text.stop_words(text.word_frequencies(pt, at), stop_words)
    psets = text.token_sets(text.token_rows(pt, "port_id", "state_id", stop), "port_id", "state_id")
    asets = text.token_sets(text.token_rows(at, "airport_id", "state_id", stop), "airport_id", "state_id")
    cand = text.approximate_similarity_join(
        psets, asets, "port_id", "airport_id", "state_id", seed=seed, bands=bands, rows_per_band=rows_per_band
    )
    return _pick_best(cand, airports)


def match_agreement(
    ports: DataFrame,
    airports: DataFrame,
    settings: tuple[tuple[int, int], ...] = ((16, 1), (48, 1), (160, 1), (64, 2)),
    stop_words: int = STOP_WORDS,
    seed: int = 7,
) -> DataFrame:
    """How well MinHash matching recovers exact matching, per (bands, rows_per_band).

    One row per setting: ports matched exactly, ports matched approximately,
    ports given the same airport, and the two ratios.
    """
    exact = match_ports(ports, airports, stop_words).select("port_id", F.col("airport_id").alias("_exact"))
    out = None
    for bands, rows in settings:
        approx = match_ports_lsh(ports, airports, stop_words, seed=seed, bands=bands, rows_per_band=rows).select(
            "port_id", F.col("airport_id").alias("_approx")
        )
        cmp = exact.join(approx, "port_id", "full").agg(
            F.count("_exact").alias("exact_matched"),
            F.count("_approx").alias("approx_matched"),
            F.count_if(F.col("_exact") == F.col("_approx")).alias("same_airport"),
            F.count_if(F.col("_exact").isNotNull() & F.col("_approx").isNotNull()).alias("_both"),
        )
        row = cmp.select(
            F.lit(bands).alias("bands"),
            F.lit(rows).alias("rows_per_band"),
            F.col("exact_matched").cast("long"),
            F.col("approx_matched").cast("long"),
            F.col("same_airport").cast("long"),
            F.try_divide(F.col("_both").cast("double"), F.col("exact_matched")).alias("recall"),
            F.try_divide(F.col("same_airport").cast("double"), F.col("exact_matched")).alias("agreement"),
        )
        out = row if out is None else out.unionByName(row)
    return out
