"""Ordinal bands for age, length of stay and city population.

Each band is an id (ordered code) plus a label.  The bounds and labels are the
business rules of the arrivals model and must stay exactly as written here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.functions.columns import col, map_labels

# Age bands: (upper bound inclusive, id); id 9 is unknown (NULL or 0 years),
# anything above the last bound is 5.
AGE_BOUNDS = [(7, 0), (22, 1), (38, 2), (54, 3), (75, 4)]
AGE_LABELS = {
    0: "Preschool (-7)",
    1: "Gen Z (7-22)",
    2: "Millennial (23-38)",
    3: "Gen X (40-54)",
    4: "Boomer (55-75)",
    5: "Senior (>75)",
    9: "UNKNOWN",
}

# Stay bands over the number of days between arrival and departure.
STAY_BOUNDS = [(1, 0), (7, 1), (30, 2)]
STAY_LABELS = {
    0: "1 day",
    1: "2-7 days",
    2: "8-30 days",
    3: ">30 days",
    4: "not departed",
    9: "UNKNOWN",
}

# City size bands; only the first bound is strict (< 200000).
SIZE_LABELS = {
    0: "small (50K - 200K)",
    1: "medium (200K - 500K)",
    2: "large (500K - 1,5M)",
    3: "very large (> 1,5M)",
}


def age_band(age: str | Column) -> Column:
    """Band of an integer age: NULL or 0 gives 9; <=7 0; <=22 1; <=38 2; <=54 3; <=75 4; else 5."""
    a = col(age)
    expr = F.when(a.isNull() | (a == 0), F.lit(9))
    for bound, band in AGE_BOUNDS:
        expr = expr.when(a <= bound, F.lit(band))
    return expr.otherwise(F.lit(5))


def stay_band(arrdate: str | Column, depdate: str | Column) -> Column:
    """Band of a stay from the raw day numbers (before truncation).

    No arrival (NULL or day 0) gives 9; no departure (NULL or day 0) gives 4;
    then the difference in days: <=1 0; <=7 1; <=30 2; else 3.
    """
    a, d = col(arrdate), col(depdate)
    diff = d - a
    expr = F.when(a.isNull() | (a == 0), F.lit(9)).when(d.isNull() | (d == 0), F.lit(4))
    for bound, band in STAY_BOUNDS:
        expr = expr.when(diff <= bound, F.lit(band))
    return expr.otherwise(F.lit(3))


def population_band(population: str | Column) -> Column:
    """<200000 0; <=500000 1; <=1500000 2; else 3; NULL stays NULL."""
    p = col(population)
    return (
        F.when(p.isNull(), F.lit(None).cast("int"))
        .when(p < 200000, F.lit(0))
        .when(p <= 500000, F.lit(1))
        .when(p <= 1500000, F.lit(2))
        .otherwise(F.lit(3))
    )


def age_label(age_id: str | Column) -> Column:
    return map_labels(age_id, AGE_LABELS)


def stay_label(stay_id: str | Column) -> Column:
    return map_labels(stay_id, STAY_LABELS)


def size_label(size_id: str | Column) -> Column:
    return map_labels(size_id, SIZE_LABELS)
