"""Scalar Column expressions: text repair, codes, dates and coordinates.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions`` so that they stay inside whole-stage codegen.  All
of them are ANSI-safe: casts use ``try_cast`` and indexing uses
``try_element_at`` so that dirty values turn into NULL instead of failing a
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the day numbers used by the arrival files.
EPOCH = "1960-01-01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(*parts: str | Column, sep: str = " ") -> Column:
    """Trim and lower-case each part and join them with ``sep``.

    Like SQL ``concat`` (not ``concat_ws``): any NULL part gives NULL.
    """
    cleaned = [F.lower(F.trim(col(p))) for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cleaned):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c)
    return F.concat(*pieces)


def join_present(*parts: str | Column, sep: str = " ") -> Column:
    """Join the non-NULL parts with ``sep`` (NULL parts are left out)."""
    return F.concat_ws(sep, *[col(p) for p in parts])


def strip_footnote(c: str | Column) -> Column:
    """Trim; when the result ends in ``]``, keep what precedes the first ``[``.

    ``'Kentucky[E] '`` gives ``'Kentucky'``; the kept part is not trimmed again.
    """
    t = F.trim(col(c))
    return F.when(t.endswith("]"), F.substring_index(t, "[", 1)).otherwise(t)


def region_code(c: str | Column) -> Column:
    """``'US-CA'`` gives ``'CA'``; any region not starting ``US`` gives its first two characters."""
    r = col(c)
    return F.when(r.startswith("US"), r.substr(F.lit(4), F.length(r))).otherwise(r.substr(1, 2))


def replace_literals(c: str | Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Apply literal substring replacements in the given order."""
    out = col(c)
    for search, repl in replacements:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def strip_annotation(c: str | Column) -> Column:
    """Remove whatever follows ``, XX `` (a two-capital state and a space).

    ``'GREEN HARBOR, ME (FERRY)'`` gives ``'GREEN HARBOR, ME'``.
    """
    pattern = r"^(.*, [A-Z]{2}) .*$"
    v = col(c)
    return F.when(v.rlike(pattern), F.regexp_extract(v, pattern, 1)).otherwise(v)


STATE_SUFFIX = r".*, ?[A-Z]{2}$"


def split_place(c: str | Column) -> tuple[Column, Column]:
    """Split ``'NAME, XX'`` at the last comma into trimmed (name, state)."""
    v = col(c)
    state = F.trim(F.substring_index(v, ",", -1))
    name = F.trim(F.regexp_extract(v, r"^(.*),[^,]*$", 1))
    return name, state


def keyword_flag(c: str | Column, word: str) -> Column:
    """Case-insensitive containment as a boolean; NULL stays NULL."""
    return F.lower(col(c)).contains(word.lower())


def encode_ordinal(c: str | Column, labels: Sequence[str]) -> Column:
    """Label to its position in ``labels`` (0-based); unlisted labels give NULL."""
    v = col(c)
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(v == label, F.lit(i)) if expr is None else expr.when(v == label, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def decode_labels(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Code to label; an unlisted code passes through as text."""
    v = col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(v == F.lit(code), F.lit(label)) if expr is None else expr.when(v == F.lit(code), F.lit(label))
    return expr.otherwise(v.cast("string"))


def map_labels(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Code to label; an unlisted code gives NULL."""
    v = col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(v == F.lit(code), F.lit(label)) if expr is None else expr.when(v == F.lit(code), F.lit(label))
    return expr


UNKNOWN = "UNKNOWN"
UNKNOWN_NUMBER = 9999


def fill_text_key(c: str | Column) -> Column:
    """A text natural-key part: NULL becomes ``'UNKNOWN'``, the value is kept as is."""
    return F.coalesce(col(c), F.lit(UNKNOWN))


def fill_number_key(c: str | Column) -> Column:
    """A numeric natural-key part: truncated to int, NULL (or unparsable) becomes 9999."""
    return F.coalesce(col(c).try_cast("int"), F.lit(UNKNOWN_NUMBER))


def epoch_days_to_date(c: str | Column) -> Column:
    """Day number since 1960-01-01 (a double in the files) to a date, truncating."""
    return F.date_add(F.lit(EPOCH).cast("date"), col(c).try_cast("int"))


def weekday_id(d: str | Column) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(col(d))


def month_abbrev(d: str | Column) -> Column:
    return F.date_format(col(d), "MMM")


def weekday_abbrev(d: str | Column) -> Column:
    return F.date_format(col(d), "E")


def is_weekend(d: str | Column) -> Column:
    return F.weekday(col(d)) >= 5


def calendar_attributes(d: str | Column) -> dict[str, Column]:
    """Calendar columns of a date, in the time dimension's order."""
    v = col(d)
    return {
        "year": F.year(v),
        "month_id": F.month(v),
        "day": F.dayofmonth(v),
        "weekday_id": weekday_id(v),
        "month": month_abbrev(v),
        "weekday": weekday_abbrev(v),
        "weekend": is_weekend(v),
    }


def split_coordinates(c: str | Column) -> tuple[Column, Column]:
    """``'lon, lat'`` to two doubles (longitude first); unparsable parts give NULL."""
    parts = F.split(col(c), ",")
    lon = F.trim(F.try_element_at(parts, F.lit(1))).try_cast("double")
    lat = F.trim(F.try_element_at(parts, F.lit(2))).try_cast("double")
    return lon, lat


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def parse_mmddyyyy(c: str | Column) -> Column:
    """An eight-digit ``MMDDYYYY`` text that forms a valid date, else NULL."""
    v = col(c)
    return F.when(v.rlike(r"^[0-9]{8}$"), F.try_to_date(v, "MMddyyyy"))
