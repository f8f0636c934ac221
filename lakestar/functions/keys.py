"""Content-hash surrogate keys.

Dimension keys are MD5 hex digests of the natural key, so the same natural key
gets the same surrogate key in every run and on every cluster, and keys made by
different monthly batches never clash.  Each part is written as
``<length>:<value>`` so that ``('AA', '12')`` and ``('AA1', '2')`` differ; a
NULL part is written as ``-`` (no length prefix), distinct from any value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.functions.columns import col


def _encoded(part: str | Column) -> Column:
    s = col(part).cast("string")
    # Looking up the digits of a usual length takes less time than writing the number for every row.
    digits = F.get(F.split(F.lit(" ".join(map(str, range(100)))), " "), F.length(s))
    return F.coalesce(F.concat(F.coalesce(digits, F.length(s).cast("string")), F.lit(":"), s), F.lit("-"))


def surrogate_key(*parts: str | Column, plain: bool = False) -> Column:
    """32-character lower-case hex MD5 of the natural key.

    ``plain=True`` hashes the bare concatenation instead (any NULL part gives a
    NULL key), for compatibility with keys made that way.
    """
    if plain:
        return F.md5(F.concat(*[col(p).cast("string") for p in parts]))
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(_encoded(p))
    return F.md5(F.concat(*pieces))
