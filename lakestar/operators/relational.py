"""Joins, top-k, ranking and insert-only extension.

Lookups are broadcast behind a size check: a lookup is broadcast when its
measured row count is below a bound, and joined by shuffle otherwise.  The few
unconditional broadcasts elsewhere are of tables bounded by construction (k
cluster rows, n stop words, one row per monthly file, the fixed-size state list
and code lists) and say so where they happen.  Tables that grow with the data
(airports, dimensions) are never hinted; adaptive execution may still
broadcast them at run time when their measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast (a few MB for the lookups'
# widths; the lookups themselves hold hundreds of rows).
BROADCAST_MAX_ROWS = 100_000


class CheckedLookup:
    """A small table kept in memory (or on disk) with its measured row count.

    ``side()`` returns the table with a broadcast hint when the count is under
    the bound, or the plain table otherwise.  The count is taken once; the
    persisted copy is rebuilt from lineage if an executor holding it is lost.
    """

    def __init__(self, df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS):
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = self.df.count()
        self.max_rows = max_rows

    @property
    def small(self) -> bool:
        return self.rows <= self.max_rows

    def side(self, *cols: str | Column) -> DataFrame:
        df = self.df.select(*cols) if cols else self.df
        return F.broadcast(df) if self.small else df

    def unpersist(self) -> None:
        self.df.unpersist()


def prefixed(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column except ``keep`` to ``prefix + name``."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Keep the first ``n`` rows per group under a total order.

    ``ties=False`` numbers rows 1..n (``row_number``); ``ties=True`` uses
    ``rank`` so that tied rows share a rank and all tied rows are kept.  The
    filter on the rank lets Spark insert a partial group limit before the
    shuffle, so only the top rows of each map task are exchanged, even when one
    group holds most of the data.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= n)


def best_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column]) -> DataFrame:
    """The single first row per group under a total order."""
    return top_n_per_group(df, group_cols, order_cols, 1, rank_col="_best").drop("_best")


def new_keys(candidates: DataFrame, existing: DataFrame, key_cols: Sequence[str], first: str | None = None) -> DataFrame:
    """Distinct key tuples of ``candidates`` that ``existing`` lacks (NULL-safe), each with its least value of ``first``."""
    keys = candidates.groupBy(*key_cols).agg(F.min(first).alias(first)) if first else candidates.select(*key_cols).distinct()
    old = existing.select(*[F.col(c).alias(f"_old_{c}") for c in key_cols])
    cond = [keys[c].eqNullSafe(old[f"_old_{c}"]) for c in key_cols]
    return keys.join(old, cond, "left_anti")


def attach_totals(df: DataFrame, totals: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Attach aggregate columns of ``totals`` to every row of ``df``.

    With ``on``, ``totals`` holds one row per group (a small aggregate) and is
    broadcast-joined on the group columns.  Without, ``totals`` is a one-row
    aggregate whose columns become scalar subqueries: computed once, used as
    constants, no join.
    """
    if on:
        return df.join(F.broadcast(totals), list(on), "left")
    return df.select("*", *[totals.select(c).scalar().alias(c) for c in totals.columns])
