"""Whole-table profiling as distributed aggregates.

Nothing here collects rows: each profile is one or two grouped aggregates whose
output is as small as the profile itself.  Exact quantiles use a value
histogram -- ``(group, value) -> count`` computed with partial aggregation --
and a two-level prefix sum over it (buckets of values from approximate
quantiles, then values within a bucket), so neither a group's raw values nor
all of its distinct values ever sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.operators.relational import attach_totals


def unpivot_values(df: DataFrame, cols: Sequence[str], value_type: str, name_col: str = "column_name") -> DataFrame:
    """Long form ``(column_name, value)`` of the listed columns (cast to ``value_type``)."""
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], list(cols), name_col, "value"
    )


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``has_nulls`` (also when all are NULL) and ``null_pct`` (0-100)."""
    cols = list(cols or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = agg.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, nulls)")
    return long.select(
        "column_name",
        (F.col("nulls") > 0).alias("has_nulls"),
        F.try_divide(F.col("nulls") * 100.0, F.col("_rows")).alias("null_pct"),
    )


def row_digest(cols: Sequence[str]) -> Column:
    """128 bits that stand for a row's values, NULL told from every value.

    Equal rows have equal digests; among a billion different ones, two are alike with a probability below 1e-20.
    """
    cells = [c for name in cols for c in (F.col(name), F.isnull(name))]
    return F.struct(F.xxhash64(F.lit(1), *cells).alias("a"), F.xxhash64(F.lit(2), *cells).alias("b"))


def row_variants(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """``(identity, _digest) -> _n``: how often each distinct row of an identity occurs.

    Only the identity and a digest of the row are shuffled, however wide the table is.
    """
    return df.groupBy(*key_cols, row_digest(df.columns).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_identities(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Identities occurring in more than one row: ``occurrences`` and ``identical``.

    ``identical`` is true when all rows of the identity are equal in every
    column (NULLs equal).  Rows are first grouped by identity and digest, so the
    second aggregate sees one row per distinct variant.
    """
    per_key = row_variants(df, key_cols).groupBy(*key_cols).agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("_variants")
    )
    return per_key.where(F.col("occurrences") > 1).select(
        *key_cols, F.col("occurrences").cast("long"), (F.col("_variants") == 1).alias("identical")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def value_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``(group, value) -> _c`` counts of the non-NULL values (partial aggregation map-side)."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[tuple[str, float]],
    buckets: int = 32,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For ``n`` non-NULL values sorted ascending, quantile ``q`` sits at position
    ``q*(n-1)`` (from 0) and is interpolated between the two neighbouring
    values.  Returns one row per group with a column per named quantile and the
    count ``_n``.
    """
    return histogram_quantiles(value_histogram(df, group_cols, value_col), group_cols, value_col, quantiles, buckets)


def histogram_quantiles(
    hist: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[tuple[str, float]],
    buckets: int = 32,
) -> DataFrame:
    """Exact quantiles from a ``(group, value, _c)`` histogram (see :func:`exact_quantiles`).

    The order statistics come from a distributed prefix sum over the
    histogram, in two levels: approximate quantiles split each group's distinct
    values into ``buckets`` ordered ranges; cumulative counts are taken first
    across the (few) buckets of a group, then within each bucket.  No task ever
    holds more than one bucket of one group's distinct values.
    """
    g = list(group_cols)
    hist = hist.select(*g, value_col, "_c")
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*g).agg(F.percentile_approx(value_col, cuts, 1000).alias("_bounds"))
    hist = _null_safe_join(hist, bounds, g).withColumn(
        "_b", F.size(F.filter("_bounds", lambda x: x < F.col(value_col)))
    ).drop("_bounds")
    per_bucket = hist.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    across = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.select(
        *g, "_b",
        (F.sum("_bc").over(across) - F.col("_bc")).alias("_before"),
        F.sum("_bc").over(Window.partitionBy(*g)).alias("_n"),
    )
    hist = _null_safe_join(hist, per_bucket, [*g, "_b"])
    within = Window.partitionBy(*g, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
    aggs: list[Column] = [F.max("_n").alias("_n")]
    for name, q in quantiles:
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col(value_col))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col(value_col))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
    res = hist.groupBy(*g).agg(*aggs)
    out = [*g, "_n"]
    for name, _ in quantiles:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo.cast("double") + (hi.cast("double") - lo.cast("double")) * frac).alias(name))
    return res.select(*out)


def histogram_moments(hist: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """count, mean, sample deviation, min and max per group from a ``(group, value, _c)`` histogram.

    The deviation is a second pass over the (small) histogram around the mean,
    which keeps it as accurate as a two-pass computation over the raw values.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    first = hist.groupBy(*g).agg(
        F.sum("_c").alias("count"),
        (F.sum(v * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min(value_col).cast("double").alias("min"),
        F.max(value_col).cast("double").alias("max"),
    )
    spread = (
        _null_safe_join(hist.select(*g, value_col, "_c"), first.select(*g, "mean", "count"), g)
        .groupBy(*g)
        .agg(F.sum(F.col("_c") * (v - F.col("mean")) * (v - F.col("mean"))).alias("_ss"))
    )
    res = _null_safe_join(first, spread, g)
    return res.select(
        *g, F.col("count").cast("long"), "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
        "min", "max",
    )


def numeric_profile(df: DataFrame, cols: Sequence[str] | dict[str, Column]) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max per numeric column.

    ``cols`` may map output names to expressions (for derived columns).  All
    statistics come from one value histogram, so the input is read once.
    """
    exprs = cols if isinstance(cols, dict) else {c: F.col(c) for c in cols}
    wide = df.select(*[e.cast("double").alias(n) for n, e in exprs.items()])
    long = wide.unpivot([], list(exprs), "column_name", "value")
    hist = value_histogram(long, ["column_name"], "value")
    names = df.sparkSession.createDataFrame([(n,) for n in exprs], "column_name string")
    moments = histogram_moments(hist, ["column_name"], "value")
    qs = histogram_quantiles(hist, ["column_name"], "value", [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)])
    res = names.join(moments, "column_name", "left").join(qs.drop("_n"), "column_name", "left")
    return res.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, rows holding each non-NULL value and their share of the non-NULL rows."""
    long = unpivot_values(df, cols, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_total"))
    return attach_totals(counts, totals, on=["column_name"]).select(
        "column_name", "value", F.col("rows").cast("long"), (F.col("rows") / F.col("_total")).alias("share")
    )


def cumulative_funnel(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left after each successive filter: one aggregate of cumulative ``count_if``."""
    aggs = []
    cond = F.lit(True)
    for i, (_, pred) in enumerate(steps):
        cond = cond & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"_s{i}"))
    agg = df.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{name}', _s{i}" for i, (name, _) in enumerate(steps))
    return agg.selectExpr(f"stack({len(steps)}, {stack}) as (step, step_name, rows)").select(
        F.col("step").cast("int"), "step_name", F.col("rows").cast("long")
    )
