"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task
  keeps a fixed-size register array per group and only the registers are
  shuffled, so copies never inflate the estimate and memory per group is
  constant however many rows it has.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``):
  the returned value is an observed value whose rank is within
  ``n / accuracy`` of the target rank.
* Heavy hitters count each key with map-side partial aggregation and keep the
  keys above a support threshold of the total; the counts are exact, which is
  within any additive error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.operators.relational import attach_totals

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (rank error <= n / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str, rsd: float = DISTINCT_RSD
) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(value_col, rsd).cast("long").alias(out_col))


def approx_quantiles_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[tuple[str, float]],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group with at least one value: ``n`` and one observed value per quantile."""
    qs = [q for _, q in quantiles]
    agg = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value_col, qs, accuracy).alias("_q"))
    )
    value_type = df.schema[value_col].dataType.simpleString()
    return agg.select(
        *group_cols,
        F.col("n").cast("long"),
        *[F.col("_q")[i].cast(value_type).alias(name) for i, (name, _) in enumerate(quantiles)],
    )


def heavy_hitters(df: DataFrame, key_cols: Sequence[str], support: float, out_col: str) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their row counts."""
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(out_col))
    total = counts.agg(F.sum(out_col).alias("_total"))
    return (
        attach_totals(counts, total)
        .where(F.col(out_col) >= F.lit(support) * F.col("_total"))
        .select(*key_cols, F.col(out_col).cast("long"))
    )
