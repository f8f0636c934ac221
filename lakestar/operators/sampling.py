"""Layout-independent sampling.

``DataFrame.sample`` decides per row with a per-partition random stream, so
its result changes when the data is laid out differently.  These samplers
decide with a seeded hash of the row's identity (or of its group's key), so
the same rows are kept on any cluster, on rerun, and copies of a row or all
rows of a group go together.  Each is a plain filter: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def unit_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_SCALE)


def bernoulli_by_key(df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its key and the seed."""
    return df.where(unit_hash(seed, key_cols) < F.lit(fraction))


def cluster_sample(df: DataFrame, group_cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep whole groups with probability ``fraction``; rows with a NULL group key are never kept."""
    present = F.lit(True)
    for c in group_cols:
        present = present & F.col(c).isNotNull()
    return df.where(present & (unit_hash(seed, group_cols) < F.lit(fraction)))
