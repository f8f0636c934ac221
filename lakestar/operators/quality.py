"""Declarative quality checks that report instead of raising.

A table's checks compile to one aggregate for the not-empty and not-NULL
checks, one grouped count per uniqueness check (partial aggregation before the
shuffle, so a hot key costs nothing extra) and one anti join per foreign key.
Uniqueness is counted over 128-bit digests of the keys, so a key of many or long
columns is not shuffled itself; equal keys have equal digests and never go unseen.
The result is a small report DataFrame with one row per check:

    table_name, check_name, column_name, violations, passed

``column_name`` lists the checked columns joined with ``,`` (NULL for the
not-empty check).  :func:`require_passed` raises when any check failed, which
is what the publishing gate uses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.operators.profiling import row_digest
from lakestar.sources.lake import Check

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class CheckFailed(ValueError):
    """Raised by :func:`require_passed` when a table fails a declared check."""


def not_empty() -> Check:
    return Check("not_empty")


def not_null(*cols: str) -> list[Check]:
    return [Check("not_null", (c,)) for c in cols]


def unique(*cols: str) -> Check:
    return Check("unique", tuple(cols))


def foreign_key(cols: str | Sequence[str], parent: str, parent_cols: str | Sequence[str] | None = None) -> Check:
    cols_t = (cols,) if isinstance(cols, str) else tuple(cols)
    if parent_cols is None:
        pcols = cols_t
    else:
        pcols = (parent_cols,) if isinstance(parent_cols, str) else tuple(parent_cols)
    return Check("foreign_key", cols_t, parent, pcols)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    table_name: str,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return the report (lazy)."""
    parents = parents or {}
    parts: list[DataFrame] = []

    simple = [c for c in checks if c.kind in ("not_empty", "not_null")]
    if simple:
        aggs = []
        for i, c in enumerate(simple):
            if c.kind == "not_empty":
                aggs.append(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias(f"v{i}"))
            else:
                aggs.append(F.count_if(F.col(c.columns[0]).isNull()).cast("long").alias(f"v{i}"))
        agg = df.agg(*aggs)
        stack = ", ".join(
            f"'{c.kind}', {('NULL' if not c.columns else repr(','.join(c.columns)))}, v{i}" for i, c in enumerate(simple)
        )
        parts.append(
            agg.selectExpr(f"stack({len(simple)}, {stack}) as (check_name, column_name, violations)")
        )

    for c in checks:
        if c.kind == "unique":
            dup = (
                df.select(row_digest(c.columns).alias("_key"))
                .groupBy("_key.a", "_key.b")
                .agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))
            )
            parts.append(
                dup.select(F.lit("unique").alias("check_name"), F.lit(",".join(c.columns)).alias("column_name"), "violations")
            )
        elif c.kind == "foreign_key":
            if c.parent not in parents:
                raise KeyError(f"{table_name}: no parent table {c.parent!r} for a foreign key check")
            parent = parents[c.parent].select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(c.parent_columns)])
            # Child keys are counted first, so the anti join sees each key once;
            # a NULL child key matches no parent and counts as a violation.
            keys = df.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_rows"))
            cond = [keys[col] == parent[f"_p{i}"] for i, col in enumerate(c.columns)]
            orphans = keys.join(parent, cond, "left_anti")
            parts.append(
                orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations")).select(
                    F.lit("foreign_key").alias("check_name"),
                    F.lit(",".join(c.columns)).alias("column_name"),
                    "violations",
                )
            )
        elif c.kind not in ("not_empty", "not_null"):
            raise ValueError(f"unknown check kind {c.kind!r}")

    if not parts:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        F.lit(table_name).alias("table_name"),
        F.col("check_name"),
        F.col("column_name").cast("string"),
        F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("passed"),
    )


def require_passed(report: DataFrame) -> list:
    """Collect a (small, one row per check) report; raise if any check failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        desc = "; ".join(f"{r['table_name']}.{r['check_name']}({r['column_name']})={r['violations']}" for r in failed)
        raise CheckFailed(desc)
    return rows
