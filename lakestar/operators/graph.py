"""Following chains of links (alias -> target) to their end, to any depth.

Each round joins the walkers still in progress with the link table (one
equi-join) and moves them one link further; walkers that reach a code that is
not an alias, a code that is unknown, or a code they already visited stop.
The number of rounds is the longest chain, and never more than the number of
links, so the loop always ends.  Finished walkers are written out with
``checkpoint()`` every few rounds, which cuts the lineage and keeps progress
on the shared checkpoint folder if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Resolve every alias to its final code.

    ``nodes``: one row per known code, ``(code, target)`` with ``target`` NULL
    for codes that are not aliases.  Returns ``(code, final_code, hops)`` for
    every alias: ``final_code`` is the first non-alias code reached, or NULL
    when the chain reaches an unknown code or loops; ``hops`` counts the
    distinct links walked.
    """
    links = nodes.where(F.col("target").isNotNull())
    table = nodes.select(F.col("code").alias("_at"), F.col("target").alias("_next"), F.lit(True).alias("_known"))
    walkers = links.select(
        "code",
        F.col("target").alias("current"),
        F.lit(1).alias("hops"),
        F.array(F.col("code")).alias("visited"),
    )
    done: DataFrame | None = None
    rounds = 0
    while True:
        step = walkers.join(table, walkers["current"] == table["_at"], "left")
        unknown = F.col("_known").isNull()
        looped = F.array_contains("visited", F.col("current"))
        terminal = F.col("_known") & F.col("_next").isNull()
        finished = step.where(unknown | looped | terminal).select(
            "code",
            F.when(terminal & ~looped, F.col("current")).alias("final_code"),
            F.col("hops").cast("int"),
        )
        done = finished if done is None else done.unionByName(finished)
        walkers = step.where(~(unknown | looped | terminal)).select(
            "code",
            F.col("_next").alias("current"),
            (F.col("hops") + 1).alias("hops"),
            F.array_append("visited", F.col("current")).alias("visited"),
        )
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            walkers = walkers.checkpoint()
            done = done.checkpoint()
        if walkers.isEmpty():
            break
    return done
