"""Flights grouped by who is on board."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.columns import UNKNOWN

AGES, VISAS = (0, 1, 2, 3, 4, 5, 9), (1, 2, 3)

#: Share of flights that may lie nearer to another segment's centre than to their own.
ASTRAY = 0.01


def flight_mixes(loaded: DataFrame) -> DataFrame:
    """Per flight: visitors, and the shares of each age band and visa purpose among them."""
    named = loaded.where((F.col("airline") != UNKNOWN) & (F.col("flight_number") != UNKNOWN))
    groups = [F.col("age_id") == a for a in AGES] + [F.col("visa_id") == v for v in VISAS]
    counts = [F.count_if(g) for g in groups]
    return named.groupBy("arrival_date", "airline", "flight_number", "port_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.array(*(c / F.count(F.lit(1)) for c in counts)).alias("mix")
    )


def _distance(mix: Column, centre: list[float]) -> Column:
    return sum(((mix[i] - F.lit(c)) ** 2 for i, c in enumerate(centre)), F.lit(0.0))


def segment_flights(loaded: DataFrame, k: int = 7, seeds: tuple[int, ...] = (1, 2, 3), max_iter: int = 300) -> DataFrame:
    """Flights with their mix and ``segment``, 0 to k - 1, found by k-means over all flights.

    Equal mixes are fitted once, weighted by their flights; up to ``k`` different ones are a segment each.  A result
    counts only if all segments have flights and at most ``ASTRAY`` of the flights lie nearer to the mean of another
    segment; the next seed is tried otherwise, and after the last one that is an error.
    """
    flights = flight_mixes(loaded)
    mixes = flights.groupBy("mix").agg(F.count(F.lit(1)).cast("double").alias("flights")).withColumn("features", array_to_vector("mix"))
    mixes = mixes.persist()
    try:
        few = [r.mix for r in mixes.select("mix").limit(k + 1).collect()]
        if len(few) <= k:
            number = F.array_position(F.array(*(F.array(*map(F.lit, mix)) for mix in few)), F.col("mix")) if few else F.lit(1)
            return flights.withColumn("segment", (number - 1).cast("int"))
        for seed in seeds:
            fit = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, weightCol="flights", featuresCol="features", predictionCol="segment")
            model = fit.fit(mixes)
            own = model.transform(mixes)
            weighted = [F.sum(F.col("mix")[i] * F.col("flights")) / F.sum("flights") for i in range(len(AGES) + len(VISAS))]
            centres = {r.segment: r.centre for r in own.groupBy("segment").agg(F.array(*weighted).alias("centre")).collect()}  # k rows
            if len(centres) == k and _astray(own, centres) <= ASTRAY:
                return model.transform(flights.withColumn("features", array_to_vector("mix"))).drop("features")
    finally:
        mixes.unpersist()
    raise RuntimeError(f"no grouping of flights into {k} segments has settled after {max_iter} iterations with any of {len(seeds)} seeds")


def _astray(own: DataFrame, centres: dict[int, list[float]]) -> float:
    """Share of the flights that lie nearer to another segment's centre."""
    mix = F.col("mix")
    nearest = F.least(*(_distance(mix, c) for c in centres.values()))
    mine = F.coalesce(*(F.when(F.col("segment") == s, _distance(mix, c)) for s, c in centres.items()))
    far = F.when(mine > nearest + 1e-12, F.col("flights")).otherwise(0.0)
    return own.agg(F.sum(far) / F.sum("flights")).first()[0]
