"""K-means segments with stable, meaningful cluster ids.

Raw k-means cluster ids depend on initialisation and partitioning, so ids are
renumbered from the fitted centroids: callers pass an ordering of centroids
(for example ascending mean temperature) and get ids 0..k-1 in that order.
Fitting uses ``pyspark.ml`` (distributed Lloyd iterations with k-means||
initialisation); several seeds are tried and the lowest-cost model kept.
Renumbering aggregates the assigned rows per cluster, so no model internals
and nothing row-level reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_assign(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    seeds: Sequence[int] = (1, 2, 3),
    max_iter: int = 100,
    cluster_col: str = "_cluster",
) -> DataFrame:
    """Fit k-means on the unscaled feature columns and assign every row a raw cluster id.

    A fit that still moves after ``max_iter`` iterations is an error.
    """
    data = df.withColumn("_features", array_to_vector(F.array(*[F.col(c).cast("double") for c in feature_cols])))
    data = data.cache()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_features", predictionCol=cluster_col).fit(
            data
        )
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"k-means has not converged after {max_iter} iterations")
        cost = model.summary.trainingCost
        if best is None or cost < best[0] - 1e-9:
            best = (cost, model)
    assigned = best[1].transform(data).drop("_features")
    return assigned


def centroids(df: DataFrame, cluster_col: str, feature_cols: Sequence[str]) -> DataFrame:
    """Members' mean of each feature per raw cluster (k rows)."""
    return df.groupBy(cluster_col).agg(*[F.avg(c).alias(c) for c in feature_cols])


def segment(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    id_col: str,
    order_by,
    seeds: Sequence[int] = (1, 2, 3),
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows and number the clusters by ``order_by(centroid_table)``.

    Returns ``(rows with id_col, centroid table with id_col)``.  ``order_by`` is
    a function of the centroid feature columns (named as ``feature_cols``)
    returning sort expressions.  The centroid table has k rows, so numbering it
    with a global window is a k-row operation.
    """
    assigned = fit_assign(df, feature_cols, k, seeds=seeds)
    cents = centroids(assigned, "_cluster", feature_cols)
    w = Window.orderBy(*order_by(cents))
    ids = cents.withColumn(id_col, (F.row_number().over(w) - 1).cast("int"))
    rows = assigned.join(F.broadcast(ids.select("_cluster", id_col)), "_cluster").drop("_cluster")  # k rows
    return rows, ids.drop("_cluster")
