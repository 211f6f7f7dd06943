"""K-means on standardised features, with no empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.values import finite


def with_cluster(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    seed: int = 1,
    num_partitions: int = 8,
) -> DataFrame:
    """Add each row's `cluster` index. The input is scanned many times, so materialize it first.

    Produces `num_clusters` clusters, capped at the number of distinct points, with every row
    assigned to its nearest centroid. The result is independent of the input partitioning, because
    the data is always repartitioned into `num_partitions` for fitting.
    """
    points = df.withColumn("_point", _standardize_features(df, features))
    distinct_count = points.select("_point").distinct().count()
    k = min(num_clusters, distinct_count)
    if k < 2:
        return df.withColumn("cluster", F.lit(0))

    # MLlib samples initial centroids per partition, so make partitioning and order deterministic.
    rounded_point = F.transform("_point", lambda value: F.round(value, 9))
    train_df = points.repartition(num_partitions, rounded_point).sortWithinPartitions(
        rounded_point
    )
    model = KMeans(k=k, featuresCol="_point", seed=seed, tol=0.0, maxIter=100).fit(
        train_df
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # MLlib may stop early or leave a cluster empty. Continue Lloyd's algorithm until convergence,
    # reseeding an empty cluster with the point farthest from its centroid.
    while True:
        assigned_df = points.withColumn("_nearest", _nearest(centroids))
        means = F.array(*(F.avg(F.col("_point")[i]) for i in range(len(features))))
        farthest = F.max(F.struct("_nearest.distance", "_point"))
        cluster_stats = sorted(
            assigned_df.groupBy("_nearest.cluster").agg(means, farthest).collect()
        )
        new_centroids = [mean for _, mean, _ in cluster_stats]
        if len(new_centroids) < k:
            new_centroids.append(
                max(outlier for _, _, outlier in cluster_stats)["_point"]
            )
        elif np.allclose(new_centroids, centroids, rtol=0, atol=1e-9):
            return assigned_df.select(*df.columns, "_nearest.cluster")
        centroids = new_centroids


def _standardize_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features scaled to zero mean and unit variance; constant features become 0."""

    def mean_and_stddev(name: str) -> Column:
        return F.struct(
            F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        )

    stats = df.agg(*map(mean_and_stddev, features)).first()
    z_scores = (
        F.try_divide(F.col(name) - F.lit(mean), F.lit(stddev))
        for name, (mean, stddev) in zip(features, stats)
    )
    return F.array(*(F.coalesce(finite(value), F.lit(0.0)) for value in z_scores))


def _nearest(centroids: Sequence[Sequence[float]]) -> Column:
    def build_candidate(index: int, centroid: Sequence[float]) -> Column:
        squared_distance = sum(
            (F.col("_point")[i] - value) ** 2 for i, value in enumerate(centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(index).alias("cluster")
        )

    return F.array_min(
        F.array(*(build_candidate(*pair) for pair in enumerate(centroids)))
    )
