"""Cluster routes by speed and punctuality, so that each can be compared with similar routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.functions.values import share
from linepulse.operators.clustering import with_cluster
from linepulse.operators.joins import broadcast_if_small
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.storage.scratch import materialize

_INPUT_COLUMNS = ("route_id", "speed", "lateness")


def cluster_routes(positions: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each route's features and `cluster_id`, the minimum `route_id` in its cluster."""
    route_features = materialize(
        positions.dropna(subset=_INPUT_COLUMNS)
        .groupBy("route_id")
        .agg(
            F.avg("speed").alias("mean_speed"),
            F.avg("lateness").alias("mean_lateness"),
            share(F.col("lateness") > vehicles.LATE_THRESHOLD_SECONDS).alias(
                "late_share"
            ),
        )
    )
    clustered_df = with_cluster(
        route_features, route_features.columns[1:], num_clusters
    )
    cluster_ids = clustered_df.groupBy("cluster").agg(
        F.min("route_id").alias("cluster_id")
    )
    return clustered_df.join(broadcast_if_small(cluster_ids), "cluster").drop("cluster")


@query
def route_performance_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by speed and punctuality."""
    return cluster_routes(load_positions(spark, data_dir, *_INPUT_COLUMNS))
