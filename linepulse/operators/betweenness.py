"""Betweenness centrality for undirected, unweighted graphs.

Follows Brandes, "A Faster Algorithm for Betweenness Centrality" (2001), with sampled sources as in
Brandes and Pich, "Centrality Estimation in Large Networks" (2007).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators.graphs import (
    symmetrize_edges,
    breadth_first_levels,
    propagate_to_neighbours,
)
from linepulse.operators.joins import broadcast_if_small, estimate_size_bytes
from linepulse.storage.scratch import materialize, materialize_with_aggregate


def betweenness(
    edges: DataFrame, max_error: float = 0.03, failure_prob: float = 1e-3
) -> DataFrame:
    """Return the degree (`neighbours`) and normalized `betweenness` centrality of each `node`.

    Samples enough sources that, by Hoeffding's bound, all estimates are within `max_error` with
    probability at least 1 - `failure_prob`. The result is exact if the sample covers every node.
    """
    arcs = symmetrize_edges(edges.filter(F.col("src") != F.col("dst"))).distinct()
    arcs, size_bytes = materialize_with_aggregate(arcs, estimate_size_bytes(arcs))
    nodes = arcs.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("neighbours")
    )
    node_count = nodes.count()
    if node_count < 3:
        return nodes.withColumn("betweenness", F.lit(0.0))

    value_range = node_count / (node_count - 1)
    sample_size = math.ceil(
        math.log(2 * node_count / failure_prob) / 2 * (value_range / max_error) ** 2
    )
    sources = nodes.select("node")
    if sample_size < node_count:
        sources = sources.orderBy(F.xxhash64("node"), "node").limit(sample_size)
    dependencies = _accumulate_dependencies(
        broadcast_if_small(arcs, size_bytes), sources
    )
    totals = dependencies.groupBy("node").agg(F.sum("through").alias("through"))

    scale = value_range / (min(sample_size, node_count) * (node_count - 2))
    estimate = F.least(F.coalesce("through", F.lit(0.0)) * scale, F.lit(1.0))
    return (
        nodes.join(totals, "node", "left")
        .withColumn("betweenness", estimate)
        .drop("through")
    )


def _accumulate_dependencies(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the Brandes dependency (`through`) per source and node, deepest BFS level first."""
    levels = breadth_first_levels(arcs, sources)
    accumulated = [levels[-1].withColumn("through", F.lit(0.0))]
    for level in reversed(levels[1:-1]):
        contributions = accumulated[-1].withColumn(
            "owed", (1 + F.col("through")) / F.col("paths")
        )
        joined_df = level.join(
            propagate_to_neighbours(contributions, arcs, "owed"),
            ["source", "node"],
            "left",
        )
        dependency = F.col("paths") * F.coalesce("owed", F.lit(0.0))
        accumulated.append(
            materialize(joined_df.withColumn("through", dependency).drop("owed"))
        )
    return reduce(DataFrame.unionByName, accumulated)
