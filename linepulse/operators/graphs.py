"""Graph algorithms implemented as iterative joins on an edge table with `src` and `dst` columns.

Each runs to convergence, with no iteration limit. Several steps are combined into one Spark plan
before the state is checkpointed, and the same pass counts the rows that have not yet converged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.operators.joins import measured, prepare_for_skew_join
from linepulse.storage.scratch import materialize, materialize_with_aggregate


def get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.select(F.inline(F.array(_edge("src", "dst"), _edge("dst", "src"))))


def _edge(src: str, dst: str) -> Column:
    return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))


def _iterate_until_converged(
    state: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    is_active: Column,
    steps_per_pass: int,
) -> DataFrame:
    while True:
        for _ in range(steps_per_pass):
            state = step_fn(state)
        state, active_count = materialize_with_aggregate(state, F.count_if(is_active))
        if not active_count:
            return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a neighbour with its `component`, the minimum node ID in it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which contract even a long chain into a star in a few iterations.
    Edges always point from the higher node to the lower, and the edge count never grows.
    """
    src = F.col("src")
    dst = F.col("dst")
    min_neighbour = F.col("lowest")

    def get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
        return prepare_for_skew_join(
            edges.groupBy(src.alias(join_key)).agg(F.min(dst).alias("lowest"))
        )

    def contract_edges(edges: DataFrame) -> DataFrame:
        large_star = edges.join(get_min_neighbours(edges, "dst"), "dst", "left").select(
            src,
            F.coalesce(min_neighbour, dst).alias("dst"),
            min_neighbour.isNotNull().alias("moved"),
        )
        return (
            large_star.join(get_min_neighbours(large_star, "src"), "src")
            .select(
                F.when(dst == min_neighbour, src).otherwise(dst).alias("src"),
                min_neighbour.alias("dst"),
                (F.col("moved") | (dst != min_neighbour)).alias("moved"),
            )
            .groupBy("src", "dst")
            .agg(F.bool_or("moved").alias("moved"))
        )

    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")
    )
    stars = _iterate_until_converged(
        oriented_edges, contract_edges, F.col("moved"), steps_per_pass=1
    )
    members = stars.select(
        F.explode(F.array(src, dst)).alias("node"), dst.alias("component")
    )
    return members.distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, with transitions proportional to edge `weight`.

    A random walk starts at every node and continues with probability `damping`, ending at dangling
    nodes. A node's score is its fraction of all expected visits. Iteration stops once no node gains
    more than `tolerance` visits in a step, which bounds the relative error of each node's total.
    """
    out_weights = prepare_for_skew_join(
        edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    )
    normalized_edges = edges.join(out_weights, "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("outgoing")).alias("flow")
    )
    nodes = get_nodes(edges)
    # Zero-flow self-loops carry each node's accumulated visits into the next iteration.
    self_loops = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0)
    )
    transitions = measured(normalized_edges.union(self_loops))

    inflow = F.sum(F.col("walkers") * F.col("flow"))
    previous_visits = F.sum(F.when(F.col("flow") == 0, F.col("visits")))
    join_condition = F.col("node") == F.col("src")
    dst_node = F.col("dst").alias("node")
    agg_exprs = (inflow.alias("walkers"), (previous_visits + inflow).alias("visits"))
    initial_state = nodes.withColumns({"walkers": F.lit(1.0), "visits": F.lit(1.0)})
    final_state = _iterate_until_converged(
        initial_state,
        lambda state: state.join(transitions, join_condition)
        .groupBy(dst_node)
        .agg(*agg_exprs),
        F.col("walkers") > tolerance,
        steps_per_pass=10,
    )
    total_visits = final_state.agg(F.sum("visits")).first()[0]
    return final_state.select(
        "node", (F.col("visits") / F.lit(total_visits)).alias("score")
    )


def propagate_to_neighbours(
    level: DataFrame, arcs: DataFrame, value_col: str
) -> DataFrame:
    """For each `source` and `node`, sum `value_col` over the node's neighbours in `level`."""
    messages = level.join(arcs, F.col("node") == F.col("src"))
    return messages.groupBy("source", F.col("dst").alias("node")).agg(
        F.sum(value_col).alias(value_col)
    )


def breadth_first_levels(arcs: DataFrame, sources: DataFrame) -> list[DataFrame]:
    """Return the (`source`, `node`) pairs at each BFS depth, with shortest-path counts in `paths`.

    `arcs` must be symmetric. A neighbour is then unvisited unless it is in one of the last two
    levels, so each step processes only the frontier rather than the full visited set.
    """
    initial_level = sources.withColumns({"source": F.col("node"), "paths": F.lit(1.0)})
    levels = [materialize(initial_level.repartition("node"))]
    null_paths = F.lit(None).cast("double")
    while True:
        neighbours = levels[-1].join(arcs, F.col("node") == F.col("src"))
        visited = reduce(
            DataFrame.union, (level.select("source", "node") for level in levels[-2:])
        )
        candidates = (
            visited.withColumn("paths", null_paths)
            .union(neighbours.select("source", "dst", "paths"))
            .groupBy("source", "node")
            .agg(
                F.sum("paths").alias("paths"),
                F.every(F.col("paths").isNotNull()).alias("new"),
            )
        )
        level, row_count = materialize_with_aggregate(
            candidates.filter("new").drop("new"), F.count("*")
        )
        if not row_count:
            return levels
        levels.append(level)


def shortest_paths(
    edges: DataFrame, origins: DataFrame, steps_per_pass: int = 10
) -> DataFrame:
    """Find the minimum `cost` from each `origin` to each reachable `node`.

    Ties are broken by the fewest `links`. Edge costs must be non-negative. Each step extends only
    the paths that improved in the previous step.
    """
    weighted_edges = edges.select(
        "src", "dst", F.col("cost").alias("step_cost"), F.lit(1).alias("step")
    )
    origin = F.col("origin")
    nodes = get_nodes(edges).union(origins.select(origin)).distinct()
    self_loops = nodes.select("node", "node", F.lit(0), F.lit(0))
    transitions = measured(weighted_edges.union(self_loops))

    hops = F.col("step")
    join_condition = (F.col("node") == F.col("src")) & (F.col("improved") | (hops == 0))
    candidate_path = F.struct(
        (F.col("cost") + F.col("step_cost")).alias("cost"),
        (F.col("links") + hops).alias("links"),
        (hops == 1).alias("improved"),
    )
    dst_node = F.col("dst").alias("node")
    best_path = F.min(candidate_path).alias("best")

    def relax(state: DataFrame) -> DataFrame:
        relaxed_df = (
            state.join(transitions, join_condition)
            .groupBy(origin, dst_node)
            .agg(best_path)
        )
        return relaxed_df.select("origin", "node", "best.*")

    initial_state = origins.select(origin).withColumns(
        {
            "node": origin,
            "cost": F.lit(0).cast("long"),
            "links": F.lit(0),
            "improved": F.lit(True),
        }
    )
    return _iterate_until_converged(
        initial_state, relax, F.col("improved"), steps_per_pass
    ).drop("improved")
