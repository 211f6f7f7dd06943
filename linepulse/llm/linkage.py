"""Shared near-duplicate search utilities: exact deduplication, tiling and connected components.

Exact duplicates are collapsed into one `node` and compared once. Each group of nodes that needs an
all-pairs comparison is split into shards, and each pair of shards forms a bounded-size tile that
one task processes. A tile emits one row per linked node rather than per pair, so the output stays
small even for large groups of near duplicates. When only the components are needed, tiles between
nodes already known to be connected are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.tables import get_shuffle_partitions, persist_as_table
from linepulse.operators.graphs import connected_components
from linepulse.operators.joins import prepare_for_skew_join

Pairs = tuple[np.ndarray, np.ndarray]


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Group items by `digest` and return one persisted row per `id`.

    Adds `node` (the group's minimum id) and `copies` (the group's size). Items with a null digest
    are treated as unique. Null ids are dropped, and duplicate ids keep the greatest digest.
    """
    payload = F.struct(
        "digest", *(name for name in items.columns if name not in ("id", "digest"))
    )
    valid_items = items.filter(F.col("id").isNotNull())
    items = persist_as_table(
        valid_items.groupBy("id")
        .agg(F.max(payload).alias("facts"))
        .select("id", "facts.*")
    )
    with_digest = items.filter(F.col("digest").isNotNull())
    nodes = with_digest.groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    singletons = items.filter(F.col("digest").isNull()).withColumns(
        {"node": F.col("id"), "copies": F.lit(1)}
    )
    return persist_as_table(
        with_digest.join(prepare_for_skew_join(nodes), "digest").unionByName(singletons)
    )


def _count_shards(
    nodes: DataFrame, group_cols: Sequence[str], load: Column, output_col: str
) -> DataFrame:
    n_shards = F.least(F.ceil(F.sum(load)), F.count("*"))
    return prepare_for_skew_join(
        nodes.groupBy(*group_cols).agg(n_shards.alias(output_col))
    )


def _hash_to_shard(shard_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(shard_count_col))


def _explode_shard_pairs(
    nodes: DataFrame, group_cols: Sequence[str], shard: Column, other_shards: Column
) -> DataFrame:
    """Replicate each row into the tiles that pair its `shard` with each of `other_shards`."""
    other = F.col("other")
    shard_pair = (
        F.least(shard, other).alias("left"),
        F.greatest(shard, other).alias("right"),
    )
    tile_cols = {"tile": F.struct(*group_cols, *shard_pair), "on_left": shard <= other}
    return (
        nodes.withColumn("other", F.explode(other_shards))
        .withColumns(tile_cols)
        .drop("other", "shards")
    )


def assign_tiles(
    nodes: DataFrame, group_cols: Sequence[str], load: Column
) -> DataFrame:
    """Replicate each row for every `tile` it belongs to, with `on_left` marking its side.

    `load` is the fraction of a shard's capacity that a row uses. Any two rows in the same group are
    compared in exactly one tile.
    """
    sharded = nodes.join(
        _count_shards(nodes, group_cols, load, "shards"), list(group_cols)
    )
    all_shards = F.sequence(F.lit(0), F.col("shards") - 1)
    return _explode_shard_pairs(
        sharded, group_cols, _hash_to_shard("shards"), all_shards
    )


def _build_spanning_tiles(sharded: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pair each shard with itself and its binary-tree neighbours (exhaustive up to two shards)."""
    shard = _hash_to_shard("shards")
    neighbours = F.array(F.floor((shard - 1) / 2), shard, 2 * shard + 1, 2 * shard + 2)
    valid_neighbours = F.filter(
        neighbours, lambda neighbour: neighbour.between(0, F.col("shards") - 1)
    )
    return _explode_shard_pairs(sharded, group_cols, shard, valid_neighbours)


def _build_unresolved_tiles(
    sharded: DataFrame, components: DataFrame, group_cols: Sequence[str], load: Column
) -> DataFrame:
    """Build tiles that compare rows outside a group's largest component with the whole group."""
    labelled = persist_as_table(
        sharded.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    largest = (
        labelled.groupBy(*group_cols, "component")
        .count()
        .groupBy(*group_cols)
        .agg(largest)
    )
    labelled = labelled.join(prepare_for_skew_join(largest), list(group_cols))
    is_outside = F.col("component") != F.col("largest")
    outer_shards = _count_shards(
        labelled.filter(is_outside), group_cols, load, "outer_shards"
    )

    # Rows outside the largest component get separate shards, numbered downwards from -1.
    shard = F.when(is_outside, -1 - _hash_to_shard("outer_shards")).otherwise(
        _hash_to_shard("shards")
    )
    other_shards = F.sequence(
        -F.col("outer_shards"), F.when(is_outside, F.col("shards") - 1).otherwise(-1)
    )
    tiles = _explode_shard_pairs(
        labelled.join(outer_shards, list(group_cols)), group_cols, shard, other_shards
    )
    return tiles.drop("component", "largest", "outer_shards")


def find_linked_components(
    nodes: DataFrame,
    group_cols: Sequence[str],
    load: Column,
    search_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `component` of each linked `node`, as if `search_fn` had run on all tiles.

    The first pass uses at most four tiles per row and connects most of a group of near duplicates.
    Links within a component are redundant, so the second pass only searches for rows outside the
    largest component. A group's cost is therefore its size times the number of those rows, rather
    than quadratic in its size.
    """
    sharded = persist_as_table(
        nodes.join(_count_shards(nodes, group_cols, load, "shards"), list(group_cols))
    )
    components = persist_as_table(
        connected_components(
            _to_edges(search_fn(_build_spanning_tiles(sharded, group_cols)))
        )
    )
    unresolved = persist_as_table(
        _build_unresolved_tiles(
            sharded.filter(F.col("shards") > 2), components, group_cols, load
        )
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        _to_edges(search_fn(unresolved)).union(components.select("node", "component"))
    )


def _to_edges(matches: DataFrame) -> DataFrame:
    return matches.select(F.col("node").alias("src"), F.col("reaches").alias("dst"))


def _label_local_components(
    n_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each row with the minimum row index in its connected component."""
    labels = np.arange(n_rows)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def search_tiles(
    tiles: DataFrame,
    find_links: Callable[[pa.Table, np.ndarray, np.ndarray | None], Pairs],
) -> DataFrame:
    """Run `find_links` on each tile and return one row per tile and linked `node`.

    `links` is the total `copies` of the node's neighbours, and `reaches` is the minimum node in its
    connected component within the tile.

    `find_links(rows, left, right)` returns the linked pairs between the two sides as row indices.
    When a shard is compared with itself, `right` is None and each pair must be returned only once.
    """

    def search_tile(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes, copies, on_left = (
            rows[name].to_numpy() for name in ("node", "copies", "on_left")
        )
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(~on_left)
        if key[0]["left"] == key[0]["right"]:
            src, dst = find_links(rows, left, None)
        elif len(left) and len(right):
            src, dst = find_links(rows, left, right)
        else:
            src = dst = left[:0]
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = nodes[_label_local_components(len(nodes), src, dst)]
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "reaches": roots[is_linked],
                "links": link_counts[is_linked],
            }
        )

    # Tiles are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return persist_as_table(
        repartitioned.groupBy("tile").applyInArrow(
            search_tile, "node long, reaches long, links long"
        )
    )


def with_components(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to `group_exact_duplicates` rows from `search_tiles` output."""
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(connected_components(_to_edges(matches)), "node")
    return members.join(
        prepare_for_skew_join(linked_nodes), "node", "left"
    ).withColumns(
        {
            "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("component", "node"),
        }
    )
