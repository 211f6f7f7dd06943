"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the corpus would have every bit set in all but its lowest nodes. The corpus is
therefore first split into blocks, such that similar documents always share one, and a tree is built
per shard of each block. Dual-tree traversal yields candidate pairs, which are verified exactly.

Blocking uses prefix filtering (Chaudhuri et al., 2006): under a global shingle ordering, rarest
first, two similar sets must share a shingle in their prefixes. Shingles are represented by 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm import linkage
from linepulse.llm.documents import stable_hashes, filter_by_ids, map_rows, select_texts
from linepulse.llm.signature_tree import (
    find_candidate_pairs,
    compute_intersection_sizes,
    reaches,
    get_set_sizes,
)
from linepulse.llm.tables import persist_as_table
from linepulse.operators.joins import broadcast_if_small, prepare_for_skew_join

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Documents with more shingles than this count proportionally more towards a shard's size.
_SHINGLES_PER_PLACE = 1_000


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted distinct shingle hashes. Fewer than `width` words form a single shingle."""
    word_hashes = stable_hashes(text.encode().lower().split())
    width = min(width, len(word_hashes))
    shingles = word_hashes
    for offset in range(1, width):
        mixed = shingles[:-1] * _HASH_MULTIPLIER
        shingles = (mixed ^ (mixed >> 32)) + word_hashes[offset:]
    ordered = np.sort(shingles.view(np.int64))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _build_sketches(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's set size, digest and the `leading` shingles that contain its prefix.

    Shingles in the lowest part of the hash range are ordered first, rarest first, and the rest by
    hash. Any ordering finds every link; this one needs frequencies only for that part. The prefix
    is `leading` minus its `spare` most frequent shingles.
    """
    counted_fraction = min(1 - threshold + Fraction(1, 10), 1)
    max_counted_hash = int(counted_fraction * (2**64 - 1)) - 2**63

    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = shingle_set(text, width)
            size = len(shingles)
            prefix_length = size - math.ceil(threshold * size) + 1
            leading = shingles[
                : max(prefix_length, shingles.searchsorted(max_counted_hash, "right"))
            ]
            digest = xxhash.xxh3_128_digest(shingles) if size else None
            yield doc_id, digest, size, leading, len(leading) - prefix_length

    schema = "id long, digest binary, n_shingles long, leading array<long>, spare int"
    return map_rows(docs, sketch_partition, schema)


def _get_shared_prefix_shingles(sketches: DataFrame) -> DataFrame:
    """Return (`node`, `shingle`) for the prefix shingles that also occur in another node."""
    leading = sketches.select("node", "spare", F.explode("leading").alias("shingle"))
    shared_counts = persist_as_table(
        leading.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    ranked = F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked")
    shared_prefix_length = F.greatest(F.size("ranked") - F.col("spare"), F.lit(0))
    return (
        leading.join(shared_counts, "shingle")
        .groupBy("node", "spare")
        .agg(ranked)
        .select(
            "node",
            F.explode(F.slice("ranked.shingle", 1, shared_prefix_length)).alias(
                "shingle"
            ),
        )
    )


def _assign_anchors(prefixes: DataFrame) -> DataFrame:
    """Assign each node its `anchors` (blocking keys): the minimum node id per prefix shingle.

    Near-duplicates share many shingles but have few anchors, so they are replicated to few blocks.
    """
    anchors = (
        prefixes.groupBy("shingle")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    anchored = prefixes.join(prepare_for_skew_join(anchors), "shingle")
    return anchored.groupBy("node").agg(F.collect_set("anchor").alias("anchors"))


def _compute_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute `shingles` for the nodes. They are not persisted, as few documents need them."""

    def shingle_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = shingle_set(text, width)
            yield doc_id, xxhash.xxh3_128_digest(shingles), shingles.tobytes()

    node_ids = broadcast_if_small(nodes.select(F.col("node").alias("doc_id")))
    schema = "node long, digest binary, shingles binary"
    shingle_sets = map_rows(
        docs.join(node_ids, "doc_id", "semi"), shingle_partition, schema
    )
    return shingle_sets.dropDuplicates(["node", "digest"])


def _find_similar_pairs(
    threshold: Fraction, rows: pa.Table, left: np.ndarray, right: np.ndarray | None
) -> linkage.Pairs:
    sets = [np.frombuffer(packed, np.int64) for packed in rows["shingles"].to_pylist()]
    first, second = find_candidate_pairs(sets, left, right, threshold)
    # Deduplicate pairs that share several anchors by counting them only at the smallest one.
    earlier_anchors = [
        np.array(anchors, np.int64) for anchors in rows["earlier_anchors"].to_pylist()
    ]
    is_min_anchor = compute_intersection_sizes(earlier_anchors, first, second) == 0
    first = first[is_min_anchor]
    second = second[is_min_anchor]
    sizes = get_set_sizes(sets)
    is_similar = reaches(
        compute_intersection_sizes(sets, first, second),
        sizes[first] + sizes[second],
        threshold,
    )
    return first[is_similar], second[is_similar]


class _JaccardSearch:
    """A corpus prepared for comparison: its `members` and their block assignments (`visits`)."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, shard_documents: int
    ):
        if width < 1 or not 1e-6 <= threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self.docs, self.width = select_texts(docs), width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        sketches = persist_as_table(_build_sketches(self.docs, width, self.threshold))
        self.members = linkage.group_exact_duplicates(
            sketches.select("id", "digest", "n_shingles")
        )
        nodes = self.members.filter(F.col("id") == F.col("node"))

        node_sketches = sketches.join(nodes.drop("n_shingles"), ["id", "digest"])
        prefixes = persist_as_table(
            _get_shared_prefix_shingles(node_sketches.dropDuplicates(["id", "digest"]))
        )
        self.placed = persist_as_table(
            nodes.drop("id").join(_assign_anchors(prefixes), "node")
        )

        earlier_anchors = F.filter("anchors", lambda other: other < F.col("anchor"))
        assignments = self.placed.withColumn("anchor", F.explode("anchors"))
        self.visits = assignments.withColumn("earlier_anchors", earlier_anchors).drop(
            "anchors"
        )
        doc_weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_PLACE, F.lit(1))
        self.load = doc_weight / shard_documents

    def compare(self, tiles: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
        """Find the links within the tiles. Pass their distinct `nodes` if already available."""
        nodes = (
            persist_as_table(tiles.select("node").distinct())
            if nodes is None
            else nodes
        )
        with_shingles = tiles.join(
            _compute_shingle_sets(self.docs, nodes, self.width), ["node", "digest"]
        )
        return linkage.search_tiles(
            with_shingles.drop("digest"), partial(_find_similar_pairs, self.threshold)
        )


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, shard_documents: int = 512
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Returns one row per
    document: `doc_id`, `n_shingles`, `component_id` (minimum id in the connected component) and
    `n_links` (number of other documents linked directly, including exact duplicates). There are no
    false negatives, and the threshold is inclusive. Each task compares two shards of about
    `shard_documents` at a time; this does not affect the result.

    Null or blank text has no shingles and no links, and texts are never truncated. Rows that share
    an id count as one document, rows with a null id are dropped, and empty input returns an empty
    result.
    """
    search = _JaccardSearch(docs, width, threshold, shard_documents)
    tiles = linkage.assign_tiles(search.visits, ["anchor"], search.load)
    return linkage.with_components(
        search.members, search.compare(tiles, search.placed)
    ).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links")


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, shard_documents: int = 512
) -> DataFrame:
    """Return the same rows as `jaccard_join`, including for edge cases, but without `n_links`.

    Already connected documents need no comparison, so cost is linear in the size of a large cluster
    of near-duplicates. Documents in the same block but different components are all still compared.
    """
    search = _JaccardSearch(docs, width, threshold, shard_documents)
    components = linkage.find_linked_components(
        search.visits, ["anchor"], search.load, search.compare
    )
    component_id = F.coalesce("component", "node").alias("component_id")
    members = search.members.join(prepare_for_skew_join(components), "node", "left")
    return members.select(F.col("id").alias("doc_id"), "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each of the `jaccard_components`, with all columns.

    Duplicate rows are kept once. Rows with no words or a null id are all kept.
    """
    components = jaccard_components(docs, width, threshold)
    return filter_by_ids(
        docs, components.filter(F.col("doc_id") == F.col("component_id"))
    )
