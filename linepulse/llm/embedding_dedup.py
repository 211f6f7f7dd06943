"""Near-duplicate vector detection by exact cosine similarity, tiled along principal components.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates most of
each dot product in the leading dimensions, which are summed first. The remainder is bounded by the
product of the two suffix norms, so a pair is pruned as soon as it cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm import linkage
from linepulse.llm.tables import persist_as_table

_DIMENSIONS_PER_STEP = 16

# Bounds are relaxed by this much so that rounding errors in the rotation cannot drop a link.
_FLOAT_TOLERANCE = 1e-9


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squares cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalize the rows and project them onto `axes`, or only normalize if dimensions differ."""
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ axes if normalized.shape[1] == len(axes) else normalized


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized `vector`s as columns, by descending eigenvalue.

    Only vectors of the most common length are used. They are not centred, since that would change
    their cosine similarities.
    """
    length = F.size("vector").alias("length")
    most_common = (
        vectors.groupBy(length).count().orderBy(F.desc("count"), "length").first()
    )
    if most_common is None:
        return np.eye(0)
    n_dims = most_common.length

    def sum_second_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims, n_dims))
        for batch in batches:
            normalized = _normalize_and_rotate(
                _to_scaled_matrix(batch["vector"]), np.eye(0)
            )
            total += normalized.T @ normalized
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    partial_sums = (
        vectors.filter(length == n_dims)
        .select("vector")
        .mapInArrow(sum_second_moments, "cell long, moment double")
    )
    moments = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    ascending_axes = np.linalg.eigh(
        moments["moment"].to_numpy().reshape(n_dims, n_dims)
    ).eigenvectors
    return ascending_axes[:, ::-1].copy()


def prune_candidate_pairs(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray, threshold: float
) -> linkage.Pairs:
    """Return the unit vector pairs in the `candidates` mask whose cosine may reach the threshold.

    After each step, rows and columns with no remaining candidates are dropped from the tile.
    """
    rows, columns = np.arange(len(left)), np.arange(len(right))
    partial_dots = np.zeros(candidates.shape)
    for start in range(0, left.shape[1], _DIMENSIONS_PER_STEP):
        end = start + _DIMENSIONS_PER_STEP
        partial_dots += left[rows, start:end] @ right[columns, start:end].T
        suffix_norms = (
            np.linalg.norm(side, axis=1)
            for side in (left[rows, end:], right[columns, end:])
        )
        candidates = candidates & (
            partial_dots + np.outer(*suffix_norms) >= threshold - _FLOAT_TOLERANCE
        )
        active_rows = candidates.any(axis=1)
        active_columns = candidates.any(axis=0)
        rows, columns = rows[active_rows], columns[active_columns]
        active_cells = np.ix_(active_rows, active_columns)
        partial_dots = partial_dots[active_cells]
        candidates = candidates[active_cells]
        if not len(rows):
            break
    first, second = np.nonzero(candidates)
    return rows[first], columns[second]


def _cosine_similarities(
    matrix: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    rows, row_idx = np.unique(first, return_inverse=True)
    columns, column_idx = np.unique(second, return_inverse=True)
    norms = np.linalg.norm(matrix, axis=1)
    return (matrix[rows] @ matrix[columns].T)[row_idx, column_idx] / (
        norms[first] * norms[second]
    )


def _find_similar_pairs(
    axes: np.ndarray,
    threshold: float,
    rows: pa.Table,
    left: np.ndarray,
    right: np.ndarray | None,
) -> linkage.Pairs:
    matrix = _to_scaled_matrix(rows["vector"])
    is_primary = rows["at_home"].to_numpy()
    is_self_join = right is None
    right = left if right is None else right
    # Skip pairs of two replicas; they are compared in their primary bucket.
    candidates = is_primary[left, None] | is_primary[right]
    rotated = _normalize_and_rotate(matrix, axes)
    i, j = prune_candidate_pairs(
        rotated[left],
        rotated[right],
        np.triu(candidates, 1) if is_self_join else candidates,
        threshold,
    )
    is_similar = _cosine_similarities(matrix, left[i], right[j]) >= threshold
    return left[i[is_similar]], right[j[is_similar]]


def _assign_projection_buckets(
    nodes: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Bucket nodes (`slab`) along the first axis, and replicate each into the bucket below.

    The bucket width is the maximum distance between linked unit vectors, so they always share one.
    """
    bucket_width = (2 * (1 - threshold) + _FLOAT_TOLERANCE) ** 0.5

    @F.arrow_udf("long")
    def compute_bucket(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        projections = np.zeros(len(vectors))
        for length in np.unique(lengths):
            mask = lengths == length
            projections[mask] = _normalize_and_rotate(
                _to_scaled_matrix(vectors.filter(mask)), axes[:, :1]
            )[:, 0]
        return pa.array(np.floor(projections / bucket_width).astype(np.int64))

    primary_bucket = F.col("home")
    bucketed = persist_as_table(
        nodes.withColumns(
            {"home": compute_bucket("vector"), "length": F.size("vector")}
        )
    )
    replicated = bucketed.withColumn(
        "slab", F.explode(F.array(primary_bucket, primary_bucket - 1))
    )
    return replicated.withColumn("at_home", F.col("slab") == primary_bucket).drop(
        "home"
    )


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, shard_vectors: int = 1_024
) -> DataFrame:
    """Link rows with the same `label` whose `embedding`s have cosine similarity >= `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (number of other vectors linked directly),
    `component_id` (minimum id in the connected component) and `kept` (whether it has that id).
    Similarity is verified on the input vectors in double precision, with no false negatives. Each
    task compares two shards of about `shard_vectors` at a time; this does not affect the result.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different lengths never link. Rows that share an id count
    as one vector, rows with a null id are dropped, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    label, vector = F.col("label"), F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), label, vector).alias(half)
            for half in ("high", "low")
        )
    )
    items = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, digest).alias("digest"),
        label,
        vector.alias("vector"),
    )
    members = linkage.group_exact_duplicates(items.select("id", "digest"))
    items = items.filter(F.col("digest").isNotNull())
    nodes = (
        items.join(members.filter(F.col("id") == F.col("node")), ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .select("node", "copies", "label", "vector")
    )
    axes = compute_principal_axes(items)
    assignments = _assign_projection_buckets(nodes, axes, threshold)
    tiles = linkage.assign_tiles(
        assignments, ["label", "length", "slab"], F.lit(1 / shard_vectors)
    )
    links = linkage.search_tiles(tiles, partial(_find_similar_pairs, axes, threshold))
    return linkage.with_components(members, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )
