"""Signature trees over the token sets of one tile, with a dual-tree traversal to find candidates.

A leaf represents one set and stores its token bitmap and size. An internal node stores the bitwise
OR of its children's bitmaps and the range of their sizes. A pair of nodes gives an upper bound on
the overlap of any two sets in their subtrees, and is pruned if that bound cannot meet the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_BITS_PER_TOKEN = 8
_WORDS_PER_BATCH = 2**17
_EXACT_BITS_PER_BATCH = 2**15


class _TreeLevel(NamedTuple):
    """The nodes of one level. `hidden` is the most tokens any set below loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _TreeLevel:
        offsets = np.arange(0, len(self.bitmaps), _FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _TreeLevel(
            *(
                reducer.reduceat(field, offsets)
                for reducer, field in zip(reducers, self)
            )
        )


def get_set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([len(tokens) for tokens in sets])


def reaches(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_bitmaps(
    num_rows: int, num_words: int, row_indices: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    bitmaps = np.zeros(num_rows * num_words, np.uint64)
    masks = np.uint64(1) << (bits & 63).astype(np.uint64)
    np.bitwise_or.at(bitmaps, row_indices * num_words + (bits >> 6), masks)
    return bitmaps.reshape(num_rows, num_words)


def _count_common_bits(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    counts = np.zeros(len(left_indices), np.int64)
    batch_size = max(_WORDS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left[left_indices[batch]] & right[right_indices[batch]]
        ).sum(axis=1)
    return counts


def _build_leaves(sets: Sequence[np.ndarray]) -> _TreeLevel:
    sizes = get_set_sizes(sets)
    num_words = int(sizes.mean()) * _BITS_PER_TOKEN // 64 + 1
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    bitmaps = _build_bitmaps(
        len(sets), num_words, set_indices, np.concatenate(sets) % (64 * num_words)
    )
    return _TreeLevel(
        bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=int)
    )


def _build_tree(
    leaves: _TreeLevel, indices: np.ndarray, capacity: int
) -> list[_TreeLevel]:
    """Build the levels over the selected leaves, root first, deep enough for `capacity` leaves."""
    levels = [_TreeLevel(*(field[indices] for field in leaves))]
    while _FANOUT ** (len(levels) - 1) < capacity:
        levels.append(levels[-1].parents())
    return levels[::-1]


def _may_reach_threshold(
    a: _TreeLevel, b: _TreeLevel, i: np.ndarray, j: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each node pair's upper bound on similarity meets the threshold."""
    bitmap_bound = _count_common_bits(a.bitmaps, b.bitmaps, i, j) + np.minimum(
        a.hidden[i], b.hidden[j]
    )
    max_overlap = np.minimum(bitmap_bound, np.minimum(a.largest[i], b.largest[j]))
    size_sum = np.maximum(a.smallest[i], max_overlap) + np.maximum(
        b.smallest[j], max_overlap
    )
    return reaches(max_overlap, size_sum, threshold)


def find_candidate_pairs(
    sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray | None,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `left` and `right` set pairs that remain after pruning.

    Each set must be sorted and non-empty. If `right` is None, the left sets are self-joined.
    """
    leaves = _build_leaves(sets)
    # Keep similar leaves adjacent by sorting on size bucket, then on minimum token.
    min_tokens = np.array([tokens[0] for tokens in sets])
    size_buckets = (4 * np.log2(leaves.largest)) // 1

    def sort_leaves(indices: np.ndarray) -> np.ndarray:
        return indices[np.lexsort((min_tokens[indices], size_buckets[indices]))]

    is_self_join = right is None
    left, right = sort_leaves(left), sort_leaves(left if is_self_join else right)
    capacity = max(len(left), len(right))
    left_tree = _build_tree(leaves, left, capacity)
    right_tree = left_tree if is_self_join else _build_tree(leaves, right, capacity)

    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    i = j = np.zeros(1, np.int64)
    for a, b in zip(left_tree, right_tree):
        i = (_FANOUT * i[:, None] + left_offsets).ravel()
        j = (_FANOUT * j[:, None] + right_offsets).ravel()
        is_valid = (i < len(a.bitmaps)) & (j < len(b.bitmaps))
        if is_self_join:
            is_valid &= i < j if a is left_tree[-1] else i <= j
        i, j = i[is_valid], j[is_valid]
        is_candidate = _may_reach_threshold(a, b, i, j, threshold)
        i, j = i[is_candidate], j[is_candidate]
    return left[i], right[j]


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact intersection size, using bitmaps with one bit per shared token."""
    intersection_sizes = np.zeros(len(left_indices), np.int64)
    if not len(left_indices):
        return intersection_sizes
    _, token_indices, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bits = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[token_indices]
    set_indices = np.repeat(np.arange(len(sets)), get_set_sizes(sets))
    for start in range(0, is_shared.sum(), _EXACT_BITS_PER_BATCH):
        in_batch = (bits >= start) & (bits < start + _EXACT_BITS_PER_BATCH)
        bit_offsets = bits[in_batch] - start
        bitmaps = _build_bitmaps(
            len(sets), bit_offsets.max() // 64 + 1, set_indices[in_batch], bit_offsets
        )
        intersection_sizes += _count_common_bits(
            bitmaps, bitmaps, left_indices, right_indices
        )
    return intersection_sizes
