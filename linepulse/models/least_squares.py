"""Least squares from sufficient statistics, which Spark sums across tasks, routes and weeks.

The statistics form a small Gram matrix of the features, with the target as its last row and column.
The numpy functions here accept a single matrix or a batch of them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this small module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps the normal equations solvable when features are constant or collinear.
RIDGE_PENALTY = 1.0


def gram_matrix_agg(columns: Sequence[str]) -> Column:
    """Return an aggregate for the columns' Gram matrix, flattened to its upper triangle."""
    sum_exprs = (
        f"sum({a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def to_symmetric_matrix(upper_triangles: Sequence) -> np.ndarray:
    """Expand one `gram_matrix_agg` result, or a list of them, into full symmetric matrices."""
    upper_triangles = np.array(upper_triangles, dtype=float)
    size = math.isqrt(2 * upper_triangles.shape[-1])
    matrix = np.zeros((*upper_triangles.shape[:-1], size, size))
    row_idx, col_idx = np.triu_indices(size)
    matrix[..., row_idx, col_idx] = matrix[..., col_idx, row_idx] = upper_triangles
    return matrix


def solve_ridge(
    gram: np.ndarray, penalty: float = RIDGE_PENALTY, prior: np.ndarray | float = 0.0
) -> np.ndarray:
    """Solve for the least squares weights, with an L2 `penalty` shrinking them towards `prior`."""
    lhs = gram[..., :-1, :-1] + penalty * np.eye(gram.shape[-1] - 1)
    rhs = gram[..., :-1, -1] + penalty * prior
    return np.linalg.solve(lhs, rhs[..., None])[..., 0]


def sum_squared_errors(gram: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the residual sum of squares for the given weights."""
    residual_coefs = np.concatenate(
        [-weights, np.ones((*weights.shape[:-1], 1))], axis=-1
    )
    return np.einsum("...i,...ij,...j", residual_coefs, gram, residual_coefs)


def feature_rank(gram: np.ndarray) -> np.ndarray:
    """Return the rank of the feature matrix, i.e. the number of identifiable weights."""
    return np.linalg.matrix_rank(gram[..., :-1, :-1], hermitian=True)
