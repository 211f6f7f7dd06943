import numpy as np
import pytest

from linepulse.llm.embedding_dedup import (
    link_embeddings,
    compute_principal_axes,
    prune_candidate_pairs,
)
from linepulse.storage.scratch import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import CLASHING_COLUMNS
from tests.llm.graphs import reference_components


def make_vectors_df(spark, rows):
    extra_columns = (f"'x' AS `{name}`" for name in CLASHING_COLUMNS if name != "label")
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.repartition(3).selectExpr("*", *extra_columns)


@pytest.mark.parametrize("shard", [1_024, 16])
def test_links_match_brute_force(spark, shard):
    rng = np.random.default_rng(0)
    std_devs = 1 / np.arange(1, 41) ** 0.7
    centres = rng.normal(0, std_devs, (12, 40))
    points = centres[rng.integers(12, size=400).clip(3)] + rng.normal(
        0, 0.17 * std_devs, (400, 40)
    )
    points[::7] = points[3]
    items = {n: (point, n % 2) for n, point in enumerate(points)}

    def are_linked(a, b):
        return (
            a[1] == b[1]
            and a[0] @ b[0] / np.linalg.norm(a[0]) / np.linalg.norm(b[0]) >= 0.98
        )

    rows = [(n, point.tolist(), label) for n, (point, label) in items.items()]
    expected = [
        (n, degree, root, n == root)
        for n, (root, degree) in reference_components(items, are_linked).items()
    ]
    assert (
        to_sorted_tuples(
            link_embeddings(make_vectors_df(spark, rows), shard_vectors=shard)
        )
        == expected
    )


def test_invalid_vectors_are_not_linked_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (30, [2.0**900, 0.0], 1),
        (31, [4.0, 3.0], 1),
        (31, [4.0, 3.0], 1),
        (None, [4.0, 3.0], 1),
    ]
    result_df = link_embeddings(make_vectors_df(spark, rows), threshold=0.8)
    assert to_sorted_tuples(result_df) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(link_embeddings(make_vectors_df(spark, []))) == []


def test_principal_axes_are_ordered_by_decreasing_variance(spark):
    points = np.random.default_rng(0).normal(0, [1, 9, 3], (300, 3))
    axes = compute_principal_axes(
        create_local_df(
            spark, [(row,) for row in points.tolist()], "vector array<double>"
        )
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_pruning_keeps_pair_similar_only_in_trailing_dimensions():
    unit_vectors = np.eye(40)
    pairs = prune_candidate_pairs(
        unit_vectors[[0, 39]], unit_vectors[[38, 39]], np.ones((2, 2), bool), 0.98
    )
    assert [indices.tolist() for indices in pairs] == [[1], [1]]
