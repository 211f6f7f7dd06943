import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from linepulse.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    shingle_set,
)
from linepulse.llm.signature_tree import (
    find_candidate_pairs,
    compute_intersection_sizes,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_prose
from tests.llm.graphs import reference_components


def reference_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def generate_near_duplicates():
    """Generate clusters of texts of varied length that differ by a few edits, with random IDs."""
    rng, texts = random.Random(0), []
    for cluster_id, length in enumerate(
        [1, 2, 3, 4, 6, 12, 25, 40, 40, 80, 150, 1_500]
    ):
        variants = [
            f"{generate_prose(cluster_id, length)} {generate_prose('footer', 8 * (cluster_id % 2))}".split()
        ]
        for _ in range(80 if length == 80 else 14):
            words = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 2, length // 30])):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = generate_prose(
                    rng.random(), rng.randrange(2)
                ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return list(zip(rng.sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "shard"), [(3, "0.9", 512), (5, "0.8", 7), (1, "0.5", 40)]
)
def test_join_matches_brute_force(spark, width, threshold, shard):
    rows = generate_near_duplicates()
    shingles = {n: reference_shingles(text, width) for n, text in rows}
    components = reference_components(
        shingles, lambda a, b: a and len(a & b) >= Fraction(threshold) * len(a | b)
    )
    result_df = jaccard_join(
        make_documents_df(spark, rows), width, float(threshold), shard
    )
    assert to_sorted_tuples(result_df) == sorted(
        (n, len(shingles[n]), *components[n]) for n in shingles
    )


def test_components_match_brute_force(spark):
    rows = generate_near_duplicates()
    shingles = {n: reference_shingles(text, 5) for n, text in rows}
    components = reference_components(
        shingles, lambda a, b: a and 5 * len(a & b) >= 4 * len(a | b)
    )
    result_df = jaccard_components(make_documents_df(spark, rows), shard_documents=1)
    assert to_sorted_tuples(result_df) == sorted(
        (n, len(shingles[n]), components[n][0]) for n in shingles
    )


def test_handles_threshold_ties_case_whitespace_and_edge_case_rows(spark):
    rows = [
        (1, "a b c d e f g h i j k l"),
        (2, "A\tB\x0b\x0cc d e f g h i j k"),
        (3, "a b c d e f g h i j"),
        (4, "É x"),
        (5, "é x"),
        (6, " é  X "),
        (7, "é\xa0x"),
    ]
    assert to_sorted_tuples(
        jaccard_join(make_documents_df(spark, rows + edge_case_rows()), 3, 0.9)
    ) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
        (4, 1, 4, 0),
        (5, 1, 5, 1),
        (6, 1, 5, 1),
        (7, 1, 7, 0),
        *(
            (n, len(reference_shingles(text or "", 3)), n, 0)
            for n, text in edge_case_rows()[:5]
        ),
    ]


def test_keeps_one_document_per_component(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, generate_prose(1, 99)),
            (1, generate_prose(1, 100)),
            (3, generate_prose(2)),
            *edge_case_rows(),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [n for (n,) in to_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        1,
        3,
        9001,
        9002,
        9003,
        9004,
        9005,
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(jaccard_join(make_documents_df(spark, []))) == []


def test_signature_trees_prune_most_pairs_without_false_negatives():
    shingles = [
        tokens
        for _, text in generate_near_duplicates()
        if len(tokens := shingle_set(text, 3))
    ]
    pairs = list(combinations(range(len(shingles)), 2))
    python_sets = list(map(set, shingles))
    intersection_sizes = [len(python_sets[a] & python_sets[b]) for a, b in pairs]
    assert (
        compute_intersection_sizes(shingles, *np.array(pairs).T).tolist()
        == intersection_sizes
    )

    similar_pairs = {
        (a, b)
        for (a, b), n in zip(pairs, intersection_sizes)
        if 10 * n >= 9 * (len(shingles[a]) + len(shingles[b]) - n)
    }
    candidate_indices = find_candidate_pairs(
        shingles, np.arange(len(shingles)), None, Fraction(9, 10)
    )
    candidates = [tuple(sorted(pair)) for pair in zip(*candidate_indices)]
    assert similar_pairs <= set(candidates)
    assert len(set(candidates)) == len(candidates) < len(pairs) / 10
