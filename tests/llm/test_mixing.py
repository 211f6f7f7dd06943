from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from linepulse.llm.mixing import SourceSizes, mix_sources, plan_mixture
from tests.compare import to_dicts, to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_prose

SOURCES = ["web"] * 500 + ["books"] * 70 + [None] * 30
ROWS = [
    (n, generate_prose(n, 1 + n % 19), None, source) for n, source in enumerate(SOURCES)
]


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    token_counts = np.array([10.0, 10.0, 80.0, 900.0])
    sizes = SourceSizes(
        *(array.astype(float) for array in np.unique(token_counts, return_counts=True))
    )

    def compute_weights(**constraints):
        raw_weights = token_counts ** sizes.exponent(1_000, **constraints)
        return raw_weights / raw_weights.sum()

    uncapped_weights = compute_weights(target_entropy=0.9, max_epochs=100)
    assert -(uncapped_weights @ np.log(uncapped_weights)) == pytest.approx(
        0.9 * np.log(4)
    )
    assert (
        compute_weights(target_entropy=0.9, max_epochs=3) * 1_000 / token_counts
    ).max() == pytest.approx(3)
    assert compute_weights(target_entropy=0.1, max_epochs=3) == pytest.approx(
        token_counts / 1_000
    )


def test_each_source_fills_its_quota_with_full_shuffled_epochs(spark):
    plan = to_dicts(plan_mixture(make_documents_df(spark, ROWS), block_tokens=50))
    token_counts = Counter()
    samples_by_source = defaultdict(list)
    for _, text, _, source in ROWS:
        token_counts[source] += len(text.split())
    for sample in sorted(plan, key=lambda sample: sample["token_offset"]):
        samples_by_source[sample["source"]].append(sample)

    raw_weights = {
        source: total ** plan[0]["exponent"] for source, total in token_counts.items()
    }
    for source, samples in samples_by_source.items():
        weight = raw_weights[source] / sum(raw_weights.values())
        offsets = [0, *accumulate(sample["n_tokens"] for sample in samples)]
        assert samples[0]["weight"] == pytest.approx(weight)
        assert [sample["token_offset"] for sample in samples] == offsets[:-1]
        assert offsets[-2] < round(weight * token_counts.total()) <= offsets[-1]
        assert all(
            sample["epoch"] == sample["token_offset"] // token_counts[source]
            for sample in samples
        )
    assert len({(sample["doc_id"], sample["epoch"]) for sample in plan}) == len(plan)

    assert len(samples_by_source["web"]) < 400
    ids_by_epoch = [
        [sample["doc_id"] for sample in samples_by_source[None] if sample["epoch"] == n]
        for n in range(5)
    ]
    assert (
        list(map(len, ids_by_epoch)) == [30, 30, 30, 30, 0]
        and ids_by_epoch[0] != ids_by_epoch[1]
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    options = {"block_tokens": 50, "budget": 3_000}
    planned_ids = to_sorted_tuples(
        plan_mixture(make_documents_df(spark, ROWS), **options), "doc_id"
    )
    docs_df = make_documents_df(spark, ROWS[::-1], partitions=5)
    mixed_df = mix_sources(docs_df, **options)
    assert (mixed_df.dtypes, to_sorted_tuples(mixed_df, "doc_id")) == (
        docs_df.dtypes,
        planned_ids,
    )
    assert (
        to_sorted_tuples(plan_mixture(docs_df, seed=1, **options), "doc_id")
        != planned_ids
    )


def test_each_partition_interleaves_sources_in_planned_order(spark):
    docs_df = make_documents_df(spark, ROWS)
    plan = to_dicts(plan_mixture(docs_df, block_tokens=50))
    plan.sort(
        key=lambda sample: (sample["token_offset"] / sample["weight"], sample["doc_id"])
    )
    mixed_df = mix_sources(docs_df, block_tokens=50).selectExpr(
        "spark_partition_id()", "doc_id"
    )
    ids_by_partition = defaultdict(list)
    for partition_id, doc_id in mixed_df.collect():
        ids_by_partition[partition_id].append(doc_id)
    for doc_ids in ids_by_partition.values():
        assert doc_ids == [
            sample["doc_id"] for sample in plan if sample["doc_id"] in doc_ids
        ]
    assert {sample["source"] for sample in plan[-20:]} == set(SOURCES)


def test_rows_without_tokens_or_id_are_not_sampled(spark):
    plan_df = plan_mixture(make_documents_df(spark, edge_case_rows()))
    assert to_sorted_tuples(plan_df, "doc_id", "n_tokens", "weight") == [
        (9004, 60_000, 1.0),
        (9005, 60, 1.0),
    ]
    assert to_sorted_tuples(plan_mixture(make_documents_df(spark, []))) == []
