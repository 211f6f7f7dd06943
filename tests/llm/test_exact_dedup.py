import hashlib

import pyarrow.parquet as pq

from linepulse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_batches_are_deduplicated_against_index_idempotently(spark, tmp_path):
    def add_batch(rows, **options):
        index = DigestIndex(spark, f"{tmp_path}/it's an index", **options)
        return to_sorted_tuples(
            index.add(make_documents_df(spark, rows)), *DECISION_COLUMNS
        )

    assert add_batch([(7, "a b"), (5, "a\t\n b"), (6, "c")], buckets=4) == [
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 5, 2, False),
    ]
    for _ in range(2):
        assert add_batch([(1, "a\x0bb"), (2, "a b "), (3, "A b"), (4, "a\xa0b")]) == [
            (1, 5, 1, False),
            *((n, n, 1, True) for n in (2, 3, 4)),
        ]
    index_df = spark.read.parquet(f"{tmp_path}/it's an index")
    assert to_sorted_tuples(index_df, "keep_id") == [(n,) for n in range(2, 7)]


def test_index_is_bucketed_sorted_and_joined_without_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(make_documents_df(spark, [(n, str(n)) for n in range(200)]))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    unseen_df = index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_edge_case_rows(spark):
    decisions_df = DigestIndex(spark).add(
        make_documents_df(spark, [*edge_case_rows(), (None, "")])
    )
    assert to_sorted_tuples(decisions_df, *DECISION_COLUMNS) == [
        *[(None, None, 1, True)] * 2,
        (9001, 9001, 2, True),
        (9002, 9001, 2, False),
        (9003, 9003, 1, True),
        (9004, 9004, 1, True),
        *[(9005, 9005, 2, True)] * 2,
    ]
    assert (9003, hashlib.sha256(b" ").hexdigest()) in to_sorted_tuples(
        decisions_df, "doc_id", "text_sha256"
    )
    assert to_sorted_tuples(DigestIndex(spark).add(make_documents_df(spark, []))) == []


def test_drops_duplicate_rows_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df, DigestIndex(spark))
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        (None,),
        (9001,),
        (9003,),
        (9004,),
        (9005,),
    ]
