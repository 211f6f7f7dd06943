import pytest

from linepulse.llm.documents import filter_by_ids
from linepulse.operators import joins
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize("broadcast_bytes", [-1, joins.BROADCAST_BYTES])
def test_filter_by_ids_keeps_one_row_per_matching_id(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, f"copy {n % 7}") for n in range(3_000)]
    rows += [
        (2, None),
        (2, None),
        (3, "alone"),
        (4, "not named"),
        (5, None),
        (5, "a"),
        (None, "b"),
    ]
    docs_df = make_documents_df(spark, rows)
    filtered_df = filter_by_ids(
        docs_df, make_documents_df(spark, [(n, "") for n in (1, 1, 2, 3, 5, 6, None)])
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, "b"),
        (1, "copy 6"),
        (2, None),
        (3, "alone"),
        (5, "a"),
    ]
