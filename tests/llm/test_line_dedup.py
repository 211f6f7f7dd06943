import random

from linepulse.llm import queries
from linepulse.llm.line_dedup import remove_repeated_lines
from tests.compare import sort_rows, to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows


def reference_line_dedup(rows, width=3):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        removed_indices, duplicate_count = set(), 0
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(start, start + width))
                duplicate_count += 1
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(lines), duplicate_count, len(
            removed_indices
        )


def test_merges_overlapping_windows_and_keeps_first_occurrences(spark):
    texts = {1: "a b c d", 2: "x a b c d y b c d", 3: "a b z", 4: "p q r p q r"}
    docs_df = make_documents_df(
        spark, [(n, text.replace(" ", "\n")) for n, text in texts.items()]
    )
    assert to_sorted_tuples(remove_repeated_lines(docs_df)) == [
        (1, "a\nb\nc\nd", 4, 0, 0),
        (2, "x\ny", 9, 3, 7),
        (3, "a\nb\nz", 3, 0, 0),
        (4, "p\nq\nr", 6, 1, 3),
    ]


def test_heavily_duplicated_lines_match_sequential_reference(spark):
    rng = random.Random(0)
    lines = ["a", "b", "ab", "", " ", "é", "c\r"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(-20, 130)
    ]
    assert to_sorted_tuples(
        remove_repeated_lines(make_documents_df(spark, rows))
    ) == list(reference_line_dedup(rows))


def test_edge_case_rows_are_unchanged(spark):
    rows = [
        *edge_case_rows(),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, "\n" * 9),
    ]
    rows.append((3, "\n".join(map(str, range(50_000)))))
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert to_sorted_tuples(result_df, "doc_id", "text") == sort_rows(
        (n, text or "") for n, text in rows
    )
    assert to_sorted_tuples(remove_repeated_lines(make_documents_df(spark, []))) == []


def test_sample_data_matches_sequential_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = to_sorted_tuples(queries.read_documents(spark, data_dir), "doc_id", "text")
    assert to_sorted_tuples(queries.deduplicated_lines(spark, data_dir)) == list(
        reference_line_dedup(rows)
    )
