from itertools import groupby, pairwise

import numpy as np
import pytest

from linepulse.llm import queries
from linepulse.llm.documents import to_code_points
from linepulse.llm.substring_dedup import (
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from tests.compare import to_dicts, sort_rows, to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_prose


def split_into_chunks(text, radius=16):
    return [
        text[start:end]
        for start, end in pairwise(find_chunk_boundaries(to_code_points(text), radius))
    ]


@pytest.mark.parametrize("radius", [1, 5, 16])
def test_chunk_boundaries_are_local_minima_of_rolling_hash(radius):
    code_points = to_code_points(f"{generate_prose(1, 100, 'ru')} {'ab' * 40} 🙂")
    hashes = [0]
    for gear in (
        int(gear_hashes(np.array([code_point]))[0]) for code_point in code_points
    ):
        hashes.append((2 * hashes[-1] + gear) % 2**16)
    del hashes[0]
    candidates = range(radius, len(hashes) - radius)
    boundaries = [
        i for i in candidates if hashes[i] == min(hashes[i - radius : i + radius + 1])
    ]
    assert gear_hashes(code_points).tolist() == hashes
    assert find_chunk_boundaries(code_points, radius).tolist() == [
        0,
        *boundaries,
        len(hashes),
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(1, 1_000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:2_000]}new{text[2_000:]}"))
        )
        <= 4
    )


def test_removes_later_duplicate_passages_at_any_offset(spark):
    passages = [generate_prose(f"passage {n}", 51) for n in range(40)]
    rows = [
        (n, f"🙂 {generate_prose(n, n)} {passages[n % 40]} {generate_prose(-n - 0.5)}")
        for n in range(120)
    ]
    rows += [
        (n, f"{generate_prose('stock line', 12)}\n{generate_prose(n)}")
        for n in range(200, 220)
    ]
    rows.append((300, f"{generate_prose(300, 80)} {generate_prose(300, 80)}"))
    result = to_dicts(remove_repeated_passages(make_documents_df(spark, rows)))
    assert {row["doc_id"] for row in result if row["removed_spans"]} == {
        *range(40, 120),
        300,
    }

    texts = dict(rows)
    for row in result:
        text = texts[row["doc_id"]]
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == text
        assert row["n_removed_chars"] == len(texts[row["doc_id"]]) - len(text)
        assert set(text.split()) <= set(texts[row["doc_id"]].split())


@pytest.mark.parametrize("word", ["of ", "tiatou ", "==="])
def test_deduplicates_runs_of_one_repeated_word(spark, word):
    rows = [
        (n, f"{generate_prose(n)} {word * 80} {generate_prose(n + 2)}") for n in (1, 2)
    ]
    for doc_id, text in to_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
    ):
        assert text.startswith(generate_prose(doc_id)) and text.endswith(
            generate_prose(doc_id + 2)
        )
        assert 0 < text.count(word) < 20


def test_edge_case_rows_pass_through(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_prose("twice")),
        (9005, generate_prose("other text")),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert to_sorted_tuples(result_df, "doc_id", "text") == sort_rows(
        (n, text or "") for n, text in rows
    )
    assert (
        to_sorted_tuples(remove_repeated_passages(make_documents_df(spark, []))) == []
    )


def test_matches_sequential_reference_on_sample_data(spark, data_root):
    data_dir, seen = f"{data_root}/sf0.01", set()

    def is_duplicate(chunk):
        already_seen = chunk in seen
        seen.add(chunk)
        return already_seen

    result = {
        row["doc_id"]: row
        for row in to_dicts(queries.deduplicated_passages(spark, data_dir))
    }
    for doc_id, text in to_sorted_tuples(
        queries.read_documents(spark, data_dir), "doc_id", "text"
    ):
        duplicate_runs = [
            "".join(run)
            for duplicate, run in groupby(split_into_chunks(text), is_duplicate)
            if duplicate
        ]
        removed = [
            text[span["start"] : span["end"]]
            for span in result[doc_id]["removed_spans"]
        ]
        for passage, run in zip(
            removed, (run for run in duplicate_runs if len(run) >= 100), strict=True
        ):
            assert passage in run and len(passage) >= len(run) - 50
