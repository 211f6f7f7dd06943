import hashlib
import random
import sys

import pytest
import regex
import tiktoken

from linepulse.llm import bpe, queries
from linepulse.llm.vocabulary import make_word_splitter
from linepulse.storage.scratch import create_local_df
from tests.compare import sort_rows, to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *"aab  \n\t'.é1٣語🙂\x00\x1c\x85\xa0 ́",
        "'s",
        "'ll",
        "ing",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)
    ] + ["ab" * 20_000]


@pytest.mark.parametrize("block_chars", [2**24, 500])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, library, block_chars
):
    rows = [*enumerate(edge_case_texts()), *edge_case_rows()]
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary, block_chars)
    expected = [(n, library(text or ""), (text or "").encode()) for n, text in rows]
    assert to_sorted_tuples(bpe.decode(encoded_df, vocabulary)) == sort_rows(expected)


def test_word_splitter_matches_tiktoken_for_every_character(vocabulary, library):
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    split_words = make_word_splitter(vocabulary.pattern)
    contraction_ids = library("'s")
    mismatches = [
        character
        for character in characters
        if (split_words(f"{character}'s")[-1] == "'s")
        != (library(f"{character}'s")[-1:] == contraction_ids)
    ]
    assert not mismatches


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, vocabulary, rows):
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert to_sorted_tuples(decoded_df) == [(n, [], b"") for n, _ in rows]


def test_decode_preserves_extra_columns_and_replaces_unknown_ids(spark, vocabulary):
    rows = [("t", 1, None, 0), ("u", 2, [vocabulary.ranks[b"a"], -1, None], 0)]
    encoded_df = create_local_df(
        spark, rows, "token string, head int, ids array<int>, decoded int"
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert to_sorted_tuples(decoded_df, "token", "head", "decoded") == [
        ("t", 1, b""),
        ("u", 2, "a��".encode()),
    ]


def test_round_trip_report_hashes_token_ids_and_decoded_bytes(
    spark, data_root, library
):
    def expected_row(doc_id, text):
        ids = library(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return (doc_id, len(ids), *digests)

    data_dir = f"{data_root}/sf0.01"
    rows = to_sorted_tuples(queries.read_documents(spark, data_dir), "doc_id", "text")
    assert to_sorted_tuples(queries.token_round_trip(spark, data_dir)) == [
        expected_row(*row) for row in rows
    ]
