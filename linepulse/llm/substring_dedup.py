"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the text, with a chunk boundary at each local minimum.
Boundaries depend only on nearby characters, so a passage is chunked the same way wherever it
appears, and an insertion affects only the surrounding chunks. Chunks are then deduplicated by digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.documents import (
    to_code_points,
    stable_hashes,
    map_rows,
    select_texts,
)
from linepulse.llm.tables import persist_as_table

# A pseudorandom value for each character, indexed by the low bits of its code point.
_GEAR_TABLE = stable_hashes(
    [number.to_bytes(2, "little") for number in range(2**12)]
).astype(np.uint16)

# `version` is a hash of the text, which distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]

_REST_OF_WORD_RE = re.compile(r"\S{0,24}(?=\s)")


def gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute the 16-bit `hash = (hash << 1) + gear[character]` at each position, by doubling."""
    hashes = _GEAR_TABLE.take(code_points & (len(_GEAR_TABLE) - 1))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(code_points: np.ndarray, radius: int) -> np.ndarray:
    """Return 0, the text length, and each position whose hash is a minimum within `radius`.

    Chunks are about twice `radius` long. They are shorter than `radius` only when the minimum hash
    is tied, so a continuously repeated word is split at each repetition. Unlike a mask test with a
    minimum chunk size, this rule does not depend on the position of the previous boundary.
    """
    size = len(code_points)
    if size <= 2 * radius:
        return np.array([0, size] if size else [0])
    hashes = window_min = gear_hashes(code_points)
    window_size = 1
    while step := min(window_size, radius - window_size):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    interior = hashes[radius:-radius]
    local_minima = np.flatnonzero(
        (interior <= window_min[: len(interior)])
        & (interior <= window_min[radius + 1 :])
    )
    return np.concatenate([[0], local_minima + radius, [size]])


def _hash_chunks(radius: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the digests of each text's distinct chunks, in order of first occurrence."""
    for doc_id, text, version in rows:
        boundaries = find_chunk_boundaries(to_code_points(text), radius).tolist()
        distinct_chunks = dict.fromkeys(
            text[start:end] for start, end in pairwise(boundaries)
        )
        yield doc_id, version, stable_hashes(
            list(map(str.encode, distinct_chunks))
        ).view(np.int64)


def _find_duplicate_chunks(digests_df: DataFrame) -> DataFrame:
    """Return the indices of each document's distinct chunks that also occur under a lower id."""
    chunks_df = digests_df.select(
        *_DOCUMENT_KEY, F.posexplode("digests").alias("chunk", "digest")
    )
    shared_digests_df = persist_as_table(
        chunks_df.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .filter(F.col("owner") < F.col("last"))
    )
    return (
        chunks_df.join(shared_digests_df, "digest")
        .filter(F.col("doc_id") > F.col("owner"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set("chunk").alias("seen"))
    )


def _trim_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Shrink the span to exclude partial words at either end, unless they are very long."""
    passage = text[start:end]
    head = _REST_OF_WORD_RE.match(passage) if text[start - 1 : start].strip() else None
    tail = (
        _REST_OF_WORD_RE.match(passage[::-1]) if text[end : end + 1].strip() else None
    )
    return start + (head.end() if head else 0), end - (tail.end() + 1 if tail else 0)


def _find_repeated_spans(
    text: str, seen_indices: list[int], radius: int, min_chars: int
) -> list[tuple[int, int]]:
    """Find long runs of chunks seen in earlier documents (`seen_indices`) or earlier in this one."""
    boundaries = find_chunk_boundaries(to_code_points(text), radius).tolist()
    first_offsets = {}
    seen_in_doc = [
        first_offsets.setdefault(text[start:end], start) < start
        for start, end in pairwise(boundaries)
    ]
    is_repeated = np.array([False, *seen_in_doc, False])
    is_repeated[1:][np.flatnonzero(~is_repeated[1:-1])[seen_indices]] = True
    runs = np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).tolist()
    spans = (
        (boundaries[run_start], boundaries[run_end]) for run_start, run_end in runs
    )
    trimmed = (
        _trim_to_word_boundaries(text, start, end)
        for start, end in spans
        if end - start >= min_chars
    )
    return [(start, end) for start, end in trimmed if start < end]


def _remove_repeated_spans(
    radius: int, min_chars: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text, seen_indices in rows:
        spans = (
            []
            if doc_id is None
            else _find_repeated_spans(text, seen_indices or [], radius, min_chars)
        )
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        deduped_text = "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        yield doc_id, deduped_text, spans, len(text) - len(deduped_text)


def remove_repeated_passages(
    docs_df: DataFrame, radius: int = 16, min_chars: int = 100
) -> DataFrame:
    """Remove every run of repeated chunks that is at least `min_chars` long.

    A chunk is repeated if it occurs under a lower `doc_id` or earlier in the same text, so first
    occurrences are kept. The chunks at either end of a passage extend past it and are also kept,
    about 40 characters each. With the defaults, 250-character passages are almost always detected,
    while phrases and boilerplate under 100 characters are preserved. A continuously repeated word
    also counts as a repeated passage. Words are not split.

    Returns `doc_id`, the remaining `text`, `removed_spans` (code point offsets into the input text,
    end exclusive) and `n_removed_chars` for every row. Null text becomes an empty string, and long
    texts are processed in full. Duplicate rows count as one document and get the same result. Rows
    with a null id are excluded from matching and returned unchanged. Empty input gives empty output.
    """
    if radius < 1:
        raise ValueError("radius must be at least 1")
    docs_df = select_texts(docs_df).withColumn("version", F.hash("text"))
    docs_with_id_df = docs_df.filter(F.col("doc_id").isNotNull())
    digests_df = map_rows(
        docs_with_id_df,
        partial(_hash_chunks, radius),
        "doc_id long, version int, digests array<long>",
    )
    flagged_df = docs_df.join(
        persist_as_table(_find_duplicate_chunks(persist_as_table(digests_df))),
        _DOCUMENT_KEY,
        "left",
    )
    return map_rows(
        flagged_df.select("doc_id", "text", "seen"),
        partial(_remove_repeated_spans, radius, min_chars),
        "doc_id long, text string, removed_spans array<struct<start int, end int>>, "
        "n_removed_chars long",
    )
