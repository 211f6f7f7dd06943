"""A byte-level BPE vocabulary, with pre-tokenization and per-word encoding."""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import regex
import tiktoken

from linepulse.llm.documents import to_code_points

# The pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNASSIGNED_CODE_POINT = np.uint32(0xFFFF)


@cache
def _unsupported_code_point_mask() -> np.ndarray:
    """Flag code points that are letters or digits only in Unicode versions newer than tiktoken's."""
    pattern = r"[\p{L}\p{N}]{1,8}"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    unsupported_mask = np.zeros(sys.maxunicode + 1, bool)
    unsupported_mask[to_code_points("".join(regex.findall(pattern, all_chars)))] = True
    unsupported_mask[
        to_code_points(bytes(probe.encode_ordinary(all_chars)).decode())
    ] = False
    return unsupported_mask


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds the same matches of `pattern` in a text as tiktoken does."""
    compiled = regex.compile(pattern)
    unsupported_mask = _unsupported_code_point_mask()

    def split(text: str) -> list[str]:
        code_points = to_code_points(text)
        if not (is_unsupported := unsupported_mask.take(code_points)).any():
            return compiled.findall(text, concurrent=False)
        masked_text = (
            np.where(is_unsupported, _UNASSIGNED_CODE_POINT, code_points)
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(masked_text)
        ]

    return split


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is also the token id. Must cover all 256 bytes."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a `.tiktoken` file, in which each line has a Base64-encoded token and its rank."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        Candidate merges are kept in a heap, so even very long words take O(n log n) steps.
        """
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # Indexed by a part's start offset: its end (0 once merged) and the previous part's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]
