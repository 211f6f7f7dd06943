"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Documents are grouped into blocks and split into pre-tokens ("words"). Each block is
   dictionary-encoded: it stores its distinct words and a dictionary index for every position.
2. The distinct words are shuffled by hash, so all occurrences of a word land in the same bucket.
   Each block emits a word only once, so frequent words do not cause skew.
3. Each bucket encodes its distinct words and maps the words it received to their token ids.
4. The token ids are joined back to their blocks and reassembled by position.

Data exchanged between a block and a bucket is one compressed payload (a `parcel`), which is far
smaller than a row per word. Positions are never shuffled: blocks are stored bucketed for step 4.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.documents import stable_hashes, map_rows, select_texts
from linepulse.llm.tables import BucketedTable, get_shuffle_partitions
from linepulse.llm.vocabulary import Vocabulary, make_word_splitter
from linepulse.storage.scratch import resolve_output_folder

# The word at position p of a block is `words[places[slots[p]]]`. Words are sorted by hash, so each
# bucket gets a contiguous slice; slots are numbered by frequency, so they compress well.
_BLOCK_SCHEMA = (
    "doc_ids array<long>, ends array<long>, n_words int, words array<binary>, places binary, "
    "slots binary"
)

# Per-row overhead in characters. It applies to empty texts too, which caps the rows per block.
_CHARS_PER_ROW = 64
_WORDS_PER_BUCKET = 2**19
_POSITIONS_PER_BATCH = 2**17

# Word delimiters in a parcel: a byte that never occurs in UTF-8, and an invalid token id.
_END_OF_WORD, _END_OF_IDS = b"\xff", -1


def _pack_uint32(values: np.ndarray) -> bytes:
    """Serialize uint32 values as byte planes (all first bytes, and so on) to aid compression."""
    return values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_uint32(
    packed: pa.BinaryScalar, start: int = 0, end: int | None = None
) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
    return planes[:, start:end].T.copy().view("<u4").ravel()


def _build_word_index(words: list[bytes], word_indices: np.ndarray) -> tuple:
    """Build `n_words`, `words`, `places` and `slots` from the word index at each position."""
    by_hash = np.argsort(stable_hashes(words))
    by_frequency = np.argsort(-np.bincount(word_indices))
    places = np.argsort(by_hash)[by_frequency]
    slots = np.argsort(by_frequency).astype("<u4")[word_indices]
    return (
        len(words),
        [words[index] for index in by_hash.tolist()],
        _pack_uint32(places),
        _pack_uint32(slots),
    )


def _split_into_blocks(
    find_words: Callable[[str], list[str]], block_chars: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    while True:
        word_to_index = defaultdict(count().__next__)
        doc_ids = []
        ends = []
        word_indices = array("I")
        remaining_chars = block_chars
        for doc_id, text in rows:
            word_indices.extend(map(word_to_index.__getitem__, find_words(text)))
            doc_ids.append(doc_id)
            ends.append(len(word_indices))
            if (remaining_chars := remaining_chars - len(text) - _CHARS_PER_ROW) <= 0:
                break
        if not doc_ids:
            return
        yield doc_ids, ends, *_build_word_index(
            [word.encode() for word in word_to_index], np.asarray(word_indices)
        )


def _route_words_to_buckets(
    buckets: int, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for block_id, block_words in zip(*batch.columns):
            words = block_words.values.to_pylist()
            bucket_ids = ((stable_hashes(words) >> 32) * buckets >> 32).astype(np.int64)
            bucket_ids, starts = np.unique(bucket_ids, return_index=True)
            chunks = (
                words[start:end] for start, end in zip(starts, [*starts[1:], None])
            )
            parcels = [zstandard.compress(_END_OF_WORD.join(chunk)) for chunk in chunks]
            if parcels:
                block_ids = pa.repeat(block_id, len(parcels))
                yield pa.record_batch(
                    {"block": block_ids, "bucket": bucket_ids, "parcel": parcels}
                )


def _encode_word_buckets(
    vocabulary: Vocabulary, parcels: Iterator[tuple]
) -> Iterator[tuple]:
    """Replace the words in each parcel with their token ids. Expects input sorted by bucket."""
    current_bucket, cache = None, {}
    for block_id, bucket_id, parcel in parcels:
        if bucket_id != current_bucket:
            current_bucket, cache = bucket_id, {}
        words = zstandard.decompress(parcel).split(_END_OF_WORD)
        for word in set(words).difference(cache):
            cache[word] = array(
                "i", [*vocabulary.encode_word(word), _END_OF_IDS]
            ).tobytes()
        yield block_id, bucket_id, zstandard.compress(
            b"".join(map(cache.__getitem__, words))
        )


def _collect_ids_by_word(parcels: list[bytes]) -> pa.ListArray:
    flat_ids = np.frombuffer(b"".join(map(zstandard.decompress, parcels)), np.int32)
    ends = np.flatnonzero(flat_ids == _END_OF_IDS)
    offsets = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, flat_ids[flat_ids != _END_OF_IDS])


def _reassemble_documents(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the token ids of the word at each position, yielding documents in small batches."""
    for batch in blocks:
        for doc_ids, ends, places, slots, parcels in zip(*batch.columns):
            ids_by_slot = _collect_ids_by_word(parcels.as_py() or []).take(
                _unpack_uint32(places)
            )
            bounds = np.concatenate([[0], ends.values.to_numpy()])
            batch_starts = np.unique(
                bounds[:-1] // _POSITIONS_PER_BATCH, return_index=True
            )[1]
            for start, end in zip(batch_starts, [*batch_starts[1:], len(ends)]):
                ids_by_position = ids_by_slot.take(
                    _unpack_uint32(slots, bounds[start], bounds[end])
                )
                offsets = ids_by_position.offsets.take(
                    bounds[start : end + 1] - bounds[start]
                )
                ids = pa.ListArray.from_arrays(offsets, ids_by_position.values)
                yield pa.record_batch({"doc_id": doc_ids.values[start:end], "ids": ids})


def _build_token_table(vocabulary: Vocabulary) -> pa.RecordBatch:
    ids = pa.array(vocabulary.ranks.values(), pa.int32())
    return pa.record_batch({"id": ids, "bytes": list(vocabulary.ranks)})


def _decode_token_ids(ids: pa.ListArray, token_table: pa.RecordBatch) -> pa.Array:
    """Explode the lists, hash-join the ids with the token table, and concatenate the bytes."""
    indices = pc.index_in(ids.flatten(), value_set=token_table["id"])
    token_bytes = (
        token_table["bytes"]
        .take(indices)
        .fill_null("\N{REPLACEMENT CHARACTER}".encode())
    )
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays([0, *ends], token_bytes), b"")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_chars: int = 2**24,
    and_decode: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for every row, including duplicates.

    `and_decode` also adds the output of `decode`, without sending the ids to Python a second time.

    No special tokens are used. Null or empty text yields no tokens, a null `doc_id` is passed
    through, and empty input returns an empty result. A block ends with the document that reaches
    `block_chars`; the block size does not affect the result.
    """
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    split_blocks = partial(
        _split_into_blocks, make_word_splitter(vocabulary.pattern), block_chars
    )
    table = BucketedTable(
        spark,
        resolve_output_folder(spark, None),
        f"block long, {_BLOCK_SCHEMA}",
        "block",
        n_partitions,
    )
    raw_blocks = map_rows(
        select_texts(docs), split_blocks, _BLOCK_SCHEMA, rows_per_batch=1
    )
    table.append(raw_blocks.withColumn("block", F.monotonically_increasing_id()))
    blocks = table.read()

    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    route_words = partial(
        _route_words_to_buckets, 4 * n_partitions + total_words // _WORDS_PER_BUCKET
    )
    parcel_schema = "block long, bucket long, parcel binary"
    word_parcels = blocks.select("block", "words").mapInArrow(
        route_words, parcel_schema
    )
    shuffled = word_parcels.repartition(n_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    sorted_parcels = F.sort_array(F.collect_list(F.struct("bucket", "parcel")))[
        "parcel"
    ].alias("parcels")
    encoded_parcels = map_rows(
        shuffled, partial(_encode_word_buckets, vocabulary), parcel_schema
    )
    parcels_by_block = encoded_parcels.groupBy("block").agg(sorted_parcels)
    encoded_blocks = blocks.join(
        parcels_by_block.hint("merge"), "block", "left"
    ).select("doc_ids", "ends", "places", "slots", "parcels")
    if not and_decode:
        return encoded_blocks.mapInArrow(
            _reassemble_documents, "doc_id long, ids array<int>"
        )

    token_table = _build_token_table(vocabulary)

    def reassemble_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble_documents(batches):
            yield batch.append_column(
                "decoded", _decode_token_ids(batch["ids"], token_table)
            )

    return encoded_blocks.mapInArrow(
        reassemble_and_decode, "doc_id long, ids array<int>, decoded binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing any existing column of that name.

    The token table is only as large as the vocabulary, so each task joins against its own copy and
    nothing is shuffled. Null or empty arrays decode to empty bytes, null or unknown ids to U+FFFD.
    """
    token_table = _build_token_table(vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, token_table)

    return encoded.withColumn("decoded", decode_ids(F.col("ids").cast("array<int>")))
