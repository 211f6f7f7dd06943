"""Shared helpers for reading, mapping and filtering documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from linepulse.llm.tables import persist_as_table
from linepulse.operators.joins import broadcast_if_small

# Number of rows converted to Python objects at a time, regardless of the Arrow batch size.
_ROWS_PER_BATCH = 256


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitized `text`."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, sanitize_text(F.col("text")).alias("text"))


def iter_batches(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Stream each partition's rows through `transform` as tuples, using Arrow batches for I/O."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_batches(transform(iter_rows(batches)), rows_per_batch):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def stable_hashes(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value that is deterministic across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lookup_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per document in `ids`: its `doc_id` and all its columns as the struct `row`.

    Rows that share a `doc_id` are deduplicated to the one whose text sorts last. Only those rows
    are aggregated, with map-side partial aggregation, so an id can repeat any number of times.
    """
    id_counts = persist_as_table(
        docs.groupBy("doc_id").count().join(ids.select("doc_id"), "doc_id", "semi")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))

    def filter_rows(condition: Column) -> DataFrame:
        matching_ids = broadcast_if_small(id_counts.where(condition).select("doc_id"))
        return rows.join(matching_ids, "doc_id", "semi")

    last_by_text = F.max_by("row", F.struct("row.text")).alias("row")
    deduplicated = filter_rows(F.col("count") > 1).groupBy("doc_id").agg(last_by_text)
    return filter_rows(F.col("count") == 1).union(deduplicated)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per document in `ids`, plus all rows with a null `doc_id`."""
    return (
        lookup_documents(docs, ids)
        .select("row.*")
        .union(docs.where(F.col("doc_id").isNull()))
    )


def collect_examples(docs: DataFrame, sample: DataFrame, max_bytes: int) -> list[tuple]:
    """Collect the full `text` and `label` for a bounded `sample` of (`doc_id`, `label`) rows.

    Examples are taken in `turn` order while their cumulative size fits in `max_bytes`. Null and
    empty texts have no training value and are skipped.
    """
    text_bytes = F.octet_length("text")
    cumulative_window = Window.orderBy("turn", "label", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    examples = (
        docs.select("doc_id", "text")
        .where(text_bytes.between(1, max_bytes))
        .join(F.broadcast(sample), "doc_id")
        .distinct()
        .select(
            F.sum(text_bytes).over(cumulative_window).alias("bytes"),
            sanitize_text(F.col("text")),
            "label",
        )
        .where(F.col("bytes") <= max_bytes)
    )
    return [(text, label) for _, text, label in sorted(examples.collect())]
