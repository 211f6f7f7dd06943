"""Incremental exact deduplication against a persistent index, using only Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm.documents import filter_by_ids, select_texts
from linepulse.llm.tables import BucketedTable, get_shuffle_partitions, persist_as_table
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.storage.files import HadoopPath
from linepulse.storage.scratch import resolve_output_folder

# Matches any run of whitespace except a single space, which needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of the text with ASCII whitespace runs collapsed to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """Index from the digest of every text seen so far to the id of the document kept for it.

    The index is stored as Parquet in `path`, bucketed and sorted by digest, so batches are
    merge-joined against it without shuffling the index. Without `path` it lasts as long as the
    application. `buckets` applies only on creation and defaults to the number of shuffle
    partitions; choose it for the index's eventual size. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        folder = HadoopPath(spark, resolve_output_folder(spark, path))
        stored_buckets = (folder / "_buckets").read_or_write(
            lambda: str(buckets or get_shuffle_partitions(spark))
        )
        schema = "digest binary, keep_id long"
        self.table = BucketedTable(
            spark, folder.path, schema, "digest", int(stored_buckets)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose `digest` is not in the index, using a bucketed sort-merge anti-join."""
        repartitioned = df.repartition(self.table.buckets, "digest")
        return repartitioned.join(self.table.read().hint("merge"), "digest", "anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new texts to the index, and flag which of its rows to keep.

        A text already in the index keeps its earlier document; a new text keeps its smallest
        `doc_id`. Returns `doc_id`, `keep_id`, `group_size` (rows in this batch with that text),
        `kept` and `text_sha256`. This is idempotent: adding a batch again, such as after a failure,
        leaves the index unchanged and returns the same result.

        Null text is treated as empty, and texts are never truncated. Duplicate rows get the same
        result. Rows with a null id skip deduplication: they are kept, with a `group_size` of 1 and
        a null `keep_id`. Empty input returns an empty result.
        """
        digests = persist_as_table(
            select_texts(docs).select(
                "doc_id", text_digest(F.col("text")).alias("digest")
            )
        )
        has_id = F.col("doc_id").isNotNull()
        groups = persist_as_table(
            digests.filter(has_id)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        )
        self.table.append(self.unseen(groups))

        canonical_ids = groups.drop("keep_id").join(
            self.table.read().hint("merge"), "digest"
        )
        return digests.join(
            prepare_for_skew_join(canonical_ids), "digest", "left"
        ).select(
            "doc_id",
            F.when(has_id, F.col("keep_id")).alias("keep_id"),
            F.when(has_id, F.col("group_size")).otherwise(1).alias("group_size"),
            (~has_id | (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the documents that `index.add` keeps, with all columns and one row per `doc_id`."""
    return filter_by_ids(docs, index.add(docs).filter("kept"))
