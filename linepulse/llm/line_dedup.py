"""Removal of runs of lines that have appeared before, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.documents import select_texts
from linepulse.llm.tables import persist_as_table
from linepulse.operators.joins import prepare_for_skew_join

# A hash of the text tells apart different texts that have the same id.
_DOCUMENT_KEY = ["doc_id", "version"]

# Two hashes of 64 bits, since one would collide among the windows of a large corpus.
_DIGEST_COLUMNS = ["high", "low"]


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """The digest of each window that is not all blank, with its first line `start`, from 0."""
    lines, window = F.col("lines"), F.col("window")
    starts = F.sequence(F.lit(1), F.size(lines) - width + 1)
    windows = F.transform(starts, lambda start: F.slice(lines, start, width))
    listed = F.posexplode_outer(F.when(F.size(lines) >= width, windows))
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .withColumn("lines", F.split("text", "\n"))
        .select(*_DOCUMENT_KEY, listed.alias("start", "window"))
        .filter(F.exists(window, lambda line: line.rlike(r"\S")))
        .select(
            *_DOCUMENT_KEY,
            "start",
            *(F.xxhash64(F.lit(half), window).alias(half) for half in _DIGEST_COLUMNS),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Per document, the sorted `starts` of the windows that are not the first of their kind."""
    place = F.struct(*_DOCUMENT_KEY, "start")
    repeated = (
        windows.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(place).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return (
        windows.join(prepare_for_skew_join(repeated), _DIGEST_COLUMNS)
        .filter(place > F.col("first"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )


def _lines_outside_windows(lines: Column, starts: Column, width: int) -> Column:
    """The lines in the gaps between the windows; windows that touch or overlap leave no gap."""

    def gap_before(start: Column, number: Column) -> Column:
        free = F.coalesce(F.get(starts, number - 1) + width, F.lit(0))
        return F.slice(lines, free + 1, F.greatest(start - free, F.lit(0)))

    return F.flatten(F.transform(F.array_append(starts, F.size(lines)), gap_before))


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove every line that lies in a later occurrence of `width` consecutive lines.

    Lines end at line feeds and are compared exactly. Occurrences are ordered by `doc_id`, then by
    position, so a document can also repeat itself. Windows of blank lines only never count.

    Returns `doc_id`, the remaining `text`, `n_lines`, `n_repeated_windows` and `n_removed_lines`
    for every row. A null or empty text comes back empty, with no lines; a text shorter than the
    window is unchanged. Repeated rows are one document and get the same result. A row without an id
    takes no part and is unchanged. No rows give no rows.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    docs = select_texts(docs).withColumn("version", F.xxhash64("text"))
    later = _find_duplicate_windows(persist_as_table(_hash_line_windows(docs, width)))
    lines = F.when(F.col("text") == "", F.array()).otherwise(F.split("text", "\n"))
    return (
        docs.join(prepare_for_skew_join(later), _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            lines.alias("lines"),
            F.coalesce("starts", F.array()).alias("starts"),
        )
        .withColumn(
            "kept", _lines_outside_windows(F.col("lines"), F.col("starts"), width)
        )
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("starts").cast("long").alias("n_repeated_windows"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed_lines"),
        )
    )
