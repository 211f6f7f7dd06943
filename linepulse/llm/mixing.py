"""Temperature mixing: sample each source in proportion to a power of its token share.

An exponent of 1 keeps the natural proportions, and 0 weights all sources equally. To sample
documents, each source is hash-partitioned into blocks, the block order is reshuffled every epoch,
and sampling stops once the source reaches its quota of the token budget.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.documents import lookup_documents
from linepulse.llm.tables import persist_as_table

# Split the running sum over a source's blocks into 2 ** 10 range buckets, so no task holds them all.
_RANGE_BUCKET_BITS = 10


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value closest to `wanted` that satisfies `predicate`, which must hold at `safe`."""
    if predicate(wanted):
        return wanted
    for _ in range(50):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: the number of `sources` for each distinct count in `tokens`.

    A corpus of t tokens has fewer than sqrt(2t) distinct sizes, regardless of the number of sources.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        return float(self.sources @ self.tokens**exponent)

    def exponent(
        self, budget: float, target_entropy: float, max_epochs: float
    ) -> float:
        """Return the largest exponent meeting `target_entropy`, raised if needed for `max_epochs`."""

        def compute_weights(exponent: float) -> np.ndarray:
            return self.tokens**exponent / self.normaliser(exponent)

        def meets_entropy_target(exponent: float) -> bool:
            entropy = -self.sources @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return entropy >= target_entropy * np.log(self.sources.sum())

        def within_epoch_limit(exponent: float) -> bool:
            return (
                compute_weights(exponent) * budget / self.tokens
            ).max() <= max_epochs

        if not len(self.tokens):
            return 1.0
        return _bisect(
            within_epoch_limit,
            safe=1.0,
            wanted=_bisect(meets_entropy_target, safe=0.0, wanted=1.0),
        )


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], *order_cols: Column | str
) -> Column:
    """Sum `value_col` over the preceding rows of the partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _permute_blocks(block_docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle blocks per `epoch` and return each one's `block_offset` in its source's token stream."""
    epochs = F.sequence(
        F.lit(0), F.floor((F.col("quota") - 1) / F.col("total")).cast("int")
    )
    block_epochs = persist_as_table(
        block_docs.groupBy("origin", "block", "total", "quota")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
        .withColumn("stretch", F.shiftright("turn", 64 - _RANGE_BUCKET_BITS))
    )
    bucket_cols = ["origin", "epoch", "stretch"]
    bucket_offsets = (
        block_epochs.groupBy(*bucket_cols)
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            *bucket_cols,
            _exclusive_running_sum("tokens", ["origin", "epoch"], "stretch").alias(
                "earlier"
            ),
        )
    )
    offset_in_epoch = F.col("earlier") + _exclusive_running_sum(
        "tokens", bucket_cols, "turn", "block"
    )
    offset = (F.col("epoch") * F.col("total") + offset_in_epoch).alias("block_offset")
    return block_epochs.join(bucket_offsets, bucket_cols).select(
        "origin", "block", "epoch", offset
    )


def plan_mixture(
    docs: DataFrame,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 2**14,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled.

    Source weights are flattened until their entropy reaches `target_entropy` times that of a
    uniform distribution, provided no source exceeds `max_epochs`. `budget` is the number of tokens
    to sample; it defaults to the corpus size and is capped at `max_epochs` times that. `tokens` is
    a document's token count and defaults to its word count. A source may exceed its quota by less
    than one document.

    Returns `doc_id`, `source`, `n_tokens`, `epoch` (zero-based), `token_offset` (the document's
    position in its source's stream), the source's `weight` and the `exponent`. The result is
    deterministic for a given input and `seed`, with ordering ties broken by id. A null source is
    treated as a separate source. Rows with no tokens or a null id are never sampled, rows are
    deduplicated by id, and empty input returns an empty DataFrame.
    """
    if not 0 <= target_entropy <= 1 or max_epochs <= 0:
        raise ValueError("target_entropy must be from 0 to 1, and max_epochs above 0")
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    # Wrap the source in a struct to make it a null-safe join key.
    payload = F.struct(
        tokens.cast("long").alias("n_tokens"), F.struct("source").alias("origin")
    )
    token_counts = persist_as_table(
        docs.select("doc_id", payload.alias("facts"))
        .groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
        .filter(F.col("doc_id").isNotNull() & (F.col("n_tokens") > 0))
    )
    totals = token_counts.groupBy("origin").agg(F.sum("n_tokens").alias("total"))
    histogram = totals.groupBy("total").count().toArrow().sort_by("total")
    sizes = SourceSizes(
        *(column.to_numpy().astype(float) for column in histogram.columns)
    )
    corpus_tokens = sizes.normaliser(1.0)
    budget = min(
        corpus_tokens if budget is None else budget, max_epochs * corpus_tokens
    )
    exponent = sizes.exponent(budget, target_entropy, max_epochs)

    weight = F.try_divide(F.pow("total", exponent), F.lit(sizes.normaliser(exponent)))
    quotas = totals.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    block_docs = token_counts.join(
        persist_as_table(quotas.filter(F.col("quota") > 0)), "origin"
    )
    block_docs = persist_as_table(
        block_docs.withColumn(
            "block", F.pmod(doc_hash, F.ceil(F.col("total") / block_tokens))
        )
    )
    return (
        block_docs.withColumn(
            "in_block",
            _exclusive_running_sum("n_tokens", ["origin", "block"], doc_hash, "doc_id"),
        )
        .join(_permute_blocks(block_docs, seed), ["origin", "block"])
        .withColumn("token_offset", F.col("block_offset") + F.col("in_block"))
        .filter(F.col("token_offset") < F.col("quota"))
        .select(
            "doc_id", "origin.source", "n_tokens", "epoch", "token_offset", "weight"
        )
        .withColumn("exponent", F.lit(exponent))
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Return each document, with all columns, as often as `plan_mixture(docs, **options)` samples it.

    Documents are hash-partitioned by id. Within a partition, sources are interleaved in proportion
    to their weights, so a sequential reader sees the target mixture throughout and each repeat of a
    document falls in its own epoch.
    """
    sort_key = (F.col("token_offset") / F.col("weight")).alias("due")
    plan = persist_as_table(plan_mixture(docs, **options).select("doc_id", sort_key))
    sampled = lookup_documents(docs, plan).repartition("doc_id").join(plan, "doc_id")
    return sampled.sortWithinPartitions("due", "doc_id").select("row.*")
