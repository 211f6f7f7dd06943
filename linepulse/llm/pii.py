"""PII detection and masking using format rules and context patterns bootstrapped from them.

Based on Agichtein and Gravano, "Snowball" (2000). Valid e-mail addresses, IP addresses, card
numbers and phone numbers are the seeds. The words around each mention form its patterns, and
patterns and distinct values form a bipartite graph. Confidence is propagated by iterative joins: a
pattern is trusted if most of its values are labelled with the same kind, and a value is labelled if
it occurs with a trusted pattern.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.documents import map_rows, sanitize_text, select_texts
from linepulse.llm.identifiers import mentions
from linepulse.llm.tables import persist_as_table
from linepulse.operators.joins import prepare_for_skew_join

_MENTIONS_SCHEMA = "array<struct<kind string, start int, end int, value string, patterns array<string>>>"


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson score lower bound (z = 1), which penalises small samples."""
    margin = F.sqrt(successes * (trials - successes) / trials + 0.25)
    return (successes + 0.5 - margin) / (trials + 1)


def _select_most_confident(df: DataFrame, *keys: str) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, "best.kind", "best.confidence")


def learn_trusted_patterns(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Return the `kind` and `confidence` of each `pattern` that meets both thresholds.

    `edges` holds distinct (`pattern`, `instance`) pairs, and `seeds` holds (`instance`, `kind`,
    `confidence`) rows. Each value counts once per pattern, regardless of how often it occurs.
    """
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    frequent_patterns = instance_counts.filter(F.col("instances") >= min_support)
    edges = persist_as_table(
        edges.join(prepare_for_skew_join(frequent_patterns), "pattern")
    )
    confidence = _wilson_lower_bound(F.sum("confidence"), F.max("instances")).alias(
        "confidence"
    )

    evidence = seeds
    for _ in range(iterations):
        trusted_patterns = persist_as_table(
            edges.join(
                prepare_for_skew_join(_select_most_confident(evidence, "instance")),
                "instance",
            )
            .groupBy("pattern", "kind")
            .agg(confidence, F.count("*").alias("support"))
            .filter(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= min_support)
            )
            .drop("support")
        )
        evidence = seeds.union(
            edges.join(trusted_patterns, "pattern").select(*seeds.columns)
        )
    return trusted_patterns


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.6,
    min_support: int = 3,
) -> DataFrame:
    """Scan the full text and return `doc_id` and PII `spans` for every row, including duplicates.

    Each span has `start` and `end` (code point offsets, end exclusive), `kind`, `confidence` and
    `base`. `base` is true for rule-based matches, which are always kept. Spans are sorted by start.
    `known` (`kind`, `value`) supplies extra seeds and may introduce new kinds, such as employee
    ids. A pattern is trusted once it has `min_support` labelled values and reaches
    `min_confidence`. Ties between kinds resolve to the name that sorts last.

    Null and empty texts have no spans. Null ids are preserved, and empty input returns an empty
    DataFrame.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    extracted = map_rows(
        select_texts(docs),
        lambda rows: ((doc_id, mentions(text)) for doc_id, text in rows),
        f"doc_id long, mentions {_MENTIONS_SCHEMA}",
    )

    def hash_value(mention: Column) -> Column:
        return mention.withField("instance", F.xxhash64(mention["value"])).dropFields(
            "value"
        )

    # Persist only hashes of the values. `row` is a surrogate key, as ids may be duplicated or null.
    derived_cols = {
        "mentions": F.transform("mentions", hash_value),
        "row": F.monotonically_increasing_id(),
    }
    scanned = persist_as_table(extracted.withColumns(derived_cols))
    mention_rows = scanned.select("row", F.inline("mentions"))
    mention_patterns = mention_rows.withColumn("pattern", F.explode("patterns"))

    is_candidate = F.col("kind").isNull()
    seed_instances = mention_rows.filter(~is_candidate).select("instance", "kind")
    if known is not None:
        known_values = known.select("value", "kind").dropna()
        seed_instances = seed_instances.union(
            known_values.select(F.xxhash64("value"), "kind")
        )
    seeds = persist_as_table(
        seed_instances.distinct().withColumn("confidence", F.lit(1.0))
    )
    edges = mention_patterns.select("pattern", "instance").distinct()
    trusted_patterns = learn_trusted_patterns(
        edges, seeds, iterations, min_confidence, min_support
    )

    value_matches = (
        mention_rows.filter(is_candidate).drop("kind").join(seeds, "instance")
    )
    pattern_matches = (
        mention_patterns.filter(is_candidate)
        .drop("kind")
        .join(trusted_patterns, "pattern")
    )
    matches = value_matches.unionByName(pattern_matches.drop("pattern"))
    span = F.struct("start", "end", "kind", "confidence", F.lit(False).alias("base"))
    discovered = (
        _select_most_confident(matches, "row", "start", "end")
        .groupBy("row")
        .agg(F.collect_list(span).alias("discovered"))
    )

    def to_base_span(mention: Column) -> Column:
        fields = (mention[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(
            *fields, F.lit(1.0).alias("confidence"), F.lit(True).alias("base")
        )

    base_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()), to_base_span
    )
    spans = F.sort_array(F.concat(base_spans, F.coalesce("discovered", F.array())))
    return scanned.join(discovered, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    """Replace each sorted span with `<kind>`, merging overlaps under the first span's kind."""
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind']}>"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])


def mask_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Replace each detected PII span in `text` with `<kind>`, preserving all rows and columns.

    `options` are passed to `find_personal_data`. Overlapping spans are merged into one placeholder.
    Masking uses the full text and ignores ids, so duplicate rows and rows with a null id are also
    masked. Texts without spans, including null and empty ones, are unchanged. Empty input returns
    an empty DataFrame.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text_spans and _mask_spans(text, text_spans)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    # On a hash collision, both texts get the union of their spans, so no detected PII is missed.
    text_hash = F.xxhash64("text")
    spans = F.col("spans")
    text = F.col("row.text")
    spans_by_hash = (
        find_personal_data(docs.select(text_hash.alias("doc_id"), "text"), **options)
        .filter(F.size(spans) > 0)
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.sort_array(F.flatten(F.collect_set(spans))).alias("spans"))
    )
    masked_text = F.coalesce(
        mask(F.when(spans.isNotNull(), sanitize_text(text)), spans), text
    )
    return (
        docs.select(text_hash.alias("key"), F.struct("*").alias("row"))
        .join(prepare_for_skew_join(spans_by_hash), "key", "left")
        .select(F.col("row").withField("text", masked_text).alias("row"))
        .select("row.*")
    )
