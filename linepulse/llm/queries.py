"""Query entry points that take `(spark, data_dir)` and run an operator over a full stored table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm import bpe
from linepulse.llm.embedding_dedup import link_embeddings
from linepulse.llm.exact_dedup import DigestIndex
from linepulse.llm.identifiers import PII_TYPES
from linepulse.llm.jaccard import jaccard_join
from linepulse.llm.language import identify_languages, train_language_model
from linepulse.llm.line_dedup import remove_repeated_lines
from linepulse.llm.mixing import plan_mixture
from linepulse.llm.pii import find_personal_data
from linepulse.llm.quality import QualityModel, score_quality, train_quality_model
from linepulse.llm.substring_dedup import remove_repeated_passages
from linepulse.llm.vocabulary import Vocabulary
from linepulse.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the `labels` table, holding out one of five folds."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return train_quality_model(
        read_documents(spark, data_dir), labels.filter(~_in_fold(0, 5))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those in the held-out fold."""
    scores = score_quality(
        read_documents(spark, data_dir), build_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by kind and then start."""

    def to_sortable_struct(span: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return F.struct(
            F.array_position(F.lit(list(PII_TYPES)), span["kind"]), span["start"], text
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["text"], ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document. The counts and digest cover rule-based matches only."""

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    detections = find_personal_data(read_documents(spark, data_dir))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(detections["spans"]).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def exact_copies(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Select which exact duplicate to keep, using the digest index at `index` or a new one."""
    return DigestIndex(spark, index).add(read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join(read_documents(spark, data_dir), width=3, threshold=0.9)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings within each label that have a cosine similarity of 0.98 or more."""
    return link_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.98
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual BPE vocabulary from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return Vocabulary.load(
        Path(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        )
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's token `ids`, token count, and SHA-256 digests of the ids and decoded bytes."""
    return bpe.encode(docs, vocabulary, and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into byte-level BPE tokens, and decode them again."""
    return encode_and_decode(
        read_documents(spark, data_dir), load_multilingual_vocabulary()
    ).drop("ids")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a temperature-sampled source mixture with a budget equal to the corpus word count."""
    return plan_mixture(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag the quarter held out from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence."""
    return remove_repeated_passages(read_documents(spark, data_dir))
