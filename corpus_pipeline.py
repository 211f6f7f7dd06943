"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the schema of `docs`, including any extra columns. Texts are never
truncated, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.llm import queries
from linepulse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from linepulse.llm.jaccard import drop_near_duplicates
from linepulse.llm.mixing import mix_sources
from linepulse.llm.quality import drop_low_quality
from linepulse.llm.tables import persist_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier trained on the labels in `sf_dir`.

    Rows are scored on text alone, so duplicate rows and null ids need no special handling.
    """
    return drop_low_quality(docs, queries.build_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id.

    Rows with a null id are kept.
    """
    return drop_exact_duplicates(docs, DigestIndex(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each cluster of near-duplicates.

    Documents are linked by five-word shingles at a Jaccard similarity threshold of 0.8. Rows with
    no words or a null id are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; a repeated document keeps its id.

    Null is treated as a separate source. Rows that share an id count as one document, and rows
    with no words or a null id are never sampled.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip digests for every row, including duplicates and null ids."""
    return queries.encode_and_decode(docs, queries.load_multilingual_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = persist_as_table(stage(spark, docs, sf_dir))
    return docs
