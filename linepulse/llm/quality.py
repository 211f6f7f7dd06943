"""A fastText-style quality classifier using averaged subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): words, word
bigrams and character n-grams are hashed to learned embeddings, averaged per document, and
classified by a softmax layer. The model is trained on a bounded sample; scoring is distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.documents import (
    to_code_points,
    collect_examples,
    stable_hashes,
    sanitize_text,
)
from linepulse.llm.learning import softmax

DEFAULT_THRESHOLD = 0.3

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Averaging shrinks each embedding's gradient, so embeddings use a larger step than the softmax layer.
_EMBEDDING_LEARNING_RATE = 100


def extract_hashed_features(text: str) -> list[np.ndarray]:
    """Return hash buckets for words, word bigrams and character 2- to 4-grams, omitting empty groups.

    A bigram is hashed as the difference of its words' hashes. All consecutive repeats of a word
    therefore map to one bucket, so repetition is detected even for words not seen in training.
    """
    word_hashes = stable_hashes(text.encode().split())
    if not len(word_hashes):
        return []
    code_points = to_code_points(f" {text} ")
    ngrams = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    feature_groups = (word_hashes, np.diff(word_hashes), np.concatenate(ngrams[1:]))
    return [
        (hashes >> (8 * hashes.itemsize - _BUCKET_BITS)).astype(np.intp)
        for hashes in feature_groups
        if len(hashes)
    ]


def _compute_feature_weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets and their averaging weights, weighting feature groups equally."""
    feature_groups = extract_hashed_features(text)
    if not feature_groups:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    sizes = np.array([len(group) for group in feature_groups])
    buckets, inverse = np.unique(
        np.concatenate(feature_groups).astype(np.int32), return_inverse=True
    )
    feature_weights = np.bincount(inverse, np.repeat(1 / (sizes * len(sizes)), sizes))
    return buckets, feature_weights.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one `embeddings` row per hash bucket and a softmax output layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, int]],
        embedding_dim: int = 8,
        steps: int = 12_000,
        learning_rate: float = 0.1,
        seed: int = 0,
    ) -> QualityModel:
        """Minimise cross-entropy with SGD, using one text per step and linear learning rate decay."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((2**_BUCKET_BITS, embedding_dim), np.float32)
        weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
            np.float32
        )
        bias = np.zeros(2, np.float32)
        samples = [(*_compute_feature_weights(text), label) for text, label in examples]
        sample_order = (
            np.resize(rng.permutation(len(samples)), steps) if samples else []
        )
        for step, sample_idx in enumerate(sample_order):
            buckets, feature_weights, label = samples[sample_idx]
            vectors = embeddings.take(buckets, axis=0)
            doc_vector = feature_weights @ vectors
            error = softmax(doc_vector @ weights + bias)
            error[label] -= 1
            error *= learning_rate * (1 - step / steps)
            embeddings[buckets] = vectors - np.outer(
                feature_weights, _EMBEDDING_LEARNING_RATE * (weights @ error)
            )
            weights -= np.outer(doc_vector, error)
            bias -= error
        return cls(embeddings, weights, bias)

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Texts with no words use only the bias."""
        # The output layer is linear, so apply it once per bucket instead of once per document.
        contrast = np.array([-1, 1], np.float32)
        bucket_log_odds = self.embeddings @ (self.weights @ contrast)
        intercept = float(self.bias @ contrast)

        def compute_log_odds(text: str) -> float:
            means = [
                bucket_log_odds.take(group).mean()
                for group in extract_hashed_features(text)
            ]
            return intercept + float(sum(means)) / max(len(means), 1)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            log_odds = np.array([compute_log_odds(text.as_py()) for text in texts])
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return probability(sanitize_text(text))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Train a quality classifier on documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Samples by id hash, taking at most `max_documents` untruncated texts and `max_bytes` of text in
    total. Null labels are ignored, and conflicting labels resolve to 0. With no training examples,
    the model scores every text 0.5.
    """
    sampled = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn")
        .limit(max_documents)
    )
    return QualityModel.fit(collect_examples(docs, sampled, max_bytes))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for every row, including duplicates.

    `predicted` is 1 when `score` is at least `threshold`. Scores depend only on the text, which is
    never truncated. Null and blank texts are scored from the model's bias alone. Null ids are
    preserved, and empty input returns an empty DataFrame.
    """
    scores = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows for which `score_quality` predicts 1, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= threshold)
