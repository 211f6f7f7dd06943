"""Language identification using a small convolutional network over UTF-8 bytes.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014): byte embeddings
are convolved with filters of several widths, max-pooled, and classified by a softmax layer. Each
text is split into fixed-size windows, and the per-window predictions are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.documents import (
    collect_examples,
    iter_batches,
    map_rows,
    select_texts,
)
from linepulse.llm.learning import Adam, softmax
from linepulse.operators.joins import measured

UNDETERMINED = "und"

_FILTER_WIDTHS = (2, 3, 4)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_WINDOWS_PER_BATCH = 64

# Windows overlap just enough for the widest filter to cover every byte n-gram exactly once.
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_STRIDE = 128
_WINDOW_SIZE = _STRIDE + _MAX_FILTER_WIDTH - 1

# Safe to use as padding because this byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"


def _pad_windows(chunks: Iterable[bytes]) -> np.ndarray:
    padded = b"".join(chunk.ljust(_WINDOW_SIZE, _PAD_BYTE) for chunk in chunks)
    return np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW_SIZE)


class LanguageModel:
    """Byte-level CNN classifier for `languages`, initialised with random weights.

    Filters are stored as the columns of one matrix, with narrower filters zero-padded to the
    maximum width, so a batch of windows is convolved in a single matrix multiplication.
    """

    def __init__(self, languages: Sequence[str], rng: np.random.Generator):
        def init_normal(n_rows: int, n_cols: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (n_rows, n_cols)).astype(np.float32)

        widths = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        self.languages = list(languages)
        self.in_width = (
            np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
            < widths * _EMBEDDING_DIM
        )
        self.embeddings = init_normal(256, _EMBEDDING_DIM, 0.5)
        self.filters = init_normal(*self.in_width.shape, 0.2) * self.in_width
        self.thresholds = np.zeros(len(widths), np.float32)
        self.weights = init_normal(len(widths), len(languages), 0.1)
        self.bias = np.zeros(len(languages), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.thresholds, self.weights, self.bias]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, str]],
        steps: int = 600,
        learning_rate: float = 0.02,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on randomly sampled windows, truncating about half to simulate short texts."""
        rng = np.random.default_rng(seed)
        model = cls(sorted({language for _, language in examples}), rng)
        if len(model.languages) < 2:
            return model
        samples = [f" {text} ".encode() for text, _ in examples]
        sizes = np.array([len(sample) for sample in samples])
        labels = np.array([model.languages.index(language) for _, language in examples])
        optimiser = Adam(model.parameters)
        for step in range(steps):
            indices = rng.integers(len(samples), size=_WINDOWS_PER_BATCH)
            short_lengths = rng.integers(
                2 * _MAX_FILTER_WIDTH, _WINDOW_SIZE // 2, len(indices)
            )
            lengths = np.where(
                rng.random(len(indices)) < 0.5, short_lengths, _WINDOW_SIZE
            )
            starts = rng.integers(np.maximum(sizes[indices] - lengths, 0) + 1)
            windows = _pad_windows(
                samples[i][start:end]
                for i, start, end in zip(indices, starts, starts + lengths)
            )
            optimiser.step(
                model.gradients(windows, labels[indices]),
                learning_rate * (1 - step / steps),
            )
        return model

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and activations, indexed by (position, window)."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        inputs = self.embeddings.take(ngrams, axis=0).reshape(_STRIDE, len(windows), -1)
        return ngrams, inputs, inputs @ self.filters

    def _pool(self, activations: np.ndarray) -> np.ndarray:
        return np.maximum(activations.max(axis=0) - self.thresholds, 0)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self._pool(self._convolve(windows)[2]) @ self.weights + self.bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of `parameters`."""
        ngrams, inputs, activations = self._convolve(windows)
        pooled = self._pool(activations)
        window_idx = np.arange(len(windows))
        d_logits = softmax(pooled @ self.weights + self.bias)
        d_logits[window_idx, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.weights.T) * (pooled > 0)

        # Max pooling propagates the gradient only through each filter's argmax position.
        max_idx = (activations.argmax(axis=0), window_idx[:, None])
        d_filters = np.einsum("wf,wfi->if", d_pooled, inputs[max_idx]) * self.in_width
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_DIM)
        byte_ids = ngrams[max_idx].ravel()
        d_embeddings = np.stack(
            [np.bincount(byte_ids, column, 256) for column in d_inputs.T], axis=1
        )
        return [
            d_embeddings,
            d_filters,
            -d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's language and its mean window probability, weighted by byte length."""

        def iter_windows() -> Iterator[tuple[int, bytes]]:
            for text_idx, text in enumerate(texts):
                if self.languages and any(map(str.isalpha, text)):
                    data = f" {text} ".encode()
                    for start in range(0, len(data), _STRIDE):
                        yield text_idx, data[start : start + _WINDOW_SIZE]

        scores = np.zeros((len(texts), len(self.languages)))
        for batch in iter_batches(iter_windows(), _WINDOWS_PER_BATCH):
            text_indices, chunks = zip(*batch)
            sizes = np.array([len(chunk) for chunk in chunks])
            np.add.at(
                scores,
                list(text_indices),
                softmax(self.logits(_pad_windows(chunks))) * sizes[:, None],
            )
        return [
            (
                (self.languages[row.argmax()], row.max() / row.sum())
                if row.any()
                else (UNDETERMINED, 0.0)
            )
            for row in scores
        ]


def train_language_model(
    docs: DataFrame, documents_per_language: int = 1_000, max_bytes: int = 16 * 2**20
) -> LanguageModel:
    """Train a language classifier on the `text` of documents with a non-null `lang`.

    Samples by id hash, taking at most `documents_per_language` untruncated texts per language and
    `max_bytes` of text in total. Languages are sampled round-robin so that rare ones are included.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string").alias("label")
    ).dropna()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    language_window = Window.partitionBy("label").orderBy(sample_key)
    # Downsample each language to roughly its quota first, so no task sorts an entire language.
    sampled = (
        labelled.join(measured(labelled.groupBy("label").count()), "label")
        .filter(sample_key * F.col("count") <= documents_per_language)
        .withColumn("turn", F.row_number().over(language_window))
        .filter(F.col("turn") <= documents_per_language)
        .orderBy("turn", "label")
        .limit(max(max_bytes // _WINDOW_SIZE, 1))
    )
    return LanguageModel.fit(collect_examples(docs, sampled, max_bytes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (0 to 1) for every row, including duplicates.

    Predictions depend only on the text, which is never truncated. Texts that are null or contain no
    letters get `und` with score 0, as do all texts if the model had no training examples. Ties
    resolve to the language that sorts first. Null ids are preserved, and empty input returns an
    empty DataFrame.
    """

    def predict_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in iter_batches(rows, 256):
            predictions = model.predict([text for _, text in batch])
            yield from (
                (doc_id, *prediction)
                for (doc_id, _), prediction in zip(batch, predictions)
            )

    return map_rows(
        select_texts(docs),
        predict_partition,
        "doc_id long, lang_pred string, score double",
    )
