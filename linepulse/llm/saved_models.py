"""Save and load the two classifiers as Parquet, so every later batch is scored by the same model.

Each directory has one row per array, serialized in NumPy's .npy format. Nothing is pickled, so
loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

from collections.abc import Sequence
from io import BytesIO

import numpy as np
from pyspark.sql import SparkSession

from linepulse.llm.language import LanguageModel
from linepulse.llm.quality import QualityModel
from linepulse.storage.files import escape_glob
from linepulse.storage.scratch import create_local_df

_SCHEMA = "kind string, position int, content binary"


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _save_arrays(
    spark: SparkSession, path: str, kind: str, arrays: Sequence[np.ndarray]
) -> None:
    rows = [
        (kind, position, _serialize_array(array))
        for position, array in enumerate(arrays)
    ]
    create_local_df(spark, rows, _SCHEMA).write.parquet(path)


def _load_arrays(spark: SparkSession, path: str, kind: str) -> list[np.ndarray]:
    arrays_df = spark.read.schema(_SCHEMA).parquet(escape_glob(path))
    rows = sorted(arrays_df.filter(arrays_df["kind"] == kind).collect())
    if not rows:
        raise ValueError(f"{path} holds no {kind} model")
    return [np.load(BytesIO(row.content), allow_pickle=False) for row in rows]


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model to the directory `path`, which must not already exist."""
    _save_arrays(spark, path, "quality", [model.embeddings, model.weights, model.bias])


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load the quality model from `path`. Its scores are identical to the original's."""
    return QualityModel(*_load_arrays(spark, path, "quality"))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to the directory `path`, which must not already exist."""
    _save_arrays(
        spark, path, "language", [np.array(model.languages, str), *model.parameters]
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the language model from `path`. Its predictions are identical to the original's."""
    languages, *arrays = _load_arrays(spark, path, "language")
    model = LanguageModel(languages.tolist(), np.random.default_rng(0))
    for parameter, saved_array in zip(model.parameters, arrays, strict=True):
        parameter[...] = saved_array
    return model
