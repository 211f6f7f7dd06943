"""Logistic regression on numeric features and the route, saved as an MLlib pipeline."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.feeds.vehicles import RUN_KEY
from linepulse.functions.times import before
from linepulse.models.evaluation import report
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import materialize

# Routes are hashed into this many features, which fixes the model size and handles unseen routes.
_NUM_ROUTE_FEATURES = 2**12


def train(
    train_df: DataFrame, feature_names: Sequence[str], label_col: str, penalty: float
) -> PipelineModel:
    """Fit a classifier for the boolean `label_col`, or a constant model if only one class occurs.

    `penalty` is divided by the example count, so regularization weakens as the training set grows.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        smoothed_prior_sql = f"SELECT *, double({(num_positives + 1) / (num_examples + 2)}) AS chance FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=smoothed_prior_sql)])
    stages = [
        FeatureHasher(
            inputCols=["route_id"], outputCol="route", numFeatures=_NUM_ROUTE_FEATURES
        ),
        VectorAssembler(inputCols=[*feature_names, "route"], outputCol="features"),
        LogisticRegression(
            regParam=penalty / num_examples, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col(label_col).cast("double"))
    )


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `chance` column with the predicted probability of the positive class."""
    scored_df = model.transform(df)
    if "chance" not in scored_df.columns:
        scored_df = scored_df.withColumn("chance", vector_to_array("probability")[1])
    return scored_df.select(*df.columns, "chance")


def classify_runs(
    examples_df: DataFrame,
    feature_names: Sequence[str],
    label_col: str,
    penalty: float,
    cutoff: datetime,
    output_dir: str,
) -> DataFrame:
    """Train on runs that end before `cutoff`, and predict `chance` for runs starting at or after it.

    Writes the model, the predictions and a report with the ROC AUC to `output_dir`.
    """
    spark = examples_df.sparkSession
    examples_df = materialize(
        examples_df.select(
            *RUN_KEY, "first_time", "last_time", label_col, *feature_names
        )
    )
    model_path = f"{output_dir}/model-{uuid.uuid4().hex[:8]}"
    train(
        examples_df.filter(before("last_time", cutoff)),
        feature_names,
        label_col,
        penalty,
    ).save(model_path)
    # A freshly fitted model references its session through its training summary, and Spark cannot
    # serialize a session that has observed metrics into a task. The reloaded model has no summary.
    model = PipelineModel.load(model_path)

    predictions_table = ParquetTable(spark, f"{output_dir}/predictions")
    scored_df = with_probability(
        model, examples_df.filter(~before("first_time", cutoff))
    )
    predictions_table.overwrite(scored_df.select(*RUN_KEY, label_col, "chance"))
    predictions_df = predictions_table.read()

    num_runs, num_positives = predictions_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    labelled_df = predictions_df.withColumn("label", F.col(label_col).cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance")
    roc_auc = evaluator.evaluate(labelled_df) if 0 < num_positives < num_runs else None
    report(
        spark,
        output_dir,
        {
            "model": model_path,
            "runs": num_runs,
            label_col: num_positives,
            "roc_auc": roc_auc,
        },
    )
    return predictions_df
