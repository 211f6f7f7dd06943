"""Ridge regression with per-route effects, fitted from sufficient statistics.

The fit depends only on Gram matrices, which are additive across tasks and over time. A single pass
over the training data therefore fits a series of model versions (`editions`), each on the data
available at that point. Fitting them separately would rescan the history for every version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.models import least_squares
from linepulse.operators.joins import broadcast_if_small
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import materialize, create_local_df

_WEIGHTS_SCHEMA = (
    "edition bigint, examples bigint, features array<string>, weights array<double>"
)


@dataclass(frozen=True)
class LinearModel:
    """A versioned linear model: feature `weights` and per-route `effects` for each `edition`.

    A route's effect is added to the weight of the first feature.
    """

    features: Sequence[str]
    weights: DataFrame
    effects: DataFrame

    def with_weights(self, df: DataFrame, edition: Column | int = 0) -> DataFrame:
        """Join the `weights`, `examples` count and route `effect` for each row's model version."""
        weights = broadcast_if_small(self.weights.drop("features"))
        return (
            df.withColumn("edition", F.lit(edition).cast("bigint"))
            .join(weights, "edition", "left")
            .join(broadcast_if_small(self.effects), ["edition", "route_id"], "left")
        )

    def term(self, feature: str) -> Column:
        """Return a feature's contribution to the estimate; 0 if no weight was fitted.

        Requires the columns added by `with_weights`.
        """
        index = self.features.index(feature)
        weight = F.coalesce(F.col("weights")[index], F.lit(0.0))
        return F.col(feature) * (
            weight if index else weight + F.coalesce("effect", F.lit(0.0))
        )

    def estimate(self, df: DataFrame, edition: Column | int = 0) -> DataFrame:
        """Add each row's prediction as the `estimate` column."""
        terms = map(self.term, self.features)
        return self.with_weights(df, edition).withColumn("estimate", sum(terms))

    def save(self, path: str) -> LinearModel:
        """Save the model and return it reloaded from `path`."""
        spark = self.weights.sparkSession
        ParquetTable(spark, f"{path}/route_effects").overwrite(self.effects)
        ParquetTable(spark, f"{path}/weights").overwrite(self.weights)
        return self.load(spark, path, self.features)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> LinearModel:
        tables = (
            ParquetTable(spark, f"{path}/{name}").read()
            for name in ("weights", "route_effects")
        )
        return cls(features, *tables)

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return ParquetTable(spark, f"{path}/weights").exists()


def fit(
    train_df: DataFrame,
    features: Sequence[str],
    shrinkage: float,
    known_from: Column | int = 0,
    editions: Sequence[int] = (0,),
) -> LinearModel:
    """Fit a model of `target` for each edition, using the rows with `known_from` <= that edition.

    A route's effect is its mean residual per unit of the first feature, shrunk towards 0 as if it
    had `shrinkage` extra rows with zero residual. Editions with no training data are omitted.
    """
    versioned_df = train_df.withColumn("known_from", F.lit(known_from).cast("bigint"))
    route_stats = _aggregate_sufficient_stats(
        versioned_df, features, "route_id", "known_from"
    )
    periods = (
        route_stats.groupBy("known_from")
        .agg(*_merge_sufficient_stats(features))
        .collect()
    )

    weight_rows = []
    for edition in editions:
        train_periods = [period for period in periods if period.known_from <= edition]
        if train_periods:
            gram = least_squares.to_symmetric_matrix(
                [period.sums for period in train_periods]
            ).sum(axis=0)
            count = sum(period.examples for period in train_periods)
            weight_rows.append(
                (
                    edition,
                    count,
                    list(features),
                    least_squares.solve_ridge(gram).tolist(),
                )
            )
    weights = create_local_df(train_df.sparkSession, weight_rows, _WEIGHTS_SCHEMA)

    # `sums` starts with the first Gram row: the first feature times each feature, then the target.
    gram_row = F.col("sums")
    residual = gram_row[len(features)] - sum(
        gram_row[i] * F.col("weights")[i] for i in range(len(features))
    )
    all_editions = F.lit(list(editions)).cast("array<bigint>")
    eligible_editions = F.filter(
        all_editions, lambda edition: edition >= F.col("known_from")
    )
    effects = (
        route_stats.withColumn("edition", F.explode(eligible_editions))
        .join(broadcast_if_small(weights), "edition")
        .groupBy("edition", "route_id")
        .agg((F.sum(residual) / (F.sum(gram_row[0]) + shrinkage)).alias("effect"))
    )
    return LinearModel(list(features), weights, effects)


def fit_per_route(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit separate feature `weights` for each `route_id`, shrunk towards the pooled weights.

    The penalty is estimated from the data: the residual variance of the per-route fits divided by
    the between-route variance of the weights. Routes with little data stay near the pooled weights.
    """

    @F.pandas_udf("error double, fitted long")
    def fit_unpooled(upper_triangles: pd.Series) -> pd.DataFrame:
        gram = least_squares.to_symmetric_matrix(upper_triangles.tolist())
        sse = least_squares.sum_squared_errors(gram, least_squares.solve_ridge(gram))
        return pd.DataFrame({"error": sse, "fitted": least_squares.feature_rank(gram)})

    route_stats = _aggregate_sufficient_stats(train_df, features, "route_id")
    count, pooled_triangle, unpooled_sse, num_params = (
        route_stats.withColumn("alone", fit_unpooled("sums"))
        .agg(
            *_merge_sufficient_stats(features),
            F.sum("alone.error"),
            F.sum("alone.fitted"),
        )
        .first()
    )
    if not count:
        return create_local_df(
            train_df.sparkSession, [], "route_id string, weights array<double>"
        )

    pooled_gram = least_squares.to_symmetric_matrix(pooled_triangle)
    pooled_weights = least_squares.solve_ridge(pooled_gram)
    residual_var = unpooled_sse / (count - num_params) if count > num_params else np.inf
    between_route_ss = (
        least_squares.sum_squared_errors(pooled_gram, pooled_weights)
        - count * residual_var
    )
    if between_route_ss <= 0:
        return route_stats.select(
            "route_id", F.lit(pooled_weights.tolist()).alias("weights")
        )
    penalty = (
        least_squares.RIDGE_PENALTY
        + residual_var * np.trace(pooled_gram[:-1, :-1]) / between_route_ss
    )

    @F.pandas_udf("array<double>")
    def fit_with_shrinkage(upper_triangles: pd.Series) -> pd.Series:
        gram = least_squares.to_symmetric_matrix(upper_triangles.tolist())
        return pd.Series(
            least_squares.solve_ridge(gram, penalty, pooled_weights).tolist()
        )

    return route_stats.select("route_id", fit_with_shrinkage("sums").alias("weights"))


def _aggregate_sufficient_stats(
    train_df: DataFrame, features: Sequence[str], *keys: str
) -> DataFrame:
    """Compute the row count and Gram matrix per key. This is the only scan of the training data."""
    gram = least_squares.gram_matrix_agg([*features, "target"]).alias("sums")
    return materialize(
        train_df.groupBy(*keys).agg(F.count("*").alias("examples"), gram)
    )


def _merge_sufficient_stats(features: Sequence[str]) -> list[Column]:
    """Return aggregates that sum the rows produced by `_aggregate_sufficient_stats`."""
    triangle_size = (len(features) + 1) * (len(features) + 2) // 2
    gram = F.expr(
        f"array({', '.join(f'sum(sums[{i}])' for i in range(triangle_size))})"
    )
    return [F.sum("examples").alias("examples"), gram.alias("sums")]
