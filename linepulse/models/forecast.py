"""Forecast each vehicle's lateness five minutes ahead, and backtest the model on historical data.

The model predicts the change in lateness, so an untrained model forecasts no change.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.vehicles import POSITION_KEY, RUN_KEY, SERVICE_KEY
from linepulse.functions.times import DAY, before, time_bucket, epoch_to_utc_date
from linepulse.models import features, regression
from linepulse.models.evaluation import DEFAULT_CUTOFF, report, rmse
from linepulse.operators.sequences import with_bounded_window
from linepulse.operators.spatial import COORDINATE_COLUMNS
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.plans.weather.conditions import with_weather
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import materialize_as_parquet, resolve_output_folder

# The target uses the run's first lateness reading between five and seven minutes later.
HORIZON_RANGE_SECONDS = (300, 420)
# Lookback windows for the trend features, in seconds.
SHORT_TREND, LONG_TREND = 60, 300
# Examples within a run are highly correlated, so a route needs several runs to get its own effect.
ROUTE_SHRINKAGE = 100

_NON_FEATURE_COLUMNS = (
    *POSITION_KEY,
    "route_id",
    "lateness",
    "actual_lateness",
    "target_time",
    "target",
)


def looking_ahead(window: WindowSpec) -> dict[str, Column]:
    """Build the label columns: `target_time`, its `actual_lateness`, and the change as `target`."""
    horizon_window = window.rangeBetween(*HORIZON_RANGE_SECONDS)
    actual_lateness = F.first("lateness").over(horizon_window)
    return {
        "target_time": F.first("timestamp_int").over(horizon_window),
        "actual_lateness": actual_lateness,
        "target": (actual_lateness - F.col("lateness")).cast("double"),
    }


def forecast_examples(
    positions_df: DataFrame, weather_frames_df: DataFrame, routes_df: DataFrame
) -> DataFrame:
    """Build examples from positions that have a target, with point-in-time correct features."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def trend(seconds: int) -> Column:
            earlier_lateness = F.first("lateness").over(
                window.rangeBetween(-seconds, 0)
            )
            return features.scale_feature(F.col("lateness") - earlier_lateness, 60)

        trends = {"short_trend": trend(SHORT_TREND), "long_trend": trend(LONG_TREND)}
        return looking_ahead(window) | trends

    run_positions_df = vehicles.filter_run_positions(positions_df).dropna(
        subset="lateness"
    )
    run_positions_df = with_weather(
        run_positions_df.drop("record"), weather_frames_df, *features.WEATHER_COLUMNS
    )
    labelled_df = with_bounded_window(
        run_positions_df,
        RUN_KEY,
        "timestamp_int",
        build_window_columns,
        back=LONG_TREND,
        ahead=HORIZON_RANGE_SECONDS[1],
    )
    motion_features = features.motion_features()
    feature_cols = {
        "constant": F.lit(1.0),
        "short_trend": F.col("short_trend"),
        "long_trend": F.col("long_trend"),
        "standing_long": motion_features["standing"] * F.col("long_trend"),
        **motion_features,
        **features.calendar_features("timestamp_int"),
        **features.weather_features(),
        **features.mode_features(),
    }
    enriched_df = with_transport_mode(
        labelled_df.dropna(subset="target_time"), routes_df
    )
    return enriched_df.withColumns(feature_cols).select(
        *_NON_FEATURE_COLUMNS, *feature_cols
    )


def _materialize_sorted_by_time(examples_df: DataFrame) -> DataFrame:
    """Materialize the examples sorted by time within partitions, so time filters can skip data."""
    return materialize_as_parquet(examples_df.sortWithinPartitions("timestamp_int"))


def _get_feature_names(examples_df: DataFrame) -> list[str]:
    return [name for name in examples_df.columns if name not in _NON_FEATURE_COLUMNS]


def _select_forecasts(scored_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    predicted_lateness = (F.col("lateness") + F.col("estimate")).alias(
        "predicted_lateness"
    )
    return scored_df.select(
        *POSITION_KEY, "lateness", "actual_lateness", predicted_lateness, *extra_cols
    )


def _error_metrics() -> list[Column]:
    actual_lateness = F.col("actual_lateness")
    return [
        rmse(F.col("lateness") - actual_lateness).alias("baseline_rmse"),
        rmse(F.col("predicted_lateness") - actual_lateness).alias("model_rmse"),
    ]


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_examples(
        load_positions(
            spark, data_dir, *SERVICE_KEY, *COORDINATE_COLUMNS, *features.MOTION_COLUMNS
        ),
        read_frames(spark, data_dir, "weather_frames"),
        read_table(spark, data_dir, "transit_routes"),
    )


def train_and_forecast(examples_df: DataFrame, cut: datetime, output: str) -> DataFrame:
    """Train on examples whose target time is before `cut`, and forecast those at or after it.

    Writes the model, the forecasts and the RMSE of the model and a no-change baseline to `output`.
    """
    spark = examples_df.sparkSession
    examples_df = _materialize_sorted_by_time(examples_df)
    train_df = examples_df.filter(before("target_time", cut))
    model = regression.fit(
        train_df, _get_feature_names(examples_df), ROUTE_SHRINKAGE
    ).save(f"{output}/model")
    predictions_table = ParquetTable(spark, f"{output}/predictions")
    predictions_table.overwrite(
        _select_forecasts(
            model.estimate(examples_df.filter(~before("timestamp_int", cut)))
        )
    )
    metrics_df = predictions_table.read().agg(
        F.count("*").alias("examples"), *_error_metrics()
    )
    report(spark, output, metrics_df.first().asDict())
    return predictions_table.read()


@query
def lateness_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model to forecast lateness five minutes ahead from trend, route and weather."""
    return train_and_forecast(
        _load_examples(spark, data_dir), cut, resolve_output_folder(spark, output)
    )


def _week_index(time_col: str) -> Column:
    """Return the week index, with weeks starting on Monday. The Unix epoch fell on a Thursday."""
    return time_bucket(F.col(time_col) + 3 * DAY, 7 * DAY)


def backtest(examples_df: DataFrame, output: str) -> DataFrame:
    """Return the daily error of a model retrained each Monday on all data available by then.

    Writes the weekly model versions and their forecasts to `output`.
    """
    week = _week_index("timestamp_int")
    examples_df = materialize_as_parquet(examples_df)
    weeks = examples_df.agg(F.collect_set(week)).first()[0]
    first_training_week = _week_index("target_time") + 1
    model = regression.fit(
        examples_df,
        _get_feature_names(examples_df),
        ROUTE_SHRINKAGE,
        first_training_week,
        sorted(weeks),
    )
    scored_df = (
        model.save(f"{output}/model")
        .estimate(examples_df, week)
        .dropna(subset="examples")
    )
    event_day = epoch_to_utc_date("timestamp_int").alias("event_day")
    predictions_table = ParquetTable(
        examples_df.sparkSession, f"{output}/predictions", ["edition"], gather=False
    )
    # Each write task sorts all its rows, so rebalance by day rather than by weekly model version.
    forecasts_df = _select_forecasts(scored_df, "edition", "examples", event_day)
    predictions_table.overwrite(forecasts_df.hint("rebalance", "event_day"))
    return (
        predictions_table.read()
        .groupBy("event_day")
        .agg(
            F.count("*").alias("examples"),
            F.max("examples").alias("training_examples"),
            *_error_metrics(),
        )
    )


@query
def lateness_forecast_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the lateness model with weekly retraining, comparing it to the baseline by day."""
    return backtest(
        _load_examples(spark, data_dir), resolve_output_folder(spark, output)
    )
