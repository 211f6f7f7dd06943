"""Correct the trip feed's first announced arrival times by predicting their final revision."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips, weather
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.trips import CALL_KEY, TRIP_KEY
from linepulse.functions.times import before, time_bucket
from linepulse.models import features, regression
from linepulse.models.evaluation import DEFAULT_CUTOFF, report, rmse
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.operators.records import first_per_key
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import materialize, resolve_output_folder

ROUTE_SHRINKAGE = 50
WEATHER_LOOKBACK_MINUTES = 60


def get_first_announcements(frames_df: DataFrame) -> DataFrame:
    """Return the first announcement of each stop call announced in advance and again later.

    `ride_ahead` is the vehicle's remaining travel time according to that announcement.
    """
    published_at = F.unix_seconds("record.msg_time")
    travel_start = F.greatest(
        published_at, F.array_min("predictions.arrival_time")
    ).alias("sets_off")
    predictions_df = (
        trips.snapshots(frames_df)
        .select(*TRIP_KEY, "record", "route_id", travel_start, "predictions")
        .select("*", F.inline("predictions"))
        .select(*CALL_KEY, "record", "route_id", "sets_off", "arrival_time")
    )
    final_prediction = F.max(F.struct("record", "arrival_time"))
    arrival = F.col("arrival_time")
    return (
        first_per_key(predictions_df, CALL_KEY, final=final_prediction)
        .filter((F.col("final.record") > F.col("record")) & (arrival > published_at))
        .select(
            *CALL_KEY,
            "route_id",
            published_at.alias("announced_at"),
            F.unix_seconds("final.record.msg_time").alias("settled_at"),
            arrival.alias("announced_arrival"),
            (F.col("final.arrival_time") - arrival).alias("actual_shift"),
            (arrival - F.col("sets_off")).alias("ride_ahead"),
        )
    )


def aggregate_regional_weather(frames_df: DataFrame) -> DataFrame:
    """Compute, per `minute`, the rain and snow fractions of readings published in the prior hour."""
    precipitation_types = ("rain", "snow")
    weather_features = features.weather_features()
    published_minute = F.col("published")
    return (
        weather.readings(frames_df, "weather_main")
        .groupBy(time_bucket(F.unix_seconds("record.msg_time"), 60).alias("published"))
        .agg(
            F.count("*").alias("readings"),
            *(
                F.sum(weather_features[name]).alias(name)
                for name in precipitation_types
            ),
        )
        .withColumn(
            "minute",
            F.explode(
                F.sequence(
                    published_minute + 1, published_minute + WEATHER_LOOKBACK_MINUTES
                )
            ),
        )
        .groupBy("minute")
        .agg(
            *(
                (F.sum(name) / F.sum("readings")).alias(name)
                for name in precipitation_types
            )
        )
    )


def _feature_columns() -> dict[str, Column]:
    """Build features that interact with remaining travel time, since delay accumulates en route."""
    travel_time = features.scale_feature("ride_ahead", 600)
    base_features = {
        "rain": features.scale_feature("rain", 1),
        "snow": features.scale_feature("snow", 1),
        **features.calendar_features("announced_arrival"),
        **features.mode_features(),
    }
    interactions = {
        f"ride_{name}": travel_time * value for name, value in base_features.items()
    }
    return {"ride": travel_time, "constant": F.lit(1.0), **interactions}


def correct_arrivals(
    trip_frames_df: DataFrame,
    weather_frames_df: DataFrame,
    routes_df: DataFrame,
    cut: datetime,
    output: str,
) -> DataFrame:
    """Train on stop calls finalized before `cut`, and correct those first announced at or after it.

    Writes the model, the corrections and the RMSE of both the model and the feed to `output`.
    """
    spark = trip_frames_df.sparkSession
    feature_cols = _feature_columns()
    examples_df = materialize(
        with_transport_mode(get_first_announcements(trip_frames_df), routes_df)
        .withColumn("minute", time_bucket("announced_at", 60))
        .join(
            prepare_for_skew_join(aggregate_regional_weather(weather_frames_df)),
            "minute",
            "left",
        )
        .withColumns({**feature_cols, "target": F.col("actual_shift").cast("double")})
    )
    train_df = examples_df.filter(before("settled_at", cut))
    model = regression.fit(train_df, list(feature_cols), ROUTE_SHRINKAGE).save(
        f"{output}/model"
    )

    predictions_table = ParquetTable(spark, f"{output}/predictions")
    predictions_table.overwrite(
        model.estimate(examples_df.filter(~before("announced_at", cut))).select(
            *CALL_KEY,
            "announced_arrival",
            "actual_shift",
            F.col("estimate").alias("predicted_shift"),
        )
    )
    metrics_df = predictions_table.read().agg(
        F.count("*").alias("examples"),
        rmse(F.col("actual_shift")).alias("baseline_rmse"),
        rmse(F.col("predicted_shift") - F.col("actual_shift")).alias("model_rmse"),
    )
    report(spark, output, metrics_df.first().asDict())
    return predictions_table.read()


@query
def arrival_time_correction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model to correct the feed's first announced arrival times towards the final ones."""
    return correct_arrivals(
        read_frames(spark, data_dir, "trip_frames"),
        read_frames(spark, data_dir, "weather_frames"),
        read_table(spark, data_dir, "transit_routes"),
        cut,
        resolve_output_folder(spark, output),
    )
