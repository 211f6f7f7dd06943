"""Trip feed reliability: arrival prediction accuracy and vehicle tracking coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips, vehicles
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.trips import CALL_KEY, JOURNEY_KEY
from linepulse.operators.records import last_per_key
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_frames, read_table

# Lower bounds of the prediction horizon buckets, in seconds before the predicted arrival.
HORIZON_SECONDS = (0, 120, 300, 600, 1200)


def prediction_errors(frames: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the error of earlier arrival predictions against the last, per mode and horizon."""
    arrival = F.col("arrival_time")
    horizon = arrival - F.unix_seconds("record.msg_time")
    bucket = F.greatest(
        *(F.when(horizon >= seconds, seconds) for seconds in HORIZON_SECONDS)
    )
    predictions = trips.predictions(frames, "route_id").withColumn(
        "horizon_from", bucket
    )
    # Deduplicate republished predictions, keeping a count, to shrink the per-call window's input.
    dedup_key = [*CALL_KEY, "arrival_time", "horizon_from"]
    deduped = last_per_key(
        predictions.drop("departure_time"), dedup_key, copies=F.count("*")
    )
    latest = F.max(F.struct("record", arrival, "route_id")).over(
        Window.partitionBy(*CALL_KEY)
    )
    earlier_count = F.col("copies") - (F.col("record") == F.col("call.record")).cast(
        "int"
    )
    errors = deduped.withColumn("call", latest).select(
        "call.route_id",
        "horizon_from",
        (arrival - F.col("call.arrival_time")).cast("double").alias("error"),
        earlier_count.alias("weight"),
    )
    error, weight = F.col("error"), F.col("weight")
    within_minute = (F.abs(error) <= 60).cast("int")
    return (
        with_transport_mode(
            errors.filter(F.col("horizon_from").isNotNull() & (weight > 0)), routes
        )
        .groupBy("transport_mode", "horizon_from")
        .agg(
            F.sum(weight).alias("predictions"),
            (F.sum(error * weight) / F.sum(weight)).alias("mean_error"),
            (F.sum(F.abs(error) * weight) / F.sum(weight)).alias("mean_abs_error"),
            (F.sum(within_minute * weight) / F.sum(weight)).alias(
                "within_minute_share"
            ),
        )
    )


@query
def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival prediction accuracy by transport mode and prediction horizon."""
    routes = read_table(spark, data_dir, "transit_routes")
    return prediction_errors(read_frames(spark, data_dir, "trip_frames"), routes)


def journey_coverage(positions: DataFrame, trip_frames: DataFrame) -> DataFrame:
    """Count the journeys that were announced, driven, or both, per route and day."""
    driven = (
        vehicles.filter_run_positions(positions)
        .withColumns(vehicles.journey_key_columns())
        .select(*JOURNEY_KEY, F.lit(True).alias("by_vehicle"))
    )
    announced = (
        trips.calls(trip_frames, "route_id", "start_time")
        .withColumn("start_minute", trips.start_minute())
        .select(*JOURNEY_KEY, F.lit(False).alias("by_vehicle"))
        .dropna()
    )
    was_driven = F.col("driven")
    was_announced = F.col("announced")
    matched_count = F.count_if(was_announced & was_driven)
    return (
        driven.unionByName(announced)
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.bool_or("by_vehicle").alias("driven"),
            F.bool_or(~F.col("by_vehicle")).alias("announced"),
        )
        .groupBy("route_id", "start_date")
        .agg(
            matched_count.alias("matched"),
            F.count_if(~was_driven).alias("announced_only"),
            F.count_if(~was_announced).alias("driven_only"),
            F.try_divide(matched_count, F.count_if(was_announced)).alias(
                "tracked_share"
            ),
        )
    )


@query
def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find announced journeys that no vehicle reported, and driven ones never announced."""
    trip_frames = read_frames(spark, data_dir, "trip_frames")
    return journey_coverage(
        load_positions(spark, data_dir, *vehicles.SERVICE_KEY), trip_frames
    )
