"""Data quality checks for the vehicle feed: missing sensor fields, latency and GPS jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.feeds.vehicles import MAX_PLAUSIBLE_SPEED, POSITION_KEY, VEHICLE_KEY
from linepulse.functions.geo import distance_m, is_valid_location
from linepulse.functions.times import epoch_to_utc_date
from linepulse.operators.percentiles import Distribution
from linepulse.operators.sequences import with_bounded_window, with_running_aggregates
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_frames

SENSOR_COLUMNS = (
    "speed",
    "heading",
    "latitude",
    "longitude",
    "acceleration",
    "delay",
    "odometer",
    "drst_status",
    "route_id",
    "occupancy",
)

# After a reporting gap longer than this, a distant GPS fix may be legitimate.
JUMP_MAX_SECONDS = 120


def field_completeness(frames: DataFrame) -> DataFrame:
    """Count positions with a missing value per operator and field. Zero is not missing."""
    non_null_counts = {vehicles.FIELDS[name]: F.count(name) for name in SENSOR_COLUMNS}
    missing_count = F.col("positions") - F.col("present")
    return (
        vehicles.positions(frames, *SENSOR_COLUMNS)
        .groupBy("operator")
        .agg(
            F.count("*").alias("positions"),
            *(n.alias(field) for field, n in non_null_counts.items()),
        )
        .unpivot(
            ["operator", "positions"], list(non_null_counts), "field_name", "present"
        )
        .select(
            "operator",
            "field_name",
            "positions",
            missing_count.alias("missing"),
            (missing_count / F.col("positions")).alias("missing_share"),
        )
    )


@query
def vehicle_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which sensor fields each operator's vehicles fail to report."""
    return field_completeness(read_frames(spark, data_dir, "vehicle_frames"))


def feed_latency(positions: DataFrame) -> DataFrame:
    """Summarize the lag from event time to publish time, in seconds, per operator and day.

    A position is out of order if a later one of the same vehicle was published before it.
    """
    record, lag = F.col("record"), F.col("lag")
    with_lag = with_running_aggregates(
        positions, VEHICLE_KEY, "timestamp_int", backwards=True, rival=(F.min, record)
    ).withColumns(
        {
            "event_day": epoch_to_utc_date("timestamp_int"),
            "lag": F.unix_seconds("record.msg_time") - F.col("timestamp_int"),
        }
    )
    out_of_order_count = F.count_if(F.col("rival") < record)
    lags = Distribution(
        with_lag, ["operator", "event_day"], "lag", overtaken=out_of_order_count
    )
    return lags.summarize(
        positions=lags.count(),
        median_lag=lags.percentile(50),
        p95_lag=lags.percentile(95),
        max_lag=F.max(lag),
        over_minute=lags.count(lag > 60),
        out_of_order=F.sum("overtaken"),
    )


@query
def vehicle_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vehicle report latency and count out-of-order reports, per operator and day."""
    return feed_latency(load_positions(spark, data_dir))


def find_gps_jumps(positions: DataFrame) -> DataFrame:
    """Return GPS fixes too far from the previous one. An outlier is flagged twice: out and back."""
    gps_fix = F.struct("timestamp_int", "latitude", "longitude")
    with_previous = with_bounded_window(
        positions.filter(is_valid_location()),
        VEHICLE_KEY,
        "timestamp_int",
        lambda window: {"previous": F.lag(gps_fix).over(window)},
        back=JUMP_MAX_SECONDS,
    )
    elapsed = F.col("timestamp_int") - F.col("previous_time")
    distance = distance_m(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    return (
        with_previous.select(
            *POSITION_KEY,
            F.col("previous.timestamp_int").alias("previous_time"),
            distance.alias("distance_m"),
        )
        .withColumn("implied_speed", F.col("distance_m") / elapsed)
        .filter(
            (elapsed <= JUMP_MAX_SECONDS)
            & (F.col("implied_speed") > MAX_PLAUSIBLE_SPEED)
        )
    )


@query
def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the GPS fixes that imply an impossible speed."""
    return find_gps_jumps(load_positions(spark, data_dir, "latitude", "longitude"))
