"""Daily weather per site, the weather at each position, and lateness by weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import weather
from linepulse.feeds.registers import UNKNOWN_MODE, with_transport_mode
from linepulse.feeds.vehicles import LATE_THRESHOLD_SECONDS, POSITION_KEY
from linepulse.functions.times import HOUR, epoch_to_utc_date
from linepulse.functions.values import share
from linepulse.operators.spatial import COORDINATE_COLUMNS, join_nearest_recent_reading
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_frames, read_table

WET_CONDITIONS = ("Rain", "Snow")
# How long a weather observation remains valid.
OBSERVATION_TTL_SECONDS = HOUR


def summarize_daily_weather(frames: DataFrame) -> DataFrame:
    """Aggregate weather observations per site and day.

    `usual_condition` is the most frequent condition, with ties broken alphabetically.
    """
    condition = F.col("weather_main")
    count = F.col("count")
    per_condition = (
        weather.observations(frames, "weather_main", "temperature", "wind_speed")
        .groupBy(
            "site_id", epoch_to_utc_date("observed_at").alias("event_day"), condition
        )
        .agg(
            F.count("*").alias("count"),
            F.min("temperature").alias("coldest"),
            F.max("temperature").alias("warmest"),
            F.sum("temperature").alias("degrees"),
            F.count("temperature").alias("measured"),
            F.max("wind_speed").alias("windiest"),
        )
    )
    sort_key = F.when(condition.isNotNull(), F.struct(-count, condition))
    wet_count = F.when(condition.isin(*WET_CONDITIONS), count).otherwise(0)
    return per_condition.groupBy("site_id", "event_day").agg(
        F.sum(count).alias("observations"),
        F.min("coldest").alias("min_temperature"),
        F.max("warmest").alias("max_temperature"),
        F.try_divide(F.sum("degrees"), F.sum("measured")).alias("mean_temperature"),
        F.max("windiest").alias("max_wind_speed"),
        F.sum(wet_count).alias("wet_observations"),
        F.min_by(condition, sort_key).alias("usual_condition"),
    )


@query
def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the deduplicated weather readings per site and day."""
    return summarize_daily_weather(read_frames(spark, data_dir, "weather_frames"))


def with_weather(
    points: DataFrame,
    weather_frames: DataFrame,
    *columns: str,
    time_col: str = "timestamp_int",
) -> DataFrame:
    """Add `observed_at`, `site_id` and `columns` from the nearest observation of the past hour.

    This is an as-of join on event time: an observation made after the point's time is never used,
    regardless of when it was published.
    """
    observations = weather.observations(
        weather_frames, *COORDINATE_COLUMNS, *columns
    ).drop("record")
    return join_nearest_recent_reading(
        points, time_col, observations, "observed_at", OBSERVATION_TTL_SECONDS
    )


def weather_at_positions(positions: DataFrame, weather_frames: DataFrame) -> DataFrame:
    """Add weather to every position; null if it has no coordinates or no recent observation."""
    weather_columns = ("weather_main", "temperature", "wind_speed")
    age = (F.col("timestamp_int") - F.col("observed_at")).alias("weather_age")
    joined = with_weather(positions, weather_frames, *weather_columns)
    return joined.select(
        *POSITION_KEY, "route_id", "lateness", "site_id", age, *weather_columns
    )


@query
def vehicle_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every position to the nearest weather reading of the past hour."""
    positions = load_positions(
        spark, data_dir, "route_id", "lateness", *COORDINATE_COLUMNS
    )
    return weather_at_positions(
        positions, read_frames(spark, data_dir, "weather_frames")
    )


def performance_by_condition(
    positions: DataFrame, weather_frames: DataFrame, routes: DataFrame
) -> DataFrame:
    """Aggregate lateness and speed per mode and weather condition ('unknown' if missing)."""
    joined = with_weather(
        positions.dropna(subset="lateness"), weather_frames, "weather_main"
    )
    return (
        with_transport_mode(joined.fillna({"weather_main": UNKNOWN_MODE}), routes)
        .groupBy("transport_mode", "weather_main")
        .agg(
            F.count("*").alias("positions"),
            F.avg("lateness").alias("mean_lateness"),
            share(F.col("lateness") > LATE_THRESHOLD_SECONDS).alias("late_share"),
            F.avg("speed").alias("mean_speed"),
        )
    )


@query
def lateness_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lateness and speed across weather conditions, per mode."""
    return performance_by_condition(
        load_positions(
            spark, data_dir, "route_id", "lateness", "speed", *COORDINATE_COLUMNS
        ),
        read_frames(spark, data_dir, "weather_frames"),
        read_table(spark, data_dir, "transit_routes"),
    )
