"""Batch builds of the flat tables from stored records, using the consumers' transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.catalog import query
from linepulse.feeds import alerts, combined, trips, vehicles, weather
from linepulse.sources.tables import read_frames


@query
def vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored vehicle records into one row per report."""
    return vehicles.flatten(read_frames(spark, data_dir, "vehicle_frames"))


@query
def trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored trip records into one readable row per stop time update."""
    return trips.flatten(read_frames(spark, data_dir, "trip_frames"))


@query
def service_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored alert records into one readable row per period and affected entity."""
    return alerts.flatten(read_frames(spark, data_dir, "alert_frames"))


@query
def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored weather records into one row per document."""
    return weather.flatten(read_frames(spark, data_dir, "weather_frames"))


@query
def combined_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored weather and vehicle records, routed by their topic, into one wide table."""
    weather_frames = read_frames(spark, data_dir, "weather_frames")
    return combined.flatten(
        weather_frames.unionByName(read_frames(spark, data_dir, "vehicle_frames"))
    )
