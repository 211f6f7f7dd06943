"""Lookups against the route and stop reference tables, which lack some ids used in the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.values import non_empty
from linepulse.operators.joins import broadcast_if_small

UNKNOWN_MODE = "unknown"


def with_transport_mode(df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Add the `transport_mode` for each row's `route_id`, defaulting to 'unknown'."""
    modes_df = routes_df.select(
        "route_id", non_empty("transport_mode").alias("transport_mode")
    )
    joined_df = df.join(broadcast_if_small(modes_df), "route_id", "left")
    return joined_df.fillna({"transport_mode": UNKNOWN_MODE})


def resolve_station_id() -> Column:
    """Return a stop's parent station (shared by all its platforms), falling back to `stop_id`."""
    return F.coalesce(non_empty("parent_station"), F.col("stop_id"))


def with_station_id(df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Add the `station_id` for each row's `stop_id`."""
    parent_stations_df = broadcast_if_small(
        stops_df.select("stop_id", "parent_station")
    )
    joined_df = df.join(parent_stations_df, "stop_id", "left")
    return joined_df.withColumn("station_id", resolve_station_id()).drop(
        "parent_station"
    )
