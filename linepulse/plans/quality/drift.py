"""Schema drift detection: JSON keys not in the fixed schemas (new fields, typos, other events)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.vehicles import get_envelope_field
from linepulse.functions.json_text import decode, object_keys
from linepulse.functions.values import let
from linepulse.schemas import (
    SERVICE_ALERT_FIELDS,
    TOPIC_TABLES,
    TRIP_UPDATE_FIELDS,
    VEHICLE_POSITION_FIELDS,
    WEATHER_FIELDS,
)
from linepulse.sources.tables import read_frames

_UNWRAPPED_FEED_SCHEMAS = {
    "trip_frames": TRIP_UPDATE_FIELDS,
    "alert_frames": SERVICE_ALERT_FIELDS,
    "weather_frames": WEATHER_FIELDS,
}


def _exclude_known_keys(keys: Column, known_keys: Iterable[str]) -> Column:
    return F.coalesce(F.array_except(keys, F.lit(list(known_keys))), F.array())


def _unknown_vehicle_keys(message: Column) -> Column:
    report = decode(message, {"VP": "map<string, string>"})["VP"]
    unknown_nested_keys = _exclude_known_keys(
        F.map_keys(report), VEHICLE_POSITION_FIELDS
    )
    nested_paths = F.transform(
        unknown_nested_keys, lambda key: F.concat(F.lit("VP."), key)
    )
    return F.array_union(
        _exclude_known_keys(object_keys(message), ["VP"]), nested_paths
    )


def _unknown_message_keys(feed: str) -> Column:
    if feed in _UNWRAPPED_FEED_SCHEMAS:
        return _exclude_known_keys(
            object_keys(F.col("msg_value").cast("string")),
            _UNWRAPPED_FEED_SCHEMAS[feed],
        )
    return let(get_envelope_field("message"), _unknown_vehicle_keys)


def find_unknown_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count and first and last seen times per feed and unknown key.

    Checks the top-level keys of each message and, for vehicles, the nested `VP` report too.
    """
    unknown_key_dfs = (
        frames.select(
            F.lit(feed).alias("feed"),
            F.explode(_unknown_message_keys(feed)).alias("key_path"),
            "msg_time",
        )
        for feed, frames in feeds.items()
    )
    return (
        reduce(DataFrame.unionByName, unknown_key_dfs)
        .groupBy("feed", "key_path")
        .agg(
            F.count("*").alias("records"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


@query
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON keys that appear in source payloads but not in the fixed schemas."""
    feeds = {feed: read_frames(spark, data_dir, feed) for feed in TOPIC_TABLES.values()}
    return find_unknown_keys(feeds)
