"""Quarantine, with a reason, records that consumers would silently drop or parse into bad rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import alerts, trips, vehicles
from linepulse.functions.json_text import starts_with_json_object, decode
from linepulse.functions.values import (
    all_not_null,
    byte_size_or_zero,
    let,
    array_size_or_zero,
    non_empty,
    once,
    valid_epoch,
)
from linepulse.schemas import SERVICE_ALERT_FIELDS, TRIP_UPDATE_FIELDS, WEATHER_FIELDS
from linepulse.sources.tables import read_frames
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import resolve_output_folder


def _missing_identity_reason(message: Column | None = None) -> Column:
    """Return the root cause of missing key fields. Only records lacking them are parsed again."""
    reason = F.when(byte_size_or_zero("msg_value") == 0, "empty")
    reason = reason.when(
        ~starts_with_json_object(F.col("msg_value").cast("string")), "malformed"
    )
    if message is not None:
        reason = reason.when(~starts_with_json_object(message), "bad_message")
    return reason.otherwise("no_identity")


def _vehicle_reject_reason() -> Column:
    def get_reason(report: Column) -> Column:
        has_identity = all_not_null(
            report["oper"], report["veh"], valid_epoch(report["tsi"])
        )
        return F.when(
            ~has_identity,
            _missing_identity_reason(vehicles.get_envelope_field("message")),
        )

    return let(vehicles.decode_report(vehicles.POSITION_KEY), get_reason)


def _trip_reject_reason() -> Column:
    def get_reason(trip: Column) -> Column:
        has_identity = all_not_null(*(non_empty(trip[name]) for name in trips.TRIP_KEY))
        has_empty_array = array_size_or_zero(trip["stop_time_updates"]) == 0
        return F.when(~has_identity, _missing_identity_reason()).when(
            has_empty_array, "no_elements"
        )

    return let(decode("msg_value", TRIP_UPDATE_FIELDS), get_reason)


def _alert_reject_reason() -> Column:
    def get_reason(alert: Column) -> Column:
        has_identity = F.coalesce(
            *(non_empty(alert[name]) for name in alerts.TEXT_FIELDS)
        ).isNotNull()
        has_empty_array = (
            F.least(
                array_size_or_zero(alert["active_period"]),
                array_size_or_zero(alert["informed_entity"]),
            )
            == 0
        )
        return F.when(~has_identity, _missing_identity_reason()).when(
            has_empty_array, "no_elements"
        )

    return let(decode("msg_value", SERVICE_ALERT_FIELDS), get_reason)


def _weather_reject_reason() -> Column:
    def get_reason(document: Column) -> Column:
        has_identity = all_not_null(document["id"], valid_epoch(document["dt"]))
        return F.when(~has_identity, _missing_identity_reason())

    return let(decode("msg_value", WEATHER_FIELDS, only=["id", "dt"]), get_reason)


_REJECT_REASON_BY_FEED = {
    "vehicle_frames": _vehicle_reject_reason,
    "trip_frames": _trip_reject_reason,
    "alert_frames": _alert_reject_reason,
    "weather_frames": _weather_reject_reason,
}


def find_invalid_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each feed's invalid records with all original columns plus `feed` and `reason`.

    The first matching reason is used: empty, malformed (not a JSON object), bad_message (the
    envelope holds no JSON object), no_identity, no_elements (an array to be exploded is empty).
    """
    validated_dfs = (
        frames.select(
            "*",
            F.lit(feed).alias("feed"),
            once(_REJECT_REASON_BY_FEED[feed]()).alias("reason"),
        )
        for feed, frames in feeds.items()
    )
    return reduce(DataFrame.unionByName, validated_dfs).filter(
        F.col("reason").isNotNull()
    )


@query
def frames_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid records of all topics, with their raw bytes and a reject reason."""
    table = ParquetTable(
        spark, f"{resolve_output_folder(spark, output)}/quarantine", ["feed"]
    )
    feeds = {
        feed: read_frames(spark, data_dir, feed) for feed in _REJECT_REASON_BY_FEED
    }
    table.overwrite(find_invalid_records(feeds))
    value_bytes = byte_size_or_zero("msg_value").alias("value_bytes")
    return table.read().select(
        "feed", "msg_partition", "msg_offset", "reason", value_bytes
    )
