"""Parsing and cleaning of service alerts.

Alerts have no id, so records with the same header and description are treated as one alert. Alerts
are republished and revised; the latest record defines the active periods and affected entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.json_text import decode
from linepulse.functions.times import format_utc_time
from linepulse.functions.values import MAX_EPOCH_SECONDS, non_empty, once, valid_epoch
from linepulse.operators.records import last_per_key, record_order
from linepulse.schemas import SERVICE_ALERT_FIELDS

TEXT_FIELDS = ("header_text", "description_text")
ENTITY_ID_FIELDS = ("agency_id", "route_id", "stop_id")

# Fill values for nulls in the flat table. Null period bounds are not filled.
PLACEHOLDERS = {
    "agency_id": "N/A",
    "route_id": "N/A",
    "stop_id": "N/A",
    "header_text": "No Header",
    "description_text": "No Description",
}


def with_parsed_alert(frames: DataFrame) -> DataFrame:
    """Parse each record's message into an `alert` struct column, without cleaning it."""
    return frames.withColumn("alert", once(decode("msg_value", SERVICE_ALERT_FIELDS)))


def flatten(
    frames: DataFrame, keep: Sequence[str] = (), outer: bool = False
) -> DataFrame:
    """Explode each record into one human-readable row per active period and informed entity.

    The `keep` columns come first. A record is dropped if either array is null or empty; with
    `outer`, such an array is treated as a single null element.
    """
    inline_fn = F.inline_outer if outer else F.inline
    return (
        with_parsed_alert(frames)
        .select(*keep, "alert", inline_fn("alert.active_period"))
        .withColumns(
            {
                "active_start": format_utc_time("start"),
                "active_end": format_utc_time("end"),
            }
        )
        .select(
            *keep,
            "active_start",
            "active_end",
            inline_fn("alert.informed_entity"),
            *(f"alert.{name}" for name in TEXT_FIELDS),
        )
        .fillna(PLACEHOLDERS)
    )


def parse_alert_versions(frames: DataFrame) -> DataFrame:
    """Return the records with a header or description, with cleaned `periods` and `entities`."""

    def clean_array(name: str, cleaner, fields: Sequence[str]) -> Column:
        items = F.coalesce(F.col("alert")[name], F.array())
        return F.transform(
            items, lambda item: F.struct(*(cleaner(item[f]).alias(f) for f in fields))
        )

    return (
        with_parsed_alert(frames)
        .select(
            *(non_empty(f"alert.{name}").alias(name) for name in TEXT_FIELDS),
            record_order(),
            clean_array("active_period", valid_epoch, ("start", "end")).alias(
                "periods"
            ),
            clean_array("informed_entity", non_empty, ENTITY_ID_FIELDS).alias(
                "entities"
            ),
        )
        .dropna(how="all", subset=TEXT_FIELDS)
    )


def alert_id() -> Column:
    """Hash the header and description into a surrogate key that is much smaller than the texts."""
    return F.sha2(F.to_json(F.array(*TEXT_FIELDS)), 256).alias("alert_id")


def get_latest_alerts(frames: DataFrame) -> DataFrame:
    """Return one row per `alert_id`, with the `periods` and `entities` of its latest record."""
    versions_df = parse_alert_versions(frames).select(
        alert_id(), "record", "periods", "entities"
    )
    return last_per_key(versions_df, ["alert_id"]).drop("record")


def distinct_entity_ids(id_field: str) -> Column:
    """Return the sorted, distinct `route_id` or `stop_id` values of an alert's entities."""
    return F.array_sort(F.array_distinct(F.array_compact(F.col("entities")[id_field])))


def merge_active_periods() -> Column:
    """Return an alert's active periods as non-overlapping `[start, end)` intervals.

    A null bound is treated as unbounded, and an alert with no periods is always active.
    """

    def make_interval(start: Column, end: Column) -> Column:
        return F.struct(
            start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
        )

    def append_uncovered_interval(acc: Column, period: Column) -> Column:
        start = F.greatest(period["start"], F.try_element_at(acc, F.lit(-1))["end"])
        appended = F.array_append(acc, make_interval(start, period["end"]))
        return F.when(start < period["end"], appended).otherwise(acc)

    min_time = F.lit(0)
    max_time = F.lit(MAX_EPOCH_SECONDS + 1)
    bounded_periods = F.transform(
        "periods",
        lambda period: make_interval(
            F.coalesce(period["start"], min_time), F.coalesce(period["end"], max_time)
        ),
    )
    empty_intervals = F.array().cast(SERVICE_ALERT_FIELDS["active_period"])
    disjoint_intervals = F.aggregate(
        F.sort_array(bounded_periods), empty_intervals, append_uncovered_interval
    )
    return F.when(
        F.size("periods") == 0, F.array(make_interval(min_time, max_time))
    ).otherwise(disjoint_intervals)
