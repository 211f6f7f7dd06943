"""Message builders for the publishers: rows of `topic`, `msg_time` and a JSON `msg_value`.

Invalid input is routed to the reject (dead-letter) topic as an error record, so a bad poll neither
fails the stream nor is silently dropped, and a single pass produces both outputs. All functions
work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.feeds.alerts import ENTITY_ID_FIELDS, TEXT_FIELDS
from linepulse.feeds.vehicles import POSITION_TOPIC_ROOT
from linepulse.functions.json_text import encode, is_falsy_json, is_single_json_value
from linepulse.schemas import (
    ALERT_TOPIC,
    REJECT_TOPIC,
    TRIP_TOPIC,
    VEHICLE_TOPIC,
    WEATHER_TOPIC,
)
from linepulse.sources.gtfs_realtime import decode_polls

ENTITY_ID_COLUMNS = ("poll_id", "entity_no")


def _text_or_empty(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def _time(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _transform_or_empty(items: Column, convert: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.transform(items, convert), F.array())


def build_trip_message(trip_update: Column) -> Column:
    """Build a message struct from a trip update. Null fields default to '', 0 or []."""

    def build_stop(stop: Column) -> Column:
        return F.struct(
            _text_or_empty(stop["stop_id"]).alias("stop_id"),
            _time(stop["arrival"]["time"]).alias("arrival_time"),
            _time(stop["departure"]["time"]).alias("departure_time"),
        )

    trip_fields = ("trip_id", "route_id", "start_time", "start_date")
    return F.struct(
        *(
            _text_or_empty(trip_update["trip"][name]).alias(name)
            for name in trip_fields
        ),
        _transform_or_empty(trip_update["stop_time_update"], build_stop).alias(
            "stop_time_updates"
        ),
    )


def build_alert_message(alert: Column) -> Column:
    """Build a message struct using an alert's first translation. Nulls default to '', 0 or []."""

    def build_period(period: Column) -> Column:
        return F.struct(
            *(_time(period[bound]).alias(bound) for bound in ("start", "end"))
        )

    def build_entity(entity: Column) -> Column:
        return F.struct(
            *(_text_or_empty(entity[name]).alias(name) for name in ENTITY_ID_FIELDS)
        )

    return F.struct(
        _transform_or_empty(alert["active_period"], build_period).alias(
            "active_period"
        ),
        _transform_or_empty(alert["informed_entity"], build_entity).alias(
            "informed_entity"
        ),
        *(
            _text_or_empty(F.get(alert[name]["translation"], 0)["text"]).alias(name)
            for name in TEXT_FIELDS
        ),
    )


def _entity_json() -> Column:
    """Serialize an entity to JSON using its source feed's schema, regardless of its content."""
    trip_json = encode(build_trip_message(F.col("trip_update")))
    alert_json = encode(build_alert_message(F.col("alert")))
    return F.when(F.col("feed") == TRIP_TOPIC, trip_json).otherwise(alert_json)


def _route_message_or_reject(
    topic: Column, message: Column, *context: Column | str
) -> list[Column]:
    """Return `topic` and `msg_value` for the message, or an error record if `problem` is set."""
    is_valid = F.col("problem").isNull()
    error_record = encode(F.struct(topic.alias("meant_for"), "problem", *context))
    return [
        F.when(is_valid, topic).otherwise(REJECT_TOPIC).alias("topic"),
        F.when(is_valid, message).otherwise(error_record).alias("msg_value"),
    ]


def from_entities(entities: DataFrame, feed: str) -> DataFrame:
    """Build one message per decoded entity of the feed, including deleted and empty entities."""
    return entities.filter(F.col("feed") == feed).select(
        *ENTITY_ID_COLUMNS,
        F.col("fetched_at").alias("msg_time"),
        F.col("feed").alias("topic"),
        _entity_json().alias("msg_value"),
    )


def from_feed_polls(polls: DataFrame) -> DataFrame:
    """Build one message per entity of each valid GTFS-realtime response, for its feed's topic."""
    status = F.col("http_status")
    reject_reason = (
        F.when(~F.col("feed").isin(TRIP_TOPIC, ALERT_TOPIC), "unknown_feed")
        .when(status.isNull(), "no_answer")
        .when(status >= 400, F.concat(F.lit("http_"), status))
        .when(F.col("body").isNull(), "no_body")
    )
    return decode_polls(polls.withColumn("problem", reject_reason)).select(
        *ENTITY_ID_COLUMNS,
        F.col("fetched_at").alias("msg_time"),
        *_route_message_or_reject(F.col("feed"), _entity_json(), "poll_id"),
    )


def from_mqtt(received: DataFrame) -> DataFrame:
    """Wrap each payload under the position topic, unchanged, in an envelope with its MQTT topic."""
    topic = F.col("mqtt_topic")
    payload = F.col("payload").cast("string")
    is_position = (topic == POSITION_TOPIC_ROOT) | topic.startswith(
        f"{POSITION_TOPIC_ROOT}/"
    )
    envelope = encode(F.struct(topic.alias("topic"), payload.alias("message")))
    error_context = ("mqtt_topic", F.hex("payload").alias("payload_hex"))
    return (
        received.filter(is_position)
        .withColumn("problem", F.when(~F.is_valid_utf8(payload), "not_utf8"))
        .select(
            F.col("received_at").alias("msg_time"),
            *_route_message_or_reject(F.lit(VEHICLE_TOPIC), envelope, *error_context),
        )
    )


def from_weather_polls(polls: DataFrame) -> DataFrame:
    """Build a message from each successful poll's full body, rejecting invalid or falsy JSON."""
    status, body = F.col("http_status"), F.col("body")
    reject_reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, F.concat(F.lit("http_"), status))
        .when(~is_single_json_value(body), "not_json")
        .when(is_falsy_json(body), "blank_document")
    )
    return polls.withColumn("problem", reject_reason).select(
        "poll_id",
        F.col("fetched_at").alias("msg_time"),
        *_route_message_or_reject(F.lit(WEATHER_TOPIC), body, "poll_id"),
    )
