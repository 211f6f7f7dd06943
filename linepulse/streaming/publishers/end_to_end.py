"""End-to-end pipelines per feed: captured input to publisher, topic, consumer and flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.catalog import query
from linepulse.storage.scratch import resolve_output_folder
from linepulse.streaming.consumers import flat
from linepulse.streaming.publishers import publish


def publish_and_consume(
    spark: SparkSession,
    data_dir: str,
    publisher: publish.Publisher,
    consumer: flat.Consumer,
    output: str | None = None,
) -> DataFrame:
    """Publish the captured input, consume all published messages, and return the flattened rows."""
    output = resolve_output_folder(spark, output)
    topics = publisher.catch_up(spark, data_dir, f"{output}/publisher")
    return consumer.for_backlog().catch_up(spark, topics, f"{output}/consumer")


@query
def vehicle_positions_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish MQTT vehicle messages and consume them as flattened position rows."""
    return publish_and_consume(
        spark, data_dir, publish.VEHICLE_PUBLISHER, flat.VEHICLE_CONSUMER, output
    )


@query
def trip_updates_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish decoded trip-update entities and consume them as one row per listed stop."""
    return publish_and_consume(
        spark, data_dir, publish.TRIP_PUBLISHER, flat.TRIP_CONSUMER, output
    )


@query
def service_alerts_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish decoded alert entities and consume them as one row per period and affected entity."""
    return publish_and_consume(
        spark, data_dir, publish.ALERT_PUBLISHER, flat.ALERT_CONSUMER, output
    )


@query
def weather_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish polled weather responses and consume them as flattened weather rows."""
    return publish_and_consume(
        spark, data_dir, publish.WEATHER_PUBLISHER, flat.WEATHER_CONSUMER, output
    )


@query
def trip_polls_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish raw GTFS-realtime trip responses and consume them as one row per listed stop."""
    return publish_and_consume(
        spark, data_dir, publish.TRIP_POLL_PUBLISHER, flat.TRIP_CONSUMER, output
    )


@query
def alert_polls_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish raw GTFS-realtime alerts and consume them as one row per period and entity."""
    return publish_and_consume(
        spark, data_dir, publish.ALERT_POLL_PUBLISHER, flat.ALERT_CONSUMER, output
    )
