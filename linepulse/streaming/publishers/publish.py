"""Feed publishers. Each query publishes a stored table and returns the topic's contents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse import schemas
from linepulse.catalog import query
from linepulse.functions.json_text import decode
from linepulse.functions.values import once
from linepulse.schemas import ALERT_TOPIC, TRIP_TOPIC, VEHICLE_TOPIC, WEATHER_TOPIC
from linepulse.sources.tables import repartition_for_decoding, stream_table
from linepulse.sources.topics import FolderTopics, TopicSink
from linepulse.storage.scratch import resolve_output_folder
from linepulse.streaming.publishers import messages
from linepulse.streaming.publishers.messages import ENTITY_ID_COLUMNS
from linepulse.streaming.running import await_all, start_stream


@dataclass(frozen=True)
class Publisher:
    """Publishes a table of captured input as messages, optionally filtered to one `feed`."""

    table: str
    to_messages: Callable[[DataFrame], DataFrame]
    feed: str | None = None

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        sink: TopicSink,
        output: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming the table. Query progress reports `published` and `rejected` counts."""
        is_rejected = F.col("topic") == schemas.REJECT_TOPIC
        source_df = stream_table(spark, data_dir, self.table)
        if self.feed:
            source_df = source_df.filter(F.col("feed") == self.feed)
        messages_df = self.to_messages(repartition_for_decoding(source_df)).observe(
            "messages",
            F.count_if(~is_rejected).alias("published"),
            F.count_if(is_rejected).alias("rejected"),
        )
        return start_stream(sink.writer(messages_df), output, interval)

    def catch_up(
        self, spark: SparkSession, data_dir: str, output: str | None = None
    ) -> FolderTopics:
        """Publish the input captured since the last run to topics in `<output>/topics`."""
        output = resolve_output_folder(spark, output)
        topics = FolderTopics(f"{output}/topics")
        await_all([self.start(spark, data_dir, topics, output)])
        return topics


FEED_POLL_PUBLISHER = Publisher("feed_polls", messages.from_feed_polls)
TRIP_POLL_PUBLISHER = Publisher("feed_polls", messages.from_feed_polls, TRIP_TOPIC)
ALERT_POLL_PUBLISHER = Publisher("feed_polls", messages.from_feed_polls, ALERT_TOPIC)
TRIP_PUBLISHER = Publisher(
    "feed_entities", partial(messages.from_entities, feed=TRIP_TOPIC)
)
ALERT_PUBLISHER = Publisher(
    "feed_entities", partial(messages.from_entities, feed=ALERT_TOPIC)
)
VEHICLE_PUBLISHER = Publisher("mqtt_messages", messages.from_mqtt)
WEATHER_PUBLISHER = Publisher("weather_polls", messages.from_weather_polls)


def _read_published_entities(
    spark: SparkSession, topics: FolderTopics, topic: str
) -> DataFrame:
    """Read a topic's messages with their source entity IDs, parsed fields and raw JSON."""
    fields = (
        schemas.TRIP_UPDATE_FIELDS
        if topic == TRIP_TOPIC
        else schemas.SERVICE_ALERT_FIELDS
    )
    return (
        topics.read(spark, topic, poll_id="bigint", entity_no="bigint")
        .withColumn("message", once(decode("msg_value", fields)))
        .select(
            *ENTITY_ID_COLUMNS, "topic", "message.*", F.col("msg_value").cast("string")
        )
    )


@query
def feed_polls_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the entities of raw GTFS-realtime responses, rejecting failed and corrupt polls."""
    topics = FEED_POLL_PUBLISHER.catch_up(spark, data_dir, output)

    def summarize(topic: str, title_col: str, items_col: str) -> DataFrame:
        return _read_published_entities(spark, topics, topic).select(
            *ENTITY_ID_COLUMNS,
            "topic",
            F.col(title_col).alias("title"),
            F.size(items_col).alias("item_count"),
            "msg_value",
        )

    trips = summarize(TRIP_TOPIC, "trip_id", "stop_time_updates")
    return trips.unionByName(summarize(ALERT_TOPIC, "header_text", "informed_entity"))


@query
def trip_updates_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish decoded trip-update entities as flat messages with a list of stop times."""
    return _read_published_entities(
        spark, TRIP_PUBLISHER.catch_up(spark, data_dir, output), TRIP_TOPIC
    )


@query
def service_alerts_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish decoded alert entities as messages, using the first translation of each text."""
    return _read_published_entities(
        spark, ALERT_PUBLISHER.catch_up(spark, data_dir, output), ALERT_TOPIC
    )


@query
def vehicle_envelopes_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish MQTT vehicle messages, each wrapped in an envelope with its source topic."""
    records = VEHICLE_PUBLISHER.catch_up(spark, data_dir, output).read(
        spark, VEHICLE_TOPIC
    )
    return records.withColumn(
        "envelope", once(decode("msg_value", schemas.ENVELOPE_FIELDS))
    ).select(
        F.col("msg_time").alias("received_at"),
        F.col("envelope.topic").alias("mqtt_topic"),
        "envelope.message",
        "topic",
        F.col("msg_value").cast("string"),
    )


@query
def weather_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full body of each successful weather response."""
    topics = WEATHER_PUBLISHER.catch_up(spark, data_dir, output)
    return topics.read(spark, WEATHER_TOPIC, poll_id="bigint").select(
        "poll_id",
        F.col("msg_time").alias("fetched_at"),
        "topic",
        F.col("msg_value").cast("string"),
    )
