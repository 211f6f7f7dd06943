"""Consumers that decode a topic and append flattened rows to a sink, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linepulse.catalog import query
from linepulse.feeds import alerts, combined, trips, vehicles, weather
from linepulse.schemas import (
    ALERT_TOPIC,
    RECORD_FIELDS,
    TRIP_TOPIC,
    VEHICLE_TOPIC,
    WEATHER_TOPIC,
    schema_ddl,
)
from linepulse.sources.topics import (
    EARLIEST,
    LATEST,
    StoredTopics,
    Subscription,
    TopicSource,
)
from linepulse.storage.scratch import resolve_output_folder, create_local_df
from linepulse.streaming.running import await_all, start_stream, progress_folder

RECORD_ID_COLUMNS = ("msg_partition", "msg_offset")
SINKS = ("parquet", "json", "orc", "console")
TAIL_START = datetime(2024, 3, 25, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Consumer:
    """A subscription and the function that flattens its records.

    `keep` lists the record columns to prepend to each row. Rows are not deduplicated.
    """

    subscription: Subscription
    flatten: Callable[[DataFrame, Sequence[str]], DataFrame]
    keep: tuple[str, ...] = ()

    def starting_at(self, start: str | datetime) -> Consumer:
        return replace(self, subscription=replace(self.subscription, start=start))

    def for_backlog(self) -> Consumer:
        """Return a copy that reads the topic from the beginning, with no batch size limit."""
        return replace(self, subscription=Subscription(self.subscription.topics))

    def start(
        self,
        spark: SparkSession,
        source: TopicSource,
        output: str,
        interval: str | None = None,
        sink: str = "parquet",
    ) -> StreamingQuery:
        """Start appending rows to `<output>/rows`, exactly once.

        Use the console sink only to inspect small feeds: it collects each batch to the driver.
        """
        records = source.stream(spark, self.subscription, progress_folder(output))
        options = (
            {"truncate": "false"} if sink == "console" else {"path": f"{output}/rows"}
        )
        writer = self.flatten(records, self.keep).writeStream.outputMode("append")
        return start_stream(writer.format(sink).options(**options), output, interval)

    def read(
        self, spark: SparkSession, output: str, sink: str = "parquet"
    ) -> DataFrame:
        """Read the rows written so far."""
        schema = self.flatten(
            create_local_df(spark, [], schema_ddl(RECORD_FIELDS)), self.keep
        ).schema
        return spark.read.load(f"{output}/rows", sink, schema)

    def catch_up(
        self, spark: SparkSession, source: TopicSource, output: str | None = None
    ) -> DataFrame:
        """Consume the records that have arrived since the last run, and return all rows."""
        output = resolve_output_folder(spark, output)
        await_all([self.start(spark, source, output)])
        return self.read(spark, output)


VEHICLE_CONSUMER = Consumer(Subscription((VEHICLE_TOPIC,), LATEST), vehicles.flatten)
TRIP_CONSUMER = Consumer(
    Subscription((TRIP_TOPIC,), EARLIEST, max_records=1000), trips.flatten
)
ALERT_CONSUMER = Consumer(Subscription((ALERT_TOPIC,), EARLIEST), alerts.flatten)
WEATHER_CONSUMER = Consumer(Subscription((WEATHER_TOPIC,), LATEST), weather.flatten)
COMBINED_CONSUMER = Consumer(Subscription(combined.TOPICS, LATEST), combined.flatten)


@query
def vehicle_positions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vehicle topic into one flat row per report."""
    return VEHICLE_CONSUMER.starting_at(EARLIEST).catch_up(
        spark, StoredTopics(data_dir), output
    )


@query
def trip_updates_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the trip topic into one readable row per listed stop.

    Each micro-batch reads whole files totalling at most 1000 records, or a single larger file.
    """
    return TRIP_CONSUMER.catch_up(spark, StoredTopics(data_dir), output)


@query
def service_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the alert topic into one readable row per period and affected entity."""
    return ALERT_CONSUMER.catch_up(spark, StoredTopics(data_dir), output)


@query
def weather_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the weather topic into one flat row per document."""
    return WEATHER_CONSUMER.starting_at(EARLIEST).catch_up(
        spark, StoredTopics(data_dir), output
    )


@query
def combined_feed_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the weather and vehicle topics into one wide table."""
    return COMBINED_CONSUMER.starting_at(EARLIEST).catch_up(
        spark, StoredTopics(data_dir), output
    )


@query
def vehicle_positions_tail(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str | datetime = TAIL_START,
) -> DataFrame:
    """Stream the vehicle topic from a given timestamp, skipping the earlier backlog."""
    consumer = replace(VEHICLE_CONSUMER, keep=RECORD_ID_COLUMNS).starting_at(start)
    return consumer.catch_up(spark, StoredTopics(data_dir), output)
