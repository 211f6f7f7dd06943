"""Run several consumers as one ingestion job and report on their output."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.schemas import TOPIC_TABLES
from linepulse.sources.tables import read_table
from linepulse.sources.topics import TopicSource
from linepulse.streaming.consumers.flat import (
    ALERT_CONSUMER,
    RECORD_ID_COLUMNS,
    TRIP_CONSUMER,
    VEHICLE_CONSUMER,
    WEATHER_CONSUMER,
    Consumer,
)

# One consumer per feed. Rows include the record ID so they can be traced to their source record.
FEEDS = {
    TOPIC_TABLES[consumer.subscription.topics[0]]: replace(
        consumer.for_backlog(), keep=RECORD_ID_COLUMNS
    )
    for consumer in (VEHICLE_CONSUMER, TRIP_CONSUMER, ALERT_CONSUMER, WEATHER_CONSUMER)
}

# Feeds where only fresh data is useful, so their consumers start from the latest offset.
LIVE_FEEDS = {
    "vehicle_frames": replace(VEHICLE_CONSUMER, keep=(*RECORD_ID_COLUMNS, "msg_time")),
    "weather_frames": replace(WEATHER_CONSUMER, keep=(*RECORD_ID_COLUMNS, "msg_time")),
}


def start_consumers(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    interval: str | None = None,
    feeds: Mapping[str, Consumer] = FEEDS,
) -> list[StreamingQuery]:
    """Start concurrent consumers, each with its table and checkpoint in `<output>/<feed>`."""
    return [
        consumer.start(spark, source, f"{output}/{feed}", interval)
        for feed, consumer in feeds.items()
    ]


def reconcile(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Count the source records, the rows written and the records that produced no rows, per feed."""

    def reconcile_feed(feed: str, consumer: Consumer) -> DataFrame:
        source_records = read_table(spark, data_dir, feed).select(
            F.lit(True).alias("sent")
        )
        rows_per_record = (
            consumer.read(spark, f"{output}/{feed}").groupBy(*RECORD_ID_COLUMNS).count()
        )
        return source_records.unionByName(
            rows_per_record, allowMissingColumns=True
        ).select(
            F.lit(feed).alias("feed"),
            F.count("sent").alias("records"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("rows_written"),
            (F.count("sent") - F.count("count")).alias("records_without_rows"),
        )

    return reduce(DataFrame.unionByName, starmap(reconcile_feed, FEEDS.items()))


def show_live_rows(spark: SparkSession, output: str, num_rows: int = 5) -> None:
    """Print a few flattened rows from each of the `LIVE_FEEDS`, without truncating values."""
    for feed, consumer in LIVE_FEEDS.items():
        consumer.read(spark, f"{output}/{feed}").show(num_rows, truncate=False)


def read_live_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return the timestamp and coordinates of every record consumed from the `LIVE_FEEDS`."""

    def read_feed_reports(feed: str, time_column: str) -> DataFrame:
        consumer = LIVE_FEEDS[feed]
        output_columns = (
            *consumer.keep,
            F.col(time_column).alias("reported_time"),
            "latitude",
            "longitude",
        )
        return consumer.read(spark, f"{output}/{feed}").select(
            F.lit(feed).alias("feed"), *output_columns
        )

    return read_feed_reports("vehicle_frames", "timestamp_int").union(
        read_feed_reports("weather_frames", "timestamp")
    )
