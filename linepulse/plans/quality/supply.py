"""Feed availability: poll health and topic outages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.functions.times import time_bucket, timestamp_to_utc_date
from linepulse.functions.values import byte_size_or_zero
from linepulse.operators.sequences import clock_slices, with_running_aggregates
from linepulse.schemas import TOPIC_TABLES, WEATHER_TOPIC
from linepulse.sources.tables import read_table
from linepulse.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    create_local_df,
)

# Minimum gap between a topic's records that counts as an outage.
OUTAGE_SECONDS = 900


def summarize_daily_polls(feed_polls: DataFrame, weather_polls: DataFrame) -> DataFrame:
    """Count polls per feed and day that got no response, an error status or an unchanged body.

    A poll is `unchanged` if its body matches the last successful poll for its feed and location,
    even from an earlier day. A high count means the source is stale or is polled too often.
    """
    status = F.col("http_status")
    succeeded = F.col("succeeded")

    def normalize_polls(
        polls: DataFrame, feed: Column, location: Column, is_success: Column
    ) -> DataFrame:
        return polls.select(
            feed.alias("feed"),
            location.alias("place"),
            F.struct("fetched_at", "poll_id").alias("turn"),
            is_success.alias("succeeded"),
            F.when(is_success, F.sha2("body", 256)).alias("digest"),
            byte_size_or_zero("body").alias("body_bytes"),
        )

    polls = normalize_polls(
        feed_polls, F.col("feed"), F.lit(None), status < 400
    ).unionByName(
        normalize_polls(
            weather_polls, F.lit(WEATHER_TOPIC), F.array("lat", "lon"), status == 200
        )
    )
    with_last_success = with_running_aggregates(
        materialize(polls),
        ["feed", "place"],
        "turn",
        slicing=lambda sort_key: clock_slices(F.unix_seconds(sort_key["fetched_at"])),
        last_good=(F.max, F.when(succeeded, F.struct("turn", "digest"))),
    )
    return with_last_success.groupBy(
        "feed", timestamp_to_utc_date("turn.fetched_at").alias("fetch_day")
    ).agg(
        F.count("*").alias("polls"),
        F.count_if(succeeded.isNull()).alias("unanswered"),
        F.count_if(~succeeded).alias("refused"),
        F.count_if(F.col("digest") == F.col("last_good.digest")).alias("unchanged"),
        F.sum("body_bytes").alias("body_bytes"),
    )


@query
def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls per feed and day that failed or returned unchanged data."""
    weather_polls = read_table(spark, data_dir, "weather_polls")
    return summarize_daily_polls(
        read_table(spark, data_dir, "feed_polls"), weather_polls
    )


def find_topic_outages(
    records: DataFrame, min_gap_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find each topic's gaps of at least `min_gap_seconds` within the time range of all records.

    `resumed_at` is null if the topic is still down at the end of the range or has no records.

    No such gap fits inside a time bucket of that length, so each bucket is reduced to its first and
    last timestamp. A topic's window partition then holds one row per bucket, regardless of volume.
    """
    epoch_seconds = F.unix_seconds("msg_time")
    buckets, (range_start, range_end) = materialize_with_aggregate(
        records.groupBy("topic", time_bucket(epoch_seconds, min_gap_seconds))
        .agg(
            F.min(epoch_seconds).alias("resumed_at"),
            F.max(epoch_seconds).alias("last_second"),
        )
        .select("topic", "resumed_at", "last_second"),
        F.array(F.min("resumed_at"), F.max("last_second")),
    )
    expected_topics = create_local_df(
        records.sparkSession, [(topic,) for topic in TOPIC_TABLES], "topic string"
    )
    sentinel_rows = buckets.select("topic").union(expected_topics).distinct()
    topic_window = Window.partitionBy("topic").orderBy(F.asc_nulls_last("resumed_at"))
    gap_start = F.coalesce(F.lag("last_second").over(topic_window), F.lit(range_start))
    return (
        buckets.unionByName(sentinel_rows, allowMissingColumns=True)
        .select("topic", gap_start.alias("silent_from"), "resumed_at")
        .withColumn(
            "silent_seconds",
            F.coalesce("resumed_at", F.lit(range_end)) - F.col("silent_from"),
        )
        .filter(F.col("silent_seconds") >= min_gap_seconds)
    )


@query
def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a topic received no records for 15 minutes or more."""
    tables = (read_table(spark, data_dir, name) for name in TOPIC_TABLES.values())
    return find_topic_outages(reduce(DataFrame.unionByName, tables))
