"""Message volume per topic, for quickly detecting feed outages and traffic spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.functions.times import timestamp_to_utc_date
from linepulse.functions.values import byte_size_or_zero
from linepulse.schemas import TOPIC_TABLES
from linepulse.sources.topics import StoredTopics
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import collect_partition_values, replace_groups
from linepulse.storage.scratch import cached
from linepulse.streaming.running import LiveTable


class FeedVolume(LiveTable):
    """Record and byte counts per topic and five-minute window of publish time.

    Streaming state is one row per topic and window (288 windows a day regardless of volume), so by
    default windows never expire. Set `close_after`, e.g. '2 days', to expire them with a watermark.
    """

    topics = tuple(TOPIC_TABLES)
    partition_by = ("window_month",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        close_after: str | None = None,
    ):
        super().__init__(spark, output)
        self.close_after = close_after

    def prepare(self, records: DataFrame) -> DataFrame:
        if self.close_after:
            records = records.withWatermark("msg_time", self.close_after)
        size = byte_size_or_zero("msg_value")
        return (
            records.groupBy("topic", F.window("msg_time", "5 minutes"))
            .agg(
                F.count("*").alias("records"),
                F.count_if(size == 0).alias("empty_records"),
                F.sum(size).alias("value_bytes"),
                F.max(size).alias("max_value_bytes"),
            )
            .withColumn("window", F.col("window.start"))
            .withColumnRenamed("window", "window_start")
            .withColumn(
                "window_month", F.trunc(timestamp_to_utc_date("window_start"), "month")
            )
        )

    def apply(self, txn: TableTransaction, batch: DataFrame) -> None:
        with cached(batch):
            stale_keys = batch.select("topic", "window_start")
            partitions = collect_partition_values(batch, self.results)
            replace_groups(txn, self.results, stale_keys, batch, **partitions)


@query
def feed_volume_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the message volume of every topic in five-minute windows."""
    return FeedVolume(spark, output).catch_up(StoredTopics(data_dir, spread=False))
