"""Topics backed by Kafka or files. Every source yields records with the `RECORD_FIELDS` schema."""

from __future__ import annotations

import hashlib
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linepulse.functions.times import to_epoch_micros
from linepulse.schemas import RECORD_FIELDS, TOPIC_TABLES, schema_ddl
from linepulse.sources import tables
from linepulse.storage.files import HadoopPath, escape_glob
from linepulse.storage.scratch import create_local_df

EARLIEST = "earliest"
LATEST = "latest"

_FILE_PATH_HASH_EXPR = "md5(_metadata.file_path)"


@dataclass(frozen=True)
class Subscription:
    """The topics, starting position and batch size limit of a stream.

    `start` is EARLIEST, LATEST or a publish timestamp (UTC if naive). It applies to the first run
    only; restarts resume from the checkpoint. `max_records` limits the batch size, but files are
    never split: a file that exceeds the limit forms its own batch.
    """

    topics: tuple[str, ...]
    start: str | datetime = EARLIEST
    max_records: int | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.start, datetime) and self.start not in (
            EARLIEST,
            LATEST,
        ):
            raise ValueError(
                f"start must be {EARLIEST!r}, {LATEST!r} or a time: {self.start!r}"
            )


class TopicSource(ABC):
    @abstractmethod
    def stream(
        self, spark: SparkSession, subscription: Subscription, progress_dir: str
    ) -> DataFrame:
        """Stream the subscribed records. `progress_dir` is used to persist the start position."""


class TopicSink(ABC):
    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes each row's `msg_value` to its `topic`, without a key."""


@dataclass(frozen=True)
class KafkaTopics(TopicSource, TopicSink):
    """Kafka source and sink. Requires Spark's Kafka connector; `options` are passed through."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def connection_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def source_options(self, subscription: Subscription) -> dict[str, str]:
        options = {"subscribe": ",".join(subscription.topics)}
        if isinstance(subscription.start, datetime):
            options["startingTimestamp"] = str(
                to_epoch_micros(subscription.start) // 1000
            )
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = subscription.start
        if subscription.max_records:
            options["maxOffsetsPerTrigger"] = str(subscription.max_records)
        return options | self.connection_options()

    def stream(
        self, spark: SparkSession, subscription: Subscription, progress_dir: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.source_options(subscription)
        )
        return from_kafka(reader.load())

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.connection_options())
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the `RECORD_FIELDS` schema."""
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    return messages.select("topic", F.col("msg_value").cast("binary").alias("value"))


class _FileTopics(TopicSource):
    """Base class for file-backed topics, which are batched and skipped at file granularity."""

    @abstractmethod
    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""

    @abstractmethod
    def _follow(
        self, spark: SparkSession, topic: str, files_per_batch: int | None
    ) -> DataFrame:
        """Read all of the topic's records as a stream."""

    def stream(
        self, spark: SparkSession, subscription: Subscription, progress_dir: str
    ) -> DataFrame:
        def stream_topic(topic: str) -> DataFrame:
            start_file = HadoopPath(spark, f"{progress_dir}/start-{topic}")
            start_filter = start_file.read_or_write(
                lambda: self._start(spark, topic, subscription.start)
            )
            topic_limit = subscription.max_records and subscription.max_records / len(
                subscription.topics
            )
            files_per_batch = (
                self._files_holding(spark, topic, topic_limit) if topic_limit else None
            )
            return self._follow(spark, topic, files_per_batch).filter(start_filter)

        return reduce(DataFrame.unionByName, map(stream_topic, subscription.topics))

    def _start(self, spark: SparkSession, topic: str, start: str | datetime) -> str:
        """Return the start position as a SQL predicate.

        LATEST excludes the existing files, which Spark then prunes without opening them. Files
        delivered later are always read, regardless of their record timestamps.
        """
        if isinstance(start, datetime):
            return f"msg_time >= timestamp_micros({to_epoch_micros(start)})"
        if start == EARLIEST or not (backlog := self.read(spark, topic)).inputFiles():
            return "true"
        digests = (
            digest
            for (digest,) in backlog.selectExpr(_FILE_PATH_HASH_EXPR)
            .distinct()
            .collect()
        )
        return f"{_FILE_PATH_HASH_EXPR} NOT IN ({', '.join(map(repr, ['', *digests]))})"

    def _files_holding(
        self, spark: SparkSession, topic: str, max_records: float
    ) -> int:
        """Estimate how many files fit in `max_records`, based on the largest file; at least 1."""
        backlog = self.read(spark, topic)
        if len(backlog.inputFiles()) < 2:
            return 1
        max_file_rows = (
            backlog.groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return max(int(max_records // (max_file_rows or max_records)), 1)


@dataclass(frozen=True)
class StoredTopics(_FileTopics):
    """Replays the stored record tables as topics. `spread` enables repartitioning for decoding."""

    data_dir: str
    spread: bool = True

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return tables.read_table(spark, self.data_dir, TOPIC_TABLES[topic])

    def stream(
        self, spark: SparkSession, subscription: Subscription, progress_dir: str
    ) -> DataFrame:
        records = super().stream(spark, subscription, progress_dir)
        return tables.repartition_for_decoding(records) if self.spread else records

    def _follow(
        self, spark: SparkSession, topic: str, files_per_batch: int | None
    ) -> DataFrame:
        return tables.stream_table(
            spark, self.data_dir, TOPIC_TABLES[topic], files_per_batch
        )


@dataclass(frozen=True)
class FolderTopics(_FileTopics, TopicSink):
    """Topics in a shared directory, for running publishers and consumers without a broker.

    Each batch of messages is one delivery, `<root>/delivery-<name>/to=<topic>/`. It is written to
    a staging directory and then renamed, so it appears atomically and retries are idempotent.
    Extra message columns are stored alongside the records, much like Kafka headers.
    """

    root: str

    def read(self, spark: SparkSession, topic: str, **headers: str) -> DataFrame:
        """Read the topic's current records, plus any extra columns given as name=type."""
        schema = schema_ddl({**RECORD_FIELDS, **headers})
        if not HadoopPath(spark, self.root).glob(self._deliveries(topic)):
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            self._pattern(topic), recursiveFileLookup=True
        )

    def _follow(
        self, spark: SparkSession, topic: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = tables.file_stream_reader(
            spark, schema_ddl(RECORD_FIELDS), files_per_batch
        )
        return reader.parquet(self._pattern(topic), recursiveFileLookup=True)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.deliver(batch_df, f"{query_id}-{batch_id}")

        return messages.writeStream.foreachBatch(write_batch)

    def deliver(self, messages: DataFrame, name: str) -> None:
        """Publish a batch of messages, unless a delivery with this name already exists."""
        root = HadoopPath(messages.sparkSession, self.root)
        delivery_dir = root / f"delivery-{name}"
        if delivery_dir.exists():
            return
        # Give each delivery its own partition ID so that (partition, offset) pairs stay unique.
        partition_id = int.from_bytes(hashlib.sha256(name.encode()).digest()[:7], "big")
        records = messages.withColumns(
            {
                "msg_partition": F.lit(partition_id).cast("bigint"),
                "msg_offset": F.monotonically_increasing_id(),
                "msg_key": F.lit(None).cast("binary"),
                "msg_value": F.col("msg_value").cast("binary"),
                "to": F.col("topic"),
            }
        )
        staging_dir = root / f"_draft-{uuid.uuid4().hex}"
        records.write.partitionBy("to").parquet(staging_dir.path)
        staging_dir.move_to(delivery_dir)

    def _pattern(self, topic: str) -> str:
        return f"{escape_glob(self.root)}/{self._deliveries(topic)}"

    @staticmethod
    def _deliveries(topic: str) -> str:
        return f"delivery-*/to={topic}"
