"""Helpers to start and await streaming queries. Each query checkpoints alongside its output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linepulse.sources.topics import Subscription, TopicSource
from linepulse.storage.folders import ParquetTable, TableTransaction
from linepulse.storage.scratch import resolve_output_folder, create_local_df


def progress_folder(output: str) -> str:
    return f"{output}/progress"


def start_stream(
    writer: DataStreamWriter, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint under `output` if there is one.

    With a trigger `interval` such as '10 seconds', the query runs until stopped. Otherwise it
    processes the currently available records and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{progress_folder(output)}/checkpoint"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_all(streams: Iterable[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    active = list(streams)
    try:
        while active:
            active = [stream for stream in active if not stream.awaitTermination(1)]
    finally:
        for stream in active:
            stream.stop()


class LiveTable(ABC):
    """A persisted result table that a streaming query updates on each micro-batch.

    Spark replays the last micro-batch after a failure, so `apply` must be idempotent: reprocessing
    the same rows must leave the result unchanged.
    """

    topics: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = resolve_output_folder(spark, output)
        self.results = self.table("results", *self.partition_by)

    def table(
        self, name: str, *partition_by: str, sort_by: Sequence[str] = ()
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.output}/{name}", partition_by, sort_by)

    def prepare(self, records: DataFrame) -> DataFrame:
        """Transform topic records into the rows that `load` expects."""
        return records

    @abstractmethod
    def apply(self, txn: TableTransaction, batch: DataFrame) -> None:
        """Apply one micro-batch of prepared rows within the transaction."""

    def load(self, batch: DataFrame) -> None:
        """Atomically load one micro-batch of prepared rows into all of the job's tables."""
        with TableTransaction(self.spark, self.output) as txn:
            self.apply(txn, batch)

    def read(self) -> DataFrame:
        """Return the current contents of the result table."""
        return self.results.read().drop(*self.partition_by)

    def subscribe(self, source: TopicSource) -> DataFrame:
        """Return a streaming DataFrame of prepared rows."""
        progress_dir = progress_folder(self.output)
        return self.prepare(
            source.stream(self.spark, Subscription(self.topics), progress_dir)
        )

    def start(self, source: TopicSource, interval: str | None = None) -> StreamingQuery:
        writer = self.subscribe(source).writeStream.outputMode(self.output_mode)
        return start_stream(
            writer.foreachBatch(lambda batch, _: self.load(batch)),
            self.output,
            interval,
        )

    def catch_up(self, source: TopicSource) -> DataFrame:
        """Process the records that have arrived since the last run and return the result."""
        await_all([self.start(source)])
        if not self.results.exists():
            self.load(create_local_df(self.spark, [], self.subscribe(source).schema))
        return self.read()
