"""Raw record ingestion into an archive partitioned by topic and day, or into batch input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.catalog import query
from linepulse.functions.times import timestamp_to_utc_date
from linepulse.functions.values import byte_size_or_zero
from linepulse.schemas import RECORD_FIELDS, TOPIC_TABLES, schema_ddl
from linepulse.sources.tables import file_stream_reader, table_path
from linepulse.sources.topics import StoredTopics, Subscription, TopicSink, TopicSource
from linepulse.storage.scratch import resolve_output_folder
from linepulse.streaming.running import await_all, start_stream, progress_folder

_PARTITION_FIELDS = {"topic_folder": "string", "record_day": "date"}
ARCHIVE_SCHEMA = schema_ddl({**RECORD_FIELDS, **_PARTITION_FIELDS})


def _safe_topic_folder_name(topic: Column) -> Column:
    """Return the topic name if it is safe on every file system, otherwise its SHA-1 hash."""
    return F.when(topic.rlike(r"\A[a-z][a-z0-9._-]{0,199}\z"), topic).otherwise(
        F.sha1(topic)
    )


def start_table_ingestion(
    spark: SparkSession,
    source: TopicSource,
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start appending each topic's records to its table in `data_dir`, exactly once."""

    def start_topic_stream(topic: str, table: str) -> StreamingQuery:
        job_folder = f"{output}/{table}"
        records = source.stream(
            spark, Subscription((topic,)), progress_folder(job_folder)
        )
        writer = records.writeStream.format("parquet").option(
            "path", table_path(data_dir, table)
        )
        return start_stream(writer, job_folder, interval)

    return [start_topic_stream(topic, table) for topic, table in TOPIC_TABLES.items()]


def start_archive(
    spark: SparkSession, source: TopicSource, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start appending the records of all topics to `<output>/records`, exactly once."""
    records = source.stream(
        spark, Subscription(tuple(TOPIC_TABLES)), progress_folder(output)
    )
    with_partition_columns = records.withColumns(
        {
            "topic_folder": _safe_topic_folder_name(F.col("topic")),
            "record_day": timestamp_to_utc_date("msg_time"),
        }
    )
    writer = with_partition_columns.writeStream.format("parquet").partitionBy(
        *_PARTITION_FIELDS
    )
    return start_stream(writer.option("path", f"{output}/records"), output, interval)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{archive_dir}/records")


def start_replay(
    spark: SparkSession,
    archive_dir: str,
    topic: str,
    date_range: tuple[date, date],
    sink: TopicSink,
    output: str,
) -> StreamingQuery:
    """Start republishing a topic's archived records within the inclusive `date_range`."""
    records = file_stream_reader(spark, ARCHIVE_SCHEMA, None).parquet(
        f"{archive_dir}/records"
    )
    topic_filter = F.col("topic_folder") == _safe_topic_folder_name(F.lit(topic))
    replay_records = records.filter(
        topic_filter & F.col("record_day").between(*date_range)
    )
    return start_stream(
        sink.writer(replay_records.select("topic", "msg_time", "msg_value")), output
    )


def summarize_archive(records: DataFrame) -> DataFrame:
    """Return record counts, payload size and time range per topic and day."""
    return records.groupBy("topic", "record_day").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"),
        F.sum(byte_size_or_zero("msg_value")).alias("value_bytes"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )


@query
def raw_frames_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw records of all topics and summarize the archive by topic and day."""
    output = resolve_output_folder(spark, output)
    await_all([start_archive(spark, StoredTopics(data_dir, spread=False), output)])
    return summarize_archive(read_archive(spark, output))
