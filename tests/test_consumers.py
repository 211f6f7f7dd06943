"""Tests for consumer starting offsets, restarts, sinks and topic backends."""

import re
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linepulse.schemas import RECORD_FIELDS, TRIP_TOPIC, VEHICLE_TOPIC
from linepulse.sources.tables import read_table
from linepulse.sources.topics import (
    EARLIEST,
    FolderTopics,
    KafkaTopics,
    StoredTopics,
    Subscription,
    from_kafka,
    to_kafka,
)
from linepulse.streaming.consumers import archive, flat, ingest
from linepulse.streaming.running import await_all
from tests import build
from tests.compare import assert_same_rows, to_sorted_tuples


def add_reports(data_dir, *timestamps):
    values = [build.vehicle(timestamp) for timestamp in timestamps]
    rows = build.records(values, VEHICLE_TOPIC, timestamps, first_offset=timestamps[0])
    build.add_file(data_dir, "vehicle_frames", rows)


def consumed_timestamps(spark, consumer, data_dir):
    consumed_df = consumer.catch_up(
        spark, StoredTopics(str(data_dir)), f"{data_dir}/job"
    )
    return [
        timestamp for (timestamp,) in to_sorted_tuples(consumed_df, "timestamp_int")
    ]


def test_restart_appends_only_new_records(spark, tmp_path):
    consumer = flat.VEHICLE_CONSUMER.starting_at(EARLIEST)
    add_reports(tmp_path, 10, 10, 20)
    assert consumed_timestamps(spark, consumer, tmp_path) == [10, 10, 20]
    assert consumed_timestamps(spark, consumer, tmp_path) == [10, 10, 20]
    add_reports(tmp_path, 5)
    assert consumed_timestamps(spark, consumer, tmp_path) == [5, 10, 10, 20]


def test_latest_offset_is_resolved_once_so_restart_skips_no_records(spark, tmp_path):
    add_reports(tmp_path, 10, 20)
    assert consumed_timestamps(spark, flat.VEHICLE_CONSUMER, tmp_path) == []
    add_reports(tmp_path, 30)
    assert consumed_timestamps(spark, flat.VEHICLE_CONSUMER, tmp_path) == [30]


def test_checkpoint_takes_precedence_over_changed_start_position(spark, tmp_path):
    add_reports(tmp_path, 10, 20)
    assert consumed_timestamps(
        spark, flat.VEHICLE_CONSUMER.starting_at(build.utc_datetime(20)), tmp_path
    ) == [20]
    add_reports(tmp_path, 30)
    assert consumed_timestamps(
        spark, flat.VEHICLE_CONSUMER.starting_at(build.utc_datetime(99)), tmp_path
    ) == [20, 30]


def test_consumes_records_arriving_after_start_regardless_of_timestamp(spark, tmp_path):
    add_reports(tmp_path, 90, 100)
    assert consumed_timestamps(spark, flat.VEHICLE_CONSUMER, tmp_path) == []
    add_reports(tmp_path, 50, 100, 101)
    assert consumed_timestamps(spark, flat.VEHICLE_CONSUMER, tmp_path) == [50, 100, 101]


def test_trip_stream_limits_backlog_micro_batches_to_1000_records(spark, tmp_path):
    for stop in "abcde":
        build.add_file(
            tmp_path, "trip_frames", build.records([build.trip((stop, 1, 2))] * 400)
        )
    updates_df = flat.trip_updates_stream(spark, str(tmp_path), f"{tmp_path}/job")
    assert to_sorted_tuples(updates_df.groupBy("Stop ID").count()) == [
        (stop, 400) for stop in "abcde"
    ]
    assert len(list((tmp_path / "job/progress/checkpoint/commits").glob("[0-9]"))) == 3


@pytest.fixture
def console(spark):
    """Capture JVM console output for the duration of the test."""
    captured = spark._jvm.java.io.ByteArrayOutputStream()
    scala_console = spark._jvm.scala.Console.out()
    field = spark._jvm.java.lang.Class.forName(
        "java.io.FilterOutputStream"
    ).getDeclaredField("out")
    field.setAccessible(True)
    original_out = field.get(scala_console)
    field.set(scala_console, captured)
    yield captured
    field.set(scala_console, original_out)


@pytest.mark.parametrize("sink", flat.SINKS)
def test_every_sink_receives_untruncated_values_per_micro_batch(
    spark, tmp_path, console, sink
):
    stops = [letter * 60 for letter in "abc"]
    for stop in stops:
        build.add_file(
            tmp_path, "trip_frames", build.records([build.trip((stop, 1, 2))])
        )
    consumer = replace(
        flat.TRIP_CONSUMER, subscription=Subscription((TRIP_TOPIC,), max_records=1)
    )
    query = consumer.start(
        spark, StoredTopics(str(tmp_path)), f"{tmp_path}/job", sink=sink
    )
    await_all([query])
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    if sink == "console":
        actual_stops = re.findall(
            r"\|(\w+)\|1970-01-01 00:00:01\|1970-01-01 00:00:02\|", console.toString()
        )
    else:
        actual_stops = [
            stop
            for (stop,) in to_sorted_tuples(
                consumer.read(spark, f"{tmp_path}/job", sink), "Stop ID"
            )
        ]
    assert sorted(actual_stops) == stops


def test_running_consumer_reads_new_records_from_initially_empty_topic(spark, tmp_path):
    topics = FolderTopics(f"{tmp_path}/topics")
    output_dir = f"{tmp_path}/job"
    query = flat.VEHICLE_CONSUMER.start(spark, topics, output_dir, interval="0 seconds")
    try:
        messages_df = build.frames_df(spark, [build.vehicle(7)], topic=VEHICLE_TOPIC)
        for batch_name in ("first", "first", "second"):
            topics.deliver(messages_df, batch_name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        flat.VEHICLE_CONSUMER.read(spark, output_dir), "timestamp_int"
    ) == [(7,), (7,)]


def test_failing_stream_stops_other_streams(spark, tmp_path):
    add_reports(tmp_path, 10)
    source = StoredTopics(str(tmp_path))
    healthy_consumer = flat.VEHICLE_CONSUMER.starting_at(EARLIEST)
    failing_consumer = replace(
        healthy_consumer, flatten=lambda df, _: df.filter(F.raise_error("no").isNull())
    )
    healthy_query = healthy_consumer.start(
        spark, source, f"{tmp_path}/healthy", interval="1 second"
    )
    with pytest.raises(StreamingQueryException):
        await_all(
            [
                healthy_query,
                failing_consumer.start(spark, source, f"{tmp_path}/failing"),
            ]
        )
    assert not healthy_query.isActive


def test_live_consumers_start_from_latest_offset_of_folder_topic(spark, tmp_path):
    topics = FolderTopics(f"{tmp_path}/my topics")
    output_dir = f"{tmp_path}/job"
    for timestamp in (30, 20, 10):
        topics.deliver(
            build.frames_df(spark, [build.vehicle(timestamp)], topic=VEHICLE_TOPIC),
            str(timestamp),
        )
        await_all(
            ingest.start_consumers(spark, topics, output_dir, feeds=ingest.LIVE_FEEDS)
        )
    assert to_sorted_tuples(
        ingest.read_live_reports(spark, output_dir), "reported_time"
    ) == [(10,), (20,)]


def test_archive_is_lossless_and_replays_by_topic_and_day(spark, awkward_dir, tmp_path):
    for _ in range(2):
        archive.raw_frames_archive(spark, awkward_dir, f"{tmp_path}/archive")
    source_df = spark.read.parquet(f"{awkward_dir}/*_frames.parquet")
    assert_same_rows(
        archive.read_archive(spark, f"{tmp_path}/archive").select(*RECORD_FIELDS),
        source_df,
    )

    topics = FolderTopics(f"{tmp_path}/topics")
    day = date(2024, 3, 31)
    replay_args = (f"{tmp_path}/archive", TRIP_TOPIC, (day, day))
    await_all([archive.start_replay(spark, *replay_args, topics, f"{tmp_path}/replay")])
    columns = ("topic", "msg_time", "msg_value")
    original = to_sorted_tuples(read_table(spark, awkward_dir, "trip_frames"), *columns)
    expected = [
        row for row in original if row[0] == TRIP_TOPIC and row[1].date() == day
    ]
    assert to_sorted_tuples(topics.read(spark, TRIP_TOPIC), *columns) == expected != []


def test_kafka_source_options_match_subscription():
    kafka = KafkaTopics("broker:9092", {"minPartitions": "64"})
    common_options = {"kafka.bootstrap.servers": "broker:9092", "minPartitions": "64"}
    assert kafka.source_options(flat.TRIP_CONSUMER.subscription) == {
        "subscribe": "trip-updates",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        **common_options,
    }
    assert kafka.source_options(flat.COMBINED_CONSUMER.subscription) == {
        "subscribe": "weather-data,mqtt-data",
        "startingOffsets": "latest",
        **common_options,
    }
    timestamp_subscription = Subscription(
        ("a",), datetime(1970, 1, 1, 0, 0, 2, tzinfo=timezone.utc)
    )
    assert kafka.source_options(timestamp_subscription)["startingTimestamp"] == "2000"
    with pytest.raises(ValueError):
        Subscription(("a",), "yesterday")


def test_converts_kafka_rows_to_records_and_back(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int"
    )
    row = (None, b"{}", "t", 0, 9, build.utc_datetime(5), 0)
    records_df = from_kafka(spark.createDataFrame([row], kafka_schema))
    assert_same_rows(
        records_df,
        build.frames_df(spark, [b"{}"], topic="t", times=[5], first_offset=9),
    )
    assert to_kafka(records_df).columns == ["topic", "value"]
    assert to_sorted_tuples(to_kafka(records_df)) == [("t", b"{}")]
