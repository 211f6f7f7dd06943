"""Tests for the next-stop stream: rows read per batch, cross-batch results and edge cases."""

import json

from linepulse.feeds.vehicles import POSITION_KEY
from linepulse.streaming.monitors.next_stop import NextStops, vehicle_next_stop_stream
from tests import build
from tests.build import NOON
from tests.compare import to_sorted_tuples
from tests.test_task_memory import event_log


def count_rows_read(log_path):
    with log_path.open() as lines:
        task_end_events = [
            json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line
        ]
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in task_end_events
    )


def load(table, published_at, reports=(), updates=()):
    frames = (
        build.frames_df(table.spark, payloads, times=[published_at] * len(payloads))
        for payloads in (reports, updates)
    )
    table.load(table.interleave(*frames))


def read_next_stops(table):
    return to_sorted_tuples(table.read(), "vehicle_id", "trip_id", "next_stop_id")


def test_next_stop_lookup_does_not_reread_positions(spark, tmp_path):
    reports = [build.vehicle(NOON + seconds) for seconds in range(500)]
    data_dir = build.write_tables(
        tmp_path / "data",
        vehicle_frames=build.records(reports),
        trip_frames=build.records([build.trip(("a", NOON + 600, 0))]),
    )
    with event_log(spark, tmp_path) as log_path:
        result = vehicle_next_stop_stream(spark, data_dir)
    assert to_sorted_tuples(result, "next_stop_id") == [("a",)] * len(reports)
    assert len(reports) < count_rows_read(log_path) < 1.1 * len(reports)


def test_nulls_duplicates_and_superseded_reports_yield_one_row_per_position(spark):
    # Synthetic records: duplicated, malformed, without a run, and without a matching prediction.
    reports = [
        *[build.vehicle(veh=1)] * 2,
        build.vehicle(veh=2, route="other"),
        build.vehicle(veh=3, route=None),
        build.vehicle(veh=4),
        build.vehicle(veh=None),
        None,
    ]
    stops = [
        ("c", NOON + 9, 0),
        ("b", 0, NOON + 9),
        (None, NOON + 1, 0),
        ("a", NOON, NOON + 5),
    ]
    table = NextStops(spark)
    load(table, NOON, updates=[build.trip(*stops), build.trip(), None])
    assert read_next_stops(table) == []
    load(table, NOON + 5, reports)
    assert read_next_stops(table) == [(1, "t", "b"), (2, None, None), (4, "t", "b")]
    load(table, NOON, [build.vehicle(veh=3), build.vehicle(veh=4, dir=None)])
    assert read_next_stops(table) == [(1, "t", "b"), (2, None, None), (3, "t", "b")]


def test_job_resumes_from_separate_positions_and_results_tables(spark):
    source, table = NextStops(spark), NextStops(spark)
    reports = [build.vehicle(NOON, veh=1), build.vehicle(NOON + 20, veh=2)]
    load(source, NOON, reports, [build.trip(("a", NOON + 60, 0))])
    results_df = source.results.read()
    table.table("positions", "event_day").overwrite(results_df.drop(*table.answer))
    table.table("results", "event_day").overwrite(
        results_df.select(*POSITION_KEY, "in_run", *table.answer, "event_day")
    )
    table.snapshots.overwrite(source.snapshots.read())

    load(
        table,
        NOON + 10,
        [*reports, build.vehicle(veh=3)],
        [build.trip(("b", NOON + 60, 0))],
    )
    assert read_next_stops(table) == [(1, "t", "a"), (2, "t", "b"), (3, "t", "a")]
