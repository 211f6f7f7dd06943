"""Tests that streaming tables handle out-of-order delivery, duplicates and failures."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count

import pytest

from linepulse.plans.fleet.punctuality import RoutePunctuality
from linepulse.plans.tables.history import PredictionHistory
from linepulse.schemas import TOPIC_TABLES
from linepulse.sources.tables import read_table
from linepulse.sources.topics import StoredTopics
from linepulse.storage.files import HadoopPath
from linepulse.streaming.monitors.missed_trips import MissedTrips
from linepulse.streaming.monitors.next_stop import NextStops
from linepulse.streaming.monitors.run_warnings import LateEpisodes, Standstills
from linepulse.streaming.monitors.sessions import DutySessions
from linepulse.streaming.monitors.volume import FeedVolume
from linepulse.streaming.monitors.windows import ActiveFleet, RouteLateness
from linepulse.streaming.upserts.chosen import LatestVehicleStates, WeatherObservations
from linepulse.streaming.upserts.counted import AlertCatalog, StopCalls
from tests import build
from tests.awkward import generate_edge_case_tables
from tests.build import NOON
from tests.compare import assert_same_rows, run_statement, to_sorted_tuples

LIVE_TABLES = {
    "vehicle_latest_upsert": LatestVehicleStates,
    "weather_observations_merge": WeatherObservations,
    "stop_calls_upsert": StopCalls,
    "alert_catalog_upsert": AlertCatalog,
    "prediction_history": PredictionHistory,
    "route_punctuality_incremental": RoutePunctuality,
    "route_lateness_sliding_stream": RouteLateness,
    "active_fleet_stream": ActiveFleet,
    "vehicle_duty_sessions_stream": DutySessions,
    "late_episodes_stream": LateEpisodes,
    "stalled_vehicles_stream": Standstills,
    "vehicle_next_stop_stream": NextStops,
    "missed_trips_stream": MissedTrips,
}

# Fractional ranges of the randomly ordered records. The batches overlap, and the last is small.
DELIVERY_RANGES = ((0, 0.45), (0.4, 0.98), (0.97, 1))


def after_deliveries(spark, kind, folder):
    """Deliver each batch, restart the streaming job after each, and return the final result."""
    tables = generate_edge_case_tables()
    build.write_tables(folder, transit_routes=tables["transit_routes"])
    options = {"output": f"{folder}/job"}
    if kind is ActiveFleet:
        options["routes"] = read_table(spark, folder, "transit_routes")
    if kind is MissedTrips:
        options["timetable"] = build.table(
            spark, "timetable_trips", tables["timetable_trips"]
        )
    for start, end in DELIVERY_RANGES:
        for table_name in TOPIC_TABLES.values():
            rows = tables[table_name]
            build.add_file(
                folder, table_name, rows[int(start * len(rows)) : int(end * len(rows))]
            )
        result = kind(spark, **options).catch_up(StoredTopics(str(folder)))
    return result.toArrow()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                after_deliveries, spark, kind, tmp_path_factory.mktemp(name)
            )
            for name, kind in LIVE_TABLES.items()
        }


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_out_of_order_overlapping_deliveries_match_batch_result(
    results, awkward_dir, name
):
    assert_same_rows(results[name].result(), run_statement(awkward_dir, name))


def test_feed_volume_counts_all_delivered_records_across_restarts(spark, tmp_path):
    result = after_deliveries(spark, FeedVolume, tmp_path)
    assert_same_rows(result, run_statement(tmp_path, "feed_volume_stream"))


def load(spark, table, payloads, **options):
    table.load(table.prepare(build.frames_df(spark, payloads, **options)))


@pytest.mark.parametrize(
    ("kind", "values", "column"),
    [
        (StopCalls, [build.trip(("a", 1, 2))] * 2, "predictions"),
        (PredictionHistory, [build.trip(("a", 1, 2))] * 2, "records"),
        (DutySessions, [build.vehicle(NOON), build.vehicle(NOON - 60)], "positions"),
    ],
)
@pytest.mark.parametrize("failing_move", [1, 3])
def test_retry_after_failed_file_move_does_not_double_count(
    spark, monkeypatch, kind, values, column, failing_move
):
    """The first move commits the update; the third happens when it is partially applied."""
    original_move_to = HadoopPath.move_to

    def move_or_fail(source, target):
        if next(move_counter) == failing_move:
            raise ConnectionError
        original_move_to(source, target)

    table = kind(spark)
    for offset, payload in enumerate(values):
        move_counter = count(1)
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(HadoopPath, "move_to", move_or_fail)
            load(spark, table, [payload], first_offset=offset)
        load(spark, table, [payload], first_offset=offset)
    load(spark, table, values[:1])
    assert to_sorted_tuples(table.read(), column) == [(2,)]


def test_load_rewrites_only_affected_partitions(spark, tmp_path):
    def list_result_files():
        return set(tmp_path.glob("results/*/*.parquet"))

    table = RoutePunctuality(spark, str(tmp_path))
    load(spark, table, [build.vehicle(NOON, dl=0), build.vehicle(NOON + 86_400, dl=0)])
    files_before = list_result_files()
    late_report = [build.vehicle(NOON + 1, dl=-200)]
    load(spark, table, late_report, first_offset=2)
    files_after = list_result_files()
    assert {path.parent.name for path in files_before ^ files_after} == {
        "event_day=2024-03-12"
    }

    load(spark, table, late_report, first_offset=2)
    assert list_result_files() == files_after
    assert to_sorted_tuples(
        spark.read.parquet(table.results.path), "event_day", "on_time", "late"
    ) == [
        (date(2024, 3, 12), 1, 1),
        (date(2024, 3, 13), 1, 0),
    ]


def test_late_arriving_duplicate_with_earlier_publish_time_retracts_warning(spark):
    table = LateEpisodes(spark)
    load(spark, table, [build.vehicle(dl=-400)], times=[NOON + 5])
    assert to_sorted_tuples(table.read(), "opened_at", "closed_at") == [(NOON, None)]
    load(
        spark, table, [build.vehicle(dl=0, oday="other")], times=[NOON], first_offset=1
    )
    assert to_sorted_tuples(table.read()) == []


def test_late_arriving_position_merges_sessions_across_midnight(spark):
    table = DutySessions(spark)
    midnight = NOON + 43_200
    load(
        spark,
        table,
        [build.vehicle(midnight - 599), build.vehicle(midnight + 599, route="B2")],
    )
    assert table.read().count() == 2
    load(spark, table, [build.vehicle(midnight)], first_offset=2)
    assert to_sorted_tuples(table.read()) == [
        (1, 7, midnight - 599, midnight + 599, 3, 2)
    ]


def test_missed_trip_warning_opens_after_deadline_and_is_retracted_by_late_data(spark):
    trip = {
        "trip_id": "t",
        "start_date": "20240312",
        "route_id": "B1",
        "start_time": "14:00:00",
    }
    table = MissedTrips(
        spark, build.table(spark, "timetable_trips", [{**trip, "direction_id": 0}])
    )
    steps = [
        (build.vehicle(NOON + 300, oday=None), []),
        (build.vehicle(NOON + 301, oday=None), [(None, "missing")]),
        (build.vehicle(NOON + 302), [(NOON + 302, "seen_late")]),
        (build.vehicle(NOON + 300, veh=8), []),
    ]
    for offset, (report, expected_warnings) in enumerate(steps):
        load(spark, table, [report], first_offset=offset)
        assert (
            to_sorted_tuples(table.read(), "first_seen", "status") == expected_warnings
        )


def test_running_stream_opens_then_closes_warning(spark, tmp_path):
    table = LateEpisodes(spark)
    stream = table.start(
        StoredTopics(build.write_tables(tmp_path)), interval="0 seconds"
    )
    try:
        for offset, (delay, closed_at) in enumerate([(-400, None), (0, NOON + 1)]):
            report = build.vehicle(NOON + offset, dl=delay)
            build.add_file(
                tmp_path, "vehicle_frames", build.records([report], first_offset=offset)
            )
            stream.processAllAvailable()
            assert to_sorted_tuples(table.read(), "opened_at", "closed_at") == [
                (NOON, closed_at)
            ]
    finally:
        stream.stop()
