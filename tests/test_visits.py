"""Test the shuffle volume and edge-case handling of observed stop visits."""

import random
import re

import pytest

from linepulse.functions.geo import distance_m
from linepulse.operators import spatial
from linepulse.plans.timetable.visits import observed_stop_visits
from linepulse.storage.scratch import create_local_df
from tests import build
from tests.build import NOON
from tests.compare import to_sorted_tuples
from tests.test_by_hand import LOOP_TIMETABLE, planned_trip, stop_times
from tests.test_history import count_shuffled_rows
from tests.test_task_memory import event_log


def test_distant_positions_are_shuffled_once_and_stop_calls_do_not_fan_out(
    spark, tmp_path
):
    stops = [
        {"stop_id": f"s{n}", "stop_lat": 60 + n / 100, "stop_lon": 25.0}
        for n in range(20)
    ]
    stop_calls = [(stop["stop_id"], "14:00:00") for stop in stops]
    reports = [
        build.vehicle(NOON + offset, lat=60.0, long=25.1 if offset else 25.0)
        for offset in range(2000)
    ]
    data_dir = build.write_tables(
        tmp_path / "data",
        vehicle_frames=build.records(reports),
        timetable_trips=[planned_trip(key, route_id=f"B{key}") for key in range(50)],
        timetable_stop_times=[
            row for key in range(50) for row in stop_times(*stop_calls, key=key)
        ],
        transit_stops=stops,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with event_log(spark, tmp_path) as log_path:
        visits = to_sorted_tuples(observed_stop_visits(session, data_dir), "positions")
    assert visits == [(0,)] * 19 + [(1,)]
    assert count_shuffled_rows(log_path) < len(reports) + 4 * 50 * len(stop_calls)


def test_large_timetable_is_scanned_once(spark, awkward_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    visits_df = observed_stop_visits(session, awkward_dir)
    assert visits_df.toArrow().num_rows
    visits_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*stop_sequence", plan)) == 1


def test_handles_nulls_duplicates_and_runs_without_visits(spark, tmp_path):
    # Synthetic reports: a visit that spans two time slices, then runs that reach no stop.
    reports = [
        build.vehicle(NOON - 1, lat=60.0, long=25.0, drst=1),
        build.vehicle(NOON, lat=60.0, long=25.0),
        build.vehicle(NOON + 1, lat=60.0, long=25.0, route=None),
        build.vehicle(veh=8, lat=61.0, long=25.0),
        build.vehicle(veh=8, lat=60.0, long=25.0),
        build.vehicle(veh=9),
        build.vehicle(veh=None, lat=60.0, long=25.0),
        None,
    ]
    stop_calls = stop_times(
        *((stop, "14:00:00") for stop in ("a", None, "", "unlocated"))
    )
    data_dir = build.write_tables(
        tmp_path,
        vehicle_frames=build.records(reports) * 2,
        timetable_trips=[planned_trip()] * 2,
        timetable_stop_times=[*stop_calls, stop_calls[0]],
        transit_stops=[*LOOP_TIMETABLE["transit_stops"] * 2, {"stop_id": "unlocated"}],
    )
    columns = (
        "vehicle_id",
        "stop_sequence",
        "positions",
        "reached_at",
        "left_at",
        "doors_opened",
    )
    unvisited = [(7, 3), (8, 0), (8, 0), (8, 3), (9, 0), (9, 0), (9, 3)]
    assert to_sorted_tuples(observed_stop_visits(spark, data_dir), *columns) == [
        *[(7, 0, 2, NOON - 1, NOON, True)] * 2,
        *((*stop_call, 0, None, None, False) for stop_call in unvisited),
    ]


@pytest.mark.parametrize("few_places", [True, False])
def test_radius_join_finds_pairs_across_grid_cell_boundaries(
    spark, monkeypatch, few_places
):
    rng = random.Random(1)

    def make_random_points(id_col):
        rows = [
            (n, rng.uniform(-2e-3, 2e-3), rng.uniform(-2e-3, 2e-3)) for n in range(40)
        ]
        return create_local_df(
            spark, rows, f"{id_col} int, latitude double, longitude double"
        )

    if not few_places:
        monkeypatch.setattr(spatial, "BROADCAST_BYTES", 0)
    points_df = make_random_points("point")
    places_df = make_random_points("place")
    all_pairs_df = points_df.crossJoin(places_df.toDF("place", "lat", "lon"))
    within_radius_df = all_pairs_df.filter(
        distance_m(*spatial.COORDINATE_COLUMNS, "lat", "lon") <= 50
    )
    expected = to_sorted_tuples(within_radius_df, "point", "place")
    filtered_df = spatial.prefilter_points_by_radius(points_df, places_df, 50)
    assert (
        to_sorted_tuples(
            spatial.join_within_radius(filtered_df, places_df, [], 50), "point", "place"
        )
        == expected
    )
    assert filtered_df.count() == (
        len({point for point, _ in expected}) if few_places else 40
    )
