"""Boundary tests for the analysis queries, using small inputs and hand-computed results."""

from datetime import date

import pytest

from linepulse.catalog import all_queries
from linepulse.functions.geo import METRES_PER_DEGREE
from tests import build
from tests.build import NOON
from tests.compare import to_sorted_tuples

QUERIES = all_queries()
MIDNIGHT = NOON + 43_200


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, build.write_tables(tmp_path / query_name, **tables)
    )


def test_outages_include_leading_and_ongoing_gaps(run):
    outages_df = run(
        "feed_outages",
        trip_frames=build.records(
            [None] * 5, "trip-updates", [100, 999, 1800, 2600, 3000]
        ),
        vehicle_frames=build.records([None] * 2, "mqtt-data", [100, 1000]),
        weather_frames=build.records([None], "weather-data", [2101]),
    )
    assert to_sorted_tuples(outages_df) == [
        ("mqtt-data", 100, 1000, 900),
        ("mqtt-data", 1000, None, 2000),
        ("service-alerts", 100, None, 2900),
        ("weather-data", 100, 2101, 2001),
    ]


def test_poll_is_unchanged_only_if_it_matches_last_successful_poll_of_same_source(run):
    def make_poll(poll_id, timestamp, body, status=200, **fields):
        response = {"http_status": status, "body": body}
        return {
            "poll_id": poll_id,
            "fetched_at": build.utc_datetime(timestamp),
            **response,
            **fields,
        }

    responses = [(-4, b"A"), (-3, b"B"), (-2, b"A"), (-1, b"busy", 503), (0, b"A")]
    health_df = run(
        "poll_health",
        feed_polls=[
            make_poll(offset, MIDNIGHT + offset, *response, feed="trip-updates")
            for offset, *response in responses
        ],
        weather_polls=[
            make_poll(n, NOON + n, "{}", lat=60.0 + n, lon=25.0) for n in range(3)
        ],
    )
    assert to_sorted_tuples(health_df, "feed", "fetch_day", "refused", "unchanged") == [
        ("trip-updates", date(2024, 3, 12), 1, 0),
        ("trip-updates", date(2024, 3, 13), 0, 1),
        ("weather-data", date(2024, 3, 12), 0, 0),
    ]


def test_run_without_gps_fixes_adds_hours_without_lowering_speed(run):
    gps_fixes = [(0, 60.0), (600, 60 + 5_000 / METRES_PER_DEGREE)]
    reports = [
        build.vehicle(NOON + offset, lat=lat, long=25.0) for offset, lat in gps_fixes
    ]
    reports += [build.vehicle(NOON + offset, veh=8) for offset, _ in gps_fixes]
    daily_df = run("service_delivered_daily", vehicle_frames=build.records(reports))
    [totals] = to_sorted_tuples(
        daily_df, "vehicle_km", "vehicle_hours", "commercial_speed"
    )
    assert totals == pytest.approx((5, 1 / 3, 30))


def test_predicted_travel_time_comes_from_a_single_snapshot(run):
    snapshots = [
        build.trip(("a", 100, 100)),
        build.trip(("a", 700, 700), ("b", 820, 820), ("c", 900, 900)),
        build.trip(("b", 820, 820), ("c", 930, 930)),
        build.trip(("d", 999, 999)),
    ]
    link_delays_df = run("link_delay_buildup", trip_frames=build.records(snapshots))
    assert to_sorted_tuples(
        link_delays_df, "from_station", "to_station", "mean_lost"
    ) == [("a", "b", 0), ("b", "c", 30)]


def test_two_hour_delay_is_fully_attributed(run):
    reports = [
        build.vehicle(NOON - 18_000 + offset, veh=vehicle_number, dl=-delay)
        for vehicle_number in range(10)
        for offset, delay in ((0, 0), (18_000, 7_200))
    ]
    causes_df = run("lateness_cause_attribution", vehicle_frames=build.records(reports))
    assert dict(to_sorted_tuples(causes_df, "cause", "seconds"))[
        "tight_timetable"
    ] == pytest.approx(7_200, abs=1)


def test_alert_period_includes_start_and_excludes_end(run):
    stops = [
        (stop, NOON + offset, NOON + offset)
        for stop, offset in zip("abcd", (-1, 0, 599, 600))
    ]
    affected_df = run(
        "alert_affected_calls",
        trip_frames=build.records(
            [build.trip(*stops), build.trip(*stops, trip_id="u", route_id="B2")]
        ),
        alert_frames=build.records([build.alert([(NOON, NOON + 600)], [("B1", "")])]),
    )
    assert to_sorted_tuples(affected_df, "trip_id", "stop_id") == [
        ("t", "b"),
        ("t", "c"),
    ]


def test_bus_is_just_missed_when_transfer_time_is_under_two_minutes(run):
    gaps = (-301, -300, 119, 120, 3600, 3601)
    train = build.trip(("from", 0, NOON - 600), ("hub", 0, NOON), route_id="train")
    buses = [
        build.trip(
            ("hub", 0, NOON + gap),
            ("to", 0, MIDNIGHT),
            trip_id=str(gap),
            route_id=str(gap),
        )
        for gap in gaps
    ]
    modes = {"train": "train", **{str(gap): "bus" for gap in gaps}}
    connections_df = run(
        "train_bus_connections",
        trip_frames=build.records([train, *buses]),
        transit_routes=[
            {"route_id": route_id, "transport_mode": mode}
            for route_id, mode in modes.items()
        ],
    )
    assert to_sorted_tuples(
        connections_df, "bus_route", "wait_seconds", "just_missed"
    ) == [
        ("-300", None, True),
        ("119", None, True),
        ("120", 120, False),
        ("3600", 3600, False),
    ]


def test_headways_exclude_gaps_over_one_hour(run):
    departure_offsets = (0, 0, 119, 239, 3839, 7440)
    trips = [
        build.trip(("a", 0, NOON + offset), trip_id=str(n))
        for n, offset in enumerate(departure_offsets)
    ]
    [row] = to_sorted_tuples(run("stop_headways", trip_frames=build.records(trips * 2)))
    expected_wait = (119**2 + 120**2 + 3600**2) / (2 * 3839)
    assert row == ("B1", "a", 4, 3839 / 4, 3600, 2, pytest.approx(expected_wait))


def planned_trip(key=1, **fields):
    """Build the timetable row for the trip in `build.trip` and `build.vehicle`, starting at NOON."""
    defaults = {
        "trip_id": "t",
        "start_date": "20240312",
        "route_id": "B1",
        "start_time": "14:00:00",
    }
    return {"trip_key": key, "direction_id": 0, **defaults, **fields}


def stop_times(*calls, key=1):
    columns = ("stop_id", "arrival_time", "departure_time")
    return [
        {"trip_key": key, "stop_sequence": n, **dict(zip(columns, call))}
        for n, call in enumerate(calls)
    ]


LOOP_TIMETABLE = {
    "timetable_trips": [planned_trip()],
    "timetable_stop_times": stop_times(
        ("a", "14:00:00"), ("b", "14:05:00"), ("a", "14:10:00")
    ),
    "transit_stops": [
        {"stop_id": "a", "stop_lat": 60.0, "stop_lon": 25.0},
        {"stop_id": "b", "stop_lat": 60.1, "stop_lon": 25.0},
    ],
}


def test_timetable_times_are_relative_to_noon_minus_12_hours_on_dst_change(run):
    # 2024-03-31 12:00 in Helsinki is 09:00 UTC.
    service_day_start = 1_711_875_600 - 43_200
    calls = [
        ("a", "1:00:00", ""),
        ("x", None, "25:00:00"),
        ("b", "24:59:59"),
        ("a", " 2:00:00"),
        ("b", "24:59:59"),
    ]
    timetable_df = run(
        "timetable_load",
        timetable_trips=[
            planned_trip(start_date="20240331"),
            planned_trip(2, start_date="20230229"),
        ],
        timetable_stop_times=stop_times(*calls) + stop_times(("a", "1:00:00"), key=2),
        transit_stops=LOOP_TIMETABLE["transit_stops"],
    )
    assert to_sorted_tuples(
        timetable_df, "trip_key", "stop_sequence", "scheduled_departure", "fault"
    ) == [
        (1, 0, service_day_start + 3_600, None),
        (1, 1, service_day_start + 90_000, "unknown_stop"),
        (1, 2, service_day_start + 89_999, "backwards"),
        (1, 3, None, "no_time"),
        (1, 4, service_day_start + 89_999, None),
        (2, 0, None, "no_trip"),
    ]


def test_reported_call_matches_last_visit_on_loop_route(run):
    trip_update = build.trip(
        ("b", 0, NOON + 240), ("a", 0, NOON + 781), ("z", 0, NOON + 900)
    )
    adherence_df = run(
        "timetable_adherence",
        trip_frames=build.records([trip_update] * 2),
        **LOOP_TIMETABLE,
    )
    assert to_sorted_tuples(
        adherence_df, "stop_id", "visit_no", "departure_delay", "status"
    ) == [
        ("a", 1, None, "stop_unreported"),
        ("a", 2, 181, "late"),
        ("b", 1, -60, "on_time"),
        ("z", 0, None, "unscheduled"),
    ]


def test_position_on_loop_route_matches_visit_with_nearest_scheduled_time(run):
    positions = [
        (300, 60.0, 0),
        (301, 60 + 49 / METRES_PER_DEGREE, 1),
        (400, 60.1 + 51 / METRES_PER_DEGREE, 1),
    ]
    reports = [
        build.vehicle(NOON + offset, lat=lat, long=25.0, drst=door_status)
        for offset, lat, door_status in positions
    ]
    visits_df = run(
        "observed_stop_visits",
        vehicle_frames=build.records(reports * 2),
        **LOOP_TIMETABLE,
    )
    assert to_sorted_tuples(
        visits_df, "stop_sequence", "positions", "arrival_delay", "doors_opened"
    ) == [
        (0, 1, 300, False),
        (1, 0, None, False),
        (2, 1, -299, True),
    ]
