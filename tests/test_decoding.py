"""Tests for JSON decoding and feed flattening. The corrupted values are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from linepulse.feeds import alerts, combined, trips, vehicles, weather
from linepulse.functions.json_text import starts_with_json_object, decode
from linepulse.functions.times import format_local_time, service_day, format_utc_time
from linepulse.plans.quality.drift import find_unknown_keys
from tests import build
from tests.compare import assert_same_rows, to_dicts, to_sorted_tuples

FIELDS = {
    "count": "int",
    "time": "bigint",
    "ratio": "double",
    "label": "string",
    "inner": "struct<x: int>",
    "items": "array<struct<x: int>>",
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{bad",
    b"5",
    b"[]",
    b"{}",
    b"null",
    b'[{"count": 1}]',
]


def decoded(spark, text):
    row = to_dicts(spark.range(1).select(decode(F.lit(text), FIELDS).alias("value")))[
        0
    ]["value"]
    return {name: value for name, value in (row or {}).items() if value is not None}


def evaluate(spark, column):
    return to_sorted_tuples(spark.range(1).select(column))[0][0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"count": 1, "unknown": [2]} trailing text', {"count": 1}),
        ('{"COUNT": 1}', {}),
        ('{"count": "7", "time": 3}', {"time": 3}),
        ('{"count": 1.5, "time": 1.0, "ratio": "1.5", "label": ""}', {"label": ""}),
        ('{"count": 2147483648, "time": 2147483648}', {"time": 2147483648}),
        ('{"time": true, "ratio": 1}', {"ratio": 1.0}),
        ('{"ratio": "Infinity"}', {"ratio": math.inf}),
        ('{"label": 7}', {"label": "7"}),
        ('{"label": {"z": true}}', {"label": '{"z":true}'}),
        ('{"inner": [1], "count": 2}', {"count": 2}),
        (
            '{"items": [null, {"x": "a"}, {"x": 1}]}',
            {"items": [None, {"x": None}, {"x": 1}]},
        ),
        ('{"items": [{"x": 1}, 5], "count": 2}', {"count": 2}),
        ('{"items": {"x": 1}, "count": 2}', {"count": 2}),
        ('{"count": 1, "time": 2', {}),
        ('{"count": 1, "inner": {"x": tru}, "time": 2}', {}),
        ('{"count": 1, "inner": {"x": 01}, "time": 2}', {}),
    ],
)
def test_type_mismatch_nulls_one_field_and_syntax_error_nulls_all(
    spark, text, expected
):
    assert decoded(spark, text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [(" {} x", True), ('{"a": 1', False), ("[{}]", False), (" ", False)],
)
def test_starts_with_json_object(spark, text, expected):
    assert evaluate(spark, starts_with_json_object(F.lit(text))) is expected


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        (0, "1970-01-01 00:00:00"),
        (-1, "1969-12-31 23:59:59"),
        (1_710_037_800, "2024-03-10 02:30:00"),
        (1_700_000_000_000, "+55840-11-08 22:13:20"),
        (1_700_000_000 + 10**5 * 146_097 * 86_400, "+40002023-11-14 22:13:20"),
        (2**63 - 1, "+292277026596-12-04 15:30:07"),
        (-(2**63), "-292277022657-01-27 08:29:52"),
        (None, None),
    ],
)
def test_format_utc_time_ignores_session_timezone_and_never_overflows(
    spark, seconds, expected
):
    assert evaluate(spark, format_utc_time(F.lit(seconds))) == expected


def test_format_local_time_handles_dst_transition(spark):
    dst_start = 1_711_846_800
    formatted = F.array(
        format_local_time(F.lit(dst_start - 1)), format_local_time(F.lit(dst_start))
    )
    assert evaluate(spark, formatted) == ["2024-03-31 02:59:59", "2024-03-31 04:00:00"]


def test_service_day_parses_only_valid_dates(spark):
    texts = ["20240312", "2024-03-12", "20240231", "2024031", "../etc"]
    days = evaluate(
        spark, F.array(*(service_day(F.lit(text)).cast("string") for text in texts))
    )
    assert days == ["2024-03-12", "2024-03-12", None, None, None]


def test_malformed_records_become_null_rows_or_are_dropped_by_explode(spark):
    frames = build.frames_df(spark, MALFORMED_PAYLOADS)
    assert to_sorted_tuples(vehicles.flatten(frames)) == [(None,) * 21] * len(
        MALFORMED_PAYLOADS
    )
    assert to_sorted_tuples(weather.flatten(frames)) == [(None,) * 15] * len(
        MALFORMED_PAYLOADS
    )
    assert trips.flatten(frames).isEmpty()
    assert alerts.flatten(frames).isEmpty()


def test_vehicle_report_decodes_with_any_stop_field_type(spark):
    payloads = [
        build.vehicle(stop=stop, spd=1.5) for stop in (1234, "x", None, {"a": []})
    ]
    assert (
        to_sorted_tuples(vehicles.flatten(build.frames_df(spark, payloads)), "speed")
        == [(1.5,)] * 4
    )


def test_nested_values_do_not_affect_unknown_key_detection(spark):
    frames = build.frames_df(
        spark, [build.vehicle(stop={"id": 1}, cars=[{"no": 1}], wifi=None)]
    )
    unknown_keys = to_sorted_tuples(
        find_unknown_keys({"vehicle_frames": frames}), "key_path"
    )
    assert unknown_keys == [("VP.cars",), ("VP.wifi",)]


def test_object_and_string_messages_decode_identically(spark):
    as_text = build.vehicle(desi="550")
    as_object = {"message": json.loads(as_text["message"])}
    first, second = to_sorted_tuples(
        vehicles.flatten(build.frames_df(spark, [as_text, as_object]))
    )
    assert first == second
    assert first[0] == "550"


def test_trips_use_placeholder_only_for_nulls(spark):
    update = build.trip(("", 0, 1_700_000_000), route_id=None)
    update["stop_time_updates"].append(None)
    trip_fields = ("t", "N/A", "14:00:00", "20240312")
    assert to_sorted_tuples(trips.flatten(build.frames_df(spark, [update]))) == [
        (*trip_fields, "", "1970-01-01 00:00:00", "2023-11-14 22:13:20"),
        (*trip_fields, "N/A", "N/A", "N/A"),
    ]


def test_alerts_explode_to_cross_product_of_periods_and_entities(spark):
    payload = build.alert(
        [(0, None), (60, 120)], [("B1", None), ("", "s1")], header_text=None
    )
    alerts_df = alerts.flatten(build.frames_df(spark, [payload]))
    assert to_sorted_tuples(
        alerts_df, "active_start", "active_end", "route_id", "stop_id", "header_text"
    ) == [
        ("1970-01-01 00:00:00", None, "", "s1", "No Header"),
        ("1970-01-01 00:00:00", None, "B1", "N/A", "No Header"),
        ("1970-01-01 00:01:00", "1970-01-01 00:02:00", "", "s1", "No Header"),
        ("1970-01-01 00:01:00", "1970-01-01 00:02:00", "B1", "N/A", "No Header"),
    ]


def test_outer_flatten_keeps_records_with_empty_arrays(spark):
    assert to_sorted_tuples(
        trips.flatten(build.frames_df(spark, [build.trip()]), outer=True), "Stop ID"
    ) == [("N/A",)]
    no_period_df = build.frames_df(spark, [build.alert([], [("B1", "")])])
    assert alerts.flatten(no_period_df).isEmpty()
    assert to_sorted_tuples(
        alerts.flatten(no_period_df, outer=True), "active_start", "route_id"
    ) == [(None, "B1")]


def test_weather_uses_first_condition_if_present(spark):
    condition_lists = ([], None, [None], [{"main": "Rain"}, {"main": "Mist"}])
    frames = build.frames_df(
        spark, [{"weather": conditions, "dt": 5} for conditions in condition_lists]
    )
    assert to_sorted_tuples(weather.flatten(frames), "weather_main", "timestamp") == [
        *[(None, 5)] * 3,
        ("Rain", 5),
    ]


def test_combined_feed_equals_union_by_name_of_topics(spark, awkward_dir):
    frames = spark.read.parquet(
        f"{awkward_dir}/weather_frames.parquet", f"{awkward_dir}/vehicle_frames.parquet"
    )
    weather_df = weather.flatten(frames.filter("topic = 'weather-data'"))
    expected_df = weather_df.withColumn(
        "timestamp", F.col("timestamp").cast("string")
    ).unionByName(
        vehicles.flatten(frames.filter("topic = 'mqtt-data'")), allowMissingColumns=True
    )
    assert_same_rows(combined.flatten(frames), expected_df)


def test_positions_keep_earliest_published_report_per_second(spark):
    payloads = [
        build.vehicle(dl=-5),
        build.vehicle(dl=-2147483648, route=""),
        build.vehicle(10**12),
    ]
    frames = build.frames_df(spark, payloads, times=[20, 10, 5])
    actual = to_sorted_tuples(
        vehicles.positions(frames, "lateness", "route_id"), "lateness", "route_id"
    )
    assert actual == [(2147483648, None)]


def test_predictions_keep_last_timed_entry_for_duplicate_stops(spark):
    loop_trip = build.trip(
        ("a", 10, 20), ("b", 0, 30), ("a", 40, 0), ("a", 0, 0), ("", 50, 60)
    )
    predictions_df = trips.predictions(build.frames_df(spark, [loop_trip]))
    expected = [("a", 40, 40), ("b", 30, 30)]
    assert (
        to_sorted_tuples(predictions_df, "stop_id", "arrival_time", "departure_time")
        == expected
    )
