"""Test the operators against brute-force implementations on random data with a skewed key."""

import math
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from linepulse.functions.geo import EARTH_RADIUS_M
from linepulse.operators import sequences, spatial
from linepulse.operators.joins import BROADCAST_BYTES, broadcast_if_small, interval_join
from linepulse.operators.percentiles import Distribution
from linepulse.operators.records import first_per_key, last_per_key
from linepulse.operators.sequences import SLICE_SECONDS
from linepulse.storage.scratch import create_local_df
from tests.compare import sort_rows, to_sorted_tuples

KEYS = ("hot",) * 6 + ("a", "b", "")
SERIES_SCHEMA = "key string, time long, value int"


@pytest.fixture(params=[1, 2])
def chance(request):
    return random.Random(request.param)


@pytest.fixture
def series(chance):
    """Rows unique by key and second, clustered at slice boundaries, with some slices empty."""
    key_times = {
        (
            chance.choice(KEYS),
            chance.choice((0, 1, 2, 5)) * SLICE_SECONDS + chance.randint(-60, 60),
        )
        for _ in range(400)
    }
    rows = [
        (*key_time, chance.choice((None, 0, 0, 0, 1, 7)))
        for key_time in sorted(key_times)
    ]
    return [*rows, ("lone", 3, 1)]


def group_rows_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_first_and_last_per_key_preserve_nulls(spark, series):
    df = create_local_df(spark, series, SERIES_SCHEMA)
    first_df = first_per_key(df, ["key"], ["time"], copies=F.count("*"))
    assert to_sorted_tuples(first_df) == [
        (*group[0], len(group)) for group in group_rows_by_key(series)
    ]
    last_df = last_per_key(df, ["key"], ["time"])
    assert to_sorted_tuples(last_df) == [
        group[-1] for group in group_rows_by_key(series)
    ]


def test_bounded_window_includes_rows_across_slice_boundaries(spark, series):
    def count_in_range(window):
        return {"seen": F.count("*").over(window.rangeBetween(-40, 25))}

    df = create_local_df(spark, series, SERIES_SCHEMA)
    result_df = sequences.with_bounded_window(
        df, ["key"], "time", count_in_range, back=40, ahead=25
    )
    assert to_sorted_tuples(result_df) == [
        (*row, sum(-40 <= other[1] - row[1] <= 25 for other in group))
        for group in group_rows_by_key(series)
        for row in group
    ]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_carry_across_empty_slices(spark, series, backwards):
    def sum_values(rows):
        values = [value for _, _, value in rows if value is not None]
        return sum(values) if values else None

    df = create_local_df(spark, series, SERIES_SCHEMA)
    result_df = sequences.with_running_aggregates(
        df, ["key"], "time", backwards, total=(F.sum, F.col("value"))
    )
    assert to_sorted_tuples(result_df) == [
        (*row, sum_values(group[index + 1 :] if backwards else group[:index]))
        for group in group_rows_by_key(series)
        for index, row in enumerate(group)
    ]


@pytest.mark.parametrize("by_rank", [False, True])
def test_sessionize_is_independent_of_slicing_strategy(spark, series, by_rank):
    df = create_local_df(spark, series, SERIES_SCHEMA)
    sessions_df = sequences.sessionize(
        df,
        ["key"],
        ["time", "value"],
        lambda prev, curr: prev["value"].eqNullSafe(curr["value"]),
        sequences.make_range_slicer(df, "time") if by_rank else sequences.clock_slices,
        total=(F.sum, F.col("time")),
    )
    expected = []
    for group in group_rows_by_key(series):
        sessions = [
            [row[1] for row in session]
            for _, session in groupby(group, key=lambda row: row[2])
        ]
        for prev_times, times, next_times in zip(
            [[None], *sessions], sessions, [*sessions[1:], [None]]
        ):
            boundaries = (times[0], times[-1], prev_times[-1], next_times[0])
            expected.append((group[0][0], *boundaries, len(times), sum(times)))
    boundaries = (
        F.col(f"{name}.time").alias(name)
        for name in ("first", "last", "before", "after")
    )
    assert (
        to_sorted_tuples(sessions_df.select("key", *boundaries, "size", "total"))
        == expected
    )


def test_range_slicer_balances_rows_in_a_narrow_time_range(spark):
    df = spark.range(20_000).select((F.col("id") / 1e6).alias("time"))
    slicer = sequences.make_range_slicer(df, "time")
    slice_sizes = to_sorted_tuples(df.groupBy(slicer(F.col("time"))).count(), "count")
    assert max(slice_sizes)[0] < 20_000 / 4


@pytest.fixture
def periods(chance, series):
    """Intervals bounded by row timestamps, including zero-length, reversed and duplicate ones."""
    times = [time for _, time, _ in series]
    intervals = [(chance.choice(KEYS), *chance.choices(times, k=2)) for _ in range(60)]
    return [*intervals, *intervals[:5], ("hot", times[0], times[0])]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_bounds_are_inclusive(spark, series, periods, how):
    intervals = [(*period, interval_id) for interval_id, period in enumerate(periods)]
    intervals_df = create_local_df(
        spark, intervals, "key string, since long, until long, number int"
    )
    joined_df = interval_join(
        create_local_df(spark, series, SERIES_SCHEMA),
        intervals_df,
        ["key"],
        "time",
        how,
    )

    def find_matching_ids(key, time, _):
        matches = [
            n
            for other_key, since, until, n in intervals
            if other_key == key and since <= time <= until
        ]
        return matches or [None] * (how == "left")

    assert to_sorted_tuples(joined_df) == sort_rows(
        (*row, n) for row in series for n in find_matching_ids(*row)
    )


def test_overlap_count_equals_number_of_active_intervals(spark, series, periods):
    periods = [period for period in periods if period[1] <= period[2]] + [
        ("a", 0, None)
    ]
    deltas_df = sequences.compute_overlap_deltas(
        create_local_df(spark, periods, "key string, start long, end long"), ["key"]
    )
    result_df = sequences.with_overlap_count(
        create_local_df(spark, series, SERIES_SCHEMA), deltas_df, ["key"], "time"
    )

    def count_active(key, time, _):
        end_times = [
            end
            for other_key, start, end in periods
            if other_key == key and start <= time
        ]
        return sum(end is None or time < end for end in end_times)

    assert to_sorted_tuples(result_df) == [(*row, count_active(*row)) for row in series]


def test_distribution_computes_exact_percentiles(spark, chance):
    rows = [
        (chance.choice(KEYS), chance.choice((None, *range(-20, 50))))
        for _ in range(300)
    ]
    rows = sorted([*rows, ("lone", 4)], key=lambda row: row[0])
    distribution = Distribution(
        create_local_df(spark, rows, "key string, value int"), ["key"], "value"
    )
    percents = (1, 50, 90, 100)
    summary_df = distribution.summarize(
        rows=distribution.count(),
        mean=distribution.mean(),
        stddev=distribution.stddev(),
        **{f"p{percent}": distribution.percentile(percent) for percent in percents},
    )
    for row, group in zip(
        to_sorted_tuples(summary_df), group_rows_by_key(rows), strict=True
    ):
        values = sorted(value for _, value in group if value is not None)
        stddev = statistics.stdev(values) if len(values) > 1 else None
        percentiles = (
            values[math.ceil(len(values) * percent / 100) - 1] for percent in percents
        )
        assert row[1:] == pytest.approx(
            (len(group), statistics.mean(values), stddev, *percentiles)
        )


def test_broadcast_hint_is_added_only_to_small_dataframes(spark):
    small_df = spark.range(10)
    many_rows_df = spark.range(BROADCAST_BYTES // 8)
    long_text = F.repeat(F.col("id").cast("string"), BROADCAST_BYTES // 8)
    assert broadcast_if_small(small_df) is not small_df
    for large_df in (
        many_rows_df,
        small_df.withColumn("a", long_text),
        small_df.withColumn("a", F.array(long_text)),
    ):
        assert broadcast_if_small(large_df) is large_df


def great_circle_distance_m(a, b):
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def random_point(chance, max_offset_deg):
    """Return a random point near the default region, the antimeridian, the equator or a pole."""
    centre = chance.choice(((60, 24), (60, 24), (-17, 180), (0, -2), (90, 0)))
    latitude, longitude = (
        value + chance.uniform(-max_offset_deg, max_offset_deg) for value in centre
    )
    return 90 - abs(90 - latitude), (longitude + 180) % 360 - 180


def test_finds_nearest_place_within_radius_worldwide(spark, chance):
    points, places = (
        [(n, *random_point(chance, 0.006)) for n in range(size)] for size in (300, 80)
    )
    result_df = spatial.find_nearest_within_radius(
        create_local_df(spark, points, "point int, latitude double, longitude double"),
        ["point"],
        create_local_df(spark, places, "place int, latitude double, longitude double"),
        radius_m=150,
    )
    nearest = [
        min((great_circle_distance_m(point[1:], p[1:]), p[0]) for p in places)
        for point in points
    ]
    expected = [place if distance <= 150 else None for distance, place in nearest]
    assert to_sorted_tuples(result_df, "point", "place") == list(enumerate(expected))
    assert 30 < expected.count(None) < 270


@pytest.mark.parametrize("degrees", [0.05, 5])
def test_joins_nearest_recent_reading_at_any_distance(spark, chance, degrees):
    sites = [random_point(chance, degrees) for _ in range(40)]
    readings = [
        (n, chance.randrange(0, 9000, 50), *chance.choice(sites)) for n in range(120)
    ]
    points = [
        (n, chance.randrange(-50, 11_000, 25), *random_point(chance, degrees))
        for n in range(400)
    ]
    coordinate_schema = "latitude double, longitude double"
    joined_df = spatial.join_nearest_recent_reading(
        create_local_df(
            spark,
            [*points, (400, 500, 0.0, 0.0)],
            f"point int, time long, {coordinate_schema}",
        ),
        "time",
        create_local_df(
            spark, readings, f"reading int, read_at long, {coordinate_schema}"
        ),
        "read_at",
        max_age=1500,
    )

    def expected_reading_id(time, *point):
        recent = (reading for reading in readings if time - 1500 <= reading[1] <= time)
        return min(
            ((great_circle_distance_m(point, r[2:]), -r[1], r[0]) for r in recent),
            default=[None],
        )[-1]

    expected = [(point_id, expected_reading_id(*point)) for point_id, *point in points]
    assert to_sorted_tuples(joined_df, "point", "reading") == [*expected, (400, None)]


@pytest.mark.parametrize("max_age", [0, 40, 599, 700])
def test_distance_ties_are_broken_by_latest_time_then_lowest_id(spark, chance, max_age):
    sites = [(0.0, 10.25), (0.0, 9.75), (0.25, 10.0), (-0.25, 10.0)]
    times = [
        start + offset
        for start in (0, 600, 2400, 3000, 4800)
        for offset in (-1, 0, 1, 40, 300)
    ]
    readings = [(n, chance.choice(times), *chance.choice(sites)) for n in range(40)]
    boundary_times = [
        time + offset for time in times for offset in (-1, 0, max_age, max_age + 1)
    ]
    # Each point is equidistant from all four sites and is duplicated.
    points = 2 * [
        (n, time, 0.0, 10.0) for n, time in enumerate([*boundary_times, None])
    ]
    coordinate_schema = "latitude double, longitude double"
    joined_df = spatial.join_nearest_recent_reading(
        create_local_df(spark, points, f"point int, time long, {coordinate_schema}"),
        "time",
        create_local_df(
            spark, readings, f"reading int, read_at long, {coordinate_schema}"
        ),
        "read_at",
        max_age,
    )

    def expected_reading_id(time):
        recent = (
            r for r in readings if time is not None and time - max_age <= r[1] <= time
        )
        return min(((-r[1], r[0]) for r in recent), default=[None])[-1]

    expected = sorted(
        (point_id, expected_reading_id(time)) for point_id, time, *_ in points
    )
    assert to_sorted_tuples(joined_df, "point", "reading") == expected
