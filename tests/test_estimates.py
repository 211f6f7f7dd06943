"""Tests that sketch-based approximations stay within their error bounds."""

import math

import pytest

from linepulse.feeds import vehicles
from linepulse.plans.fleet.punctuality import lateness_percentiles_approx
from linepulse.plans.fleet.size import (
    daily_sketches,
    rolling_fleet_approx,
    rolling_weekly_fleet_size,
)
from linepulse.storage.scratch import materialize
from tests import build
from tests.compare import run_statement, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    data_dirs = {
        "sample": f"{data_root}/sf0.1",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_approx_percentiles_are_within_half_percent_rank_error(spark, data_dir):
    lateness_by_route = dict(
        to_sorted_tuples(run_statement(data_dir, "sorted_route_lateness"))
    )
    rows = to_sorted_tuples(lateness_percentiles_approx(spark, data_dir))
    assert [row[0] for row in rows] == list(lateness_by_route)
    for route, count, min_lateness, max_lateness, *estimates in rows:
        values = lateness_by_route[route]
        assert (count, min_lateness, max_lateness) == (
            len(values),
            values[0],
            values[-1],
        )
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((50, 90, 99), estimates):
            min_rank, max_rank = (
                math.ceil(count * (percentile + margin) / 100) for margin in (-0.5, 0.5)
            )
            assert estimate in values[max(min_rank - 2, 0) : max_rank + 1]


def test_approx_rolling_counts_are_within_tolerance(spark, data_dir):
    exact_rows = to_sorted_tuples(run_statement(data_dir, "rolling_fleet_exact"))
    approx_rows = to_sorted_tuples(rolling_fleet_approx(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_large_fleet_sketches_stay_small_and_count_distinct_vehicles_per_week(spark):
    reports = [
        build.vehicle(build.NOON + day * 86_400, veh=vehicle_id, route=None)
        for day in (0, 6, 7)
        for vehicle_id in range(day * 2000, day * 2000 + 20_000)
    ]
    positions = vehicles.positions(
        build.frames_df(spark, reports), *vehicles.SERVICE_KEY
    )
    sketches = materialize(daily_sketches(positions))
    assert (
        max(len(sketch) for (sketch,) in to_sorted_tuples(sketches, "vehicles"))
        < 17 * 1024
    )
    weekly_counts = to_sorted_tuples(
        rolling_weekly_fleet_size(sketches), "event_day", "vehicles_7d", "runs_7d"
    )
    assert [row[1] for row in weekly_counts] == pytest.approx(
        [20_000, 32_000, 22_000], rel=0.05
    )
    assert [row[2] for row in weekly_counts] == [0, 0, 0]
