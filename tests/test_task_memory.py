"""Test peak task memory of the weather joins on data with many vehicles and many readings."""

import json
from contextlib import contextmanager
from itertools import product

import pytest
from pyspark.sql import functions as F

from linepulse.catalog import all_queries
from linepulse.functions.times import DAY
from linepulse.models.forecast import backtest
from linepulse.models.run_outlook import predict_incident_risk
from linepulse.operators.sequences import sessionize
from linepulse.operators.spatial import join_nearest_recent_reading
from tests import build

QUERIES = all_queries()
START = build.NOON + 21 * DAY

# Replicating all 9,000 readings for each of the 1,600 vehicles takes about twice this, or more.
MAX_TASK_MEMORY_BYTES = 400 * 2**20

EXPECTED_ROW_COUNTS = {
    "late_run_classifier": 1600,
    "vehicle_weather_asof": 4803,
    "lateness_forecast": 3200,
    "lateness_forecast_backtest": 1,
    "incident_risk": 1600,
    "lateness_cause_attribution": 6,
    "lateness_by_weather": 2,
}


def make_coordinate_grid(points_per_side):
    offsets = [
        1.9 * (index + 0.5) / points_per_side for index in range(points_per_side)
    ]
    return [
        (60 + lat_offset, 24 + lon_offset)
        for lat_offset, lon_offset in product(offsets, offsets)
    ]


def write_dense_dataset(folder, first_reading_time):
    """Write synthetic data: 1,600 concurrent runs, one run weeks earlier and 100 weather sites."""
    runs = [
        (build.NOON, 60.5, 24.5),
        *((START, *point) for point in make_coordinate_grid(40)),
    ]
    reports = [
        build.vehicle(
            start + seconds, veh=vehicle_id, lat=lat, long=lon, dl=-seconds, spd=5.0
        )
        for vehicle_id, (start, lat, lon) in enumerate(runs)
        for seconds in (0, 300, 600)
    ]
    documents = [
        {
            "id": site_id,
            "dt": time,
            "coord": {"lat": lat, "lon": lon},
            "weather": [{"main": "Rain"}],
        }
        for site_id, (lat, lon) in enumerate(make_coordinate_grid(10))
        for time in range(first_reading_time, first_reading_time + 540, 6)
    ]
    return build.write_tables(
        folder,
        vehicle_frames=build.records(reports),
        weather_frames=build.records(documents),
    )


@pytest.fixture(scope="module")
def dense_dir(spark, tmp_path_factory):
    return write_dense_dataset(tmp_path_factory.mktemp("dense"), START)


@pytest.fixture(scope="module")
def outage_dir(spark, tmp_path_factory):
    """Data where the weather feed resumes just after the runs start, so no site is pruned early."""
    return write_dense_dataset(tmp_path_factory.mktemp("outage"), START + 1)


@contextmanager
def event_log(spark, folder):
    """Write a Spark event log to the folder while the context is active, and yield its path."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield folder / "events"
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def get_peak_task_memory(log_path):
    with log_path.open() as lines:
        task_end_events = [
            json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line
        ]
    return max(
        event.get("Task Metrics", {}).get("Peak Execution Memory", 0)
        for event in task_end_events
    )


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_no_task_holds_all_readings_for_every_grid_cell(
    spark, dense_dir, tmp_path, name
):
    with event_log(spark, tmp_path) as log_path:
        result = QUERIES[name](spark, dense_dir).toArrow()
    assert result.num_rows == EXPECTED_ROW_COUNTS[name]
    assert 0 < get_peak_task_memory(log_path) < MAX_TASK_MEMORY_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "lateness_forecast",
        "lateness_forecast_backtest",
        "incident_risk",
        "lateness_cause_attribution",
        "lateness_by_weather",
    ],
)
def test_readings_are_not_replicated_per_grid_cell_after_outage(
    spark, outage_dir, tmp_path, name
):
    session = spark.newSession()
    # With one shuffle partition, a single task's memory reflects the whole stage.
    session.conf.set("spark.sql.shuffle.partitions", "1")
    with event_log(spark, tmp_path) as log_path:
        result = QUERIES[name](session, outage_dir).toArrow()
    assert result.num_rows == EXPECTED_ROW_COUNTS[name]
    assert 0 < get_peak_task_memory(log_path) < MAX_TASK_MEMORY_BYTES


def test_skewed_grid_cell_is_split_across_tasks(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    row_id = F.col("id")
    coordinates = {"latitude": 60.01 + row_id / 1e8, "longitude": 24.01 + row_id / 1e8}
    points_df = session.range(0, 40_000, numPartitions=8).withColumns(
        {"time": row_id % 600, **coordinates}
    )
    readings_df = session.range(1).withColumns({"read_at": row_id, **coordinates})
    joined_df = join_nearest_recent_reading(
        points_df, "time", readings_df.drop("id"), "read_at", max_age=3600
    )
    assert joined_df.toArrow()["read_at"].to_pylist() == [0] * 40_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sessionize_sorts_interior_rows_only_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    row_id = F.col("id")
    text = F.lpad(row_id.cast("string"), 1000, "0")
    df = session.range(100_000).withColumns({"key": row_id % 2, "text": text})
    sessions_df = sessionize(
        df, ["key"], ["id", "text"], lambda prev, curr: prev["id"] < curr["id"]
    )
    with event_log(spark, tmp_path) as log_path:
        summaries = sorted(
            (row.first.id, row.last.id, row.size) for row in sessions_df.collect()
        )
    assert summaries == [(0, 99_998, 50_000), (1, 99_999, 50_000)]
    assert 0 < get_peak_task_memory(log_path) < MAX_TASK_MEMORY_BYTES


def test_backtest_does_not_sort_all_examples_or_a_full_week_in_one_task(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    row_id, sunday = F.col("id"), build.NOON - 2 * DAY
    time = sunday + row_id % 8 * DAY
    # Synthetic data: a Sunday and the following week, with route IDs padded to total 600 MB.
    columns = {
        "operator": F.lit(1),
        "vehicle_id": row_id,
        "timestamp_int": time,
        "route_id": F.concat(F.lit("0" * 15_000), (row_id % 2).cast("string")),
        "lateness": F.lit(10),
        "actual_lateness": F.lit(30),
        "target_time": time + 300,
        "target": F.lit(20.0),
        "constant": F.lit(1.0),
    }
    examples_df = session.range(40_000, numPartitions=1).withColumns(columns).drop("id")
    with event_log(spark, tmp_path) as log_path:
        daily_metrics = backtest(examples_df, str(tmp_path / "output")).collect()
    assert [row[1:4] for row in daily_metrics] == [(5000, 5000, 20.0)] * 7
    assert all(row.model_rmse < 0.01 for row in daily_metrics)
    assert 0 < get_peak_task_memory(log_path) < MAX_TASK_MEMORY_BYTES


def test_incident_risk_finds_departures_without_sorting_positions(spark, tmp_path):
    row_id = F.col("id")
    # Synthetic data: two long runs, with route IDs padded to total 600 MB.
    columns = {
        "operator": F.lit(1),
        "vehicle_id": row_id % 2,
        "timestamp_int": START + row_id,
        "route_id": F.concat(F.lit("0" * 15_000), (row_id % 2).cast("string")),
        "direction": F.lit("1"),
        "operating_day": F.lit("2024-04-02"),
        "start_time": F.lit("15:00"),
        "latitude": 60 + row_id / 1e6,
        "longitude": 24 + row_id / 1e6,
    }
    positions_df = spark.range(40_000, numPartitions=1).withColumns(columns).drop("id")
    empty_frames_df = build.frames_df(spark, [])
    routes_df = build.table(spark, "transit_routes", [])
    with event_log(spark, tmp_path) as log_path:
        risks_df = predict_incident_risk(
            positions_df,
            empty_frames_df,
            empty_frames_df,
            routes_df,
            build.utc_datetime(START),
            str(tmp_path / "output"),
        )
    assert sorted((run.vehicle_id, run.risk) for run in risks_df.collect()) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert 0 < get_peak_task_memory(log_path) < MAX_TASK_MEMORY_BYTES
