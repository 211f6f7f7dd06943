"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from linepulse.catalog import all_queries
from linepulse.feeds import vehicles
from linepulse.sources.tables import DECODE_TASKS_CONF, read_frames
from tests import build

QUERIES = all_queries()

FLAT_TABLE_SCAN_COUNTS = {
    "vehicle_positions": 1,
    "trip_updates": 1,
    "service_alerts": 1,
    "weather_readings": 1,
    "combined_feed": 2,
}

# Number of topic scans in each analysis's final plan; zero if it materializes its input first.
ANALYSIS_SCAN_COUNTS = {
    "alert_affected_calls": 2,
    "alert_lateness_impact": 2,
    "busiest_stations": 1,
    "departure_board_replay": 1,
    "door_dwell_by_route": 1,
    "fleet_daily": 1,
    "gps_jumps": 1,
    "lateness_by_weather": 2,
    "layover_carryover": 1,
    "link_delay_buildup": 0,
    "observed_stop_visits": 1,
    "peak_fleet_in_service": 1,
    "position_nearest_stop": 1,
    "prediction_accuracy": 1,
    "punctuality_rollup": 1,
    "run_summaries": 1,
    "stop_headways": 1,
    "tracking_coverage": 2,
    "vehicle_feed_latency": 1,
    "vehicle_weather_asof": 2,
}


@pytest.fixture
def final_plan(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def execute_and_explain(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield execute_and_explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_msg_value_scans(plan):
    return len(re.findall(r"FileScan parquet \[[^]]*msg_value", plan))


@pytest.mark.parametrize("name", FLAT_TABLE_SCAN_COUNTS)
@pytest.mark.parametrize("lone_files", [False, True])
def test_flattening_is_single_pass_without_shuffle_or_python_udfs(
    spark, awkward_dir, data_root, final_plan, name, lone_files
):
    plan = final_plan(
        QUERIES[name](spark, f"{data_root}/sf0.01" if lone_files else awkward_dir)
    )
    assert count_msg_value_scans(plan) == FLAT_TABLE_SCAN_COUNTS[name]
    assert not re.search("Exchange|Python", plan)
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


@pytest.mark.parametrize("name", ANALYSIS_SCAN_COUNTS)
def test_analysis_scans_each_topic_once_and_stays_distributed(
    spark, awkward_dir, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, awkward_dir))
    assert count_msg_value_scans(plan) == ANALYSIS_SCAN_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_unused_columns_and_json_fields_are_pruned(spark, awkward_dir, final_plan):
    frames_df = read_frames(spark, awkward_dir, "vehicle_frames")
    plan = final_plan(vehicles.positions(frames_df, "speed"))
    assert "StructField(spd" in plan
    assert not re.search(r"StructField\((lat|route|topic)|msg_key", plan)


def test_feed_outages_does_not_scan_msg_value(spark, awkward_dir, final_plan):
    assert (
        count_msg_value_scans(final_plan(QUERIES["feed_outages"](spark, awkward_dir)))
        == 0
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, awkward_dir, final_plan
):
    plan = final_plan(
        vehicles.positions(read_frames(spark, awkward_dir, "vehicle_frames"))
    )
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.split("Exchange")[1]


def test_msg_time_filter_is_pushed_down_to_scan(spark, data_root, final_plan):
    frames_df = read_frames(spark, f"{data_root}/sf0.01", "vehicle_frames")
    recent_df = vehicles.flatten(
        frames_df.filter(F.col("msg_time") >= build.utc_datetime(build.NOON))
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(msg_time", final_plan(recent_df)
    )


def test_raw_records_are_repartitioned_when_configured(spark, data_root):
    session = spark.newSession()
    session.conf.set(DECODE_TASKS_CONF, "5")
    frames_df = read_frames(session, f"{data_root}/sf0.01", "trip_frames")
    assert frames_df.select(F.spark_partition_id()).distinct().count() == 5
