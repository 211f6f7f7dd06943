"""Tests for prediction history under data skew: one hot trip among many small ones."""

import json
import random

from pyspark.sql import functions as F

from linepulse.operators.sequences import make_range_slicer, sessionize
from linepulse.plans.tables.history import prediction_history
from tests import build
from tests.build import NOON
from tests.compare import assert_same_rows, run_statement, to_sorted_tuples
from tests.test_task_memory import event_log


def count_shuffled_rows(log_path):
    with log_path.open() as lines:
        task_end_events = [
            json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line
        ]
    return sum(
        e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for e in task_end_events
    )


def test_small_trip_predictions_are_not_shuffled_individually(spark, tmp_path):
    updates = [
        build.trip(
            *((f"s{stop}", NOON + delay, 0) for stop in range(20)), trip_id=f"t{i}"
        )
        for i in range(1000)
        for delay in (0, 60)
    ]
    data_dir = build.write_tables(tmp_path / "data", trip_frames=build.records(updates))
    with event_log(spark, tmp_path) as log_path:
        num_versions = prediction_history(spark, data_dir).toArrow().num_rows
    assert num_versions == 40_000
    assert count_shuffled_rows(log_path) < 2 * num_versions


def test_sliced_and_unsliced_trips_handle_nulls_duplicates_and_empty_records(
    spark, tmp_path
):
    rng = random.Random(1)

    # Synthetic updates; some are missing the trip ID, date, stops or times.
    def make_update(trip_id):
        times = (NOON, NOON, NOON + 60, 0, None)
        stops = rng.choices(("a", "b", "c", "", None), k=rng.randint(0, 4))
        return build.trip(
            *((stop, *rng.choices(times, k=2)) for stop in stops),
            trip_id=trip_id,
            start_date=rng.choice(("20240312",) * 4 + ("no date", "", None)),
        )

    trip_ids = ["flood"] * 600 + [None, "", *(f"t{i}" for i in range(100))] * 12
    rng.shuffle(trip_ids)
    updates = [*map(make_update, trip_ids), None, b""]
    records = build.records(updates, times=[NOON + rng.randint(0, 9) for _ in updates])
    original_dir = build.write_tables(tmp_path / "once", trip_frames=records)
    duplicated_dir = build.write_tables(tmp_path / "twice", trip_frames=records * 2)
    assert_same_rows(
        prediction_history(spark, duplicated_dir),
        run_statement(original_dir, "prediction_history"),
    )


def test_range_slicer_splits_hot_key_and_leaves_most_small_keys_unsliced(spark):
    time_col = F.col("id")
    df = spark.range(20_000).withColumn(
        "key", F.when(time_col >= 10_000, time_col % 1000)
    )
    sliced_df = df.withColumn("slice", make_range_slicer(df, "id", ["key"])(time_col))
    slice_sizes = to_sorted_tuples(sliced_df.groupBy("key", "slice").count())
    unsliced_keys = {key for key, slice_id, _ in slice_sizes if slice_id is None}
    assert len(unsliced_keys) > 950
    assert unsliced_keys.isdisjoint(
        key for key, slice_id, _ in slice_sizes if slice_id is not None
    )
    assert max(size for *_, size in slice_sizes) < 10_000 / 3


def test_sessionize_without_slicing_uses_one_shuffle_and_one_sort(spark, capsys):
    df = spark.range(6).withColumn("key", F.col("id") % 2)
    sessions_df = sessionize(
        df, ["key"], ["id"], lambda _, current: current["id"] != 4, slicing=None
    )
    sessions_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert to_sorted_tuples(sessions_df.select("key", "size")) == [
        (0, 1),
        (0, 2),
        (1, 3),
    ]
