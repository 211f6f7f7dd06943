"""Test table storage and the batch jobs that write the tables."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linepulse.plans.fleet.runs import compute_door_dwell_times
from linepulse.plans.network.links import station_links
from linepulse.plans.quality.quarantine import frames_quarantine
from linepulse.plans.tables.clean_positions import (
    load_positions,
    vehicle_positions_clean,
)
from linepulse.plans.tables.stop_times import backfill
from linepulse.sources.tables import read_table
from linepulse.storage.files import HadoopPath
from linepulse.storage.folders import ParquetTable, TableTransaction
from linepulse.storage.scratch import materialize, get_scratch_folder, create_local_df
from tests import build
from tests.compare import assert_same_rows, run_statement, to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, f"{tmp_path}/table", ["part"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "part int, value string")


def test_replace_partitions_preserves_other_partitions(spark, table, rows):
    table.overwrite(rows((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.replace_partitions(rows((1, "new")), part=[1, None])
    assert to_sorted_tuples(spark.read.parquet(table.path), "part", "value") == [
        (1, "new"),
        (2, "b"),
        (3, "c"),
    ]
    assert to_sorted_tuples(table.read(part=[2])) == [(2, "b")]
    assert len(table.read(part=[2]).inputFiles()) == 1
    assert to_sorted_tuples(table.read(part=[9, None])) == []


def test_failed_transaction_leaves_tables_unchanged(spark, table, rows, tmp_path):
    table.overwrite(rows((1, "a")))
    failing_df = table.read().withColumn("value", F.raise_error("value").cast("string"))
    with pytest.raises(PySparkException), TableTransaction(
        spark, str(tmp_path)
    ) as transaction:
        transaction.append(table, rows((1, "b")))
        transaction.replace(ParquetTable(spark, f"{tmp_path}/other"), failing_df)
    assert to_sorted_tuples(table.read()) == [(1, "a")]
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_table_can_be_overwritten_from_itself_and_truncated(table, rows):
    assert not table.exists()
    table.overwrite(rows((1, "a")))
    table.overwrite(table.read().withColumn("value", F.upper("value")))
    assert to_sorted_tuples(table.read()) == [(1, "A")]
    table.overwrite(rows())
    assert (table.read().columns, to_sorted_tuples(table.read())) == (
        ["part", "value"],
        [],
    )


def test_overwrite_backs_up_preexisting_files_and_deletes_only_its_own(
    spark, table, rows, tmp_path
):
    rows((1, "by another writer")).write.partitionBy("part").parquet(table.path)
    for value in "abc":
        table.overwrite(rows((1, value)))
    [backup_dir] = tmp_path.glob("_*")
    assert to_sorted_tuples(spark.read.parquet(f"{backup_dir}/old/table"), "value") == [
        ("by another writer",)
    ]
    assert to_sorted_tuples(spark.read.parquet(table.path), "value") == [("c",)]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = HadoopPath(spark, f"{tmp_path}/note")
    path.write_text("första")
    with pytest.raises(FileExistsError):
        path.write_text("second")
    assert path.read_text() == "första"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_uses_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_folder(session) == "hdfs:///shared"


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    lineage = materialize(spark.range(50).repartition(4)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffled" not in lineage


def test_backfill_replaces_only_requested_day(spark, tmp_path):
    def make_two_day_frames(stop_id):
        times = [build.NOON, build.NOON + 43_200]
        return build.frames_df(spark, [build.trip((stop_id, 1, 2))] * 2, times=times)

    backfill(make_two_day_frames("old"), f"{tmp_path}/table")
    backfilled_df = backfill(
        make_two_day_frames("new"), f"{tmp_path}/table", days=[date(2024, 3, 13)]
    )
    assert to_sorted_tuples(backfilled_df, "record_day", "stop_id") == [
        (date(2024, 3, 12), "old"),
        (date(2024, 3, 13), "new"),
    ]


def test_backfill_clears_day_without_records(spark, tmp_path):
    backfill(build.frames_df(spark, [build.trip(("a", 1, 2))]), f"{tmp_path}/table")
    assert (
        to_sorted_tuples(
            backfill(
                build.frames_df(spark, []), f"{tmp_path}/table", [date(2024, 3, 12)]
            )
        )
        == []
    )


def test_clean_positions_accounts_for_every_record_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    positions_df = vehicle_positions_clean(spark, awkward_dir, str(tmp_path))
    rejects_df = spark.read.parquet(f"{tmp_path}/quarantine")
    frames_df = read_table(spark, awkward_dir, "vehicle_frames")
    assert (
        positions_df.agg(F.sum("copies")).first()[0] + rejects_df.count()
        == frames_df.count()
    )
    assert rejects_df.exceptAll(frames_df.select(*rejects_df.columns)).isEmpty()

    files = set(tmp_path.rglob("*"))
    assert_same_rows(
        vehicle_positions_clean(spark, awkward_dir, str(tmp_path)), positions_df
    )
    assert set(tmp_path.rglob("*")) == files

    dwell_times_df = compute_door_dwell_times(
        spark.read.parquet(f"{tmp_path}/positions")
    )
    assert_same_rows(dwell_times_df, run_statement(awkward_dir, "door_dwell_by_route"))


def test_load_positions_reads_raw_records_even_if_clean_table_exists(spark, tmp_path):
    def write_dataset(delay):
        reports = build.records([build.vehicle(dl=delay)])
        return build.write_tables(tmp_path / str(delay), vehicle_frames=reports)

    corrected_dir = write_dataset(-900)
    vehicle_positions_clean(spark, write_dataset(-100), output=corrected_dir)
    assert to_sorted_tuples(
        load_positions(spark, corrected_dir, "lateness"), "lateness"
    ) == [(900,)]


def test_quarantine_stores_full_records_partitioned_by_feed(
    spark, awkward_dir, tmp_path
):
    frames_quarantine(spark, awkward_dir, str(tmp_path))
    frames_df = read_table(spark, awkward_dir, "trip_frames")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/quarantine/feed=trip_frames"
    ).select(*frames_df.columns)
    assert quarantined_df.exceptAll(frames_df).isEmpty()


def test_stations_table_contains_both_endpoints_of_every_link(
    spark, awkward_dir, tmp_path
):
    links = to_sorted_tuples(
        station_links(spark, awkward_dir, str(tmp_path)), "from_station", "to_station"
    )
    stations = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/stations"), "station_id"
    )
    assert stations == sorted({(station,) for link in links for station in link})
