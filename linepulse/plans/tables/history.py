"""Change history of stop predictions, stored as versions with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips
from linepulse.feeds.trips import CALL_KEY, TRIP_KEY
from linepulse.functions.times import service_day
from linepulse.operators.joins import measured
from linepulse.operators.sequences import (
    TimeSlicer,
    make_range_slicer,
    with_running_aggregates,
    get_slice_count,
    sessionize,
)
from linepulse.schemas import TRIP_TOPIC
from linepulse.sources.tables import read_frames
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import collect_partition_values, replace_groups
from linepulse.storage.scratch import cached, materialize
from linepulse.streaming.running import LiveTable

_TIME_COLUMNS = ("arrival_time", "departure_time")


def build_prediction_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive records with the same predicted times into versions, per trip and stop.

    Skewed trips are sliced across tasks. Any number of duplicates can share a publish time, so
    slices are based on rank rather than time. Unsliced trips are shuffled only once, before their
    predictions are exploded. The snapshots are scanned three times, so materialize them first.
    """
    slicer = make_range_slicer(snapshots, "record", TRIP_KEY)
    is_sliced = slicer(F.col("record")).isNotNull()
    unsliced = _collapse_into_versions(
        snapshots.filter(~is_sliced).repartition(get_slice_count(snapshots), *TRIP_KEY)
    )
    sliced = materialize(_collapse_into_versions(snapshots.filter(is_sliced), slicer))
    return _assign_version_numbers(unsliced).unionByName(
        _assign_version_numbers(sliced, slicer)
    )


def _collapse_into_versions(
    snapshots: DataFrame, slicer: TimeSlicer | None = None
) -> DataFrame:
    def is_unchanged(previous: Column, current: Column) -> Column:
        return F.struct(*(previous[t] for t in _TIME_COLUMNS)) == F.struct(
            *(current[t] for t in _TIME_COLUMNS)
        )

    versions = sessionize(
        _explode_predictions(snapshots),
        CALL_KEY,
        ["record", *_TIME_COLUMNS],
        is_unchanged,
        slicer,
    )
    return versions.withColumn("opening", F.col("first.record"))


def _assign_version_numbers(
    versions: DataFrame, slicer: TimeSlicer | None = None
) -> DataFrame:
    return with_running_aggregates(
        versions, CALL_KEY, "opening", slicing=slicer, earlier=(F.sum, F.lit(1))
    ).select(
        *CALL_KEY,
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version_no"),
        *(f"first.{name}" for name in _TIME_COLUMNS),
        F.col("opening.msg_time").alias("valid_from"),
        F.col("after.record.msg_time").alias("valid_to"),
        F.col("size").alias("records"),
    )


def _explode_predictions(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*TRIP_KEY, "record", F.inline("predictions"))


class PredictionHistory(LiveTable):
    """Prediction history table. Accepts batches in any order and skips records already loaded.

    A late-arriving record can split a version in two, so the snapshots are stored as well, and
    each load recomputes the versions of the affected trips.
    """

    topics = (TRIP_TOPIC,)
    partition_by = ("service_day",)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.snapshots = self.table("snapshots", "service_day")

    def prepare(self, frames: DataFrame) -> DataFrame:
        return self._dated(
            trips.snapshots(frames).select(*TRIP_KEY, "record", "predictions")
        )

    def apply(self, transaction: TableTransaction, batch: DataFrame) -> None:
        snapshot_log = self.snapshots
        deduped = batch.dropDuplicates(["record"])
        if not snapshot_log.exists():
            versions = build_prediction_versions(
                transaction.append(snapshot_log, deduped)
            )
            transaction.replace(self.results, self._dated(versions))
            return
        with cached(deduped):
            partitions = collect_partition_values(deduped, snapshot_log)
            new_snapshots = transaction.append(
                snapshot_log,
                deduped.join(snapshot_log.read(**partitions), "record", "anti"),
            )
        if not new_snapshots.isEmpty():
            affected_trips = measured(new_snapshots.select(*TRIP_KEY).distinct())
            trip_snapshots = new_snapshots.unionByName(
                snapshot_log.read(**partitions).join(
                    affected_trips, list(TRIP_KEY), "semi"
                )
            )
            replace_groups(
                transaction,
                self.results,
                affected_trips,
                self._dated(build_prediction_versions(trip_snapshots)),
                **partitions,
            )

    @staticmethod
    def _dated(df: DataFrame) -> DataFrame:
        return df.withColumn("service_day", service_day("start_date"))


@query
def prediction_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load trip records into the stored change history of every stop prediction."""
    history = PredictionHistory(spark, output)
    history.load(history.prepare(read_frames(spark, data_dir, "trip_frames")))
    return history.read()
