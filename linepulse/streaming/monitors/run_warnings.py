"""Per-run warnings for severe delays and for standstills with the doors closed."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.vehicles import (
    SEVERELY_LATE_THRESHOLD_SECONDS,
    HARSH_BRAKING_THRESHOLD,
    LATE_THRESHOLD_SECONDS,
    RUN_KEY,
    SERVICE_KEY,
    VEHICLE_KEY,
    filter_run_positions,
    is_stationary,
)
from linepulse.functions.times import service_day
from linepulse.functions.values import holds
from linepulse.operators.joins import broadcast_if_small
from linepulse.operators.sequences import with_running_aggregates, sessionize
from linepulse.sources.topics import StoredTopics
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import BatchBounds, replace_groups
from linepulse.streaming.monitors.summary import PositionSummary

# A standstill requires a report at least every two minutes and must last at least three minutes.
STANDSTILL_MAX_GAP_SECONDS = 120
STANDSTILL_MIN_SECONDS = 180


def late_episodes(run_positions: DataFrame) -> DataFrame:
    """Return episodes that open when a run is severely late and close when it is no longer late.

    The two thresholds add hysteresis, so a run that hovers near one of them does not raise repeated
    warnings. Late positions are grouped by their next recovery time. Each group contains at most
    one episode, which starts at its first severely late position.
    """
    event_time = F.col("timestamp_int")
    lateness = F.col("lateness")
    with_next_recovery = with_running_aggregates(
        run_positions.select(*RUN_KEY, event_time, lateness).filter(
            lateness.isNotNull()
        ),
        RUN_KEY,
        "timestamp_int",
        backwards=True,
        closed_at=(F.min, F.when(lateness <= LATE_THRESHOLD_SECONDS, event_time)),
        later=(F.sum, F.lit(1)),
    )
    is_severely_late = lateness > SEVERELY_LATE_THRESHOLD_SECONDS
    following_count = F.coalesce("later", F.lit(0))
    return (
        with_next_recovery.filter(lateness > LATE_THRESHOLD_SECONDS)
        .groupBy(*RUN_KEY, "closed_at")
        .agg(
            F.min(F.when(is_severely_late, event_time)).alias("opened_at"),
            (
                F.max(F.when(is_severely_late, following_count))
                - F.min(following_count)
                + 1
            ).alias("positions"),
            F.max(lateness).alias("peak_lateness"),
        )
        .filter(F.col("opened_at").isNotNull())
    )


def standstills(run_positions: DataFrame) -> DataFrame:
    """Return each run's long standstills with doors closed, flagging those after harsh braking."""

    def is_same_session(previous: Column, current: Column) -> Column:
        within_max_gap = (
            current["timestamp_int"] - previous["timestamp_int"]
            <= STANDSTILL_MAX_GAP_SECONDS
        )
        return within_max_gap & (current["still"] == previous["still"])

    point_columns = ["timestamp_int", "still", "acceleration"]
    first_time = F.col("first.timestamp_int")
    last_time = F.col("last.timestamp_int")
    return (
        sessionize(
            run_positions.withColumn("still", is_stationary()),
            RUN_KEY,
            point_columns,
            is_same_session,
        )
        .filter(
            F.col("first.still") & (last_time - first_time >= STANDSTILL_MIN_SECONDS)
        )
        .select(
            *RUN_KEY,
            first_time.alias("first_time"),
            last_time.alias("last_time"),
            F.col("size").alias("positions"),
            holds(F.col("before.acceleration") <= HARSH_BRAKING_THRESHOLD).alias(
                "hard_stop"
            ),
        )
    )


class RunSummary(PositionSummary):
    """A summary that depends on position order, so each batch recomputes the runs it affects.

    The log is also partitioned by service day, and scans are pruned by vehicle and run start time.
    """

    partition_by = ("service_day",)
    log_partition_by = ("event_day", "service_day")
    shown: tuple[str, ...]

    def prepare(self, frames: DataFrame) -> DataFrame:
        return self.with_service_day(super().prepare(frames))

    @abstractmethod
    def summarize(self, run_positions: DataFrame) -> DataFrame:
        """Compute the result rows, including the run key, from all positions of each run."""

    def revise(self, txn: TableTransaction, changes: DataFrame) -> None:
        run_changes = filter_run_positions(changes)
        if not self.results.exists():
            txn.replace(
                self.results, self.with_service_day(self.summarize(run_changes))
            )
            return
        range_columns = (*VEHICLE_KEY, "start_time")
        bounds = BatchBounds(
            run_changes, "timestamp_int", range_columns, ["service_day"]
        )
        days = bounds.values("service_day")
        stale_keys = broadcast_if_small(run_changes.select(*RUN_KEY), bounds.size)
        logged = self.log.table.read(service_day=days).filter(
            bounds.covers(*range_columns)
        )
        run_positions = self.log.settle(
            run_changes.unionByName(logged.join(stale_keys, list(RUN_KEY), "semi"))
        )
        summaries = self.with_service_day(self.summarize(run_positions))
        replace_groups(txn, self.results, stale_keys, summaries, service_day=days)

    def read(self) -> DataFrame:
        return self.results.read().select(*VEHICLE_KEY, *self.shown)

    @staticmethod
    def with_service_day(df: DataFrame) -> DataFrame:
        return df.withColumn("service_day", service_day("operating_day"))


class LateEpisodes(RunSummary):
    columns = (*SERVICE_KEY, "lateness")
    shown = ("opened_at", "route_id", "closed_at", "positions", "peak_lateness")

    def summarize(self, run_positions: DataFrame) -> DataFrame:
        return late_episodes(run_positions)


class Standstills(RunSummary):
    columns = (*SERVICE_KEY, "speed", "drst_status", "acceleration")
    shown = ("first_time", "route_id", "last_time", "positions", "hard_stop")

    def summarize(self, run_positions: DataFrame) -> DataFrame:
        return standstills(run_positions)


@query
def late_episodes_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise one live warning when a run becomes severely late, and close it when the run recovers."""
    return LateEpisodes(spark, output).catch_up(StoredTopics(data_dir))


@query
def stalled_vehicles_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect likely accidents and breakdowns: vehicles stationary for minutes with doors closed."""
    return Standstills(spark, output).catch_up(StoredTopics(data_dir))
