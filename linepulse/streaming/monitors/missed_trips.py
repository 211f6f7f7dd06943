"""Warnings for scheduled trips that no vehicle has reported by their deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.timetable import get_scheduled_trips
from linepulse.feeds.vehicles import SERVICE_KEY, filter_run_positions
from linepulse.functions.times import service_day
from linepulse.functions.values import holds
from linepulse.sources.tables import read_table
from linepulse.sources.topics import StoredTopics
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import BatchBounds, collect_partition_values
from linepulse.storage.scratch import create_local_df
from linepulse.streaming.monitors.summary import IncrementalSummary

# A trip must be reported within this many seconds of its scheduled start.
GRACE_SECONDS = 300


class MissedTrips(IncrementalSummary):
    """Flags trips as `missing` or `seen_late` once event time has passed their deadline.

    The state is each departure's first-seen time and a watermark (`clock`), the maximum event time
    of any position. A batch rewrites the warnings of the service days that it has positions for or
    in which it passes a deadline, so a late-arriving record with an event time before the deadline
    retracts its trip's warning.
    """

    columns = group = SERVICE_KEY
    partition_by = ("service_day",)
    log_partition_by = ("event_day", "service_day")

    def __init__(
        self, spark: SparkSession, timetable: DataFrame, output: str | None = None
    ):
        super().__init__(spark, output)
        scheduled_trips = get_scheduled_trips(timetable).dropna(subset="direction")
        self.trips = scheduled_trips.withColumn(
            "deadline", F.col("scheduled_start") + GRACE_SECONDS
        )
        self.sightings = self.table("sightings", "service_day")
        self.clock = self.table("clock")

    def prepare(self, frames: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(frames)
            .withColumn("service_day", service_day("operating_day"))
        )

    def assign(self, positions: DataFrame) -> DataFrame:
        return filter_run_positions(positions)

    def figures(self) -> dict:
        return {"first_seen": (F.min("timestamp_int"), F.min("first_seen"))}

    def logged_around(self, assigned: DataFrame) -> DataFrame:
        bounds = BatchBounds(assigned, "timestamp_int", ["start_time"], ["service_day"])
        logged = self.log.table.read(service_day=bounds.values("service_day"))
        return logged.filter(bounds.covers("start_time"))

    def revise(self, txn: TableTransaction, changes: DataFrame) -> None:
        previous_watermark = self.clock.read().first().now if self.clock.exists() else 0
        watermark = max(
            previous_watermark, changes.agg(F.max("timestamp_int")).first()[0] or 0
        )
        txn.replace(
            self.clock, create_local_df(self.spark, [(watermark,)], "now bigint")
        )

        deadline = F.col("deadline")
        first_seen = F.col("first_seen")
        due_trips = self.trips.filter(deadline < watermark)
        reported_days = collect_partition_values(
            filter_run_positions(changes), self.results
        )["service_day"]
        newly_due_days = collect_partition_values(
            due_trips.filter(deadline >= previous_watermark), self.results
        )["service_day"]
        sightings = self.fold(txn, self.sightings, changes)
        if self.sightings.exists():
            sightings = sightings.unionByName(
                self.sightings.read(service_day=newly_due_days - reported_days)
            )

        status = (
            F.when(first_seen.isNull(), "missing")
            .otherwise("seen_late")
            .alias("status")
        )
        output_columns = (
            "trip_id",
            "start_date",
            "route_id",
            "scheduled_start",
            first_seen,
            status,
        )
        warnings = (
            due_trips.filter(F.col("service_day").isin(reported_days | newly_due_days))
            .join(sightings, [*SERVICE_KEY, "service_day"], "left")
            .filter(~holds(first_seen <= deadline))
            .select(*output_columns, "service_day")
        )
        txn.replace(self.results, warnings, service_day=reported_days | newly_due_days)


@query
def missed_trips_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream warnings for scheduled trips not reported within five minutes of their start."""
    trips = read_table(spark, data_dir, "timetable_trips")
    return MissedTrips(spark, trips, output).catch_up(StoredTopics(data_dir))
