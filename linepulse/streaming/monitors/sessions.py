"""Duty sessions: periods of continuous activity for each vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.vehicles import VEHICLE_KEY
from linepulse.functions.times import time_bucket, epoch_to_utc_date
from linepulse.sources.topics import StoredTopics
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import BatchBounds, collect_partition_values
from linepulse.streaming.monitors.summary import PositionSummary

# Inactivity gap that ends a session.
SESSION_GAP_SECONDS = 600

_SPAN_COLUMNS = ("first_time", "last_time")


def _merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Merge gap-free spans, each with a `positions` count for one `route_id`, into sessions."""
    vehicle_window = Window.partitionBy(*VEHICLE_KEY).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    time_range = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    position_count = F.sum("positions").alias("positions")
    route_positions = F.when(F.col("positions") > 0, F.struct("route_id", "positions"))
    return (
        spans.withColumn(
            "opens", F.col("first_time") - max_previous_end >= SESSION_GAP_SECONDS
        )
        .withColumn("session", F.count_if("opens").over(vehicle_window))
        .groupBy(*VEHICLE_KEY, "session", "route_id")
        .agg(*time_range, position_count)
        .groupBy(*VEHICLE_KEY, "session")
        .agg(
            *time_range,
            position_count,
            F.count(route_positions["route_id"]).alias("routes"),
            F.collect_list(route_positions).alias("by_route"),
        )
        .drop("session")
        .withColumn("last_day", epoch_to_utc_date("last_time"))
    )


class DutySessions(PositionSummary):
    """Maintains duty sessions. New positions extend or merge stored ones without reading the log.

    A time bucket as wide as the session gap cannot contain a gap, so positions are pre-aggregated
    to one span per bucket and route. A retracted (`withdrawn`) position can differ from its
    replacement only in the route, and counts as -1.
    """

    columns = ("route_id",)
    partition_by = ("last_day",)

    def revise(self, txn: TableTransaction, changes: DataFrame) -> None:
        spans = changes.groupBy(
            *VEHICLE_KEY, time_bucket("timestamp_int", SESSION_GAP_SECONDS), "route_id"
        ).agg(
            F.min("timestamp_int").alias("first_time"),
            F.max("timestamp_int").alias("last_time"),
            F.sum(F.when(F.col("withdrawn"), -1).otherwise(1)).alias("positions"),
        )
        spans = spans.select(*VEHICLE_KEY, *_SPAN_COLUMNS, "route_id", "positions")
        days = set()
        if self.results.exists():
            days = self._days_touched(
                BatchBounds(changes, "timestamp_int", VEHICLE_KEY)
            )
            stored_sessions = self.results.read(last_day=days)
            spans = spans.union(
                stored_sessions.select(
                    *VEHICLE_KEY, *_SPAN_COLUMNS, F.inline("by_route")
                )
            )
        txn.replace(self.results, _merge_spans_into_sessions(spans), last_day=days)

    def read(self) -> DataFrame:
        return super().read().drop("by_route")

    def _days_touched(self, bounds: BatchBounds) -> set:
        """Return the batch's days and the end days of stored sessions within one gap of it."""
        if not bounds:
            return set()
        earliest_day = str(min(bounds.days(back=SESSION_GAP_SECONDS)))
        stored_days = (name.partition("=")[2] for name in self.results.partitions())
        recent_sessions = self.results.read(
            last_day=[day for day in stored_days if day >= earliest_day]
        )
        scan_filter = bounds.covers(
            *VEHICLE_KEY,
            during=_SPAN_COLUMNS,
            back=SESSION_GAP_SECONDS,
            ahead=SESSION_GAP_SECONDS,
        )
        return (
            bounds.days()
            | collect_partition_values(
                recent_sessions.filter(scan_filter), self.results
            )["last_day"]
        )


@query
def vehicle_duty_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each vehicle's live reports into duty sessions with a ten-minute inactivity gap."""
    return DutySessions(spark, output).catch_up(StoredTopics(data_dir))
