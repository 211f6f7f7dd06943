"""Schedule adherence from the trip feed: delays, unreported service and unscheduled service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import timetable, trips
from linepulse.feeds.trips import CALL_KEY, TRIP_KEY
from linepulse.feeds.vehicles import EARLY_THRESHOLD_SECONDS, LATE_THRESHOLD_SECONDS
from linepulse.functions.times import service_day
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import resolve_output_folder


def compare_with_timetable(calls: DataFrame, scheduled_calls: DataFrame) -> DataFrame:
    """Return one row per scheduled call, plus one with `visit_no` 0 per unmatched reported call.

    The feed reports a stop once per trip, so on a loop route the report matches the last visit.
    """
    visit_window = Window.partitionBy(*CALL_KEY).orderBy("stop_sequence")
    is_last_visit = F.lead("stop_sequence").over(visit_window).isNull()
    scheduled = scheduled_calls.withColumns(
        {"visit_no": F.row_number().over(visit_window), "last": is_last_visit}
    )
    reported = calls.withColumnRenamed("route_id", "reported_route").withColumn(
        "last", F.lit(True)
    )
    reported_trips = calls.groupBy(*TRIP_KEY).agg(
        F.min("arrival_time").alias("first_call")
    )

    is_unscheduled = F.col("visit_no").isNull()
    delay = F.col("departure_time") - F.col("scheduled_departure")
    status = (
        F.when(is_unscheduled, "unscheduled")
        .when(F.col("first_call").isNull(), "trip_unreported")
        .when(delay.isNull(), "stop_unreported")
        .when(delay < EARLY_THRESHOLD_SECONDS, "early")
        .when(delay > LATE_THRESHOLD_SECONDS, "late")
        .otherwise("on_time")
    )
    return (
        scheduled.join(reported, [*CALL_KEY, "last"], "full")
        .join(prepare_for_skew_join(reported_trips), list(TRIP_KEY), "left")
        .select(
            *CALL_KEY,
            F.coalesce("visit_no", F.lit(0)).alias("visit_no"),
            F.when(is_unscheduled, F.col("reported_route"))
            .otherwise(F.col("route_id"))
            .alias("route_id"),
            "scheduled_departure",
            F.col("departure_time").alias("reported_departure"),
            (F.col("arrival_time") - F.col("scheduled_arrival")).alias("arrival_delay"),
            delay.alias("departure_delay"),
            status.alias("status"),
        )
    )


@query
def timetable_adherence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a daily table of scheduled vs. reported times, including unmatched calls."""
    scheduled_trips = timetable.get_scheduled_trips(
        read_table(spark, data_dir, "timetable_trips")
    )
    adherence = compare_with_timetable(
        trips.calls(read_frames(spark, data_dir, "trip_frames"), "route_id"),
        timetable.get_scheduled_calls(
            read_table(spark, data_dir, "timetable_stop_times"), scheduled_trips
        ),
    )
    table = ParquetTable(
        spark, f"{resolve_output_folder(spark, output)}/adherence", ["service_day"]
    )
    table.overwrite(adherence.withColumn("service_day", service_day("start_date")))
    return table.read().drop("service_day")
