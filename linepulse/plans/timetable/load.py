"""Validate the timetable, partition it by operating day and quarantine invalid stop times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import timetable
from linepulse.functions.values import non_empty
from linepulse.operators.joins import broadcast_if_small
from linepulse.operators.sequences import with_running_aggregates
from linepulse.sources.tables import read_table
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import materialize, resolve_output_folder

_CALL_COLUMNS = (
    "trip_key",
    "stop_sequence",
    "trip_id",
    "start_date",
    "route_id",
    "stop_id",
    "scheduled_arrival",
    "scheduled_departure",
)


def validate_stop_times(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return every stop time with its raw and absolute times and a `fault` column, null if valid.

    `fault` names the first failed check: no_trip, unknown_stop, no_time, or backwards (departure
    before arrival, or arrival before the previous call's departure). A fault does not propagate to
    other rows.
    """
    arrival = F.col("scheduled_arrival")
    departure = F.col("scheduled_departure")
    known_stops = stops.select(
        non_empty("stop_id").alias("stop_id"), F.lit(True).alias("listed")
    )
    scheduled = timetable.with_schedule(
        stop_times, timetable.get_scheduled_trips(trips)
    )
    timed_call = F.when(departure.isNotNull(), F.struct("stop_sequence", departure))
    with_previous = with_running_aggregates(
        scheduled, ["trip_key"], "stop_sequence", previous=(F.max, timed_call)
    )
    fault = (
        F.when(F.col("trip_id").isNull(), "no_trip")
        .when(F.col("listed").isNull(), "unknown_stop")
        .when(arrival.isNull(), "no_time")
        .when(
            (departure < arrival) | (arrival < F.col("previous.scheduled_departure")),
            "backwards",
        )
    )
    return with_previous.join(
        broadcast_if_small(known_stops), "stop_id", "left"
    ).select(*_CALL_COLUMNS, fault.alias("fault"), "arrival_time", "departure_time")


@query
def timetable_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the timetable and store it by day with absolute times, quarantining invalid rows.

    Writes `<output>/timetable` and `<output>/timetable_quarantine`, and returns the rows of both.
    """
    output = resolve_output_folder(spark, output)
    table_names = ("timetable_stop_times", "timetable_trips", "transit_stops")
    validated = materialize(
        validate_stop_times(
            *(read_table(spark, data_dir, name) for name in table_names)
        )
    )
    valid_table = ParquetTable(spark, f"{output}/timetable", ["start_date"])
    quarantine_table = ParquetTable(spark, f"{output}/timetable_quarantine", ["fault"])
    valid_table.overwrite(
        validated.filter(F.col("fault").isNull()).select(*_CALL_COLUMNS)
    )
    quarantine_table.overwrite(validated.filter(F.col("fault").isNotNull()))
    all_rows = valid_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return all_rows.select(*_CALL_COLUMNS, "fault").withColumn(
        "stop_id", non_empty("stop_id")
    )
