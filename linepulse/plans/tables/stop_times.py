"""The stop-time table: one row per stop time update, in local time, partitioned by day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips
from linepulse.functions.times import (
    is_on_utc_date,
    format_local_time,
    timestamp_to_utc_date,
)
from linepulse.functions.values import valid_epoch
from linepulse.sources.tables import read_frames
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import resolve_output_folder


def stop_times(frames: DataFrame) -> DataFrame:
    """Explode stop time updates, numbered from 1. A record with none yields one row numbered 0."""
    exploded = trips.with_parsed_trip(frames).select(
        "*", F.posexplode_outer("trip.stop_time_updates")
    )
    return exploded.select(
        "msg_partition",
        "msg_offset",
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("element_no"),
        timestamp_to_utc_date("msg_time").alias("record_day"),
        "trip.trip_id",
        "trip.route_id",
        "trip.start_date",
        "trip.start_time",
        "col.stop_id",
        format_local_time(valid_epoch("col.arrival_time")).alias("arrival_local"),
        format_local_time(valid_epoch("col.departure_time")).alias("departure_local"),
    )


def backfill(frames: DataFrame, path: str, days: Collection[date] = ()) -> DataFrame:
    """Overwrite the partitions for `days` (default: all input days) and return the full table.

    A requested day that no longer has any records is cleared.
    """
    if days:
        frames = frames.filter(
            reduce(or_, (is_on_utc_date("msg_time", day) for day in days))
        )
    table = ParquetTable(frames.sparkSession, path, ["record_day"], gather=False)
    table.replace_partitions(stop_times(frames), record_day=days)
    return table.read()


@query
def trip_updates_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Collection[date] = (),
) -> DataFrame:
    """Backfill daily partitions of the stop-time table from stored trip records, in local time."""
    path = f"{resolve_output_folder(spark, output)}/stop_times"
    return backfill(read_frames(spark, data_dir, "trip_frames"), path, days)
