"""Static timetable: scheduled trips and calls, with absolute times and join keys to runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.feeds.vehicles import SERVICE_KEY
from linepulse.functions.times import DAY, HOUR, LOCAL_ZONE, service_day
from linepulse.functions.values import all_not_null, non_empty


def _parse_gtfs_time(col_name: str) -> Column:
    """Parse H:mm:ss or HH:mm:ss into seconds, or null if malformed. Hours may exceed 24."""
    hours, minutes, seconds = (
        F.split(col_name, ":")[i].cast("bigint") for i in range(3)
    )
    is_well_formed = F.col(col_name).rlike(r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z")
    return F.when(is_well_formed, hours * HOUR + minutes * 60 + seconds)


def get_scheduled_trips(trips_df: DataFrame) -> DataFrame:
    """Return the trips that have an id and a valid date between 2000 and 2098.

    Times are offsets from `day_start`, twelve hours before local noon, which keeps them correct
    across daylight saving transitions. The `SERVICE_KEY` columns are formatted to match those of
    vehicle runs.
    """
    day = F.col("service_day")
    start_offset = F.col("start")
    has_valid_date_format = F.col("start_date").rlike(r"\A20(?!99)[0-9]{6}\z")
    local_noon_parts = (
        F.year(day),
        F.month(day),
        F.day(day),
        *map(F.lit, (12, 0, 0, LOCAL_ZONE)),
    )
    day_start = F.unix_seconds(F.make_timestamp_ltz(*local_noon_parts)) - 12 * HOUR
    start_hhmm = F.format_string(
        "%02d:%02d",
        F.floor(start_offset % DAY / HOUR),
        F.floor(start_offset % HOUR / 60),
    )
    direction = F.col("direction_id")
    return (
        trips_df.withColumns(
            {
                "service_day": service_day("start_date"),
                "start": _parse_gtfs_time("start_time"),
            }
        )
        .filter(has_valid_date_format & all_not_null(day, non_empty("trip_id")))
        .select(
            "trip_key",
            "trip_id",
            "start_date",
            day,
            day_start.alias("day_start"),
            (day_start + start_offset).alias("scheduled_start"),
            non_empty("route_id").alias("route_id"),
            F.when(direction.isin(0, 1), direction + 1)
            .cast("string")
            .alias("direction"),
            day.cast("string").alias("operating_day"),
            F.when(start_offset.isNotNull(), start_hhmm).alias("start_time"),
        )
    )


def with_schedule(stop_times_df: DataFrame, scheduled_trips_df: DataFrame) -> DataFrame:
    """Left-join stop times to their scheduled trips and add absolute arrival and departure times.

    `scheduled_arrival` and `scheduled_departure` are null unless the row is a scheduled call: it
    has a matching trip, a stop and at least one time. A missing time falls back to the other.
    """
    arrival = _parse_gtfs_time("arrival_time")
    departure = _parse_gtfs_time("departure_time")
    base_time = F.when(non_empty("stop_id").isNotNull(), F.col("day_start"))
    return stop_times_df.join(scheduled_trips_df, "trip_key", "left").withColumns(
        {
            "scheduled_arrival": base_time + F.coalesce(arrival, departure),
            "scheduled_departure": base_time + F.coalesce(departure, arrival),
        }
    )


def get_scheduled_calls(
    stop_times_df: DataFrame, scheduled_trips_df: DataFrame
) -> DataFrame:
    """Return the scheduled calls of the trips in `scheduled_trips_df`."""
    output_columns = ("trip_id", "start_date", *SERVICE_KEY, "stop_sequence", "stop_id")
    calls_df = with_schedule(stop_times_df, scheduled_trips_df).dropna(
        subset="scheduled_arrival"
    )
    return calls_df.select(*output_columns, "scheduled_arrival", "scheduled_departure")
