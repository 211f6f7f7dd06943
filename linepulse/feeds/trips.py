"""Parsing of trip updates into predictions, stop calls and station-to-station hops.

A trip is republished with revised times until it ends. Each stop time update is a prediction, and
the latest prediction for a stop is the trip's call there: the best estimate of the actual times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linepulse.functions.json_text import decode
from linepulse.functions.times import format_utc_time
from linepulse.functions.values import all_not_null, let, non_empty, once, valid_epoch
from linepulse.operators.records import last_per_key, record_order
from linepulse.schemas import TRIP_UPDATE_FIELDS

TRIP_KEY = ("trip_id", "start_date")
CALL_KEY = (*TRIP_KEY, "stop_id")
# Join key for matching a scheduled departure between the trip feed and the vehicle feed.
JOURNEY_KEY = ("route_id", "start_date", "start_minute")

NOT_AVAILABLE = "N/A"


def with_parsed_trip(frames: DataFrame) -> DataFrame:
    """Parse each record's message into a `trip` struct column, without cleaning it."""
    return frames.withColumn("trip", once(decode("msg_value", TRIP_UPDATE_FIELDS)))


def flatten(
    frames: DataFrame, keep: Sequence[str] = (), outer: bool = False
) -> DataFrame:
    """Explode each record into one human-readable row per stop update, with times as UTC strings.

    The `keep` columns come first, and nulls in the other columns are filled with N/A. A record
    with no stop updates is dropped, or produces a single row with `outer`.
    """
    explode_fn = F.explode_outer if outer else F.explode
    exploded_df = with_parsed_trip(frames).withColumn(
        "stop", explode_fn("trip.stop_time_updates")
    )
    output_columns = {
        "Trip ID": F.col("trip.trip_id"),
        "Route ID": F.col("trip.route_id"),
        "Start Time": F.col("trip.start_time"),
        "Start Date": F.col("trip.start_date"),
        "Stop ID": F.col("stop.stop_id"),
        "Arrival Time": format_utc_time("stop.arrival_time"),
        "Departure Time": format_utc_time("stop.departure_time"),
    }
    return (
        exploded_df.withColumns(output_columns)
        .select(*keep, *output_columns)
        .fillna(NOT_AVAILABLE, list(output_columns))
    )


def snapshots(frames: DataFrame) -> DataFrame:
    """Return one row per record with a trip key, with a `predictions` array. Supports streaming."""
    valid_predictions = F.filter(
        F.transform("updates", _clean_stop_update), _is_valid_prediction
    )
    return (
        _parse_trip_updates(frames)
        .withColumn("predictions", once(valid_predictions))
        .drop("updates")
    )


def predictions(frames: DataFrame, *columns: str) -> DataFrame:
    """Return one row per prediction, with its arrival and departure times.

    `columns` may add `route_id` or `start_time`. Updates are cleaned after exploding the array, so
    that Spark can use code generation for the expressions.
    """
    exploded_df = _parse_trip_updates(frames).withColumn(
        "update", F.explode_outer("updates")
    )
    cleaned_df = exploded_df.withColumn(
        "prediction", _clean_stop_update(F.col("update"))
    )
    valid_df = cleaned_df.filter(_is_valid_prediction(F.col("prediction")))
    return valid_df.select(*TRIP_KEY, "record", *columns, "prediction.*")


def _parse_trip_updates(frames: DataFrame) -> DataFrame:
    """Return one row per record with a trip key, with its `updates` deduplicated by stop."""
    header_fields = (*TRIP_KEY, "route_id", "start_time")
    return (
        with_parsed_trip(frames)
        .select(
            *(non_empty(f"trip.{name}").alias(name) for name in header_fields),
            record_order(),
            _deduplicate_stop_updates(F.col("trip.stop_time_updates")).alias("updates"),
        )
        .filter(all_not_null(*TRIP_KEY))
    )


def _clean_stop_update(update: Column) -> Column:
    """Clean a stop update, filling a missing arrival or departure time from the other."""
    arrival = valid_epoch(update["arrival_time"])
    departure = valid_epoch(update["departure_time"])
    return F.struct(
        non_empty(update["stop_id"]).alias("stop_id"),
        F.coalesce(arrival, departure).alias("arrival_time"),
        F.coalesce(departure, arrival).alias("departure_time"),
    )


def _is_valid_prediction(prediction: Column) -> Column:
    return all_not_null(prediction["stop_id"], prediction["arrival_time"])


def _deduplicate_stop_updates(updates: Column) -> Column:
    """Keep only the last update with a valid time for a repeated stop, e.g. on a loop route."""

    def with_index(update: Column, index: Column) -> Column:
        return F.struct(
            update["stop_id"].alias("stop_id"), index, update.alias("update")
        )

    def keep_last_per_stop(sorted_updates: Column) -> Column:
        return F.filter(
            sorted_updates,
            lambda item, i: ~item["stop_id"].eqNullSafe(
                F.get(sorted_updates, i + 1)["stop_id"]
            ),
        )

    valid_updates = F.filter(
        updates, lambda update: _is_valid_prediction(_clean_stop_update(update))
    )
    deduplicated = let(
        F.sort_array(F.transform(valid_updates, with_index)), keep_last_per_stop
    )["update"]
    has_duplicates = F.size(F.array_distinct(updates["stop_id"])) < F.size(updates)
    return F.when(has_duplicates, deduplicated).otherwise(updates)


def calls(frames: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
    """Return the latest prediction per call, plus any `aggregates` over all its predictions."""
    return last_per_key(predictions(frames, *columns), CALL_KEY, **aggregates)


def get_planned_calls(frames: DataFrame, *columns: str) -> DataFrame:
    """Return calls with `planned_arrival` and `planned_departure` from their first prediction."""
    first_prediction = F.min(F.struct("record", "arrival_time", "departure_time"))
    planned_columns = {
        "planned_arrival": F.col("opening.arrival_time"),
        "planned_departure": F.col("opening.departure_time"),
    }
    return (
        calls(frames, *columns, opening=first_prediction)
        .withColumns(planned_columns)
        .drop("record", "opening")
    )


def call_order_window() -> WindowSpec:
    """Return a window over each trip's calls, ordered by arrival time.

    Partition size is bounded: a trip has at most one call per stop in the network, however often
    it is republished.
    """
    return Window.partitionBy(*TRIP_KEY).orderBy("arrival_time", "stop_id")


def hops(station_calls_df: DataFrame) -> DataFrame:
    """Pair a trip's consecutive calls into hops between distinct stations with a positive `ride`.

    A hop keeps the columns of its origin call, except that `arrival_time` comes from the
    destination call. `call_no` is the origin call's 1-based position in the trip.
    """
    window = call_order_window()
    paired_df = station_calls_df.withColumns(
        {
            "call_no": F.row_number().over(window),
            "to_station": F.lead("station_id").over(window),
            "arrival_time": F.lead("arrival_time").over(window),
        }
    )
    return (
        paired_df.withColumnRenamed("station_id", "from_station")
        .withColumn("ride", F.col("arrival_time") - F.col("departure_time"))
        .filter((F.col("from_station") != F.col("to_station")) & (F.col("ride") > 0))
    )


def start_minute() -> Column:
    """Convert `start_time` to the vehicle feed's HH:mm format, wrapping at midnight.

    Returns null unless the input is HH:mm:ss.
    """
    start_time = F.col("start_time")
    hour = F.lpad(
        (F.substring(start_time, 1, 2).try_cast("int") % 24).cast("string"), 2, "0"
    )
    is_well_formed = start_time.rlike(r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(is_well_formed, F.concat(hour, F.substring(start_time, 3, 3)))
