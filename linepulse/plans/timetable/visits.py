"""Observed stop arrival and departure times, derived from GPS traces rather than predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import timetable, vehicles
from linepulse.feeds.vehicles import RUN_KEY, SERVICE_KEY, VEHICLE_KEY
from linepulse.functions.geo import is_valid_location
from linepulse.functions.values import all_not_null, holds
from linepulse.operators.joins import broadcast_if_small
from linepulse.operators.records import first_per_key
from linepulse.operators.sequences import clock_slices
from linepulse.operators.spatial import (
    COORDINATE_COLUMNS,
    prefilter_points_by_radius,
    join_within_radius,
)
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_table

# A position within this many metres of a stop counts as being at the stop.
AT_STOP_RADIUS_M = 50


def match_stop_visits(
    positions: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return one row per run and scheduled call of its trip, whether visited or not.

    Runs are matched to trips on the service key, breaking ties by lowest trip id. Each position is
    assigned to the nearest call within the radius; on a loop route, to the visit whose scheduled
    arrival is closest to the position's timestamp.
    """
    deduped_trips = first_per_key(
        timetable.get_scheduled_trips(trips).dropna(), SERVICE_KEY, ["trip_id"]
    )
    # Rows with a null stop_id are not calls. Filtering here lets both uses of `calls` share a shuffle.
    calls = timetable.get_scheduled_calls(
        stop_times.filter(all_not_null("stop_id")), deduped_trips
    )
    stop_locations = stops.select("stop_id", "stop_lat", "stop_lon").toDF(
        "stop_id", *COORDINATE_COLUMNS
    )
    run_positions = vehicles.filter_run_positions(positions)
    event_time = F.col("timestamp_int")

    located_calls = calls.join(
        broadcast_if_small(stop_locations.filter(is_valid_location())), "stop_id"
    )
    near_stops = prefilter_points_by_radius(
        run_positions.filter(is_valid_location()),
        stop_locations.filter(is_valid_location()),
        AT_STOP_RADIUS_M,
    )
    within_radius = join_within_radius(
        near_stops, located_calls, SERVICE_KEY, AT_STOP_RADIUS_M
    )
    match_order = F.struct(
        "distance_m", F.abs(F.col("scheduled_arrival") - event_time), "stop_sequence"
    )
    candidates = within_radius.select(
        *RUN_KEY, event_time, "drst_status", match_order.alias("fit")
    )
    # Partition by run and time slice so one task both picks the best matches and aggregates them.
    partitioned = candidates.withColumn("slice", clock_slices(event_time)).repartition(
        *RUN_KEY, "slice"
    )
    best_matches = first_per_key(
        partitioned, [*RUN_KEY, "slice", "timestamp_int"], ["fit"]
    )
    visits = best_matches.groupBy(*RUN_KEY, "fit.stop_sequence").agg(
        F.count("*").alias("positions"),
        F.min(event_time).alias("reached_at"),
        F.max(event_time).alias("left_at"),
        F.bool_or(F.col("drst_status") == 1).alias("doors_opened"),
    )
    expected_calls = (
        vehicles.runs(positions).select(*RUN_KEY).join(calls, list(SERVICE_KEY))
    )
    return expected_calls.join(visits, [*RUN_KEY, "stop_sequence"], "left").select(
        *VEHICLE_KEY,
        "trip_id",
        "start_date",
        "stop_sequence",
        "stop_id",
        "scheduled_arrival",
        F.coalesce("positions", F.lit(0)).alias("positions"),
        "reached_at",
        "left_at",
        (F.col("reached_at") - F.col("scheduled_arrival")).alias("arrival_delay"),
        holds(F.col("doors_opened")).alias("doors_opened"),
    )


@query
def observed_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's arrival and departure times at its scheduled stops from its GPS trace."""
    positions = load_positions(
        spark, data_dir, *SERVICE_KEY, *COORDINATE_COLUMNS, "drst_status"
    )
    table_names = ("timetable_trips", "timetable_stop_times", "transit_stops")
    return match_stop_visits(
        positions, *(read_table(spark, data_dir, name) for name in table_names)
    )
