"""Run-level metrics: distance, dwell time, occupancy and turnarounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.feeds.vehicles import (
    MAX_PLAUSIBLE_SPEED,
    LATE_THRESHOLD_SECONDS,
    RUN_KEY,
    SERVICE_KEY,
    VEHICLE_KEY,
)
from linepulse.functions.geo import distance_m, is_valid_location
from linepulse.functions.times import HOUR, epoch_to_local_ntz
from linepulse.operators.percentiles import Distribution
from linepulse.operators.sequences import with_running_aggregates, sessionize
from linepulse.operators.spatial import COORDINATE_COLUMNS
from linepulse.plans.tables.clean_positions import load_positions

CROWDED_OCCUPANCY_THRESHOLD = 80
# Consecutive runs separated by a longer gap than this are treated as independent.
MAX_LAYOVER_SECONDS = 1800


def summarize_runs(positions: DataFrame) -> DataFrame:
    """Aggregate to one row per run. Distance skips invalid locations and implausibly fast steps.

    `measured_seconds` is the total duration of the steps included in the distance.
    """
    event_time = F.col("timestamp_int")
    with_previous = with_running_aggregates(
        vehicles.filter_run_positions(positions),
        RUN_KEY,
        "timestamp_int",
        previous_time=(F.max, event_time),
        last_fix=(
            F.max,
            F.when(is_valid_location(), F.struct(event_time, "latitude", "longitude")),
        ),
    )
    distance_from_last_fix = distance_m(
        "last_fix.latitude", "last_fix.longitude", "latitude", "longitude"
    )
    step_m = F.col("step_m")
    step_seconds = event_time - F.col("last_fix.timestamp_int")
    is_plausible = step_m / step_seconds <= MAX_PLAUSIBLE_SPEED
    metrics = {
        "longest_gap": F.max(event_time - F.col("previous_time")),
        "distance_m": F.sum(F.when(is_plausible, step_m).otherwise(0.0)),
        "measured_seconds": F.sum(F.when(is_plausible, step_seconds)),
        "max_speed": F.max("speed"),
        "first_lateness": vehicles.first_lateness(),
        "last_lateness": vehicles.last_lateness(),
        "max_lateness": F.max("lateness"),
    }
    with_steps = with_previous.withColumn(
        "step_m", F.when(is_valid_location(), distance_from_last_fix)
    )
    summaries = vehicles.runs(with_steps, positions=F.count("*"), **metrics)
    return summaries.select(*RUN_KEY, "positions", "first_time", "last_time", *metrics)


def _load_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_runs(
        load_positions(
            spark, data_dir, *SERVICE_KEY, *COORDINATE_COLUMNS, "speed", "lateness"
        )
    )


@query
def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's duration, distance, speed and lateness."""
    return _load_run_summaries(spark, data_dir).drop("measured_seconds")


def summarize_delivered_service(summaries: DataFrame) -> DataFrame:
    """Aggregate the output of `summarize_runs` by route and operating day.

    `commercial_speed` is in kilometres per hour over the measured steps, including stationary
    time. `on_time_share` only considers runs with a known final lateness.
    """
    total_km = F.sum("distance_m") / 1000
    total_hours = F.sum(F.col("last_time") - F.col("first_time")) / HOUR
    is_on_time = F.col("last_lateness").between(
        vehicles.EARLY_THRESHOLD_SECONDS, LATE_THRESHOLD_SECONDS
    )
    return summaries.groupBy("route_id", "operating_day").agg(
        F.count("*").alias("runs"),
        F.count_distinct(*VEHICLE_KEY).alias("vehicles"),
        total_km.alias("vehicle_km"),
        total_hours.alias("vehicle_hours"),
        F.try_divide(total_km, F.sum("measured_seconds") / HOUR).alias(
            "commercial_speed"
        ),
        F.avg(is_on_time.cast("int")).alias("on_time_share"),
    )


@query
def service_delivered_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicle kilometres, vehicle hours, speed and punctuality per route and day."""
    return summarize_delivered_service(_load_run_summaries(spark, data_dir))


def compute_door_dwell_times(positions: DataFrame) -> DataFrame:
    """Aggregate seconds from first door-open to next door-closed report, by route and direction."""
    door_sessions = sessionize(
        vehicles.filter_run_positions(positions).filter(
            F.col("drst_status").isin(0, 1)
        ),
        RUN_KEY,
        ["timestamp_int", "drst_status"],
        lambda prev, curr: prev["drst_status"] == curr["drst_status"],
    )
    openings = door_sessions.filter(
        (F.col("first.drst_status") == 1) & F.col("after").isNotNull()
    )
    dwell_seconds = F.col("after.timestamp_int") - F.col("first.timestamp_int")
    dwell_dist = Distribution(
        openings.withColumn("dwell", dwell_seconds), ["route_id", "direction"], "dwell"
    )
    return dwell_dist.summarize(
        openings=dwell_dist.count(),
        mean_dwell=dwell_dist.mean(),
        median_dwell=dwell_dist.percentile(50),
        p90_dwell=dwell_dist.percentile(90),
        max_dwell=F.max("dwell"),
    )


@query
def door_dwell_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report door-open dwell times per route and direction."""
    return compute_door_dwell_times(
        load_positions(spark, data_dir, *SERVICE_KEY, "drst_status")
    )


def hourly_occupancy(positions: DataFrame) -> DataFrame:
    """Aggregate occupancy by route, direction and local hour.

    Vehicles without a passenger counter always report 0, so runs that never exceed 0 are excluded.
    """
    occupancy = F.col("occupancy")
    per_run_and_hour = (
        vehicles.filter_run_positions(positions)
        .filter(occupancy.between(0, 100))
        .groupBy(
            *RUN_KEY, F.hour(epoch_to_local_ntz("timestamp_int")).alias("local_hour")
        )
        .agg(
            F.count("*").alias("positions"),
            F.sum(occupancy).alias("load"),
            F.max(occupancy).alias("fullest"),
            F.count_if(occupancy >= CROWDED_OCCUPANCY_THRESHOLD).alias("crowded"),
        )
    )
    positions = F.sum("positions")
    return (
        # Each run has at most 24 rows after pre-aggregation, so window partitions stay small.
        per_run_and_hour.withColumn(
            "counted", F.max("fullest").over(Window.partitionBy(*RUN_KEY)) > 0
        )
        .filter("counted")
        .groupBy("route_id", "direction", "local_hour")
        .agg(
            positions.alias("positions"),
            F.count("*").alias("runs"),
            (F.sum("load") / positions).alias("mean_occupancy"),
            F.max("fullest").alias("max_occupancy"),
            (F.sum("crowded") / positions).alias("crowded_share"),
        )
    )


@query
def occupancy_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occupancy and crowding by route, direction and local hour."""
    return hourly_occupancy(load_positions(spark, data_dir, *SERVICE_KEY, "occupancy"))


def with_turnaround(runs: DataFrame) -> DataFrame:
    """Add `layover` (seconds since the vehicle's previous run) and `inbound` (its final lateness).

    Both are null unless the previous run ended 1 to `MAX_LAYOVER_SECONDS` seconds earlier.
    """
    run_struct = F.struct("first_time", "last_time", "last_lateness")
    with_previous_run = with_running_aggregates(
        runs, VEHICLE_KEY, "first_time", run_before=(F.max, run_struct)
    )
    layover = F.col("first_time") - F.col("run_before.last_time")
    is_turnaround = layover.between(1, MAX_LAYOVER_SECONDS)
    inbound_lateness = F.when(is_turnaround, F.col("run_before.last_lateness"))
    with_layover = with_previous_run.withColumns(
        {"layover": F.when(is_turnaround, layover), "inbound": inbound_lateness}
    )
    return with_layover.drop("run_before")


def compute_lateness_propagation(positions: DataFrame) -> DataFrame:
    """Count, per route, how often a vehicle that arrives late also starts its next run late."""
    runs = vehicles.runs(
        positions,
        outbound=vehicles.first_lateness(),
        last_lateness=vehicles.last_lateness(),
    )
    is_late_inbound = F.col("inbound") > LATE_THRESHOLD_SECONDS
    return (
        with_turnaround(runs)
        .dropna(subset=["inbound", "outbound"])
        .groupBy("route_id")
        .agg(
            F.count("*").alias("turnarounds"),
            F.avg("layover").alias("mean_layover"),
            F.avg("inbound").alias("mean_inbound"),
            F.avg("outbound").alias("mean_outbound"),
            F.count_if(is_late_inbound).alias("late_inbound"),
            F.count_if(
                is_late_inbound & (F.col("outbound") > LATE_THRESHOLD_SECONDS)
            ).alias("carried_over"),
        )
    )


@query
def layover_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes where short layovers let lateness propagate to the next run."""
    return compute_lateness_propagation(
        load_positions(spark, data_dir, *SERVICE_KEY, "lateness")
    )
