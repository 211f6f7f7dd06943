"""In-service fleet size: daily, at peak and over a rolling 7-day window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.vehicles import RUN_KEY, SERVICE_KEY
from linepulse.functions.times import epoch_to_utc_date
from linepulse.functions.values import all_not_null
from linepulse.operators.sequences import (
    compute_overlap_deltas,
    accumulate_overlap_deltas,
)
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_table
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import resolve_output_folder

# HyperLogLog sketches with 2^14 registers use at most 16 KiB, with about 0.8% relative error.
SKETCH_BITS = 14
DAYS_PER_WEEK = 7


def daily_fleet_size(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Count positions and distinct vehicles, routes and runs per day, mode and operator."""
    event_day = epoch_to_utc_date("timestamp_int").alias("event_day")
    counts_per_run = positions.groupBy(event_day, *RUN_KEY).count()
    return (
        with_transport_mode(counts_per_run, routes)
        .groupBy("event_day", "transport_mode", "operator")
        .agg(
            F.sum("count").alias("positions"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count_distinct("route_id").alias("routes"),
            F.count_if(all_not_null(*SERVICE_KEY)).alias("runs"),
        )
    )


@query
def fleet_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily in-service fleet size by mode and operator."""
    routes = read_table(spark, data_dir, "transit_routes")
    return daily_fleet_size(load_positions(spark, data_dir, *SERVICE_KEY), routes)


def peak_runs(positions: DataFrame) -> DataFrame:
    """Find peak concurrent runs, and when first reached, per operator and operating day."""
    keys = ["operator", "operating_day"]
    intervals = vehicles.runs(positions).withColumns(
        {"start": F.col("first_time"), "end": F.col("last_time") + 1}
    )
    totals = intervals.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        F.sum(F.col("last_time") - F.col("first_time")).alias("service_seconds"),
    )
    peaks = (
        accumulate_overlap_deltas(compute_overlap_deltas(intervals, keys), keys)
        .groupBy(*keys)
        .agg(
            F.max("depth").alias("peak_runs"),
            F.min_by("at", F.struct(-F.col("depth"), "at")).alias("peak_time"),
        )
    )
    metric_columns = ("runs", "peak_runs", "peak_time", "service_seconds")
    return totals.join(peaks, keys).select(*keys, *metric_columns)


@query
def peak_fleet_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's peak concurrent runs, which determine its required fleet size."""
    return peak_runs(load_positions(spark, data_dir, *SERVICE_KEY))


def daily_sketches(positions: DataFrame) -> DataFrame:
    """Count positions and build HyperLogLog sketches of vehicles and runs per operator and day."""
    run_hash = F.when(all_not_null(*SERVICE_KEY), F.xxhash64(*RUN_KEY))
    return positions.groupBy(
        "operator", epoch_to_utc_date("timestamp_int").alias("event_day")
    ).agg(
        F.count("*").alias("positions"),
        F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"),
        F.hll_sketch_agg(run_hash, SKETCH_BITS).alias("runs"),
    )


def rolling_weekly_fleet_size(sketches: DataFrame) -> DataFrame:
    """Merge `daily_sketches` over trailing 7-day windows to estimate distinct vehicles and runs."""
    event_day = F.col("event_day")
    return (
        sketches.withColumn(
            "week_end",
            F.explode(F.sequence(event_day, F.date_add(event_day, DAYS_PER_WEEK - 1))),
        )
        .groupBy("operator", "week_end")
        .agg(
            F.max(event_day).alias("event_day"),
            F.sum("positions").alias("positions_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("runs")).alias("runs_7d"),
        )
        .filter(event_day == F.col("week_end"))
        .drop("week_end")
    )


@query
def rolling_fleet_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each operator's distinct vehicles and runs per rolling week from stored sketches."""
    table = ParquetTable(
        spark, f"{resolve_output_folder(spark, output)}/daily_sketches", ["event_day"]
    )
    table.replace_partitions(
        daily_sketches(load_positions(spark, data_dir, *SERVICE_KEY))
    )
    return rolling_weekly_fleet_size(table.read())
