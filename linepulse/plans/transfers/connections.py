"""Transfer wait times, poor and broken connections, and suggested timetable shifts.

The DataFrame functions in this module take the output of `build_interchange_calls`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.trips import CALL_KEY
from linepulse.functions.times import time_bucket
from linepulse.operators.joins import interval_join
from linepulse.operators.percentiles import Distribution
from linepulse.operators.records import first_per_key
from linepulse.operators.sequences import with_bounded_window
from linepulse.plans.transfers.changing import (
    MIN_TRANSFER_SECONDS,
    GOOD_WAIT_SECONDS,
    filter_bus_departures,
    catchable_arrival_interval,
    build_interchange_calls,
    find_transfer_opportunities,
    filter_train_arrivals,
)
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.scratch import materialize

MIN_TRANSFER_OPPORTUNITIES = 3
MAX_SHIFT_MINUTES = 10

_BUS_LINE_KEYS = ["station_id", "bus_route"]


def _load_interchange_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_interchange_calls(
        read_frames(spark, data_dir, "trip_frames"),
        read_table(spark, data_dir, "transit_stops"),
        read_table(spark, data_dir, "transit_routes"),
    )


def compute_bus_waits(calls: DataFrame) -> DataFrame:
    """Return the wait and a just-missed flag per train arrival and bus route at its station."""
    return find_transfer_opportunities(
        filter_train_arrivals(calls), filter_bus_departures(calls)
    ).select(
        *CALL_KEY,
        F.col("to_route").alias("bus_route"),
        "station_id",
        F.col("route_id").alias("train_route"),
        "arrival_time",
        "wait_seconds",
        "just_missed",
    )


@query
def train_bus_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every train arrival, find the wait for each bus route at that station."""
    return compute_bus_waits(_load_interchange_calls(spark, data_dir))


def rank_transfers(calls: DataFrame) -> DataFrame:
    """Rank each station and route pair, in both directions, by its number of poor transfers.

    A transfer opportunity is poor if the wait is long or there is no connection. Tied pairs share
    the same rank in `place`.
    """
    wait = F.col("wait_seconds")
    opportunities = find_transfer_opportunities(
        calls.filter("arrives"), calls.filter("departs")
    )
    waits = Distribution(
        opportunities.withColumnRenamed("route_id", "from_route"),
        ["station_id", "from_route", "to_route"],
        "wait_seconds",
    )
    poor_count = waits.count(wait.isNull() | (wait > GOOD_WAIT_SECONDS))
    pair_stats = materialize(
        waits.summarize(
            chances=waits.count(),
            poor=poor_count,
            poor_share=poor_count / waits.count(),
            median_wait=waits.percentile(50),
            badly_planned=(waits.count() >= MIN_TRANSFER_OPPORTUNITIES)
            & (2 * poor_count > waits.count()),
        )
    )
    # Rank only the distinct counts, which keeps the unpartitioned window small: n distinct counts
    # require about n^2/2 poor transfers.
    preceding_window = Window.orderBy(F.desc("poor")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1).cast("int")
    ranks = pair_stats.groupBy("poor").count().select("poor", rank.alias("place"))
    return pair_stats.join(ranks, "poor").select(*pair_stats.columns, "place")


@query
def transfer_sync_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stations and route pairs where trains and buses connect poorly."""
    return rank_transfers(_load_interchange_calls(spark, data_dir))


def evaluate_planned_connections(calls: DataFrame) -> DataFrame:
    """Return good train-to-bus connections as first announced, flagging those broken by delays."""
    departure = F.col("planned_departure")
    buses = filter_bus_departures(calls).select(
        "station_id",
        F.col("route_id").alias("bus_route"),
        departure,
        *CALL_KEY,
        "departure_time",
    )
    intervals = with_bounded_window(
        first_per_key(buses, [*_BUS_LINE_KEYS, "planned_departure"], CALL_KEY),
        _BUS_LINE_KEYS,
        "planned_departure",
        lambda window: catchable_arrival_interval(
            departure, F.lag(departure).over(window), GOOD_WAIT_SECONDS
        ),
        back=GOOD_WAIT_SECONDS,
    )
    bus_intervals = intervals.withColumnRenamed("trip_id", "bus_trip_id").drop(
        *CALL_KEY
    )
    trains = filter_train_arrivals(calls).select(
        *CALL_KEY, "station_id", "planned_arrival", "arrival_time"
    )
    final_gap = F.col("departure_time") - F.col("arrival_time")
    return interval_join(
        trains, bus_intervals, ["station_id"], "planned_arrival"
    ).select(
        *CALL_KEY,
        "bus_route",
        "station_id",
        "bus_trip_id",
        (departure - F.col("planned_arrival")).alias("planned_gap"),
        final_gap.alias("final_gap"),
        (final_gap < MIN_TRANSFER_SECONDS).alias("broken"),
    )


@query
def broken_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the train-to-bus connections that worked as announced, and those that delays broke."""
    return evaluate_planned_connections(_load_interchange_calls(spark, data_dir))


def find_best_schedule_shifts(calls: DataFrame) -> DataFrame:
    """Find the shift in minutes that maximizes good train connections per station and bus route.

    Ties are broken by the smallest absolute shift, then by the earlier one.
    """
    departure = F.col("departure_time")
    shift = F.col("shift")
    max_shift_seconds = MAX_SHIFT_MINUTES * 60
    # The range of good waits is eight minutes long. If it contains any departure of an eight-minute
    # bucket, it contains the bucket's first or last. Keeping only those two limits the join fan-out
    # to ten departures per arrival and route.
    bucket = time_bucket(departure, GOOD_WAIT_SECONDS - MIN_TRANSFER_SECONDS)
    boundary_departures = (
        filter_bus_departures(calls)
        .groupBy(
            "station_id", F.col("route_id").alias("bus_route"), bucket.alias("block")
        )
        .agg(
            F.array_distinct(F.array(F.min(departure), F.max(departure))).alias("ends")
        )
        .select(*_BUS_LINE_KEYS, F.explode("ends").alias("departure_time"))
        .withColumns(
            {
                "since": departure - GOOD_WAIT_SECONDS - max_shift_seconds,
                "until": departure - MIN_TRANSFER_SECONDS + max_shift_seconds,
            }
        )
    )
    arrival_counts = (
        filter_train_arrivals(calls).groupBy("station_id", "arrival_time").count()
    )
    gap = departure - F.col("arrival_time")
    earliest_shift = F.greatest(
        F.ceil((MIN_TRANSFER_SECONDS - gap) / 60), F.lit(-MAX_SHIFT_MINUTES)
    )
    latest_shift = F.least(
        F.floor((GOOD_WAIT_SECONDS - gap) / 60), F.lit(MAX_SHIFT_MINUTES)
    )
    connections_per_shift = (
        interval_join(
            arrival_counts, boundary_departures, ["station_id"], "arrival_time"
        )
        .withColumn(
            "shift",
            F.explode(F.sequence(earliest_shift.cast("int"), latest_shift.cast("int"))),
        )
        .select(*_BUS_LINE_KEYS, shift, "arrival_time", "count")
        .distinct()
        .groupBy(*_BUS_LINE_KEYS, shift)
        .agg(F.sum("count").alias("met"))
    )
    return connections_per_shift.groupBy(*_BUS_LINE_KEYS).agg(
        F.min_by(shift, F.struct(-F.col("met"), F.abs(shift), shift)).alias(
            "best_shift"
        ),
        F.sum(F.when(shift == 0, F.col("met")).otherwise(0)).alias("met_now"),
        F.max("met").alias("met_best"),
    )


@query
def timetable_shift_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a shift in minutes per station and bus route to connect with the most trains."""
    return find_best_schedule_shifts(_load_interchange_calls(spark, data_dir))
