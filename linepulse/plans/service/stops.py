"""Stop-level queries: departure boards, headways and the busiest stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips
from linepulse.feeds.registers import with_station_id
from linepulse.feeds.trips import CALL_KEY, TRIP_KEY
from linepulse.functions.times import time_bucket
from linepulse.operators.records import last_per_key
from linepulse.operators.sequences import with_bounded_window
from linepulse.sources.tables import read_frames, read_table

BOARD_INTERVAL_SECONDS = 900
BOARD_LOOKAHEAD_SECONDS = 1800
BOARD_SLOTS = 3

BUNCHING_THRESHOLD_SECONDS = 120
# A longer gap than this between two departures is a break in service, not a headway.
MAX_HEADWAY_SECONDS = 3600


def build_departure_boards(frames: DataFrame) -> DataFrame:
    """Build point-in-time departure boards for each stop from the predictions known at the time."""

    def ceil_to_board_time(seconds: Column) -> Column:
        return -time_bucket(-seconds, BOARD_INTERVAL_SECONDS) * BOARD_INTERVAL_SECONDS

    departure = F.col("departure_time")
    known_from = ceil_to_board_time(F.unix_seconds("record.msg_time"))
    # Only the latest prediction before each board time is shown, so deduplicate to one row per
    # trip, stop and 15-minute interval, however often the prediction is republished.
    predictions = trips.predictions(frames, "route_id").withColumn(
        "known_from", known_from
    )
    latest = last_per_key(predictions, [*CALL_KEY, "known_from"])
    superseded_at = F.lead("known_from").over(
        Window.partitionBy(*CALL_KEY).orderBy("known_from")
    )
    first_board_time = F.greatest(
        "known_from", ceil_to_board_time(departure - BOARD_LOOKAHEAD_SECONDS)
    )
    board_window = Window.partitionBy("stop_id", "board_time").orderBy(
        departure, *TRIP_KEY
    )
    return (
        latest.withColumns(
            {"since": first_board_time, "until": F.least(departure, superseded_at - 1)}
        )
        .filter(F.col("since") <= F.col("until"))
        .withColumn(
            "board_time",
            F.explode(F.sequence("since", "until", F.lit(BOARD_INTERVAL_SECONDS))),
        )
        .withColumn("slot", F.row_number().over(board_window))
        .filter(F.col("slot") <= BOARD_SLOTS)
        .select("stop_id", "board_time", "slot", *TRIP_KEY, "route_id", departure)
    )


@query
def departure_board_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each stop's departure board at 15-minute intervals."""
    return build_departure_boards(read_frames(spark, data_dir, "trip_frames"))


def compute_headway_stats(frames: DataFrame) -> DataFrame:
    """Compute headways and the expected wait of a randomly arriving rider, per route and stop."""
    keys = ["route_id", "stop_id"]
    departure = F.col("departure_time")
    calls = trips.calls(frames, "route_id").dropna(subset="route_id")
    departure_gaps = with_bounded_window(
        calls.groupBy(*keys, departure).count(),
        keys,
        "departure_time",
        lambda window: {"gap": departure - F.lag(departure).over(window)},
        back=MAX_HEADWAY_SECONDS,
    )
    gap = F.when(F.col("gap") <= MAX_HEADWAY_SECONDS, F.col("gap"))
    # Each additional departure in the same second counts as a headway of 0.
    zero_headway_count = F.sum(F.col("count") - 1)
    headway_count = F.count(gap) + zero_headway_count
    return (
        departure_gaps.groupBy(*keys)
        .agg(
            headway_count.alias("headways"),
            F.try_divide(F.coalesce(F.sum(gap), F.lit(0)), headway_count).alias(
                "mean_headway"
            ),
            F.coalesce(F.max(gap), F.lit(0)).alias("max_headway"),
            (F.count_if(gap < BUNCHING_THRESHOLD_SECONDS) + zero_headway_count).alias(
                "bunched"
            ),
            (F.sum(gap * gap) / (2 * F.sum(gap))).alias("expected_wait"),
        )
        .filter(F.col("headways") > 0)
    )


@query
def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure regularity, bunching and the expected wait at every stop of every route."""
    return compute_headway_stats(read_frames(spark, data_dir, "trip_frames"))


def top_stations(frames: DataFrame, stops: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N stations by call count per operating day, breaking ties by lowest id."""
    rank_window = Window.partitionBy("start_date").orderBy(
        F.desc("calls"), "station_id"
    )
    call_counts = (
        trips.calls(frames, "route_id")
        .groupBy("start_date", "stop_id", "route_id")
        .count()
    )
    return (
        with_station_id(call_counts, stops)
        .groupBy("start_date", "station_id")
        .agg(
            F.sum("count").alias("calls"),
            F.count_distinct("route_id").alias("routes"),
            F.count_distinct("stop_id").alias("stops"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("start_date", "place", "station_id", "calls", "routes", "stops")
    )


@query
def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten stations with the most calls on each operating day."""
    stops = read_table(spark, data_dir, "transit_stops")
    return top_stations(read_frames(spark, data_dir, "trip_frames"), stops)
