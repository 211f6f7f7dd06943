"""Network routing: shortest ride times, earliest arrivals and transfers between routes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips
from linepulse.feeds.registers import with_station_id
from linepulse.feeds.trips import TRIP_KEY
from linepulse.operators.graphs import breadth_first_levels, shortest_paths
from linepulse.operators.joins import broadcast_if_small
from linepulse.operators.percentiles import Distribution
from linepulse.plans.network.links import LINK_KEYS, load_hops
from linepulse.plans.transfers.changing import MIN_TRANSFER_SECONDS
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.scratch import materialize, materialize_with_aggregate

_HUB_SALT_BUCKETS = 16


def _find_main_hub(departures: DataFrame, *keys: str) -> DataFrame:
    """Return as `origin` the `from_station` with the most `hops` per key; lowest ID breaks ties."""
    totals = departures.groupBy(*keys, "from_station").agg(F.sum("hops").alias("hops"))
    busiest_station = F.min_by("from_station", F.struct(-F.col("hops"), "from_station"))
    return (
        totals.groupBy(*keys)
        .agg(busiest_station.alias("origin"))
        .dropna(subset="origin")
    )


def ride_times_from_hub(hops: DataFrame) -> DataFrame:
    """Compute shortest paths from the main hub, weighting each link by its median ride time."""
    ride_dist = Distribution(hops, LINK_KEYS, "ride")
    links = materialize(
        ride_dist.summarize(cost=ride_dist.percentile(50), hops=ride_dist.count())
    )
    edges = links.select(*LINK_KEYS, "cost").toDF("src", "dst", "cost")
    return shortest_paths(edges, _find_main_hub(links)).select(
        F.col("node").alias("station_id"),
        F.col("origin").alias("origin_id"),
        F.col("cost").alias("ride_seconds"),
        "links",
    )


@query
def fastest_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest ride time from the main hub to every station."""
    return ride_times_from_hub(load_hops(spark, data_dir))


def earliest_arrivals_from_hub(hops: DataFrame) -> DataFrame:
    """Compute the earliest arrival at each station from each operating day's main hub.

    Each iteration boards every trip reachable from the arrivals found so far and follows it for as
    long as its hops are consecutive. This takes one iteration per transfer rather than per hop,
    and all days are processed together.
    """
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("call_no")
    leg_id = (F.col("call_no") - F.row_number().over(trip_window)).alias("leg")
    hops = materialize(
        hops.select(
            *TRIP_KEY, leg_id, "call_no", *LINK_KEYS, "departure_time", "arrival_time"
        )
    )
    hubs = materialize(_find_main_hub(hops.withColumn("hops", F.lit(1)), "start_date"))
    hops = hops.join(broadcast_if_small(hubs), "start_date")
    is_from_hub = F.col("from_station") == F.col("origin")
    can_transfer = F.col("departure_time") >= F.col("reached_at") + MIN_TRANSFER_SECONDS
    is_aboard = F.bool_or(is_from_hub | can_transfer).over(
        Window.partitionBy(*TRIP_KEY, "leg").orderBy("call_no")
    )
    # Stations are only ever added or reached earlier, so an unchanged count and sum mean convergence.
    checksum_expr = F.struct(
        F.count("*"), F.sum(F.col("arrival_time").cast("decimal(38)"))
    )

    hops_with_arrivals = hops.withColumn("reached_at", F.lit(None).cast("bigint"))
    prev_checksum = None
    while True:
        arrivals, checksum = materialize_with_aggregate(
            hops_with_arrivals.withColumn("aboard", is_aboard)
            .filter(F.col("aboard") & (F.col("to_station") != F.col("origin")))
            .groupBy("start_date", "to_station", "origin")
            .agg(F.min("arrival_time").alias("arrival_time")),
            checksum_expr,
        )
        if checksum == prev_checksum:
            return arrivals.toDF(
                "start_date", "station_id", "origin_id", "arrival_time"
            )
        arrival_lookup = arrivals.drop("origin").toDF(
            "start_date", "from_station", "reached_at"
        )
        arrival_lookup = broadcast_if_small(arrival_lookup)
        hops_with_arrivals = hops.join(
            arrival_lookup, ["start_date", "from_station"], "left"
        )
        prev_checksum = checksum


@query
def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations reachable from the main hub each day and their earliest arrival times."""
    return earliest_arrivals_from_hub(load_hops(spark, data_dir))


def min_transfers_between_routes(frames: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the minimum transfers and shared station count for each pair of connected routes.

    Calls are first deduplicated to distinct (station, route) pairs, so later stages scale with
    network size rather than data volume.
    """
    calls = with_station_id(
        trips.calls(frames, "route_id").dropna(subset="route_id"), stops
    )
    station_routes = materialize(calls.select("station_id", "route_id").distinct())
    # Salt one side and replicate the other to spread skewed hub stations across several tasks.
    salt = F.pmod(F.hash("src"), F.lit(_HUB_SALT_BUCKETS))
    all_salts = F.lit(list(range(_HUB_SALT_BUCKETS)))
    replicated = station_routes.toDF("station_id", "dst").withColumn(
        "salt", F.explode(all_salts)
    )
    route_edges = materialize(
        station_routes.toDF("station_id", "src")
        .withColumn("salt", salt)
        .join(replicated, ["station_id", "salt"])
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("shared_stations"))
    )
    routes = route_edges.select(F.col("src").alias("node")).distinct()
    levels = breadth_first_levels(
        broadcast_if_small(route_edges.select("src", "dst")), routes
    )
    indirect_pairs = (
        level.select("source", "node", F.lit(num_transfers), F.lit(0))
        for num_transfers, level in enumerate(levels[2:], start=2)
    )
    direct_pairs = route_edges.select("src", "dst", F.lit(1), "shared_stations")
    all_pairs = reduce(DataFrame.union, indirect_pairs, direct_pairs)
    return all_pairs.toDF("from_route", "to_route", "changes", "shared_stations")


@query
def fewest_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers needed between any two routes to identify poorly connected lines."""
    stops = read_table(spark, data_dir, "transit_stops")
    return min_transfers_between_routes(
        read_frames(spark, data_dir, "trip_frames"), stops
    )
