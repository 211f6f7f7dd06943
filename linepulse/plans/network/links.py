"""Station-to-station link metrics: ride times, outliers and delay buildup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips
from linepulse.feeds.registers import with_station_id
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.operators.percentiles import Distribution
from linepulse.operators.records import first_per_key, last_per_key
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import materialize, resolve_output_folder

LINK_KEYS = ["from_station", "to_station"]

# On a link with at least three hops, a ride is an outlier if it exceeds the median by more than
# both two minutes and five times the median absolute deviation (MAD).
MIN_HOPS_FOR_OUTLIER_CHECK = 3
OUTLIER_THRESHOLD_SECONDS = 120
OUTLIER_SPREAD_MULTIPLIER = 5


def build_station_hops(frames: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per station-to-station hop of a trip, the base input for network analyses."""
    return trips.hops(
        with_station_id(trips.calls(frames, "route_id").drop("record"), stops)
    )


def load_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = read_table(spark, data_dir, "transit_stops")
    return build_station_hops(read_frames(spark, data_dir, "trip_frames"), stops)


def summarize_links(hops: DataFrame) -> DataFrame:
    """Aggregate hops into traffic counts and ride time statistics per directed station pair."""
    ride_counts = materialize(hops.groupBy(*LINK_KEYS, "route_id", "ride").count())
    ride_dist = Distribution(ride_counts, LINK_KEYS, "ride", weight=F.col("count"))
    traffic = ride_counts.groupBy(*LINK_KEYS).agg(
        F.sum("count").alias("hops"), F.count_distinct("route_id").alias("routes")
    )
    ride_stats = ride_dist.summarize(
        min_ride=F.min("ride"),
        median_ride=ride_dist.percentile(50),
        p90_ride=ride_dist.percentile(90),
        mean_ride=ride_dist.mean(),
    )
    return traffic.join(ride_stats, LINK_KEYS)


def station_traffic(links: DataFrame) -> DataFrame:
    """Sum the inbound and outbound `hops` of each station in `links`."""
    endpoints = links.unpivot("hops", LINK_KEYS, "side", "station_id")
    return endpoints.groupBy("station_id").agg(
        *(
            F.sum(F.when(F.col("side") == side, F.col("hops")).otherwise(0)).alias(name)
            for name, side in (("in_hops", "to_station"), ("out_hops", "from_station"))
        )
    )


@query
def station_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the directed station graph from observed trips and write its links and stations."""
    output = resolve_output_folder(spark, output)
    links_table = ParquetTable(spark, f"{output}/links")
    links_table.overwrite(summarize_links(load_hops(spark, data_dir)))
    ParquetTable(spark, f"{output}/stations").overwrite(
        station_traffic(links_table.read())
    )
    return links_table.read()


def find_slow_ride_outliers(hops: DataFrame) -> DataFrame:
    """Return hops that are unusually slow for their link. Median and MAD avoid outlier masking."""
    output_columns = [*trips.CALL_KEY, "route_id", "departure_time", *LINK_KEYS, "ride"]
    hops = materialize(hops.select(*output_columns))
    excess = F.col("ride") - F.col("median_ride")

    ride_dist = Distribution(hops, LINK_KEYS, "ride")
    deviations = ride_dist.deviations_from_median("median_ride")
    baselines = deviations.summarize(
        hops=deviations.count(), ride_spread=deviations.percentile(50)
    )
    return (
        hops.filter(F.col("ride") > OUTLIER_THRESHOLD_SECONDS)
        .join(
            prepare_for_skew_join(
                baselines.filter(F.col("hops") >= MIN_HOPS_FOR_OUTLIER_CHECK)
            ),
            LINK_KEYS,
        )
        .filter(
            (excess > OUTLIER_THRESHOLD_SECONDS)
            & (excess > OUTLIER_SPREAD_MULTIPLIER * F.col("ride_spread"))
        )
        .select(*output_columns, "median_ride", "ride_spread")
    )


@query
def ride_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually slow rides between two stations as possible incidents."""
    return find_slow_ride_outliers(load_hops(spark, data_dir))


def excess_ride_time_by_link(frames: DataFrame, stops: DataFrame) -> DataFrame:
    """Aggregate, per link, the seconds by which rides exceeded their first predicted duration.

    The baseline comes from the first record that predicts both stops, so a delay to the whole trip
    does not count. Hops without such a record are excluded.
    """
    predictions = materialize(trips.predictions(frames))
    calls = with_station_id(last_per_key(predictions, trips.CALL_KEY), stops)
    hops = trips.hops(
        calls.withColumn("next_stop", F.lead("stop_id").over(trips.call_order_window()))
    )
    hop_keys = [*trips.TRIP_KEY, "call_no", *LINK_KEYS, "ride"]
    endpoints = hops.select(
        *hop_keys, F.posexplode(F.array("stop_id", "next_stop")).alias("end", "stop_id")
    )
    signed_time = F.when(F.col("end") == 1, F.col("arrival_time")).otherwise(
        -F.col("departure_time")
    )
    predicted_rides = (
        endpoints.join(predictions, list(trips.CALL_KEY))
        .groupBy(*hop_keys, "record")
        .agg(F.sum(signed_time).alias("planned_ride"), F.count("*").alias("ends"))
        .filter(F.col("ends") == 2)
    )
    with_excess = first_per_key(predicted_rides, hop_keys).withColumn(
        "lost", F.col("ride") - F.col("planned_ride")
    )
    excess_dist = Distribution(with_excess, LINK_KEYS, "lost")
    return excess_dist.summarize(
        hops=excess_dist.count(),
        slower_hops=excess_dist.count(F.col("lost") > 0),
        mean_lost=excess_dist.mean(),
        median_lost=excess_dist.percentile(50),
        p90_lost=excess_dist.percentile(90),
    )


@query
def link_delay_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links where trips consistently lose time, indicating too little scheduled ride time."""
    stops = read_table(spark, data_dir, "transit_stops")
    return excess_ride_time_by_link(read_frames(spark, data_dir, "trip_frames"), stops)
