"""Network topology: connected components, PageRank and betweenness centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.operators import graphs
from linepulse.operators.betweenness import betweenness
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.plans.network.links import LINK_KEYS, station_traffic, load_hops
from linepulse.storage.scratch import materialize


def _to_edges(hops: DataFrame) -> DataFrame:
    return hops.select(*LINK_KEYS).toDF("src", "dst")


def find_network_components(hops: DataFrame) -> DataFrame:
    """Assign each station to its weakly connected component; `in_main` flags the largest one."""
    components = graphs.connected_components(materialize(_to_edges(hops).distinct()))
    components = components.withColumnsRenamed(
        {"node": "station_id", "component": "component_id"}
    )
    sizes = components.groupBy("component_id").agg(F.count("*").alias("component_size"))
    largest_id = F.min_by(
        "component_id", F.struct(-F.col("component_size"), "component_id")
    )
    in_main = F.col("component_id").eqNullSafe(F.lit(sizes.agg(largest_id).first()[0]))
    return components.join(prepare_for_skew_join(sizes), "component_id").select(
        "station_id", "component_id", "component_size", in_main.alias("in_main")
    )


@query
def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stations that no observed service connects to the rest of the network."""
    return find_network_components(load_hops(spark, data_dir))


def compute_station_pagerank(hops: DataFrame) -> DataFrame:
    """Compute each station's PageRank, weighting links by hop count, and join its raw traffic."""
    links = materialize(hops.groupBy(*LINK_KEYS).agg(F.count("*").alias("hops")))
    scores = graphs.pagerank(links.toDF("src", "dst", "weight"))
    return scores.withColumnRenamed("node", "station_id").join(
        station_traffic(links), "station_id"
    )


@query
def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by traffic-weighted PageRank."""
    return compute_station_pagerank(load_hops(spark, data_dir))


def compute_station_betweenness(hops: DataFrame) -> DataFrame:
    """Compute each station's degree and betweenness on the undirected, unweighted graph."""
    return betweenness(_to_edges(hops)).withColumnRenamed("node", "station_id")


@query
def station_betweenness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality to identify bottleneck stations."""
    return compute_station_betweenness(load_hops(spark, data_dir))
