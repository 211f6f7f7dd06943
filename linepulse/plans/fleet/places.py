"""Spatial analysis of vehicle positions: speed grid, nearest stops and harsh-braking hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import registers
from linepulse.feeds.vehicles import HARSH_BRAKING_THRESHOLD, POSITION_KEY, VEHICLE_KEY
from linepulse.functions.geo import is_valid_location
from linepulse.functions.values import share
from linepulse.operators.graphs import connected_components
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.operators.spatial import COORDINATE_COLUMNS, find_nearest_within_radius
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_table
from linepulse.storage.scratch import materialize

# Cells per degree of latitude and longitude: squares of about 500 and 100 metres at 60 degrees north.
SPEED_GRID = (200, 100)
BRAKING_GRID = (1000, 500)

SLOW_SPEED_THRESHOLD = 2
STOP_RADIUS_M = 150
# A cell is a hotspot if at least one in this many of its positions records harsh braking.
HOTSPOT_RATE_DENOMINATOR = 20


def _grid_cell(grid: tuple[int, int]) -> Column:
    indices = (
        F.floor(F.col(name) * float(cells_per_degree)).cast("int")
        for name, cells_per_degree in zip(COORDINATE_COLUMNS, grid)
    )
    return F.struct(
        *(index.alias(name) for index, name in zip(indices, ("cell_y", "cell_x")))
    )


def speed_by_cell(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate speed and lateness per mode and cell, excluding dwell time with the doors open."""
    speed = F.col("speed")
    in_transit = positions.filter(
        is_valid_location() & (speed >= 0) & ~F.col("drst_status").eqNullSafe(1)
    )
    return (
        registers.with_transport_mode(in_transit, routes)
        .withColumn("cell", _grid_cell(SPEED_GRID))
        .groupBy("transport_mode", "cell.cell_y", "cell.cell_x")
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct(*VEHICLE_KEY).alias("vehicles"),
            F.avg(speed).alias("mean_speed"),
            share(speed < SLOW_SPEED_THRESHOLD).alias("slow_share"),
            F.avg("lateness").alias("mean_lateness"),
        )
    )


@query
def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and lateness on a grid of about 500 metres to locate congestion."""
    columns = ("route_id", *COORDINATE_COLUMNS, "speed", "drst_status", "lateness")
    positions = load_positions(spark, data_dir, *columns)
    return speed_by_cell(positions, read_table(spark, data_dir, "transit_routes"))


def find_nearest_stops(
    positions: DataFrame, stops: DataFrame, radius_m: float = STOP_RADIUS_M
) -> DataFrame:
    """Return the nearest stop on any route within `radius_m` of each valid position, or nulls."""
    stop_locations = stops.select(
        "stop_id",
        registers.resolve_station_id().alias("station_id"),
        F.col("stop_lat").alias("latitude"),
        F.col("stop_lon").alias("longitude"),
    )
    nearest = find_nearest_within_radius(
        positions.filter(is_valid_location()),
        POSITION_KEY,
        stop_locations.filter(is_valid_location()),
        radius_m,
    )
    return nearest.select(*POSITION_KEY, "stop_id", "station_id", "distance_m")


@query
def position_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the nearest stop within 150 metres to every position with a valid location."""
    stops = read_table(spark, data_dir, "transit_stops")
    return find_nearest_stops(
        load_positions(spark, data_dir, *COORDINATE_COLUMNS), stops
    )


def find_harsh_braking_areas(positions: DataFrame) -> DataFrame:
    """Return one row per cluster of hotspot cells, identified by its minimum cell index.

    Cells are adjacent if they share a side or a corner.
    """
    is_harsh = F.col("acceleration") <= HARSH_BRAKING_THRESHOLD
    braking_vehicle = F.when(is_harsh, F.struct(*VEHICLE_KEY)).alias("braker")
    # One row per cell and harshly braking vehicle, plus one for the cell's remaining positions.
    cell_vehicle_stats = materialize(
        positions.filter(is_valid_location() & F.col("acceleration").isNotNull())
        .groupBy(_grid_cell(BRAKING_GRID).alias("node"), braking_vehicle)
        .agg(
            F.count("*").alias("positions"),
            F.count_if(is_harsh).alias("harsh"),
            *(
                F.sum(F.when(is_harsh, F.col(name))).alias(name)
                for name in COORDINATE_COLUMNS
            ),
        )
    )
    is_hotspot = (
        F.sum("harsh") * HOTSPOT_RATE_DENOMINATOR >= F.sum("positions")
    ).alias("hot")
    hotspot_cells = (
        cell_vehicle_stats.groupBy("node").agg(is_hotspot).filter("hot").select("node")
    )
    areas = hotspot_cells.join(
        connected_components(materialize(_build_adjacency_edges(hotspot_cells))),
        "node",
        "left",
    ).select("node", F.coalesce("component", "node").alias("area"))
    return (
        cell_vehicle_stats.join(prepare_for_skew_join(areas), "node")
        .groupBy("area.cell_y", "area.cell_x")
        .agg(
            F.count_distinct("node").alias("cells"),
            F.sum("positions").alias("positions"),
            F.sum("harsh").alias("harsh_positions"),
            F.count_distinct("braker").alias("vehicles"),
            *(
                (F.sum(name) / F.sum("harsh")).alias(name)
                for name in COORDINATE_COLUMNS
            ),
        )
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells. By symmetry, four of the eight offsets suffice."""
    neighbours = (
        F.struct(
            (F.col("node.cell_y") + dy).alias("cell_y"),
            (F.col("node.cell_x") + dx).alias("cell_x"),
        )
        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    candidate_edges = cells.select(
        F.col("node").alias("src"), F.explode(F.array(*neighbours)).alias("dst")
    )
    return candidate_edges.join(cells.select(F.col("node").alias("dst")), "dst", "semi")


@query
def braking_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate stretches of road or track where harsh braking is common."""
    return find_harsh_braking_areas(
        load_positions(spark, data_dir, *COORDINATE_COLUMNS, "acceleration")
    )
