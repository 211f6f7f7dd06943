"""Exact nearest-neighbour joins that use a spatial grid to compare only nearby candidates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.geo import (
    METRES_PER_DEGREE,
    to_cartesian_m,
    distance_m,
    is_valid_location,
)
from linepulse.functions.times import time_bucket
from linepulse.functions.values import let, array_size_or_zero, once
from linepulse.operators.joins import (
    BROADCAST_BYTES,
    estimate_size_bytes,
    measured,
    prepare_for_skew_join,
)
from linepulse.operators.records import first_per_key

COORDINATE_COLUMNS = ("latitude", "longitude")
_PLACE_COLUMN_ALIASES = {"latitude": "_place_latitude", "longitude": "_place_longitude"}

# Two-level grid of regions subdivided into cells: index columns (north, east) and width in degrees.
_REGION = ("_region_y", "_region_x")
_REGION_DEGREES = 2.0
_CELL = ("_cell_y", "_cell_x")
_CELL_DEGREES = 1 / 32

# Edge lengths of the cubes searched around a region, and of a fallback cube that covers the earth.
_SEARCH_EDGES_M = (400_000, 2_000_000)
_WORLD_EDGE_M = 13_000_000


def _cube(point: Sequence[Column | str], edge_m: Column | float) -> Column:
    """Return the index of the 3D grid cube that contains a point."""
    return F.array(*(F.floor(coord_m / edge_m) for coord_m in to_cartesian_m(*point)))


def _explode_nearby_cubes(
    rows: DataFrame,
    point: Sequence[Column | str],
    radius_m: Column | float,
    edge_m: Column | float,
) -> DataFrame:
    """Replicate each row for every `_cube` within `radius_m` of its point along each axis."""
    axes = ["_x", "_y", "_z"]
    for axis, coord_m in zip(axes, to_cartesian_m(*point)):
        index_bounds = (
            F.floor((coord_m + sign * radius_m) / edge_m) for sign in (-1, 1)
        )
        rows = rows.withColumn(axis, F.explode(F.sequence(*index_bounds)))
    return rows.withColumn("_cube", F.array(*axes)).drop(*axes)


def prefilter_points_by_radius(
    points: DataFrame, places: DataFrame, radius_m: float
) -> DataFrame:
    """Drop points with no place within `radius_m`, to reduce the input of a later join.

    Returns all points if the places are too large to broadcast, as filtering would need a shuffle.
    """
    locations = (
        places.select(*COORDINATE_COLUMNS)
        .distinct()
        .withColumnsRenamed(_PLACE_COLUMN_ALIASES)
    )
    indexed_places = _explode_nearby_cubes(
        locations, _PLACE_COLUMN_ALIASES.values(), radius_m, 2 * radius_m
    )
    if (
        indexed_places.agg(estimate_size_bytes(indexed_places)).first()[0]
        > BROADCAST_BYTES
    ):
        return points
    same_cube = _cube(COORDINATE_COLUMNS, 2 * radius_m) == F.col("_cube")
    within_radius = (
        distance_m(*COORDINATE_COLUMNS, *_PLACE_COLUMN_ALIASES.values()) <= radius_m
    )
    return points.join(F.broadcast(indexed_places), same_cube & within_radius, "semi")


def join_within_radius(
    points: DataFrame, places: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Join each point to all places within `radius_m` with the same `keys`, adding `distance_m`.

    The join keys already leave few candidates per point, so the cubes are ten times as wide as the
    search diameter. On average, a place is then replicated to only 1.3 cubes in the shuffle.
    """
    edge_m = 20 * radius_m
    indexed_places = _explode_nearby_cubes(
        places.withColumnsRenamed(_PLACE_COLUMN_ALIASES),
        _PLACE_COLUMN_ALIASES.values(),
        radius_m,
        edge_m,
    )
    return (
        points.withColumn("_cube", _cube(COORDINATE_COLUMNS, edge_m))
        .join(indexed_places, [*keys, "_cube"])
        .withColumn(
            "distance_m",
            distance_m(*COORDINATE_COLUMNS, *_PLACE_COLUMN_ALIASES.values()),
        )
        .filter(F.col("distance_m") <= radius_m)
        .drop("_cube", *_PLACE_COLUMN_ALIASES.values())
    )


def find_nearest_within_radius(
    points: DataFrame, keys: Sequence[str], places: DataFrame, radius_m: float
) -> DataFrame:
    """Return `distance_m` and the columns of the nearest place within `radius_m` of each point.

    Points are identified by `keys`, and both inputs need `latitude` and `longitude`. Ties go to the
    place with the lowest column values; unmatched points get nulls. Each place is indexed under the
    grid cubes that its search radius overlaps, at most eight.
    """
    value_cols = [name for name in places.columns if name not in COORDINATE_COLUMNS]
    unique_places = first_per_key(
        places, COORDINATE_COLUMNS, value_cols
    ).withColumnsRenamed(_PLACE_COLUMN_ALIASES)
    indexed_places = _explode_nearby_cubes(
        unique_places, _PLACE_COLUMN_ALIASES.values(), radius_m, 2 * radius_m
    )
    distance = F.col("distance_m")
    return (
        points.withColumn("_cube", _cube(COORDINATE_COLUMNS, 2 * radius_m))
        .join(measured(indexed_places), "_cube", "left")
        .withColumn(
            "distance_m",
            distance_m(*COORDINATE_COLUMNS, *_PLACE_COLUMN_ALIASES.values()),
        )
        .groupBy(*keys)
        .agg(
            F.min(F.when(distance <= radius_m, F.struct(distance, *value_cols))).alias(
                "_nearest"
            )
        )
        .select(*keys, "_nearest.*")
    )


def join_nearest_recent_reading(
    points: DataFrame,
    time: str,
    readings: DataFrame,
    reading_time: str,
    max_age: int,
    span: int = 600,
) -> DataFrame:
    """Join each point to the nearest reading from the preceding `max_age` seconds.

    Distance ties are broken by the latest reading, then by the lowest column values. Points with no
    valid location or no matching reading get nulls.

    Points in the same grid cell and time bucket of `span` seconds share a short list of candidate
    places. Each point selects its nearest place from that list before joining the place's reading,
    so readings are never replicated per cell.
    """
    # Cap the span so that no reading can both arrive and expire within it.
    span = min(span, max_age + 1)
    value_cols = [
        name
        for name in readings.columns
        if name not in (*COORDINATE_COLUMNS, reading_time)
    ]
    has_location = is_valid_location()
    # Points without a valid location have no cell and never match. Salt them by time to avoid skew.
    span_id = F.when(has_location, time_bucket(time, span)).otherwise(F.col(time))
    cell_indices = (
        F.when(has_location, F.floor(F.col(name) / _CELL_DEGREES))
        for name in COORDINATE_COLUMNS
    )
    keys = ["_span", *_CELL]
    # Keep the span non-nullable: a null filter pushed into one branch would prevent exchange reuse.
    indexed_points = points.withColumns(
        dict(zip(keys, (F.coalesce(span_id, F.lit(0)), *cell_indices)))
    )
    latest_readings = _latest_readings_by_span(
        readings.filter(has_location), reading_time, value_cols, max_age, span
    )
    candidate_lists = _build_candidate_lists(
        indexed_points.filter(has_location).select(*keys),
        _reading_gaps_by_span(latest_readings, span),
    )
    points_with_nearest = indexed_points.join(candidate_lists, keys, "left").select(
        *points.columns,
        "_span",
        once(_nearest_places(F.col("_places"), time)).alias("_nearest"),
    )
    reading_cols = (f"_reading.{name}" for name in (reading_time, *value_cols))
    return _with_best_reading(points_with_nearest, time, latest_readings).select(
        *points.columns, *reading_cols
    )


def _nearest_places(places: Column, time: str) -> Column:
    """Return the nearest candidates, including ties, that have a recent reading at `time`."""

    def distance_if_available(place: Column) -> Column:
        has_reading = (F.col(time) < place["_gap_start"]) | (
            F.col(time) >= place["_gap_end"]
        )
        return F.when(
            has_reading,
            distance_m(
                *COORDINATE_COLUMNS,
                *(place[name] for name in _PLACE_COLUMN_ALIASES.values()),
            ),
        )

    def select_nearest(distances: Column) -> Column:
        def filter_by_distance(min_distance: Column) -> Column:
            return F.filter(places, lambda _, index: distances[index] == min_distance)

        return let(F.array_min(distances), filter_by_distance)

    return let(F.transform(places, distance_if_available), select_nearest)


def _with_best_reading(
    points: DataFrame, time: str, latest_readings: DataFrame
) -> DataFrame:
    """Replace each point's `_nearest` places with their best `_reading` as of the point's time.

    Only the rare points with several equidistant places are exploded and then deduplicated.
    """
    key_aliases = {
        name: f"_reading{name}" for name in ("_span", *_PLACE_COLUMN_ALIASES.values())
    }
    # Force a sort-merge join: Spark underestimates the readings' size and would broadcast them.
    aliased_readings = (
        prepare_for_skew_join(latest_readings)
        .withColumnsRenamed(key_aliases)
        .hint("merge")
    )
    join_condition = [
        *(F.col(name) == F.col(alias) for name, alias in key_aliases.items()),
        F.col(time).between(F.col("_since"), F.col("_until")),
    ]

    def join_reading(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumns(
                {name: F.col("_place")[name] for name in _PLACE_COLUMN_ALIASES.values()}
            )
            .join(aliased_readings, join_condition, "left")
            .drop("_nearest", "_place")
        )

    is_tied = array_size_or_zero("_nearest") > 1
    untied_points = points.filter(~is_tied).withColumn("_place", F.get("_nearest", 0))
    tied_points = points.filter(is_tied).select(
        "*", F.posexplode("_nearest").alias("_copy", "_place")
    )
    best_reading = F.min("_reading").over(Window.partitionBy(time, *COORDINATE_COLUMNS))
    resolved_ties = (
        join_reading(tied_points)
        .withColumn("_reading", best_reading)
        .filter(F.col("_copy") == 0)
    )
    return join_reading(untied_points).unionByName(resolved_ties.drop("_copy"))


def _build_candidate_lists(occupied_cells: DataFrame, places: DataFrame) -> DataFrame:
    """Return the nearest-neighbour candidates, `_places`, for each span and cell that has points.

    Candidates are pruned per region first, so each cell checks only nearby places. Each cell then
    filters its region's array before the next shuffle. The cell-place pairs, which grow with the
    product of points and readings, are therefore never sorted or materialized.
    """
    keys = ["_span", *_REGION]
    region_indices = {
        region: F.floor(F.col(cell) * (_CELL_DEGREES / _REGION_DEGREES))
        for cell, region in zip(_CELL, _REGION)
    }
    # Including the region in these keys forces a shuffle before the lists are joined to the points,
    # so adaptive execution can size that join from the final lists and split skewed cells.
    cells = occupied_cells.withColumns(region_indices).distinct()
    place = F.struct(
        *_PLACE_COLUMN_ALIASES.values(), "_steady", "_gap_start", "_gap_end"
    )
    region_candidates = (
        _prune_region_candidates(_join_surrounding_places(cells, places))
        .groupBy(*keys)
        .agg(F.collect_list(place).alias("_places"))
    )
    cell_candidates = _prune_cell_candidates(F.col("_places")).alias("_places")
    return cells.join(region_candidates, keys).select("_span", *_CELL, cell_candidates)


def _join_surrounding_places(cells: DataFrame, places: DataFrame) -> DataFrame:
    """Join each span's occupied regions to the places within their search radius.

    The smallest cube containing both the region's centre and a gap-free (`_steady`) place gives an
    upper bound on the nearest-neighbour distance. Only regions with no such cube search globally.
    """
    edge = F.col("_edge")
    keys = ["_span", "_edge", "_cube"]
    centre = _grid_centre(_REGION, _REGION_DEGREES)

    def assign_cubes(
        rows: DataFrame, point: Sequence, edges_m: Sequence[int], scale: int = 1
    ) -> DataFrame:
        exploded = rows.withColumn("_edge", F.explode(F.lit(list(edges_m))))
        return exploded.withColumn("_cube", _cube(point, scale * edge))

    gap_free_places = assign_cubes(
        places.filter("_steady"), _PLACE_COLUMN_ALIASES.values(), _SEARCH_EDGES_M
    )
    gap_free_cubes = gap_free_places.select(*keys, edge.alias("_found")).distinct()
    region_bounds = (
        assign_cubes(cells, centre, _SEARCH_EDGES_M)
        .join(gap_free_cubes, keys, "left")
        .groupBy("_span", *_REGION)
        .agg(F.coalesce(F.min("_found"), F.lit(_WORLD_EDGE_M)).alias("_edge"))
    )
    search_radius_m = math.sqrt(3) * edge + _diagonal_m(_REGION_DEGREES)
    indexed_places = assign_cubes(
        places,
        _PLACE_COLUMN_ALIASES.values(),
        (*_SEARCH_EDGES_M, _WORLD_EDGE_M),
        scale=3,
    )
    # Force a sort-merge join: Spark underestimates the places' size and would broadcast them.
    indexed_places = indexed_places.hint("merge")
    return (
        _explode_nearby_cubes(region_bounds, centre, search_radius_m, 3 * edge)
        .join(indexed_places, keys)
        .drop("_edge", "_cube")
    )


def _grid_centre(index_cols: Sequence[str], degrees: float) -> list[Column]:
    return [(F.col(name) + 0.5) * degrees for name in index_cols]


def _diagonal_m(degrees: float) -> float:
    return math.sqrt(2) * degrees * METRES_PER_DEGREE + 1


def _latest_readings_by_span(
    readings: DataFrame, time: str, value_cols: Sequence[str], max_age: int, span: int
) -> DataFrame:
    """Return each `_reading` per span and place with its validity interval, `_since` to `_until`.

    A reading is valid until it expires or is superseded. There is at most one per span, place and
    second. The `_reading` struct is ordered so that the preferred reading sorts first.
    """
    event_time = F.col(time)
    keys = ["_span", *_PLACE_COLUMN_ALIASES.values()]
    covered_spans = F.sequence(
        time_bucket(event_time, span), time_bucket(event_time + max_age, span)
    )
    superseded_at = F.lead("_since").over(Window.partitionBy(*keys).orderBy("_since"))
    return (
        readings.withColumnsRenamed(_PLACE_COLUMN_ALIASES)
        .withColumn("_span", F.explode(covered_spans))
        .groupBy(*keys, F.greatest(event_time, F.col("_span") * span).alias("_since"))
        .agg(
            F.min(
                F.struct((-event_time).alias("_newest_first"), *value_cols, event_time)
            ).alias("_reading")
        )
        .withColumn(
            "_until", F.least(superseded_at - 1, F.col("_reading")[time] + max_age)
        )
    )


def _reading_gaps_by_span(latest_readings: DataFrame, span: int) -> DataFrame:
    """Return the interval [`_gap_start`, `_gap_end`) with no valid reading, per span and place.

    There is at most one gap, between the expiry of the reading valid at the start of the span and
    the arrival of the next. `_steady` is true if there is no gap.
    """
    valid_from = F.col("_since")
    span_start = F.col("_span") * span
    expired_at = F.max(F.when(valid_from == span_start, F.col("_until") + 1))
    resumed_at = F.min(F.when(valid_from > span_start, valid_from))
    return (
        latest_readings.groupBy("_span", *_PLACE_COLUMN_ALIASES.values())
        .agg(
            F.coalesce(expired_at, span_start).alias("_gap_start"),
            F.coalesce(resumed_at, span_start + span).alias("_gap_end"),
        )
        .withColumn("_steady", F.col("_gap_start") >= F.col("_gap_end"))
    )


def _prune_region_candidates(candidates: DataFrame) -> DataFrame:
    """Drop candidates that are farther than some gap-free place from every point in the region."""
    keys = ["_span", *_REGION]
    min_gap_free_distance = F.min(F.when(F.col("_steady"), F.col("_distance")))
    # A few regions fan out into many candidates, so rebalance partitions before the window sort.
    return (
        candidates.hint("rebalance", *keys)
        .withColumn(
            "_distance",
            distance_m(
                *_grid_centre(_REGION, _REGION_DEGREES), *_PLACE_COLUMN_ALIASES.values()
            ),
        )
        .withColumn(
            "_bound",
            min_gap_free_distance.over(Window.partitionBy(*keys))
            + _diagonal_m(_REGION_DEGREES),
        )
        .filter(F.col("_bound").isNull() | (F.col("_distance") <= F.col("_bound")))
    )


def _prune_cell_candidates(places: Column) -> Column:
    """Drop candidates that are farther than some gap-free place from every point in the cell."""

    def distance_to_centre(place: Column) -> Column:
        centre = _grid_centre(_CELL, _CELL_DEGREES)
        return distance_m(
            *centre, *(place[name] for name in _PLACE_COLUMN_ALIASES.values())
        )

    def filter_within_bound(bound: Column) -> Column:
        return F.filter(
            places, lambda place: bound.isNull() | (distance_to_centre(place) <= bound)
        )

    gap_free_distances = F.transform(
        places, lambda place: F.when(place["_steady"], distance_to_centre(place))
    )
    return let(
        F.array_min(gap_free_distances) + _diagonal_m(_CELL_DEGREES),
        filter_within_bound,
    )
