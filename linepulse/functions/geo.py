"""Coordinate and distance expressions using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.functions.values import column, holds

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def is_valid_location(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return whether a point is in range and not (0, 0), which GPS units report without a fix."""
    latitude = column(latitude)
    longitude = column(longitude)
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return holds(is_in_range & ((latitude != 0) | (longitude != 0)))


def clean_coordinates() -> dict[str, Column]:
    """Return `latitude` and `longitude` expressions that are both null for an invalid location."""
    return {
        name: F.when(is_valid_location(), F.col(name))
        for name in ("latitude", "longitude")
    }


def distance_m(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the haversine distance between two points in metres, or null if either is missing."""
    lat1, lon1, lat2, lon2 = map(column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    )
    # For antipodal points, floating-point error can push the half chord above 1, where asin is NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))


def to_cartesian_m(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z) in metres.

    These have no discontinuity at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_M * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )
