"""Geospatial expressions for spherical distances, grid cells and bounding-box distance bounds."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    first,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
# Added to pruning bounds so that floating-point error never discards a valid match.
TOLERANCE_KM = 1e-10

CELL_COLUMNS = ("cell_y", "cell_x")

_AXES = ("x", "y", "z")


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, defaulting to California."""

    south: float = 32.0
    north: float = 42.0
    west: float = -125.0
    east: float = -114.0

    def holds(self, latitude: Column, longitude: Column) -> Column:
        """Return whether the bounding box contains the point."""
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


def grid_cell(cells_per_degree: Column | float) -> dict[str, Column]:
    """Map the row's coordinates to ``cell_y`` and ``cell_x`` expressions for ``withColumns``."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree),
        "cell_x": floor(col("longitude") * cells_per_degree),
    }


def cartesian_position() -> Column:
    """Convert the row's latitude and longitude to Earth-centred x, y and z in kilometres.

    Euclidean distance between positions gives the same ordering as great-circle distance, needs
    no trigonometry per pair, and has no special cases at the poles or the antimeridian.
    """
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_km(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two Cartesian positions."""
    return _euclidean_norm(left[axis] - right[axis] for axis in _AXES)


def great_circle_km(latitude: Column, longitude: Column) -> Column:
    """Return the haversine distance from the row's coordinates to the given point."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    cos_lat_product = cos(radians("latitude")) * cos(radians(latitude))
    delta_lat = latitude - col("latitude")
    delta_lon = longitude - col("longitude")
    half_chord = sqrt(haversine(delta_lat) + cos_lat_product * haversine(delta_lon))
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(distance_km / diameter)


def extent_aggregates(low: Column, high: Column, member: Column) -> list[Column]:
    """Return aggregates for the spatial extent of a group of positions or smaller extents.

    ``low`` and ``high`` are opposite corners of the bounding box, which gives a lower bound on the
    distance to the group's nearest point. ``member`` is one of its points and gives an upper bound.
    """
    return [
        struct(*[F.min(low[axis]).alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(high[axis]).alias(axis) for axis in _AXES]).alias("high"),
        struct(*[first(member[axis]).alias(axis) for axis in _AXES]).alias("member"),
    ]


def min_box_distance_km(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes, or 0 if they intersect."""
    zero = lit(0.0)
    return _euclidean_norm(
        greatest(low[axis] - other_high[axis], other_low[axis] - high[axis], zero)
        for axis in _AXES
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)
