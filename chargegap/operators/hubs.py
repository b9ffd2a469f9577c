"""Candidate areas for fast-charging hubs: weighted k-means over stations without DCFC ports.

Centroids are first fitted to the cell aggregates of a fixed grid, initialized from equal-sized
tiles. Lloyd iterations over all stations then refine them; one or two are usually enough.
The algorithm is deterministic, and its cost never exceeds that of the initial tiling.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
)

from chargegap.functions.geo import BoundingBox
from chargegap.operators.lookups import create_local_dataframe
from chargegap.schemas import DCFC, DOUBLE, INT, LEVEL2, LONG, table
from chargegap.sources import scratch

HUBS_SCHEMA = table(
    hub_no=INT, latitude=DOUBLE, longitude=DOUBLE, station_rows=LONG, level2_ports=LONG
)

_COORDINATES = ["latitude", "longitude"]
_GRID_SIDE = 160
_MAX_GRID_ITERATIONS = 100
# Centroids are rounded to about a centimetre to mask differences in summation order. Rounding
# would stop a cluster within about a metre from converging, so its centroid is left unrounded.
_DECIMALS = 7
_MIN_ROUNDED_SPREAD = 1e-5


def cluster_hubs(
    points: DataFrame,
    num_hubs: int = 25,
    box: BoundingBox = BoundingBox(),
    longitude_scale: float = 0.8,
    tolerance: float = 0.002,
    max_passes: int = 100,
) -> DataFrame:
    """Cluster the map points that have only Level 2 ports, weighted by port count.

    A degree of longitude counts as ``longitude_scale`` degrees of latitude. Iteration stops once
    moving every centroid to its cluster mean would save at most ``tolerance`` of the cost;
    ``RuntimeError`` is raised if it does not converge within ``max_passes``. No hub is empty, so
    fewer than ``num_hubs`` are returned only if there are fewer distinct positions.
    """
    level2_only = points.where((col(DCFC) == 0) & (col(LEVEL2) > 0))
    stations, station_count = scratch.store_and_count(
        level2_only.select(*_COORDINATES, col(LEVEL2).alias("weight")), "hub-stations"
    )
    if station_count == 0:
        return create_local_dataframe(points.sparkSession, [], HUBS_SCHEMA)

    scale = np.array([1.0, longitude_scale])
    centroids = _fit_to_grid(stations, num_hubs, box, scale)
    for _ in range(max_passes):
        centroids = np.unique(centroids, axis=0)
        assigned = _assign_nearest_hub(stations, centroids, longitude_scale)
        clusters = _aggregate_groups(
            assigned, ["hub_no"], expr("sum(weight * distance) AS cost")
        )
        means, weights, costs = (
            clusters[c].to_numpy() for c in (_COORDINATES, "weight", "cost")
        )
        cost_reductions = weights * (
            ((means - centroids[clusters["hub_no"] - 1]) * scale) ** 2
        ).sum(axis=1)
        extra_centroids = _find_farthest_points(assigned, num_hubs - len(clusters))
        is_complete = len(clusters) == len(centroids) and not extra_centroids
        if is_complete and cost_reductions.sum() <= tolerance * costs.sum():
            rows = zip(
                clusters["hub_no"], *centroids.T, clusters["rows"], clusters["weight"]
            )
            return create_local_dataframe(points.sparkSession, rows, HUBS_SCHEMA)
        should_round = (costs - cost_reductions) / weights > _MIN_ROUNDED_SPREAD**2
        centroids = np.vstack(
            [
                np.where(should_round[:, None], means.round(_DECIMALS), means),
                *extra_centroids,
            ]
        )
    raise RuntimeError(f"the hubs did not settle within {max_passes} passes")


def _assign_nearest_hub(
    stations: DataFrame, centroids: np.ndarray, longitude_scale: float
) -> DataFrame:
    """Add each station's nearest ``hub_no``, the lowest on a tie, and its squared ``distance``."""
    distances_sql = ", ".join(
        f"pow(latitude - {lat!r}D, 2) + pow({longitude_scale!r}D * (longitude - {lon!r}D), 2)"
        for lat, lon in centroids.tolist()
    )
    return (
        stations.withColumn("distances", expr(f"array({distances_sql})"))
        .withColumn("distance", array_min("distances"))
        .withColumn("hub_no", array_position("distances", col("distance")))
    )


def _aggregate_groups(
    stations: DataFrame, keys: list[str], *extra_aggs: Column
) -> pd.DataFrame:
    """Collect the row count, total weight and weighted mean position per hub or grid cell."""
    weight = col("weight")
    mean_aggs = []
    for name in _COORDINATES:
        mean = F.sum(weight * col(name)) / F.sum(weight)
        # Clamp the mean so that a group with a single position has exactly that centroid.
        mean_aggs.append(greatest(F.min(name), least(F.max(name), mean)).alias(name))
    size_aggs = [count("*").alias("rows"), F.sum(weight).alias("weight")]
    totals = stations.groupBy(keys).agg(*mean_aggs, *extra_aggs, *size_aggs)
    return totals.toArrow().to_pandas().sort_values(keys)


def _find_farthest_points(assigned: DataFrame, n: int) -> list[tuple[float, float]]:
    """Return up to ``n`` positions farthest from their assigned centroid, to seed new hubs."""
    if n == 0:
        return []
    candidates = (
        assigned.where(col("distance") > 0).select(*_COORDINATES, "distance").distinct()
    )
    return [
        row[:2] for row in candidates.orderBy(desc("distance"), *_COORDINATES).take(n)
    ]


def _fit_to_grid(
    stations: DataFrame, num_hubs: int, box: BoundingBox, scale: np.ndarray
) -> np.ndarray:
    """Fit up to ``num_hubs`` initial centroids to the aggregates of a roughly 160 by 160 grid."""
    tiles_per_side = math.isqrt(num_hubs)
    cells_per_tile = max(_GRID_SIDE // tiles_per_side, 1)
    grid_side = tiles_per_side * cells_per_tile
    gridded = stations
    for axis, coordinate, low, high in (
        ("y", "latitude", box.south, box.north),
        ("x", "longitude", box.west, box.east),
    ):
        cell = floor((col(coordinate) - low) / (high - low) * grid_side)
        gridded = gridded.withColumn(
            axis, greatest(lit(0), least(lit(grid_side - 1), cell))
        )
    cells = _aggregate_groups(gridded, ["y", "x"])
    positions = cells[_COORDINATES].to_numpy()
    weights = cells["weight"].to_numpy(float)
    if len(cells) <= num_hubs:
        return positions.round(_DECIMALS)

    positions = positions * scale
    labels = (
        cells["y"] // cells_per_tile * tiles_per_side + cells["x"] // cells_per_tile
    ).to_numpy()
    for _ in range(_MAX_GRID_ITERATIONS):
        centroids = _weighted_means(positions, weights, labels)
        distances = _squared_distances(positions, centroids)
        while distances.shape[1] < num_hubs:
            max_cost_position = positions[[(weights * distances.min(axis=1)).argmax()]]
            distances = np.hstack(
                [distances, _squared_distances(positions, max_cost_position)]
            )
        previous_labels = labels
        labels = distances.argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
    return (_weighted_means(positions, weights, labels) / scale).round(_DECIMALS)


def _weighted_means(
    positions: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    total_weights = np.bincount(labels, weights)
    weighted_sums = np.column_stack(
        [np.bincount(labels, weights * axis) for axis in positions.T]
    )
    return weighted_sums[total_weights > 0] / total_weights[total_weights > 0, None]


def _squared_distances(positions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(np.subtract.outer(p, c) ** 2 for p, c in zip(positions.T, centroids.T))
