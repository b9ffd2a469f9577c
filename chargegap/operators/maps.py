"""Datasets for the dashboard map: points, grid cells and a weighted sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, xxhash64

from chargegap.functions.geo import CELL_COLUMNS, BoundingBox, grid_cell
from chargegap.functions.metrics import dcfc_share, sum_ports, station_ports
from chargegap.operators.ranking import ascending, get_top_n_per_group
from chargegap.schemas import DCFC, LEVEL2, SITE_COLUMNS

SAMPLE_PER_CELL = 100

_SAMPLED_COLUMNS = ("id", "latitude", "longitude", LEVEL2, DCFC)


def filter_to_bounding_box(
    stations: DataFrame, box: BoundingBox = BoundingBox()
) -> DataFrame:
    """Return the rows whose coordinates lie in the bounding box."""
    return stations.filter(box.holds(col("latitude"), col("longitude")))


def get_map_points(stations: DataFrame, box: BoundingBox = BoundingBox()) -> DataFrame:
    """Return the cleaned stations inside the bounding box, with the columns shown on the map."""
    return filter_to_bounding_box(stations, box).select(
        *SITE_COLUMNS, station_ports().alias("total_ports")
    )


def aggregate_grid_cells(
    points: DataFrame, zoom_levels: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Aggregate stations and ports per grid cell at each zoom level, given in cells per degree."""
    return (
        points.withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(grid_cell(col("cells_per_degree")))
        .groupBy("cells_per_degree", *CELL_COLUMNS)
        .agg(count("*").alias("station_rows"), *sum_ports())
        .withColumn("dcfc_share", dcfc_share())
    )


def sample_points(
    points: DataFrame, per_cell: int = SAMPLE_PER_CELL, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_cell`` distinct stations per one-degree cell, with sampling weights.

    Stratifying by cell keeps sparse areas on the map. The rows with the smallest seeded hash
    are selected, so the sample doesn't depend on row order or on task retries.
    """
    stations = points.select(*_SAMPLED_COLUMNS).distinct().withColumns(grid_cell(1))
    cell_sizes = stations.groupBy(*CELL_COLUMNS).agg(count("*").alias("size"))
    hashed = stations.withColumn("draw", xxhash64(lit(seed), *_SAMPLED_COLUMNS))
    weight = col("size") / least("size", lit(per_cell))
    return (
        get_top_n_per_group(
            hashed, CELL_COLUMNS, ascending("draw", *_SAMPLED_COLUMNS), per_cell
        )
        .join(cell_sizes, list(CELL_COLUMNS))
        .select(*CELL_COLUMNS, *_SAMPLED_COLUMNS, weight.alias("weight"))
    )
