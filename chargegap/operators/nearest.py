"""Exact nearest-neighbour distances with no radius limit, by branch and bound on a grid pyramid.

Every origin starts at the root cell, which covers the globe. At each level it expands its
remaining cells into up to 16 occupied children each, and prunes those whose bounding box is
farther than the nearest target seen so far. Work per origin grows with the depth, not the number
of targets, and each level is an equi-join that Spark broadcasts or shuffles according to that
level's size on disk.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    struct,
)

from chargegap.functions import geo
from chargegap.functions.geo import CELL_COLUMNS
from chargegap.operators.shortlists import is_upgrade_candidate
from chargegap.schemas import DCFC, LEVEL2
from chargegap.sources import filesystem, scratch

LEAF_SIZE = 32

# Level 0 is one cell of 1024 degrees; each level divides a cell's side by four.
_FINEST_LEVEL = 26
_FINEST_CELLS_PER_DEGREE = 4.0**_FINEST_LEVEL / 1024
_FAN_OUT = 16
_LEVELS_PER_PROBE = 13


def compute_nearest_dcfc_distances(points: DataFrame) -> DataFrame:
    """Compute the distance from each distinct upgrade candidate to the nearest DCFC station."""
    candidates = points.filter(is_upgrade_candidate()).select(
        "id", "latitude", "longitude", col(LEVEL2).alias("level2_ports")
    )
    return compute_nearest_distances(candidates, points.filter(col(DCFC) > 0))


def compute_nearest_distances(
    origins: DataFrame, targets: DataFrame, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return the distinct ``origins`` with the great-circle ``distance_km`` to the nearest target.

    Both tables need ``latitude`` and ``longitude``. The distance is null if there are no targets.
    """
    keys = origins.columns
    targets, target_count = scratch.store_and_count(_index_targets(targets), "targets")
    if target_count == 0:
        return origins.distinct().withColumn("distance_km", lit(None).cast("double"))

    levels = _select_index_levels(targets, leaf_size)
    origin = col("here")
    upper_bound = col("bound")
    is_within_bound = col("gap") <= upper_bound + geo.TOLERANCE_KM
    initial_state = {
        "here": geo.cartesian_position(),
        "bound": lit(float("inf")),
        **_finest_cell(),
    }
    frontier = (
        origins.distinct()
        .withColumns(initial_state)
        .withColumns(_coarser_cell(_FINEST_LEVEL))
    )
    distance_bounds = {
        "gap": geo.min_box_distance_km(origin, origin, col("low"), col("high")),
        "bound": least(upper_bound, geo.chord_km(origin, col("member"))),
    }
    for cells in _build_cell_pyramid(targets, levels):
        frontier = (
            frontier.join(cells, list(CELL_COLUMNS))
            .withColumns(distance_bounds)
            .filter(is_within_bound)
            .select(*keys, origin, upper_bound, "gap", "child.*")
            .withColumn("bound", F.min(upper_bound).over(Window.partitionBy(*keys)))
            .filter(is_within_bound)
        )
    leaves = targets.withColumns(_coarser_cell(_FINEST_LEVEL - levels[-1]))
    chord_distance = geo.chord_km(origin, col("position"))
    nearest = [
        min_by(f"place.{name}", chord_distance) for name in ("latitude", "longitude")
    ]
    return (
        frontier.join(leaves, list(CELL_COLUMNS))
        .groupBy(*keys)
        .agg(geo.great_circle_km(*nearest).alias("distance_km"))
    )


def _finest_cell() -> dict[str, Column]:
    return {
        "cell_y": floor((col("latitude") + 90) * _FINEST_CELLS_PER_DEGREE),
        "cell_x": floor((col("longitude") + 180) * _FINEST_CELLS_PER_DEGREE),
    }


def _coarser_cell(levels_up: Column | int) -> dict[str, Column]:
    bits = 2 * lit(levels_up)
    return {name: call_function("shiftright", col(name), bits) for name in CELL_COLUMNS}


def _index_targets(targets: DataFrame) -> DataFrame:
    coordinates = targets.select("latitude", "longitude").distinct()
    index_columns = {
        "place": struct(*coordinates.columns),
        "position": geo.cartesian_position(),
        **_finest_cell(),
    }
    return coordinates.withColumns(index_columns).select(*index_columns)


def _explode_to_levels(
    cells: DataFrame, source_level: int, levels: Sequence[int]
) -> DataFrame:
    """Explode each row to one per ``level``, with the index of its enclosing cell at that level."""
    exploded = cells.withColumn("level", explode(lit(list(levels))))
    return exploded.withColumns(_coarser_cell(source_level - col("level")))


def _select_index_levels(targets: DataFrame, leaf_size: int) -> range:
    """Select the range of pyramid levels to index.

    It runs from the deepest level with at most ``_FAN_OUT`` occupied cells to the first with at
    most ``leaf_size`` targets per cell, or to the finest level if there is none.
    """
    first_level = 1
    for probe_start in range(1, _FINEST_LEVEL, _LEVELS_PER_PROBE):
        occupancy = (
            _explode_to_levels(
                targets,
                _FINEST_LEVEL,
                range(probe_start, probe_start + _LEVELS_PER_PROBE),
            )
            .groupBy("level", *CELL_COLUMNS)
            .count()
            .groupBy("level")
            .agg(count("*"), F.max("count"))
        )
        for level, cell_count, max_cell_size in sorted(occupancy.collect()):
            if cell_count <= _FAN_OUT:
                first_level = level
            if max_cell_size <= leaf_size:
                return range(first_level, level + 1)
    return range(first_level, _FINEST_LEVEL + 1)


def _build_cell_pyramid(targets: DataFrame, levels: range) -> list[DataFrame]:
    """Materialize a table of occupied cells (``child``) per level, keyed by parent cell index."""
    spark = targets.sparkSession
    position = col("position")
    leaves = (
        targets.withColumns(_coarser_cell(_FINEST_LEVEL - levels[-1]))
        .groupBy(*CELL_COLUMNS)
        .agg(*geo.extent_aggregates(position, position, position))
    )
    cells = (
        _explode_to_levels(leaves, levels[-1], levels)
        .groupBy("level", *CELL_COLUMNS)
        .agg(*geo.extent_aggregates(col("low"), col("high"), col("member")))
    )
    path = scratch.allocate_folder(spark, "pyramid")
    cells.write.parquet(path, partitionBy="level")
    reader = spark.read.schema(cells.drop("level").schema)
    return [
        reader.parquet(filesystem.child(path, f"level={level}"))
        .withColumn("child", struct(*CELL_COLUMNS))
        .withColumns(_coarser_cell(level - parent_level))
        for parent_level, level in pairwise([0, *levels])
    ]
