"""Grid-based spatial join that connects points within a radius without a cross join.

Points are bucketed into grid cells small enough that any two in a cell are within the radius,
so each is connected to the cell's representative node. Two neighbouring cells need only one
edge, if any of their points are close enough. Bounding boxes resolve most cell pairs, small
cells are compared point by point, and dense cells are subdivided until either method applies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    least,
    lit,
    radians,
    sequence,
    shiftright,
    struct,
)

from chargegap.functions import geo
from chargegap.functions.geo import CELL_COLUMNS
from chargegap.sources import scratch

MAX_COMPARISONS = 1_024

_BLOCK_BITS = 3
_SPLIT_FACTOR = 4


def build_proximity_edges(
    points: DataFrame,
    radius_km: float,
    group_cols: Sequence[str] = (),
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Build a sparse edge list (a, b) with the same connected components as the full radius graph.

    ``points`` has ``node``, ``latitude`` and ``longitude``; it is read several times, so it
    should be materialized. Only points with equal ``group_cols`` values are connected. The grid
    doesn't wrap around the poles or the date line.
    """
    max_chord_km = geo.arc_to_chord_km(radius_km)
    cells_per_degree = math.sqrt(2) * geo.KM_PER_DEGREE / radius_km
    cells, members = _assign_grid_cells(points, group_cols, cells_per_degree)
    edge_dfs = [members.filter("node != leader").selectExpr("node AS a", "leader AS b")]
    pairs = _find_neighbour_pairs(cells, group_cols, cells_per_degree)
    is_small = col("comparisons") <= max_comparisons
    while True:
        pairs = scratch.store(_prune_and_mark_pairs(pairs, max_chord_km), "cell-pairs")
        linked = pairs.filter("linked").select("a", "b")
        unresolved = pairs.filter("NOT linked")
        edge_dfs += [
            linked,
            _link_by_point_distance(unresolved.filter(is_small), members, max_chord_km),
        ]
        dense_pairs = unresolved.filter(~is_small)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        dense_pairs = dense_pairs.join(linked, ["a", "b"], "left_anti")
        parent_cells = dense_pairs.select(
            explode(array("one_leader", "other_leader")).alias("parent")
        )
        points = members.withColumnRenamed("leader", "parent").join(
            parent_cells, "parent", "left_semi"
        )
        points = scratch.store(points, "crowded-points")
        cells_per_degree *= _SPLIT_FACTOR
        cells, members = _assign_grid_cells(points, ["parent"], cells_per_degree)
        pairs = _split_cell_pairs(dense_pairs, cells)


def _assign_grid_cells(
    points: DataFrame, group_cols: Sequence[str], cells_per_degree: float
) -> tuple[DataFrame, DataFrame]:
    """Return non-empty cells keyed by minimum node id (``leader``), and points with their leader."""
    cell_keys = [*group_cols, *CELL_COLUMNS]
    position = col("position")
    gridded = points.withColumns(
        {"position": geo.cartesian_position(), **geo.grid_cell(cells_per_degree)}
    )
    cells = scratch.checkpoint(
        gridded.groupBy(cell_keys).agg(
            F.min("node").alias("leader"),
            count("*").alias("size"),
            *geo.extent_aggregates(position, position, position),
        )
    )
    members = gridded.join(cells.filter(col("size") > 1), cell_keys, "left").select(
        "node", "latitude", "longitude", coalesce("leader", "node").alias("leader")
    )
    return cells, scratch.checkpoint(members)


def _find_neighbour_pairs(
    cells: DataFrame, group_cols: Sequence[str], cells_per_degree: float
) -> DataFrame:
    """Return each candidate pair of neighbouring cells once, as structs ``one`` and ``other``.

    Cells are joined on 8x8 blocks; a cell is replicated to an adjacent block only if it is near
    the boundary.
    """
    y, x = map(col, CELL_COLUMNS)
    # The radius spans 1.41 cells north-south, and more east-west as the meridians converge.
    max_dy = 2
    poleward_lat = radians(least((F.abs(y) + max_dy + 1) / cells_per_degree, lit(89.9)))
    max_dx = col("columns")

    def to_block(cell_index: Column) -> Column:
        return shiftright(cell_index, _BLOCK_BITS)

    left_cells = (
        cells.withColumn("columns", ceil(math.sqrt(2) / cos(poleward_lat)))
        .select(*group_cols, y, x, max_dx, _cell_summary_struct().alias("one"))
        .withColumn("block_y", explode(sequence(to_block(y), to_block(y + max_dy))))
        .withColumn(
            "block_x", explode(sequence(to_block(x - max_dx), to_block(x + max_dx)))
        )
    )
    right_cells = cells.select(
        *group_cols, to_block(y), to_block(x), y, x, _cell_summary_struct()
    ).toDF(*group_cols, "block_y", "block_x", "other_y", "other_x", "other")
    dy = col("other_y") - y
    dx = col("other_x") - x
    is_forward_neighbour = dy.between(1, max_dy) | ((dy == 0) & (dx > 0))
    return (
        left_cells.join(right_cells, [*group_cols, "block_y", "block_x"])
        .filter(is_forward_neighbour & (F.abs(dx) <= max_dx))
        .selectExpr("one.leader AS a", "other.leader AS b", "one", "other")
    )


def _split_cell_pairs(pairs: DataFrame, child_cells: DataFrame) -> DataFrame:
    """Expand each cell pair into pairs of child cells, keeping the original edge (a, b)."""
    for side in ("one", "other"):
        children = child_cells.select("parent", _cell_summary_struct()).toDF(
            f"{side}_leader", side
        )
        pairs = pairs.join(children, f"{side}_leader")
    return pairs


def _prune_and_mark_pairs(pairs: DataFrame, max_chord_km: float) -> DataFrame:
    """Prune pairs by bounding-box distance; set ``linked`` if their sample points are in range."""
    box_distance = geo.min_box_distance_km(
        *map(col, ("one.low", "one.high", "other.low", "other.high"))
    )
    return pairs.filter(box_distance <= max_chord_km).select(
        "a",
        "b",
        col("one.leader").alias("one_leader"),
        col("other.leader").alias("other_leader"),
        (geo.chord_km(col("one.member"), col("other.member")) <= max_chord_km).alias(
            "linked"
        ),
        (col("one.size").cast("double") * col("other.size")).alias("comparisons"),
    )


def _link_by_point_distance(
    pairs: DataFrame, members: DataFrame, max_chord_km: float
) -> DataFrame:
    """Find edges between small cells by comparing their points pairwise."""
    for side in ("one", "other"):
        positions = members.select("leader", geo.cartesian_position()).toDF(
            f"{side}_leader", side
        )
        pairs = pairs.join(positions, f"{side}_leader")
    return pairs.filter(geo.chord_km(col("one"), col("other")) <= max_chord_km).select(
        "a", "b"
    )


def _cell_summary_struct() -> Column:
    return struct("leader", "size", "low", "high", "member")
