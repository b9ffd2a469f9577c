"""Greedy placement of fast chargers where they would serve the most unserved Level 2 ports."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, sequence, struct

from chargegap.functions.geo import CELL_COLUMNS
from chargegap.operators.lookups import create_local_dataframe
from chargegap.operators.maps import aggregate_grid_cells
from chargegap.schemas import INT, LONG, table
from chargegap.sources import scratch

GAP_CELLS_SCHEMA = table(
    round_no=INT, cell_y=LONG, cell_x=LONG, gained_ports=LONG, gained_cells=LONG
)


def select_gap_cells(
    points: DataFrame, max_cells: int = 25, cells_per_degree: int = 100, radius: int = 2
) -> DataFrame:
    """Greedily select grid cells, each covering the most ports that are still unserved.

    A fast charger serves the cells within ``radius`` along each axis. Spark computes every
    cell's gain. Selecting a cell only lowers the gains of cells with overlapping coverage, so
    all selections fall within the top N cells, where N depends only on the arguments. The
    greedy loop runs over those candidates on the driver.
    """
    cells = scratch.checkpoint(aggregate_grid_cells(points, [cells_per_degree]))
    served = _explode_to_neighbours(
        cells.filter(col("dcfc_ports") > 0).select(*CELL_COLUMNS), radius
    )
    unserved = cells.filter(col("level2_ports") > 0).join(
        served, list(CELL_COLUMNS), "left_anti"
    )
    max_overlapping_cells = (4 * radius + 1) ** 2
    candidates = (
        _explode_to_neighbours(
            unserved.withColumn("cell", struct(*CELL_COLUMNS, "level2_ports")), radius
        )
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("level2_ports").alias("gain"), collect_list("cell").alias("serves"))
        .join(cells, list(CELL_COLUMNS), "left_semi")
        .orderBy(desc("gain"), *CELL_COLUMNS)
        .take(max_cells * max_overlapping_cells)
    )
    selected = enumerate(islice(_select_greedily(candidates), max_cells), start=1)
    return create_local_dataframe(
        points.sparkSession, [(rank, *row) for rank, row in selected], GAP_CELLS_SCHEMA
    )


def _explode_to_neighbours(cells: DataFrame, radius: int) -> DataFrame:
    """Explode each row to every cell within ``radius`` along each axis, including its own."""
    for axis in CELL_COLUMNS:
        neighbour_range = sequence(col(axis) - radius, col(axis) + radius)
        cells = cells.withColumn(axis, explode(neighbour_range))
    return cells


def _select_greedily(candidates: list[Row]) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(cell_y, cell_x, gained_ports, gained_cells)`` until no marginal gain remains."""
    coverage = {(row.cell_y, row.cell_x): set(row.serves) for row in candidates}
    gains = {(row.cell_y, row.cell_x): row.gain for row in candidates}
    while any(gains.values()):
        best_cell = min(gains, key=lambda cell: (-gains[cell], cell))
        newly_served = set(coverage[best_cell])
        yield (*best_cell, gains[best_cell], len(newly_served))
        for cell, unserved in coverage.items():
            gains[cell] -= sum(row.level2_ports for row in unserved & newly_served)
            unserved -= newly_served
