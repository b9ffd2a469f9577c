"""Map misspelled city names to their canonical spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    regexp_replace,
    struct,
    when,
)

from chargegap.functions import spelling
from chargegap.functions.geo import BoundingBox, grid_cell
from chargegap.functions.metrics import station_ports
from chargegap.operators.lookups import broadcast_if_small
from chargegap.operators.name_blocks import with_name_blocks
from chargegap.sources import scratch

_CELLS_PER_DEGREE = 10
_STATE_SUFFIX = r",\s*\p{L}{2}\.?\z"


def find_city_repairs(
    stations: DataFrame,
    min_support_ratio: float = 3.0,
    box: BoundingBox = BoundingBox(),
) -> DataFrame:
    """Return one row per cleaned city name, with its ``repaired_city`` and ``repair`` type.

    A name maps to a better-supported one if at least half of its locations share a ZIP with that
    one or lie within about one grid cell (10 km) of it; similar names of distant cities aren't merged.
    The repair is 'format' if the two differ only in spacing, punctuation, accents or a trailing
    state code, 'typo' if they are one edit apart and the target has ``min_support_ratio`` times
    as many locations, and otherwise 'none'. Repairs never chain: a target is never itself remapped.
    """
    usage = scratch.checkpoint(_aggregate_city_usage(stations, box))
    names = scratch.checkpoint(
        usage.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(*_sum_columns("support", "station_rows", "ports_total"))
        .withColumn(
            "key",
            spelling.normalise_alphanumeric(regexp_replace("city", _STATE_SUFFIX, "")),
        )
    )
    is_format_variant = col("town.key") == col("key")
    is_typo = col("town.support") >= min_support_ratio * col("support")
    matches = scratch.checkpoint(
        _find_repair_candidates(names, usage).filter(is_format_variant | is_typo)
    )
    source_names = matches.select(col("city").alias("yields"))
    best_matches = (
        matches.join(source_names, col("town.city") == col("yields"), "left_anti")
        .groupBy("city")
        .agg(F.max("town").alias("town"))
    )
    return names.join(best_matches, "city", "left").select(
        "city",
        coalesce("town.city", "city").alias("repaired_city"),
        when(is_format_variant, "format")
        .when(is_typo, "typo")
        .otherwise("none")
        .alias("repair"),
        "station_rows",
        "ports_total",
    )


def apply_city_repairs(stations: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the output of ``find_city_repairs`` to the city and region of cleaned stations."""
    changes = repairs.filter(col("repair") != "none").select("city", "repaired_city")
    return (
        stations.join(broadcast_if_small(changes), "city", "left")
        .withColumn("city", coalesce("repaired_city", "city"))
        .withColumn("region", coalesce("county", "city"))
        .select(stations.columns)
    )


def _aggregate_city_usage(stations: DataFrame, box: BoundingBox) -> DataFrame:
    """Count rows, ports and distinct locations (``support``) per city, ZIP and grid cell.

    Counting distinct locations prevents duplicate records from inflating the support for a typo.
    """
    in_bounds = box.holds(col("latitude"), col("longitude"))
    cell_columns = [
        when(in_bounds, index).alias(name)
        for name, index in grid_cell(_CELLS_PER_DEGREE).items()
    ]
    return (
        stations.groupBy("city", "zip", "latitude", "longitude")
        .agg(
            count("*").alias("station_rows"),
            F.sum(station_ports()).alias("ports_total"),
        )
        .groupBy("city", "zip", *cell_columns)
        .agg(count("*").alias("support"), *_sum_columns("station_rows", "ports_total"))
    )


def _find_repair_candidates(names: DataFrame, usage: DataFrame) -> DataFrame:
    """Pair each name with every similar, higher-ranked ``town`` near at least half of its locations.

    Only the top-ranked name per block and area is a candidate, which avoids an all-pairs join.
    """
    rank_key = struct("support", (-length("city")).alias("brevity"), "city", "key")
    blocks = scratch.checkpoint(with_name_blocks(names.filter(col("key") != ""), "key"))
    nearby_areas = usage.select("city", explode(_area_keys(reach=1)).alias("area"))
    best_nearby = (
        blocks.join(nearby_areas.dropna().distinct(), "city")
        .groupBy("name_block", "area")
        .agg(F.max(rank_key).alias("town"))
    )
    area_support = usage.select(
        "city", _area_keys(reach=0).alias("spot"), col("support").alias("at_spot")
    )
    return (
        blocks.join(area_support, "city")
        .withColumn("area", explode("spot"))
        .join(best_nearby, ["name_block", "area"])
        .filter(col("town") > rank_key)
        .select("city", "key", "support", "town", "spot", "at_spot")
        .distinct()
        .groupBy("city", "key", "support", "town")
        .agg(F.sum("at_spot").alias("nearby"))
        .filter(2 * col("nearby") >= col("support"))
    )


def _area_keys(reach: int) -> Column:
    """Return join keys for a usage row's ZIP, its grid cell and all cells within ``reach`` of it."""
    offsets = range(-reach, reach + 1)
    cell_exprs = [
        f"concat('cell ', cell_y + {y}, ' ', cell_x + {x})"
        for y in offsets
        for x in offsets
    ]
    return expr(f"array(concat('zip ', zip), {', '.join(cell_exprs)})")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
