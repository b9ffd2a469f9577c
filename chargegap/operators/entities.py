"""Entity resolution for physical stations that the feed lists under several ids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from chargegap.functions import spelling
from chargegap.functions.geo import CELL_COLUMNS, KM_PER_DEGREE, BoundingBox
from chargegap.functions.metrics import station_ports
from chargegap.operators import maps
from chargegap.operators.components import assign_node_ids, find_connected_components
from chargegap.operators.name_blocks import with_name_blocks
from chargegap.operators.proximity import build_proximity_edges
from chargegap.operators.ranking import ascending, get_top_n_per_group
from chargegap.schemas import DCFC, LEVEL2
from chargegap.sources import scratch

_LISTING_COLUMNS = ("station_name", "latitude", "longitude", LEVEL2, DCFC)
_RADII_PER_CELL = 8
_RADII_PER_CELL_IN_CROWDS = 2
# Target (listing, cell) rows per task; cells with more rows are split by name blocking key.
_VISITS_PER_TASK = 250_000


def match_entities(
    stations: DataFrame, radius_m: float = 100.0, box: BoundingBox = BoundingBox()
) -> DataFrame:
    """Return one row per listing, with the ``entity_id`` of its physical station.

    Two listings match if they lie within the radius and their names are equal apart from case,
    accents, punctuation, stop words and one typo. Numbers and single letters must match
    exactly, since "#2" and "#3" are separate stations on one lot. Listings without a name or outside
    the box are never matched. The listing with the most ports is primary: it supplies the entity id
    and is the only one with ``counted_ports``, so their sum counts each physical station once.
    """
    radius_km = radius_m / 1000
    listings = assign_node_ids(_deduplicate_listings(stations))
    candidates = _find_match_candidates(
        _prepare_match_features(maps.filter_to_bounding_box(listings, box)),
        radius_km,
        box,
    )
    blocks = with_name_blocks(candidates.drop("precedence"), "letters", ["marks"])
    links = build_proximity_edges(
        scratch.store(blocks, "name-blocks"), radius_km, ["name_block"]
    )

    entity_id = coalesce("entity_id", "listing_id")
    is_primary = col("listing_id") == entity_id
    return listings.join(
        _build_entity_memberships(candidates, links), "node", "left"
    ).select(
        entity_id.alias("entity_id"),
        "id",
        "station_name",
        "latitude",
        "longitude",
        col(LEVEL2).alias("level2_ports"),
        col(DCFC).alias("dcfc_ports"),
        coalesce("listings", lit(1)).alias("listings"),
        is_primary.alias("is_primary"),
        when(is_primary, station_ports()).otherwise(0).alias("counted_ports"),
    )


def _deduplicate_listings(stations: DataFrame) -> DataFrame:
    """Keep the row with the most ports per id; rows without an id get a hash-based surrogate key."""
    surrogate_key = concat(lit("no-id-"), F.hex(xxhash64(*_LISTING_COLUMNS)))
    listings = stations.select(
        coalesce("id", surrogate_key).alias("listing_id"), "id", *_LISTING_COLUMNS
    )
    order = [station_ports().desc(), *ascending(*_LISTING_COLUMNS)]
    return get_top_n_per_group(listings, ["listing_id"], order, 1).drop("rank")


def _prepare_match_features(listings: DataFrame) -> DataFrame:
    """Return named listings with their match features and a sort key for choosing the primary."""
    name = col("station_name")
    match_features = listings.select(
        "node",
        "latitude",
        "longitude",
        spelling.normalise_alphanumeric(spelling.remove_stop_words(name)).alias(
            "letters"
        ),
        xxhash64(spelling.extract_designators(name)).alias("marks"),
        struct(-station_ports(), col("id").isNull(), "listing_id").alias("precedence"),
    )
    return scratch.store(match_features, "comparable").filter(col("letters") != "")


def _find_match_candidates(
    listings: DataFrame, radius_km: float, box: BoundingBox
) -> DataFrame:
    """Keep listings that share three quarters of a name with a neighbour; no others can match.

    This prefilter uses eight blocking keys per listing, versus three per letter for the full
    comparison. Half a name is not selective enough: in a dense city most "... Apartments" listings
    have a neighbour with the same suffix.
    """
    cell_listings = _explode_to_nearby_cells(listings, radius_km, box)
    dense_cell_counts = (
        cell_listings.groupBy("cell").count().filter(col("count") > _VISITS_PER_TASK)
    )
    dense_cells = broadcast(scratch.store(dense_cell_counts, "crowded-cells"))
    candidate_nodes = _find_candidates_per_cell(
        cell_listings.join(dense_cells, "cell", "left_anti")
    ).union(
        _find_candidates_in_dense_cells(
            cell_listings.join(dense_cells, "cell", "left_semi")
        )
    )
    distinct_nodes = scratch.store(candidate_nodes.distinct(), "suspects")
    return scratch.checkpoint(listings.join(distinct_nodes, "node", "left_semi"))


def _explode_to_nearby_cells(
    listings: DataFrame, radius_km: float, box: BoundingBox
) -> DataFrame:
    """Replicate each listing to every ``cell`` within just over half the radius.

    Two listings within the radius therefore share the cell containing their midpoint. ``y`` and
    ``x`` are scaled so that such a pair differs by at most 1 on each axis.
    """
    longitude_scale = math.cos(math.radians(max(abs(box.south), abs(box.north))))
    radius_deg = 1.02 * radius_km / KM_PER_DEGREE
    scaled_coords = {
        "y": col("latitude") / radius_deg,
        "x": col("longitude") * longitude_scale / radius_deg,
    }
    cell_listings = _assign_grid_cells(
        listings.withColumns(scaled_coords), _RADII_PER_CELL
    )
    return cell_listings.select(
        "node",
        "letters",
        "marks",
        *scaled_coords,
        xxhash64(*CELL_COLUMNS).alias("cell"),
    )


def _assign_grid_cells(points: DataFrame, radii_per_cell: int) -> DataFrame:
    for axis, coordinate in zip(CELL_COLUMNS, (col("y"), col("x"))):
        low, high = (
            floor((coordinate + offset) / radii_per_cell) for offset in (-0.5, 0.5)
        )
        points = points.withColumn(axis, explode(sequence(low, high)))
    return points


def _find_candidates_per_cell(cell_listings: DataFrame) -> DataFrame:
    """Return nodes that may share a blocking key with a nearby node, without shuffling the keys.

    Each block is sorted by ``y``. A row qualifies if, in either direction, the adjacent row is in
    range on both axes or the row after that is still in range on ``y``.
    """
    window = Window.partitionBy("meeting", "cell").orderBy("y")

    def is_near(axis: str, offset: int) -> Column:
        return F.abs(lead(axis, offset).over(window) - col(axis)) <= 1

    near_north, near_south = (
        (is_near("y", step) & is_near("x", step)) | is_near("y", 2 * step)
        for step in (1, -1)
    )
    parallelism = cell_listings.sparkSession.sparkContext.defaultParallelism
    partitioned = cell_listings.repartition(
        max(parallelism, cell_listings.count() // _VISITS_PER_TASK + 1), "cell"
    )
    return (
        _explode_blocking_keys(partitioned)
        .withColumn("met", near_north | near_south)
        .filter("met")
        .select("node")
    )


def _find_candidates_in_dense_cells(cell_listings: DataFrame) -> DataFrame:
    """Return nodes sharing a blocking key on a finer grid; no cell or block must fit in one task."""
    subcell_listings = _assign_grid_cells(cell_listings, _RADII_PER_CELL_IN_CROWDS)
    keyed_listings = _explode_blocking_keys(
        subcell_listings.withColumn("cell", xxhash64("cell", *CELL_COLUMNS))
    )
    shared_keys = scratch.store(
        keyed_listings.groupBy("meeting").count().filter("count > 1"), "meetings"
    )
    return keyed_listings.join(shared_keys, "meeting", "left_semi").select("node")


def _explode_blocking_keys(cell_listings: DataFrame) -> DataFrame:
    """Explode to one row per blocking key (``meeting``), which similar names in a cell share."""
    name_parts = cell_listings.withColumn(
        "part", explode(spelling.typo_blocking_keys(col("letters")))
    )
    return name_parts.withColumn("meeting", xxhash64("part", "marks", "cell"))


def _build_entity_memberships(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node in a multi-listing entity, with the entity's id and listing count."""
    components = scratch.checkpoint(
        find_connected_components(candidates.select("node", "precedence"), links)
    )
    entities = components.groupBy("component").agg(
        F.min("precedence")["listing_id"].alias("entity_id"),
        count("*").alias("listings"),
    )
    multi_listing_entities = scratch.store(entities.filter("listings > 1"), "entities")
    return scratch.store(
        components.drop("precedence").join(multi_listing_entities, "component"),
        "memberships",
    )
