"""Geospatial queries for map layers, station clustering and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegap.functions.geo import BoundingBox
from chargegap.operators import entities, gap_cells, hubs, maps, nearest, sites
from chargegap.queries import sql_text as sql
from chargegap.queries.stations import STATIONS_CLEAN_SQL, stations_clean
from chargegap.schemas import SITE_COLUMNS


def map_points(
    spark: SparkSession, data_dir: str, *, box: BoundingBox = BoundingBox()
) -> DataFrame:
    """Return the stations inside the state's bounding box."""
    return maps.get_map_points(stations_clean(spark, data_dir), box)


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations and ports per grid cell at three zoom levels."""
    return maps.aggregate_grid_cells(map_points(spark, data_dir))


def map_point_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_cell: int = maps.SAMPLE_PER_CELL,
    seed: int = 0,
) -> DataFrame:
    """Return a weighted sample that is small enough to plot and keeps sparse areas visible."""
    return maps.sample_points(map_points(spark, data_dir), per_cell, seed)


def nearest_dcfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each upgrade candidate to the nearest DC fast charger."""
    return nearest.compute_nearest_dcfc_distances(map_points(spark, data_dir))


def colocated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations within 30 metres of each other into sites, scored on their total ports."""
    return sites.cluster_colocated_stations(map_points(spark, data_dir))


def station_entity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each id to a physical station so a relisted station's ports are counted once."""
    return entities.match_entities(stations_clean(spark, data_dir))


def dcfc_gap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 25 grid cells where a fast charger would cover the most unserved Level 2 ports."""
    return gap_cells.select_gap_cells(map_points(spark, data_dir))


def level2_hub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations without DCFC ports around 25 candidate hubs."""
    return hubs.cluster_hubs(map_points(spark, data_dir))


MAP_POINTS_SQL = f"""
    SELECT {", ".join(SITE_COLUMNS)}, {sql.TOTAL_PORTS} AS total_ports FROM ({STATIONS_CLEAN_SQL})
    WHERE latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114"""

MAP_GRID_CELLS_SQL = f"""
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
           floor(longitude * cells_per_degree)::BIGINT AS cell_x,
           count(*) AS station_rows, {sql.PORT_SUMS}, {sql.DCFC_SHARE} AS dcfc_share
    FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM ({MAP_POINTS_SQL}))
    GROUP BY cells_per_degree, cell_y, cell_x"""

NEAREST_DCFC_SQL = sql.with_ctes(
    """SELECT *, (SELECT 2 * 6371 * asin(sqrt(min(
                      pow(sin(radians(fast.latitude - site.latitude) / 2), 2)
                      + cos(radians(fast.latitude)) * cos(radians(site.latitude))
                        * pow(sin(radians(fast.longitude - site.longitude) / 2), 2))))
                  FROM points fast WHERE ev_dc_fast_num > 0) AS distance_km
       FROM (SELECT DISTINCT id, latitude, longitude, ev_level2_evse_num AS level2_ports
             FROM points WHERE ev_dc_fast_num = 0 AND ev_level2_evse_num >= 8) site""",
    points=MAP_POINTS_SQL,
)
