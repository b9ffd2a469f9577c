"""Lists of counties, regions and stations that lack fast charging or are likely to be busy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chargegap.operators import shortlists, summaries, watchlist
from chargegap.operators.shortlists import Thresholds
from chargegap.plans import publishing, reports
from chargegap.queries import sql_text as sql
from chargegap.queries.stations import (
    COUNTY_TOTALS,
    REGION_TOTALS,
    STATIONS_CLEAN_SQL,
    county_summary,
    region_summary,
    stations_clean,
)
from chargegap.schemas import SITE_COLUMNS, WATCHLIST_INPUT_COLUMNS
from chargegap.sources import scratch
from chargegap.sources.tables import input_location, load_geography


def regions_without_dcfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions with no DCFC ports, the top candidates for an upgrade."""
    return shortlists.find_regions_without_dcfc(region_summary(spark, data_dir))


def regions_low_dcfc_share(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ports: int = Thresholds.min_region_ports,
    max_share: float = Thresholds.max_dcfc_share,
) -> DataFrame:
    """Return regions with ``min_ports`` or more ports and a DCFC share in ``(0, max_share]``."""
    return shortlists.find_regions_with_low_dcfc_share(
        region_summary(spark, data_dir), min_ports, max_share
    )


def stations_level2_only(
    spark: SparkSession,
    data_dir: str,
    *,
    min_level2_ports: int = Thresholds.min_level2_ports,
) -> DataFrame:
    """Return upgrade candidates with at least ``min_level2_ports`` Level 2 ports and no DCFC."""
    return shortlists.stations_level2_only(
        stations_clean(spark, data_dir), min_level2_ports
    )


def top_stations_by_dcfc(
    spark: SparkSession, data_dir: str, *, top_n: int = Thresholds.list_length
) -> DataFrame:
    """Return the ``top_n`` stations by DCFC port count."""
    return shortlists.get_top_stations_by_dcfc(stations_clean(spark, data_dir), top_n)


def top_stations_by_total_ports(
    spark: SparkSession, data_dir: str, *, top_n: int = Thresholds.list_length
) -> DataFrame:
    """Return the ``top_n`` stations by combined Level 2 and DCFC port count."""
    return shortlists.top_stations_by_total_ports(
        stations_clean(spark, data_dir), top_n
    )


def county_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top and bottom ten counties by port count and by DCFC share."""
    output_dir = scratch.allocate_folder(spark, "county-extremes")
    published = publishing.publish(
        {"county_summary": county_summary(spark, data_dir)}, output_dir
    )
    outputs = reports.county_extremes(
        spark, published["county_summary"].location, output_dir
    )
    labeled_dfs = [
        output.table.select(lit(name).alias("list_name"), "*")
        for name, output in outputs.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def opportunity_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five region and station opportunity lists and summarize the outputs."""
    output_dir = scratch.allocate_folder(spark, "opportunity-lists")
    raw_path = input_location(data_dir, "raw_stations")
    stations = reports.store_clean_stations(
        spark, raw_path, output_dir, [*SITE_COLUMNS, "region"]
    )
    summary = summaries.port_summary(stations.table, "region")
    regions = publishing.publish({"region_summary": summary}, output_dir)[
        "region_summary"
    ]
    outputs = reports.opportunity_lists(
        spark, stations.location, regions.location, output_dir
    )
    return publishing.summarize_outputs(spark, outputs)


def busy_watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy scores, write the watchlist and its top 25, and return the full watchlist."""
    output_dir = scratch.allocate_folder(spark, "busy-watchlist")
    raw_path = input_location(data_dir, "raw_stations")
    stations = reports.store_clean_stations(
        spark, raw_path, output_dir, WATCHLIST_INPUT_COLUMNS
    )
    lookup_paths = [
        input_location(data_dir, name) for name in ("zip_crosswalk", "counties")
    ]
    outputs = reports.busy_watchlist(
        spark, stations.location, *lookup_paths, output_dir
    )
    return outputs["busy_watchlist"].table


def busy_top_stations(
    spark: SparkSession, data_dir: str, *, top_n: int = watchlist.TOP_STATIONS
) -> DataFrame:
    """Return the ``top_n`` stations by busy score."""
    return watchlist.busiest(_build_watchlist(spark, data_dir), top_n)


def busy_top_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct stations by busy score in each county."""
    return watchlist.get_busiest_per_county(_build_watchlist(spark, data_dir))


def approx_busy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the busy score's median and upper percentiles per county, for use as thresholds."""
    return watchlist.estimate_score_quantiles(_build_watchlist(spark, data_dir))


def _build_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = stations_clean(spark, data_dir)
    return watchlist.build_busy_watchlist(stations, *load_geography(spark, data_dir))


_SITE = ", ".join(SITE_COLUMNS)
_BUSY_ORDER = (
    "likely_busy_score DESC, dcfc_ports DESC, total_ports DESC, station_name, city, zip"
)
_COUNTIES_WITH_PORTS = f"FROM ({COUNTY_TOTALS}) WHERE ports_total > 0"

# These queries expect a table of cleaned stations named ``stations``.
EXTREME_LISTS = {
    "top_ports": sql.first(10, COUNTY_TOTALS, "ports_total DESC, county"),
    "bottom_ports": sql.first(10, COUNTY_TOTALS, "ports_total, county"),
    "top_share": sql.first(10, _COUNTIES_WITH_PORTS, "dcfc_share DESC, county"),
    "bottom_share": sql.first(10, _COUNTIES_WITH_PORTS, "dcfc_share, county"),
}
WITHOUT_DCFC = f"FROM ({REGION_TOTALS}) WHERE dcfc_ports = 0"
LOW_DCFC_SHARE = f"""
    FROM ({REGION_TOTALS}) WHERE ports_total >= 50 AND dcfc_share > 0 AND dcfc_share <= 0.2e0"""
LEVEL2_ONLY = (
    f"SELECT {_SITE} FROM stations WHERE ev_dc_fast_num = 0 AND ev_level2_evse_num >= 8"
)
MOST_DCFC = sql.first(
    200,
    f"SELECT {_SITE} FROM stations WHERE ev_dc_fast_num > 0",
    f"ev_dc_fast_num DESC, {_SITE}",
)
MOST_PORTS = sql.first(
    200,
    f"SELECT {_SITE}, {sql.TOTAL_PORTS} AS total_ports FROM stations",
    f"total_ports DESC, {_SITE}",
)
OPPORTUNITY_FIGURES = sql.figures(
    regions_without_dcfc=WITHOUT_DCFC,
    regions_low_dcfc_share=LOW_DCFC_SHARE,
    stations_level2_only=LEVEL2_ONLY,
    top_stations_by_dcfc=MOST_DCFC,
    top_stations_by_total_ports=MOST_PORTS,
)
WATCHLIST_ROWS = f"""
    SELECT station_name, city, zip, counties.county, ev_level2_evse_num AS level2_ports,
           ev_dc_fast_num AS dcfc_ports, {sql.TOTAL_PORTS} AS total_ports,
           {sql.BUSY_SCORE} AS likely_busy_score
    FROM stations LEFT JOIN zip_crosswalk USING (zip) LEFT JOIN counties USING (county_fips)"""
BUSIEST_ROWS = sql.first(25, WATCHLIST_ROWS, f"{_BUSY_ORDER}, county")

REGIONS_WITHOUT_DCFC_SQL = sql.with_ctes(WITHOUT_DCFC, stations=STATIONS_CLEAN_SQL)
REGIONS_LOW_DCFC_SHARE_SQL = sql.with_ctes(LOW_DCFC_SHARE, stations=STATIONS_CLEAN_SQL)
STATIONS_LEVEL2_ONLY_SQL = sql.with_ctes(LEVEL2_ONLY, stations=STATIONS_CLEAN_SQL)
TOP_STATIONS_BY_DCFC_SQL = sql.with_ctes(MOST_DCFC, stations=STATIONS_CLEAN_SQL)
TOP_STATIONS_BY_TOTAL_PORTS_SQL = sql.with_ctes(MOST_PORTS, stations=STATIONS_CLEAN_SQL)
OPPORTUNITY_LISTS_JOB_SQL = sql.with_ctes(
    OPPORTUNITY_FIGURES, stations=STATIONS_CLEAN_SQL
)
BUSY_WATCHLIST_JOB_SQL = sql.with_ctes(WATCHLIST_ROWS, stations=STATIONS_CLEAN_SQL)
BUSY_TOP_STATIONS_SQL = sql.with_ctes(BUSIEST_ROWS, stations=STATIONS_CLEAN_SQL)

COUNTY_EXTREMES_JOB_SQL = sql.with_ctes(
    " UNION ALL ".join(
        f"SELECT '{name}' AS list_name, * FROM ({query})"
        for name, query in EXTREME_LISTS.items()
    ),
    stations=STATIONS_CLEAN_SQL,
)

BUSY_TOP_PER_COUNTY_SQL = f"""
    SELECT (row_number() OVER (PARTITION BY county ORDER BY {_BUSY_ORDER}))::INT AS rank, *
    FROM (SELECT DISTINCT * FROM ({BUSY_WATCHLIST_JOB_SQL})) QUALIFY rank <= 10"""
