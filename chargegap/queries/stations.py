"""Cleaned stations and their aggregates, grouped by the labels reported in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegap.operators import access, cleaning, sql_reports, summaries
from chargegap.plans import intake, publishing, reports
from chargegap.queries import sql_text as sql
from chargegap.sources import scratch
from chargegap.sources.tables import input_location, load


def stations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalize the raw export, dropping rows without numeric coordinates."""
    return cleaning.clean_stations(load(spark, data_dir, "raw_stations"))


def ports_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stations into one row per physical port, for per-port maps and counts."""
    return cleaning.expand_ports(stations_clean(spark, data_dir))


def county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute port totals and DCFC share by the county reported in the feed."""
    return summaries.port_summary(stations_clean(spark, data_dir), "county")


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute port totals and DCFC share by region (the feed's county, falling back to city)."""
    return summaries.port_summary(stations_clean(spark, data_dir), "region")


def statewide_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: station count, port totals and DCFC share."""
    return summaries.headline_figures(stations_clean(spark, data_dir))


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPIs by state, county and city, including a grand total."""
    return summaries.drilldown(stations_clean(spark, data_dir))


def connector_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by region and connector type."""
    return summaries.connector_mix(stations_clean(spark, data_dir))


def access_hours_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publicly accessible ports by region and hour of the week."""
    return access.compute_hourly_coverage(stations_clean(spark, data_dir))


def sql_county_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``stations_ca`` view for port totals and unrounded DCFC share by county."""
    return sql_reports.run_sql(
        stations_clean(spark, data_dir), sql_reports.COUNTY_PORTS
    )


def sql_top_dcfc_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``stations_ca`` view for the top ten counties by DCFC share."""
    return sql_reports.run_sql(
        stations_clean(spark, data_dir), sql_reports.TOP_DCFC_SHARE
    )


def station_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned stations, ports table and both summaries, and summarize the outputs."""
    output_dir = scratch.allocate_folder(spark, "station-kpis")
    outputs = reports.station_kpis(
        spark, input_location(data_dir, "raw_stations"), output_dir
    )
    return publishing.summarize_outputs(spark, outputs)


def stations_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned stations to CSV for dashboard tools and read them back with typed columns."""
    output_dir = scratch.allocate_folder(spark, "station-export")
    return intake.export_stations(
        spark, input_location(data_dir, "raw_stations"), output_dir
    )


# These queries expect a table of cleaned stations named ``stations``.
PORT_ROWS = """
    SELECT id AS station_id, level, ev_network, county, city, state, latitude, longitude
    FROM (SELECT *, 'Level2' AS level, unnest(range(ev_level2_evse_num)) FROM stations
          UNION ALL
          SELECT *, 'DCFC', unnest(range(ev_dc_fast_num)) FROM stations)"""
COUNTY_TOTALS = f"""
    SELECT county, {sql.PORT_SUMS}, {sql.ROUNDED_DCFC_SHARE} AS dcfc_share
    FROM stations GROUP BY county"""
REGION_TOTALS = f"""
    SELECT region, {sql.PORT_SUMS}, {sql.ROUNDED_DCFC_SHARE} AS dcfc_share
    FROM stations GROUP BY region"""
KPI_FIGURES = sql.figures(
    stations_clean="FROM stations",
    ports_table=f"""SELECT (level = 'Level2')::INT AS level2_ports,
        (level = 'DCFC')::INT AS dcfc_ports FROM ({PORT_ROWS})""",
    county_summary=COUNTY_TOTALS,
    region_summary=REGION_TOTALS,
)

STATIONS_CLEAN_SQL = sql.select_clean_stations("raw_stations")
PORTS_TABLE_SQL = sql.with_ctes(PORT_ROWS, stations=STATIONS_CLEAN_SQL)
COUNTY_SUMMARY_SQL = sql.with_ctes(COUNTY_TOTALS, stations=STATIONS_CLEAN_SQL)
REGION_SUMMARY_SQL = sql.with_ctes(REGION_TOTALS, stations=STATIONS_CLEAN_SQL)
STATION_KPI_JOB_SQL = sql.with_ctes(KPI_FIGURES, stations=STATIONS_CLEAN_SQL)

STATEWIDE_KPIS_SQL = f"""
    SELECT count(*) AS station_rows, {sql.PORT_SUMS}, {sql.DCFC_SHARE} AS dcfc_share
    FROM ({STATIONS_CLEAN_SQL})"""

KPI_DRILLDOWN_SQL = f"""
    SELECT CASE grouping(state, county, city)
               WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END AS grain,
           state, county, city, count(*) AS station_rows, {sql.PORT_SUMS}, {sql.DCFC_SHARE} AS dcfc_share
    FROM ({STATIONS_CLEAN_SQL}) GROUP BY ROLLUP (state, county, city)"""

CONNECTOR_MIX_SQL = sql.with_ctes(
    """SELECT region, connector, count(*) AS station_rows,
              count(*) FILTER (ev_dc_fast_num > 0) AS fast_station_rows,
              count(*) / any_value(region_rows) AS station_share
       FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS connector FROM listed)
       GROUP BY region, connector""",
    listed=f"""
        SELECT region, ev_dc_fast_num, count(*) OVER (PARTITION BY region) AS region_rows,
               list_distinct(list_transform(string_split(ev_connector_types, ','),
                   lambda code: nullif(upper({sql.strip_whitespace("code")}), ''))) AS codes
        FROM ({STATIONS_CLEAN_SQL})""",
)

SQL_COUNTY_PORTS_SQL = (
    f"SELECT * REPLACE ({sql.DCFC_SHARE} AS dcfc_share) FROM ({COUNTY_SUMMARY_SQL})"
)
SQL_TOP_DCFC_SHARE_SQL = sql.first(
    10,
    f"FROM ({SQL_COUNTY_PORTS_SQL}) WHERE ports_total > 0",
    "dcfc_share DESC, county",
)

STATIONS_CSV_EXPORT_SQL = f"""
    SELECT * REPLACE (nullif(ev_connector_types, '') AS ev_connector_types)
    FROM ({STATIONS_CLEAN_SQL})"""
