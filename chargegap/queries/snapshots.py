"""Queries that track stations and totals over time using the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from chargegap.operators import history, trends
from chargegap.plans import archive, releases, station_register
from chargegap.queries import sql_text as sql
from chargegap.queries.counties import (
    IS_KNOWN_COUNTY,
    PLACED_STATIONS,
    SCORE_COLUMNS,
    SCORED_DEMAND,
    SITING_ORDER,
)
from chargegap.queries.stations import STATIONS_CLEAN_SQL, stations_clean
from chargegap.schemas import STATION_COLUMNS
from chargegap.sources import scratch
from chargegap.sources.tables import input_location, load, load_geography


def one_row_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping the latest record for each station."""
    return history.one_row_per_station(_load_records(spark, data_dir))


def station_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest port counts and busy score for each station."""
    return history.get_latest_port_counts(_load_records(spark, data_dir))


def snapshot_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cleaned archive with one row per station and snapshot."""
    table_path = scratch.allocate_folder(spark, "snapshot-archive")
    return archive.archive_snapshots(
        spark, input_location(data_dir, "station_history"), table_path
    )


def station_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station register from earlier snapshots, upsert the latest, and return the result."""
    table_path = scratch.allocate_folder(spark, "station-register")
    records = history.filter_records_with_id(_load_records(spark, data_dir))
    recent_snapshots = (
        records.select("snapshot_id").distinct().orderBy(desc("snapshot_id")).take(2)
    )
    latest_id, previous_id, *_ = [row.snapshot_id for row in recent_snapshots] + [
        None,
        None,
    ]
    is_latest = col("snapshot_id") == latest_id
    station_register.merge_records(records.filter(~is_latest), table_path, previous_id)
    return station_register.merge_records(
        records.filter(is_latest), table_path, latest_id
    )


def snapshot_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the region summary for every snapshot and return the stored table."""
    source_path = input_location(data_dir, "station_history")
    return archive.backfill_region_summaries(
        spark, source_path, scratch.allocate_folder(spark, "backfill")
    )


def snapshot_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid snapshot for dashboards and return each snapshot's release status."""
    source_paths = [
        input_location(data_dir, name) for name in ("station_history", "feed_snapshots")
    ]
    return releases.release_snapshot(
        spark, *source_paths, scratch.allocate_folder(spark, "releases")
    )


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts by network, per snapshot and overall, from stored sketches."""
    table_path = scratch.allocate_folder(spark, "station-sketches")
    return archive.store_station_sketches(
        spark, input_location(data_dir, "station_history"), table_path
    )


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 station versions, each valid over a range of snapshots."""
    return history.station_versions(_load_records(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations added, removed or changed between consecutive snapshots."""
    return history.detect_snapshot_changes(_load_records(spark, data_dir))


def network_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations opened, closed, and transferred in or out per network and snapshot."""
    return history.compute_network_churn(_load_records(spark, data_dir))


def upgrade_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which upgrade candidates later received DCFC ports."""
    return history.track_upgrade_outcomes(_load_records(spark, data_dir))


def county_supply_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's port totals and their change between consecutive snapshots."""
    return trends.compute_county_supply_trend(
        _load_listings(spark, data_dir), *load_geography(spark, data_dir)
    )


def siting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's siting ranking using the crosswalk and EV counts as of its date."""
    table_names = (
        "feed_snapshots",
        "crosswalk_history",
        "ev_count_history",
        "counties",
    )
    lookups = [load(spark, data_dir, name) for name in table_names]
    return trends.compute_siting_history(_load_listings(spark, data_dir), *lookups)


def crosswalk_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ports each county gains or loses solely due to a new crosswalk edition."""
    lookups = [
        load(spark, data_dir, name) for name in ("crosswalk_history", "counties")
    ]
    return trends.compute_edition_impact(stations_clean(spark, data_dir), *lookups)


def region_port_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's port count 90 days ahead from its linear trend."""
    snapshots = load(spark, data_dir, "feed_snapshots")
    return trends.forecast_region_ports(_load_listings(spark, data_dir), snapshots)


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_records(load(spark, data_dir, "station_history"))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_snapshot_stations(_load_records(spark, data_dir))


_RECORDS = f"SELECT * EXCLUDE (fetched_at) FROM ({sql.select_clean_stations('station_history')})"
_CALENDAR = """
    SELECT snapshot_id, row_number() OVER in_order AS place,
           lag(snapshot_id) OVER in_order AS earlier_id, lead(snapshot_id) OVER in_order AS later_id
    FROM stations GROUP BY snapshot_id WINDOW in_order AS (ORDER BY snapshot_id)"""
_TRACKED = ", ".join(history.TRACKED_COLUMNS)

ONE_ROW_PER_STATION_SQL = f"""
    FROM ({_RECORDS}) QUALIFY id IS NULL
        OR row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, record_id DESC) = 1"""

STATION_PORT_COUNTS_SQL = f"""
    SELECT id, ev_level2_evse_num AS level2_ports, ev_dc_fast_num AS dcfc_ports,
           {sql.TOTAL_PORTS} AS ports_total, {sql.BUSY_SCORE} AS likely_busy_score
    FROM ({ONE_ROW_PER_STATION_SQL}) WHERE id IS NOT NULL"""

SNAPSHOT_STATIONS_SQL = f"""
    SELECT snapshot_id, * EXCLUDE (snapshot_id) FROM ({_RECORDS}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY record_id DESC) = 1"""

STATION_UPSERT_JOB_SQL = f"""
    SELECT * EXCLUDE (snapshot_id, record_id),
           min(snapshot_id) OVER (PARTITION BY id) AS first_snapshot_id,
           max(snapshot_id) OVER (PARTITION BY id) AS last_snapshot_id,
           snapshot_id = max(snapshot_id) OVER () AS is_open
    FROM ({SNAPSHOT_STATIONS_SQL}) QUALIFY snapshot_id = last_snapshot_id"""

SNAPSHOT_BACKFILL_JOB_SQL = f"""
    SELECT snapshot_id, region, {sql.PORT_SUMS}, {sql.ROUNDED_DCFC_SHARE} AS dcfc_share
    FROM ({SNAPSHOT_STATIONS_SQL}) GROUP BY snapshot_id, region"""

SNAPSHOT_RELEASE_JOB_SQL = sql.with_ctes(
    """WITH RECURSIVE judged(place, baseline_snapshot_id, status, last_released) AS (
            SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT
            UNION ALL
            SELECT own.place, judged.last_released,
                   CASE WHEN own.stations = 0 THEN 'empty'
                        WHEN 10 * own.stations < 9 * own.records THEN 'records_dropped'
                        WHEN 10 * own.stations < 9 * base.stations
                          OR 10 * own.ports_total < 9 * base.ports_total THEN 'shrunk'
                        ELSE 'released' END AS verdict,
                   if(verdict = 'released', own.snapshot_id, judged.last_released)
            FROM judged JOIN figures own ON own.place = judged.place + 1
            LEFT JOIN figures base ON base.snapshot_id = judged.last_released)
        SELECT snapshot_id, records, stations, ports_total, baseline_snapshot_id, status,
               snapshot_id IS NOT DISTINCT FROM max(last_released) OVER () AS is_live
        FROM figures JOIN judged USING (place)""",
    delivered="""SELECT snapshot_id, count(DISTINCT record_id) AS records
        FROM feed_snapshots FULL JOIN station_history USING (snapshot_id) GROUP BY snapshot_id""",
    figures=f"""SELECT snapshot_id, records, count(id) AS stations, {sql.PORT_SUMS},
               row_number() OVER (ORDER BY snapshot_id) AS place
        FROM delivered LEFT JOIN ({SNAPSHOT_STATIONS_SQL}) USING (snapshot_id)
        GROUP BY snapshot_id, records""",
)

STATION_VERSIONS_SQL = sql.with_ctes(
    f"""SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(place)))::INT AS version_no,
               min(snapshot_id) AS from_snapshot_id,
               last(later_id ORDER BY place) AS until_snapshot_id, {_TRACKED}
        FROM (SELECT *, place - row_number() OVER (PARTITION BY id, {_TRACKED} ORDER BY place)
                  AS run
              FROM stations JOIN calendar USING (snapshot_id))
        GROUP BY id, run, {_TRACKED}""",
    stations=SNAPSHOT_STATIONS_SQL,
    calendar=_CALENDAR,
)

_DIFFERING = ", ".join(
    f"if(earlier.{name} IS DISTINCT FROM later.{name}, '{name}', NULL)"
    for name in STATION_COLUMNS[1:]
)

SNAPSHOT_CHANGES_SQL = sql.with_ctes(
    f"""SELECT snapshot_id, id,
               CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type,
               if(change_type = 'changed', concat_ws(',', {_DIFFERING}), NULL) AS changed_columns,
               coalesce(later.ev_level2_evse_num, 0) - coalesce(earlier.ev_level2_evse_num, 0)
                   AS level2_change,
               coalesce(later.ev_dc_fast_num, 0) - coalesce(earlier.ev_dc_fast_num, 0)
                   AS dcfc_change
        FROM earlier FULL JOIN later USING (snapshot_id, id)
        WHERE changed_columns IS DISTINCT FROM ''""",
    stations=SNAPSHOT_STATIONS_SQL,
    dated=f"FROM stations JOIN ({_CALENDAR}) USING (snapshot_id)",
    earlier="SELECT * REPLACE (later_id AS snapshot_id) FROM dated WHERE later_id IS NOT NULL",
    later="FROM dated WHERE earlier_id IS NOT NULL",
)

NETWORK_CHURN_SQL = sql.with_ctes(
    """SELECT snapshot_id, network, count(*) FILTER (is_here) AS stations,
              count(*) FILTER (is_here AND is_unmatched) AS opened,
              count(*) FILTER (is_here AND has_switched) AS taken_over,
              count(*) FILTER (NOT is_here AND is_unmatched) AS closed,
              count(*) FILTER (NOT is_here AND has_switched) AS handed_over
       FROM (SELECT *, count(*) OVER pair = 1 AND NOT is_first AS is_unmatched,
                    count(DISTINCT [network]) OVER pair = 2 AS has_switched
             FROM sides WINDOW pair AS (PARTITION BY snapshot_id, id))
       GROUP BY snapshot_id, network""",
    stations=SNAPSHOT_STATIONS_SQL,
    dated=f"""SELECT *, nullif({sql.key("ev_network")}, '') AS network
              FROM stations JOIN ({_CALENDAR}) USING (snapshot_id)""",
    sides="""SELECT snapshot_id, id, network, true AS is_here, place = 1 AS is_first FROM dated
             UNION ALL
             SELECT later_id, id, network, false, false FROM dated WHERE later_id IS NOT NULL""",
)

UPGRADE_FOLLOW_UP_SQL = sql.with_ctes(
    """SELECT listed.*, min(snapshot_id) AS upgraded_snapshot_id,
              min_by(ev_dc_fast_num, snapshot_id) AS dcfc_ports,
              CASE WHEN upgraded_snapshot_id IS NOT NULL THEN 'upgraded'
                   WHEN listed.id IN (FROM current) THEN 'waiting' ELSE 'gone' END AS outcome
       FROM listed LEFT JOIN (FROM stations WHERE ev_dc_fast_num > 0) fast
           ON listed.id = fast.id AND snapshot_id > listed_snapshot_id
       GROUP BY listed.id, listed_snapshot_id, level2_ports""",
    stations=SNAPSHOT_STATIONS_SQL,
    current="SELECT id FROM stations QUALIFY snapshot_id = max(snapshot_id) OVER ()",
    listed="""SELECT id, min(snapshot_id) AS listed_snapshot_id,
                     min_by(ev_level2_evse_num, snapshot_id) AS level2_ports
              FROM stations WHERE ev_dc_fast_num = 0 AND ev_level2_evse_num >= 8 GROUP BY id""",
)

COUNTY_SUPPLY_TREND_SQL = sql.with_ctes(
    """SELECT *, ports_total - lag(ports_total) OVER in_order AS ports_change,
              dcfc_ports - lag(dcfc_ports) OVER in_order AS dcfc_change,
              CASE WHEN lag(ports_total) OVER in_order > 0
                   THEN ports_change / lag(ports_total) OVER in_order END AS growth
       FROM totals WINDOW in_order AS (PARTITION BY county ORDER BY snapshot_id)""",
    stations=SNAPSHOT_STATIONS_SQL,
    grid="""SELECT unnest((SELECT list(DISTINCT snapshot_id) FROM stations)) AS snapshot_id, county
            FROM counties""",
    totals=f"""SELECT snapshot_id, county, {sql.PORT_SUMS}
               FROM grid LEFT JOIN ({PLACED_STATIONS}) USING (snapshot_id, county) GROUP BY ALL""",
)

SITING_HISTORY_SQL = sql.with_ctes(
    f"""SELECT period AS snapshot_id,
               (row_number() OVER (PARTITION BY period ORDER BY {SITING_ORDER}))::INT AS rank,
               {SCORE_COLUMNS}, edition_date, release_date
        FROM ({SCORED_DEMAND})""",
    stations=SNAPSHOT_STATIONS_SQL,
    sources="""
        SELECT snapshot_id,
               (SELECT max(edition_date) FROM crosswalk_history WHERE edition_date <= taken_on)
                   AS edition_date,
               (SELECT max(release_date) FROM ev_count_history WHERE release_date <= taken_on)
                   AS release_date
        FROM (SELECT *, make_timestamp(epoch_us(taken_at))::DATE AS taken_on FROM feed_snapshots)
        WHERE snapshot_id IN (SELECT snapshot_id FROM stations)""",
    supply=f"""SELECT snapshot_id AS period, counties.county, {sql.PORT_SUMS}
               FROM stations JOIN sources USING (snapshot_id)
               JOIN crosswalk_history USING (edition_date, zip) JOIN counties USING (county_fips)
               GROUP BY ALL""",
    demand=f"""SELECT snapshot_id AS period, county, {sql.count("ev_count")} AS ev_count,
                      edition_date, release_date
               FROM sources JOIN ev_count_history USING (release_date)
               WHERE edition_date IS NOT NULL AND {IS_KNOWN_COUNTY}""",
)

CROSSWALK_EDITION_IMPACT_SQL = sql.with_ctes(
    """SELECT grid.edition_date, grid.county, coalesce(sum(ports * now), 0)::BIGINT AS ports_total,
              if(is_first, NULL, coalesce(sum(ports * greatest(now - was, 0)), 0))::BIGINT
                  AS ports_gained,
              if(is_first, NULL, coalesce(sum(ports * greatest(was - now, 0)), 0))::BIGINT
                  AS ports_lost
       FROM grid LEFT JOIN weights USING (edition_date, county) LEFT JOIN zip_ports USING (zip)
       GROUP BY grid.edition_date, grid.county, is_first""",
    zip_ports=f"SELECT zip, sum({sql.TOTAL_PORTS}) AS ports FROM ({STATIONS_CLEAN_SQL}) GROUP BY zip",
    editions="""SELECT edition_date, lag(edition_date) OVER (ORDER BY edition_date) AS earlier
                FROM crosswalk_history GROUP BY edition_date""",
    grid="""SELECT edition_date, earlier IS NULL AS is_first,
                   unnest((SELECT list(county) FROM counties)) AS county
            FROM editions""",
    weights="""SELECT editions.edition_date, county, zip,
                      count(*) FILTER (links.edition_date = editions.edition_date) AS now,
                      count(*) FILTER (links.edition_date = earlier) AS was
               FROM crosswalk_history links JOIN counties USING (county_fips)
               JOIN editions ON links.edition_date IN (editions.edition_date, earlier)
               GROUP BY ALL""",
)

REGION_PORT_FORECAST_SQL = sql.with_ctes(
    """SELECT region, max_by(ports, snapshot_id) AS latest_ports,
              CASE WHEN min(days) < 0 THEN round(regr_slope(ports, days), 6) END AS ports_per_day,
              CASE WHEN min(days) < 0
                   THEN round(regr_intercept(ports, days) + 90 * regr_slope(ports, days), 6)
                   END AS forecast_ports
       FROM series GROUP BY region""",
    stations=f"FROM ({SNAPSHOT_STATIONS_SQL}) SEMI JOIN feed_snapshots USING (snapshot_id)",
    times="""SELECT snapshot_id,
                    (epoch_us(taken_at) - max(epoch_us(taken_at)) OVER ()) / 864e8 AS days
             FROM feed_snapshots SEMI JOIN stations USING (snapshot_id)""",
    series=f"""SELECT region, snapshot_id, days, sum(ports)::BIGINT AS ports
               FROM (SELECT region, snapshot_id, {sql.TOTAL_PORTS} AS ports FROM stations
                     UNION ALL
                     SELECT region, unnest((SELECT list(snapshot_id) FROM times)), 0
                     FROM (SELECT DISTINCT region FROM stations))
               JOIN times USING (snapshot_id) GROUP BY ALL""",
)
