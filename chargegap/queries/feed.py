"""Queries that parse landed feed pages into station records and audit the downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegap.operators import feed_audits
from chargegap.plans import feed_ingest, publishing
from chargegap.plans.full_refresh import full_refresh
from chargegap.queries import sql_text as sql
from chargegap.queries.counties import SCORE_ROWS, TOP_SCORE_ROWS
from chargegap.queries.shortlists import (
    BUSIEST_ROWS,
    EXTREME_LISTS,
    OPPORTUNITY_FIGURES,
    WATCHLIST_ROWS,
)
from chargegap.queries.stations import KPI_FIGURES
from chargegap.schemas import STATION_COLUMNS
from chargegap.sources import feed, scratch
from chargegap.sources.tables import input_location, load


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's open electric stations as JSON and flat CSV, and return the records."""
    output = scratch.allocate_folder(spark, "feed-ingest")
    return feed_ingest.ingest_pages(
        spark, input_location(data_dir, "feed_pages"), output
    )


def feed_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the freshness documents and return each snapshot's last-updated timestamp."""
    output = scratch.allocate_folder(spark, "feed-freshness")
    return feed_ingest.record_freshness(
        spark, input_location(data_dir, "feed_snapshots"), output
    )


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each station record with the feed's last-updated timestamp for its snapshot."""
    records = load(spark, data_dir, "station_history")
    return feed.stamp_with_freshness(records, load(spark, data_dir, "feed_snapshots"))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated download's distinct station count against its declared total."""
    return feed_audits.audit_completeness(load(spark, data_dir, "feed_pages"))


def feed_replayed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that inflate totals by duplicating an earlier page of the same download."""
    return feed_audits.find_replayed_pages(load(spark, data_dir, "feed_pages"))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's fields and their types per snapshot to detect schema drift."""
    return feed_audits.audit_field_drift(load(spark, data_dir, "feed_pages"))


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 17 published tables from the feed pages and return their write metrics."""
    table_names = ("feed_pages", "zip_crosswalk", "counties", "ev_counts")
    input_paths = [input_location(data_dir, name) for name in table_names]
    results = full_refresh(
        spark, *input_paths, scratch.allocate_folder(spark, "full-refresh")
    )
    return publishing.summarize_outputs(spark, results)


_DOCUMENT = "CASE WHEN json_valid(body) THEN body::JSON END"
_PAGES = f"""
    SELECT * EXCLUDE (body), {_DOCUMENT} AS document,
           CASE WHEN json_type(document, '$.fuel_stations') = 'ARRAY'
                THEN json_extract(document, '$.fuel_stations[*]') END AS items,
           list_transform(items, lambda item: coalesce(item ->> '$.id', '')) AS ids
    FROM feed_pages"""
_DIFFERENT_PAGES = f"SELECT DISTINCT ON (page_id) * FROM ({_PAGES})"
_FIELDS = ", ".join(f"item ->> '$.{name}' AS {name}" for name in STATION_COLUMNS)

FEED_INGEST_JOB_SQL = f"""
    SELECT * EXCLUDE (item) REPLACE (
        CASE WHEN json_type(item, '$.ev_connector_types') = 'ARRAY'
             THEN coalesce(array_to_string(item ->> '$.ev_connector_types[*]', ','), '')
             ELSE ev_connector_types END AS ev_connector_types)
    FROM (SELECT *, {_FIELDS}
          FROM (SELECT snapshot_id, page_id, unnest(range(len(items)))::INT AS record_no,
                       unnest(items) AS item
                FROM ({_PAGES})))
    WHERE (item ->> '$.fuel_type_code') = 'ELEC' AND state = 'CA' AND status_code = 'E'"""

FEED_FRESHNESS_JOB_SQL = rf"""
    SELECT snapshot_id,
           CASE WHEN json_type(document, '$.last_updated') = 'VARCHAR'
                THEN document ->> '$.last_updated' END AS last_updated_text,
           CASE WHEN regexp_full_match(
                    last_updated_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN TRY_CAST(last_updated_text AS TIMESTAMPTZ) END AS last_updated
    FROM (SELECT snapshot_id, {_DOCUMENT} AS document FROM feed_snapshots)"""

SNAPSHOT_STAMP_SQL = f"""
    SELECT station_history.*, last_updated
    FROM station_history LEFT JOIN ({FEED_FRESHNESS_JOB_SQL}) USING (snapshot_id)"""

FEED_COMPLETENESS_SQL = sql.with_ctes(
    """SELECT snapshot_id, pull_id, pages, bad_pages, len(ids) AS records,
              len(list_filter(list_distinct(ids), lambda id: id != '')) AS distinct_ids,
              len(list_filter(ids, lambda id: id = '')) AS missing_ids, declared_total,
              CASE WHEN declared_total = 0 THEN 'no_total'
                   WHEN records < declared_total THEN 'short'
                   WHEN distinct_ids + missing_ids < records THEN 'repeated'
                   ELSE 'complete' END AS status
       FROM pulls""",
    pulls=f"""
        SELECT snapshot_id, pull_id, count(*) AS pages, count(*) - count(items) AS bad_pages,
               flatten(list(coalesce(ids, []))) AS ids,
               coalesce(max(TRY_CAST(document ->> '$.total_results' AS BIGINT))
                        FILTER (items IS NOT NULL), 0) AS declared_total
        FROM ({_DIFFERENT_PAGES}) GROUP BY snapshot_id, pull_id""",
)

FEED_REPLAYED_PAGES_SQL = f"""
    SELECT page_id, snapshot_id, pull_id, first(page_id) OVER same AS first_page_id,
           len(ids) AS records,
           if(page_offset = first(page_offset) OVER same, 'retry', 'offset_ignored') AS kind
    FROM ({_DIFFERENT_PAGES}) WHERE len(ids) > 0
    WINDOW same AS (PARTITION BY snapshot_id, pull_id, ids ORDER BY page_id)
    QUALIFY page_id > first_page_id"""

FEED_FIELD_DRIFT_SQL = f"""
    SELECT snapshot_id, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS objects, field_name IN {feed.FEED_FIELDS} AS expected
    FROM (SELECT snapshot_id, unnest(json_keys(item)) AS field_name,
                 unnest(json_type(item, '$.*')) AS kind
          FROM (SELECT snapshot_id, unnest(items) AS item FROM ({_DIFFERENT_PAGES})))
    GROUP BY ALL"""

FULL_REFRESH_JOB_SQL = sql.with_ctes(
    f"{KPI_FIGURES} UNION ALL {OPPORTUNITY_FIGURES} UNION ALL "
    + sql.figures(
        **EXTREME_LISTS,
        county_siting=SCORE_ROWS,
        siting_top_counties=TOP_SCORE_ROWS,
        busy_watchlist=WATCHLIST_ROWS,
        busy_top_stations=BUSIEST_ROWS,
    ),
    records=FEED_INGEST_JOB_SQL,
    stations=f"""FROM ({sql.select_clean_stations("records")}) QUALIFY id IS NULL OR row_number() OVER (
                 PARTITION BY id ORDER BY snapshot_id DESC, page_id DESC, record_no DESC) = 1""",
)
