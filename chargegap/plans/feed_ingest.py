"""Ingestion jobs that flatten the landed feed pages and record feed freshness."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargegap import schemas
from chargegap.plans import publishing
from chargegap.sources import feed, filesystem, tables
from chargegap.sources.feed import FeedScope

log = logging.getLogger(__name__)


def ingest_pages(
    spark: SparkSession, pages: str, output: str, scope: FeedScope = FeedScope()
) -> DataFrame:
    """Convert landed feed pages to a JSON archive and a flat raw CSV, and return the records.

    The pages are parsed once, into ``parsed_pages.parquet``. Three outputs are derived from it:
    ``stations.json`` with every field of the in-scope stations, ``raw_stations.csv`` with the 17
    station columns, and ``unreadable_pages.parquet``. A rerun overwrites all four.
    """
    raw_pages = feed.read_responses(spark, pages, "snapshot_id", "page_id")
    parsed_pages = tables.write_table(
        feed.parse_pages(raw_pages, scope, verbatim=True),
        publishing.output_location(output, "parsed_pages"),
    )
    records = feed.station_records(parsed_pages)
    output_tables = {
        "raw_stations": records.select(*schemas.STATION_COLUMNS),
        "unreadable_pages": feed.unreadable_pages(parsed_pages),
    }
    documents = parsed_pages.filter("readable").select("document")
    writes = {
        "tables": partial(publishing.publish, output_tables, output),
        "archive": partial(
            tables.write_documents, documents, filesystem.child(output, "stations.json")
        ),
    }
    stations_result, unreadable_result = publishing.run_concurrently(spark, writes)[
        "tables"
    ].values()
    log.info(
        "saved %d stations and set aside %d pages",
        stations_result.row_count,
        unreadable_result.row_count,
    )
    return records


def record_freshness(spark: SparkSession, snapshots: str, output: str) -> DataFrame:
    """Write the valid freshness documents as JSON Lines and return each snapshot's update time."""
    documents = feed.read_responses(spark, snapshots, "snapshot_id")
    tables.write_documents(
        feed.freshness_documents(documents), filesystem.child(output, "freshness.json")
    )
    return feed.freshness(documents)
