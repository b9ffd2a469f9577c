"""Reporting jobs. ``station_kpis`` writes the tables that the other jobs read.

Each entry point reads its inputs and overwrites its outputs in a folder. The ``*_tables``
functions define outputs that are shared with the full refresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargegap import schemas
from chargegap.functions.metrics import BusyWeights, SitingWeights
from chargegap.operators import (
    cleaning,
    shortlists,
    siting,
    sql_reports,
    summaries,
    watchlist,
)
from chargegap.operators.ranking import sort_with_salt
from chargegap.operators.shortlists import Thresholds
from chargegap.plans.intake import read_export
from chargegap.plans.publishing import WriteResult, publish
from chargegap.sources import scratch
from chargegap.sources.tables import read_clean_stations, read_table


def store_clean_stations(
    spark: SparkSession,
    raw_stations: str,
    output: str,
    columns: Sequence[str] = ("*",),
    single_line: bool = False,
) -> WriteResult:
    """Clean the raw Parquet or CSV export and write the selected columns as ``stations_clean``."""
    stations = cleaning.clean_stations(
        read_export(spark, raw_stations, output, single_line)
    )
    return publish({"stations_clean": stations.select(*columns)}, output)[
        "stations_clean"
    ]


def summary_tables(stations: DataFrame) -> dict[str, DataFrame]:
    """Aggregate stations or their subtotals into county and region summaries, largest first."""
    return {
        f"{dimension}_summary": summaries.largest_first(
            summaries.port_summary(stations, dimension), dimension
        )
        for dimension in ("county", "region")
    }


def station_kpis(
    spark: SparkSession,
    raw_stations: str,
    output: str,
    single_line: bool = False,
    csv_copies: bool = False,
) -> dict[str, WriteResult]:
    """Write the clean stations, the per-port table and both summaries from the raw export.

    CSV records with too many fields are quarantined in ``overlong_records.parquet``.
    ``single_line`` lets Spark split one CSV file across tasks; set it only if no field contains a
    line break. ``csv_copies`` also writes the stations and ports as CSV for dashboard tools.
    """
    stations_result = store_clean_stations(
        spark, raw_stations, output, single_line=single_line
    )
    ports = cleaning.expand_ports(stations_result.table)
    if csv_copies:
        publish({"stations": stations_result.table, "ports": ports}, output)
    derived_tables = {"ports_table": ports} | summary_tables(stations_result.table)
    return {"stations_clean": stations_result} | publish(derived_tables, output)


def county_extremes(
    spark: SparkSession, county_summary: str, output: str, list_length: int = 10
) -> dict[str, WriteResult]:
    """Write the top and bottom counties by total ports and by DCFC share."""
    summary_df = read_table(spark, county_summary, schemas.COUNTY_SUMMARY)
    return publish(shortlists.find_county_extremes(summary_df, list_length), output)


def opportunity_lists(
    spark: SparkSession,
    stations: str,
    region_summary: str,
    output: str,
    limits: Thresholds = Thresholds(),
) -> dict[str, WriteResult]:
    """Write the five lists of regions and stations that lack DCFC ports or are likely hubs."""
    stations_df = read_clean_stations(spark, stations, schemas.SITE_COLUMNS)
    regions_df = read_table(spark, region_summary, schemas.REGION_SUMMARY)
    return publish(
        shortlists.build_opportunity_lists(stations_df, regions_df, limits), output
    )


def build_siting_tables(
    scores: DataFrame, top_n: int = siting.TOP_COUNTIES
) -> dict[str, DataFrame]:
    """Return the full siting score table and its ``top_n`` counties."""
    return {
        "county_siting": scores,
        "siting_top_counties": siting.top_counties(scores, top_n),
    }


def county_siting(
    spark: SparkSession,
    stations: str,
    crosswalk: str,
    counties: str,
    ev_counts: str,
    output: str,
    weights: SitingWeights = SitingWeights(),
    top_n: int = siting.TOP_COUNTIES,
) -> dict[str, WriteResult]:
    """Compare each county's ports with its EV count, and write the scores and the top counties."""
    scores = siting.score_counties(
        read_clean_stations(spark, stations, schemas.SUPPLY_INPUT_COLUMNS),
        read_table(spark, crosswalk, schemas.ZIP_CROSSWALK),
        read_table(spark, counties, schemas.COUNTIES),
        read_table(spark, ev_counts, schemas.EV_COUNTS, loose_header=True),
        weights,
    )
    return publish(build_siting_tables(scratch.checkpoint(scores), top_n), output)


def build_watchlist_tables(
    rows: DataFrame, top_n: int = watchlist.TOP_STATIONS
) -> dict[str, DataFrame]:
    """Return the full watchlist, sorted busiest first, and its ``top_n`` stations."""
    return {
        "busy_watchlist": sort_with_salt(rows, watchlist.busy_order()),
        "busy_top_stations": watchlist.busiest(rows, top_n),
    }


def busy_watchlist(
    spark: SparkSession,
    stations: str,
    crosswalk: str,
    counties: str,
    output: str,
    weights: BusyWeights = BusyWeights(),
    top_n: int = watchlist.TOP_STATIONS,
) -> dict[str, WriteResult]:
    """Score every station for congestion risk, and write the watchlist and its top stations."""
    watchlist_df = watchlist.build_busy_watchlist(
        read_clean_stations(spark, stations, schemas.WATCHLIST_INPUT_COLUMNS),
        read_table(spark, crosswalk, schemas.ZIP_CROSSWALK),
        read_table(spark, counties, schemas.COUNTIES),
        weights,
    )
    return publish(build_watchlist_tables(watchlist_df, top_n), output)


def query_stations(spark: SparkSession, stations: str, statement: str) -> DataFrame:
    """Run a SQL statement against the stored clean stations, exposed as ``stations_ca``."""
    return sql_reports.run_sql(
        read_clean_stations(spark, stations, required=()), statement
    )
