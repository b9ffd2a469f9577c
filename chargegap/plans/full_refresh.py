"""Resumable end-to-end job that builds the 17 published tables from landed feed pages."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from chargegap import schemas
from chargegap.functions.metrics import BusyWeights, SitingWeights
from chargegap.operators import (
    cleaning,
    history,
    shortlists,
    siting,
    summaries,
    watchlist,
)
from chargegap.operators.shortlists import Thresholds
from chargegap.plans import publishing, reports
from chargegap.plans.publishing import ProgressTracker, WriteResult
from chargegap.sources import feed, filesystem
from chargegap.sources.feed import FeedScope
from chargegap.sources.tables import read_stored, read_table

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    pages: str,
    crosswalk: str,
    counties: str,
    ev_counts: str,
    output: str,
    keep_repeats: bool = False,
    scope: FeedScope = FeedScope(),
    limits: Thresholds = Thresholds(),
    siting_weights: SitingWeights = SitingWeights(),
    busy_weights: BusyWeights = BusyWeights(),
) -> dict[str, WriteResult]:
    """Rebuild all 17 published tables from the feed pages, deduplicating stations by id.

    Replayed pages would inflate every total, so only the latest record per id is kept unless
    ``keep_repeats`` is set. If an interrupted run is restarted with the same inputs and options,
    only the unfinished tables are written; otherwise all tables are overwritten.
    """
    raw_pages = feed.read_responses(spark, pages, "snapshot_id", "page_id")
    crosswalk_df = read_table(spark, crosswalk, schemas.ZIP_CROSSWALK)
    counties_df = read_table(spark, counties, schemas.COUNTIES)
    demand = read_table(spark, ev_counts, schemas.EV_COUNTS, loose_header=True)
    options = (keep_repeats, scope, limits, siting_weights, busy_weights)
    input_hash = _hash_file_metadata(spark, [pages, crosswalk, counties, ev_counts])
    run = _RefreshRun(spark, output, f"{input_hash} {options}")

    parsed_pages = run.table("parsed_pages", feed.parse_pages(raw_pages, scope)).table
    records = cleaning.clean_stations(feed.station_records(parsed_pages))
    if not keep_repeats:
        records = history.one_row_per_station(records, feed.RECORD_ORIGIN)
    run.table("unreadable_pages", feed.unreadable_pages(parsed_pages))
    results = run.tables({"stations_clean": records.drop(*feed.RECORD_ORIGIN)})

    stations = results["stations_clean"].table
    watchlist_df = watchlist.build_busy_watchlist(
        stations, crosswalk_df, counties_df, busy_weights
    )
    subtotals = summaries.place_subtotals(stations).persist()
    try:
        results |= run.tables(
            {"ports_table": cleaning.expand_ports(stations)}
            | reports.summary_tables(subtotals)
            | reports.build_watchlist_tables(watchlist_df)
            | {
                "county_siting": siting.score_counties(
                    subtotals, crosswalk_df, counties_df, demand, siting_weights
                )
            }
        )
    finally:
        subtotals.unpersist()
    results |= run.tables(
        shortlists.build_opportunity_lists(
            stations, results["region_summary"].table, limits
        )
        | shortlists.find_county_extremes(results["county_summary"].table)
        | {"siting_top_counties": siting.top_counties(results["county_siting"].table)}
    )
    run.finish()
    return results


def is_complete(spark: SparkSession, output: str) -> bool:
    """Return whether all tables in the folder come from a single completed refresh."""
    return ProgressTracker(spark, output).read("run").get("complete", False)


class _RefreshRun:
    """A refresh run that can span restarts. A table is marked complete only after it is written."""

    def __init__(self, spark: SparkSession, output: str, fingerprint: str) -> None:
        self._spark = spark
        self._output = output
        self._progress = ProgressTracker(spark, output)
        last_run = self._progress.read("run")
        is_resuming = (
            last_run.get("fingerprint") == fingerprint and not last_run["complete"]
        )
        self._id = last_run["id"] if is_resuming else uuid.uuid4().hex
        self._note_run = partial(
            self._progress.note, "run", id=self._id, fingerprint=fingerprint
        )
        if not is_resuming:
            self._note_run(complete=False)

    def table(self, name: str, frame: DataFrame) -> WriteResult:
        location = publishing.output_location(self._output, name)
        state = self._progress.read(name)
        if state.get("run") == self._id and filesystem.exists(self._spark, location):
            log.info("kept %s, finished before the stop", location)
            existing_df = read_stored(self._spark, location, frame.schema)
            return WriteResult(location, existing_df, state["figures"])
        result = publishing.write(frame, location)
        self._progress.note(name, run=self._id, figures=result.figures)
        return result

    def tables(self, frames: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        writes = {
            name: partial(self.table, name, frame) for name, frame in frames.items()
        }
        return publishing.run_concurrently(self._spark, writes)

    def finish(self) -> None:
        self._note_run(complete=True)


def _hash_file_metadata(spark: SparkSession, locations: Sequence[str]) -> int:
    """Hash file paths, sizes and modification times to detect changes without reading content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([str(location) for location in locations])
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
