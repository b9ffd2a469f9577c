"""Streaming jobs that use each station's latest record, tolerating late and duplicate records.

Each micro-batch looks up only its own stations and upserts only those with a newer record. Totals
are then updated by the delta between new and replaced records instead of being fully recomputed.
"""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from chargegap import schemas
from chargegap.functions.metrics import BusyWeights, SitingWeights, sum_port_subtotals
from chargegap.operators import geography, history, siting, summaries, watchlist
from chargegap.operators.history import RECENCY_COLUMNS
from chargegap.operators.ranking import ascending, descending, get_top_n
from chargegap.schemas import BOOLEAN, DCFC, DOUBLE, INT, LEVEL2, LONG, TEXT
from chargegap.sources.versioned import VersionedTable
from chargegap.streaming.job import StreamJob, lookup_stored_rows

_RANK_SCHEMA = schemas.table(rank=INT)
_TOTALS_SCHEMA = schemas.table(schemas.PORT_TOTALS, stations=LONG)


class CurrentStations(StreamJob):
    """Maintain a table of each station's latest mappable record."""

    source_schema = schemas.STATION_HISTORY
    # The station columns to store, and the subset whose previous values are kept in ``replaced``.
    columns: ClassVar[tuple[str, ...]] = tuple(schemas.CLEAN_STATIONS.names)
    remembered: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        record_schema = schemas.select_fields(
            schemas.CLEAN_RECORDS, "record_id", "snapshot_id", *self.columns
        )
        replaced_schema = schemas.select_fields(
            record_schema, *RECENCY_COLUMNS, *self.remembered
        )
        self.stations = self.table(
            "stations", schemas.table(record_schema, replaced=replaced_schema), ["id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return history.filter_records_with_id(history.clean_records(stream)).select(
            *RECENCY_COLUMNS, *self.columns
        )

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return history.get_latest_records(batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = lookup_stored_rows(self.stations, batch, ["id"], batch_id).select(
            "id", struct(*RECENCY_COLUMNS, *self.remembered).alias("replaced")
        )
        is_newer = struct(*RECENCY_COLUMNS) > struct(
            *[f"replaced.{name}" for name in RECENCY_COLUMNS]
        )
        upserts = batch.join(existing, "id", "left").filter(
            col("replaced").isNull() | is_newer
        )
        self.publish(self.stations.upsert(upserts, batch_id, batch.count()), batch_id)

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Update derived tables from the stations upserted by this batch."""

    def result(self) -> DataFrame:
        return self.stations.read().drop("replaced")


class RegionSummary(CurrentStations):
    """Maintain the region summary, attributing each station's ports to its latest region."""

    columns = ("id", "region", LEVEL2, DCFC)
    remembered = ("region", LEVEL2, DCFC)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.summary = self.table(
            "region_summary", schemas.table(schemas.REGION_SUMMARY, _TOTALS_SCHEMA)
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        totals = _apply_changes_to_totals(self.summary, changes, "region", batch_id)
        self.summary.replace(summaries.with_rounded_share(totals), batch_id)

    def result(self) -> DataFrame:
        return self.summary.read().drop("stations")


class SitingScores(CurrentStations):
    """Maintain the county siting scores and the top-ranked counties.

    One county can change the normalization for all, so each batch rescores them all from ZIP totals.
    """

    columns = ("id", "zip", LEVEL2, DCFC)
    remembered = ("zip", LEVEL2, DCFC)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        crosswalk: DataFrame,
        counties: DataFrame,
        ev_counts: DataFrame,
        weights: SitingWeights = SitingWeights(),
    ) -> None:
        super().__init__(spark, output)
        self.crosswalk = crosswalk
        self.counties = counties
        self.demand = siting.filter_demand_to_known_counties(ev_counts, counties)
        self.weights = weights
        self.zip_totals = self.table(
            "zip_totals", schemas.table(_TOTALS_SCHEMA, zip=TEXT)
        )
        self.scores = self.table("county_siting", schemas.SITING_SCORES)
        self.top_counties = self.table(
            "top_counties", schemas.table(_RANK_SCHEMA, schemas.SITING_SCORES)
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        updated_totals = _apply_changes_to_totals(
            self.zip_totals, changes, "zip", batch_id
        )
        stored_totals = self.zip_totals.replace(updated_totals, batch_id)
        supply = geography.compute_supply_from_zips(
            stored_totals, self.crosswalk, self.counties
        )
        scores = siting.compute_siting_scores(supply, self.demand, self.weights)
        stored_scores = self.scores.replace(scores, batch_id)
        self.top_counties.replace(siting.top_counties(stored_scores), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


class BusyWatchlist(CurrentStations):
    """Maintain the watchlist of stations likely to be busiest.

    The ``leaders`` table holds the top N plus a buffer of up to ``reserve`` stations; all others
    rank lower. A full scan is needed only when the buffer is exhausted or the weights change.
    """

    reserve = 1_000
    labels = ("id", "station_name", "city", "zip")
    columns = (*labels, LEVEL2, DCFC)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        top_n: int = watchlist.TOP_STATIONS,
        weights: BusyWeights = BusyWeights(),
    ) -> None:
        super().__init__(spark, output)
        self.top_n = top_n
        self.weights = weights
        schema = schemas.table(
            _RANK_SCHEMA,
            schemas.select_fields(schemas.CLEAN_STATIONS, *self.labels),
            level2_ports=LONG,
            dcfc_ports=LONG,
            total_ports=LONG,
            likely_busy_score=DOUBLE,
        )
        self.busiest = self.table("busiest", schema)
        self.leaders = self.table("leaders", schemas.table(schema, weights=TEXT))

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        sort_order = [*descending(*watchlist.BUSY_METRIC_COLUMNS), *ascending("id")]

        def write_leaders(candidates: DataFrame) -> DataFrame:
            leaders = get_top_n(candidates, sort_order, self.top_n + self.reserve)
            weights = lit(repr(self.weights))
            return self.leaders.replace(
                leaders.withColumn("weights", weights), batch_id
            )

        leaders = write_leaders(self._certain_leaders(self._scored(changes), batch_id))
        if batch_id and leaders.count() < self.top_n:
            leaders = write_leaders(
                self._scored(self.stations.read(before=batch_id + 1))
            )
        self.busiest.replace(leaders.filter(col("rank") <= self.top_n), batch_id)

    def result(self) -> DataFrame:
        return self.busiest.read()

    def _certain_leaders(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the stations at or above the cutoff set by the lowest-ranked previous leader."""
        if batch_id == 0:
            return changes
        previous_leaders = self.leaders.read(before=batch_id).filter(
            col("weights") == repr(self.weights)
        )
        if (cutoff_row := previous_leaders.orderBy(desc("rank")).first()) is None:
            return changes.limit(0)
        metrics = struct(*watchlist.BUSY_METRIC_COLUMNS)
        cutoff = struct(
            *[
                lit(cutoff_row[name]).alias(name)
                for name in watchlist.BUSY_METRIC_COLUMNS
            ]
        )
        qualifying = changes.filter(
            (metrics > cutoff) | ((metrics == cutoff) & (col("id") <= cutoff_row.id))
        )
        return (
            previous_leaders.join(changes, "id", "left_anti")
            .select(changes.columns)
            .unionByName(qualifying)
        )

    def _scored(self, stations: DataFrame) -> DataFrame:
        return stations.select(*self.labels, *watchlist.busy_metrics(self.weights))


class PortLosses(StreamJob):
    """Maintain alerts for stations that report fewer ports than in their previous snapshot.

    A late record can fall between two snapshots, so alerts for every station in a batch are
    recomputed from its per-snapshot counts. Alerts that no longer apply are retracted.
    """

    source_schema = schemas.STATION_HISTORY

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.key = ["id", "snapshot_id"]
        counts_schema = schemas.select_fields(
            schemas.CLEAN_RECORDS, *self.key, "record_id", LEVEL2, DCFC
        )
        self.counts = self.table("counts", counts_schema, self.key)
        alerts_schema = history.detect_port_losses(self.counts.read(before=0)).schema
        self.alerts = self.table(
            "alerts", schemas.table(alerts_schema, standing=BOOLEAN), self.key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return history.filter_records_with_id(history.clean_records(stream)).select(
            self.counts.schema.names
        )

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return history.get_snapshot_stations(batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing_counts = lookup_stored_rows(self.counts, batch, ["id"], batch_id)
        stored_ids = existing_counts.select(*self.key, col("record_id").alias("stored"))
        upserts = batch.join(stored_ids, self.key, "left").filter(
            "stored IS NULL OR record_id > stored"
        )
        changes = self.counts.upsert(upserts, batch_id, batch.count())

        merged_counts = existing_counts.join(
            changes, self.key, "left_anti"
        ).unionByName(changes)
        active_alerts = history.detect_port_losses(merged_counts)
        previous_alerts = lookup_stored_rows(
            self.alerts, batch, ["id"], batch_id
        ).filter("standing")
        retracted_alerts = previous_alerts.join(active_alerts, self.key, "left_anti")
        alert_updates = active_alerts.withColumn("standing", lit(True)).unionByName(
            retracted_alerts.withColumn("standing", lit(False))
        )
        self.alerts.upsert(
            alert_updates, batch_id, at_most=existing_counts.count() + changes.count()
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter("standing").drop("standing")


def _apply_changes_to_totals(
    table: VersionedTable, changes: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Return the previous totals per ``key``, minus the replaced records, plus the new ones."""

    def to_deltas(records: DataFrame, sign: int) -> DataFrame:
        return records.select(
            key,
            lit(sign).alias("stations"),
            (sign * col(LEVEL2)).alias("level2_ports"),
            (sign * col(DCFC)).alias("dcfc_ports"),
        )

    added = to_deltas(changes, 1)
    removed = to_deltas(changes.filter("replaced IS NOT NULL").select("replaced.*"), -1)
    return (
        table.read(before=batch_id)
        .select(added.columns)
        .unionByName(added)
        .unionByName(removed)
        .groupBy(key)
        .agg(F.sum("stations").alias("stations"), *sum_port_subtotals())
        .filter(col("stations") > 0)
    )
