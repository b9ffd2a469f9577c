"""Data quality checks that decide which feed snapshots are released to the dashboards."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull

from chargegap.functions.metrics import station_ports
from chargegap.operators import history
from chargegap.operators.lookups import collect_small, create_local_dataframe
from chargegap.schemas import BOOLEAN, LONG, TEXT, table

REQUIRED_SHARE = 0.9
RELEASED = "released"

SNAPSHOT_METRICS_SCHEMA = table(
    snapshot_id=LONG, records=LONG, stations=LONG, ports_total=LONG
)
VERDICTS_SCHEMA = table(
    SNAPSHOT_METRICS_SCHEMA, baseline_snapshot_id=LONG, status=TEXT, is_live=BOOLEAN
)


def compute_snapshot_metrics(
    station_history: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count distinct records, valid stations and ports for each snapshot in either table."""
    record_counts = station_history.groupBy("snapshot_id").agg(
        count_distinct("record_id").alias("records")
    )
    station_totals = (
        history.get_snapshot_stations(history.clean_records(station_history))
        .groupBy("snapshot_id")
        .agg(count("*").alias("stations"), F.sum(station_ports()).alias("ports_total"))
    )
    return (
        snapshots.select("snapshot_id")
        .unionByName(record_counts, allowMissingColumns=True)
        .unionByName(station_totals, allowMissingColumns=True)
        .groupBy("snapshot_id")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in SNAPSHOT_METRICS_SCHEMA.names[1:]
            ]
        )
    )


def validate_snapshots(
    metrics: DataFrame, required_share: float = REQUIRED_SHARE
) -> DataFrame:
    """Add the baseline, release status and ``is_live`` flag to each snapshot's metrics.

    A snapshot fails as ``empty`` if it has no stations, as ``records_dropped`` if its stations
    are below ``required_share`` of its records, and as ``shrunk`` if its stations or ports are
    below that share of the baseline (the previous released snapshot). The latest released
    snapshot is live. Each status depends on earlier ones, so the metrics are collected to the
    driver, one row per snapshot.
    """
    if not 0 <= required_share <= 1:
        raise ValueError("the required share must lie between 0 and 1")
    # Use the exact decimal value, since 0.07 * 100 exceeds 7 in floating point.
    min_share = Fraction(str(required_share))
    results, baseline = [], None
    for snapshot in sorted(
        collect_small(metrics.select(SNAPSHOT_METRICS_SCHEMA.names), "snapshots")
    ):
        status = _get_release_status(snapshot, baseline, min_share)
        results.append((snapshot, baseline.snapshot_id if baseline else None, status))
        if status == RELEASED:
            baseline = snapshot
    rows = [(*snapshot, *result, snapshot is baseline) for snapshot, *result in results]
    return create_local_dataframe(metrics.sparkSession, rows, VERDICTS_SCHEMA)


def _get_release_status(
    snapshot: Row, baseline: Row | None, min_share: Fraction
) -> str:
    if snapshot.stations == 0:
        return "empty"
    if snapshot.stations < min_share * snapshot.records:
        return "records_dropped"
    volume_metrics = ("stations", "ports_total")
    if baseline and any(
        snapshot[metric] < min_share * baseline[metric] for metric in volume_metrics
    ):
        return "shrunk"
    return RELEASED
