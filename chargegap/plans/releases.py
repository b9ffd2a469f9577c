"""Atomically publish the tables of the latest valid snapshot for the dashboards.

Every attempt writes to a new numbered folder under ``releases``, which is immutable afterwards.
Its metadata file, ``release.json``, is written last and atomically, and acts as the commit marker.
The highest-numbered committed folder is live, so readers see a complete release even if a run
is interrupted.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, to_json, unix_micros, xxhash64

from chargegap import schemas
from chargegap.operators import cleaning, history, release_gate
from chargegap.plans import publishing, reports
from chargegap.sources import filesystem, scratch, tables
from chargegap.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_METADATA_FILE = "release.json"
_RELEASE_NUMBER_DIGITS = 10
_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class ReleaseMetadata:
    """The lineage of a release. ``taken_at`` is an ISO 8601 timestamp, or None if unknown."""

    snapshot_id: int
    taken_at: str | None
    stations_digest: str


class Release(NamedTuple):
    """A folder of four CSV tables: stations, ports, and the county and region summaries."""

    folder: str
    stamp: ReleaseMetadata


def release_snapshot(
    spark: SparkSession,
    station_history: str,
    feed_snapshots: str,
    output: str,
    required_share: float = release_gate.REQUIRED_SHARE,
) -> DataFrame:
    """Validate all snapshots, publish the latest valid one, and store and return the results.

    A snapshot fails validation if it is empty, or if it retains less than ``required_share`` of
    its records or of the last released snapshot's stations or ports. A new release is created only
    when the live snapshot or its stations change. If no snapshot is valid, the published release
    is unchanged. Only one run at a time may write to an output folder.
    """
    history_columns = [*history.RECENCY_COLUMNS, *schemas.STATION_COLUMNS]
    records = tables.read_table(
        spark, station_history, schemas.STATION_HISTORY, history_columns
    )
    snapshot_columns = ["snapshot_id", "taken_at"]
    snapshots = tables.read_table(
        spark, feed_snapshots, schemas.FEED_SNAPSHOTS, snapshot_columns
    )
    metrics = release_gate.compute_snapshot_metrics(records, snapshots)
    validation_results = release_gate.validate_snapshots(metrics, required_share)

    if live_snapshot := validation_results.filter("is_live").first():
        is_live = col("snapshot_id") == live_snapshot.snapshot_id
        live_df = history.get_snapshot_stations(
            history.clean_records(records.filter(is_live))
        )
        stations = scratch.store(
            live_df.select(schemas.CLEAN_STATIONS.names), "live-stations"
        )
        metadata = ReleaseMetadata(
            live_snapshot.snapshot_id,
            _format_taken_at(snapshots.filter(is_live)),
            _compute_content_hash(stations),
        )
        _publish(stations, metadata, output)
    else:
        log.warning("no snapshot is sound, so nothing was published")
    results_table = _verdict_table(spark, output)
    return results_table.replace(validation_results, results_table.next_version())


def get_live_release(spark: SparkSession, output: str) -> Release | None:
    """Return the latest committed release for dashboards to show, or None if there is none yet."""
    metadata_paths = filesystem.glob_paths(
        spark, filesystem.child(_release_folder_glob(output), _METADATA_FILE)
    )
    if not metadata_paths:
        return None
    metadata = ReleaseMetadata(
        **json.loads(filesystem.read_text(spark, metadata_paths[-1]))
    )
    return Release(metadata_paths[-1].removesuffix(f"/{_METADATA_FILE}"), metadata)


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read each snapshot's metrics and validation result from the last completed release run."""
    return _verdict_table(spark, output).read()


def _publish(stations: DataFrame, metadata: ReleaseMetadata, output: str) -> None:
    spark = stations.sparkSession
    live_release = get_live_release(spark, output)
    if live_release and live_release.stamp == metadata:
        log.info(
            "snapshot %d stays live in %s", metadata.snapshot_id, live_release.folder
        )
        return
    release_folders = filesystem.glob_paths(spark, _release_folder_glob(output))
    next_number = (
        int(release_folders[-1][-_RELEASE_NUMBER_DIGITS:]) + 1 if release_folders else 1
    )
    folder = filesystem.child(
        output, "releases", f"{next_number:0{_RELEASE_NUMBER_DIGITS}d}"
    )
    frames = {"stations": stations, "ports": cleaning.expand_ports(stations)}
    publishing.publish(frames | reports.summary_tables(stations), folder)
    filesystem.write_text_atomically(
        spark, filesystem.child(folder, _METADATA_FILE), json.dumps(asdict(metadata))
    )
    log.info("snapshot %d is now live in %s", metadata.snapshot_id, folder)


def _release_folder_glob(output: str) -> str:
    return filesystem.child(output, "releases", "[0-9]" * _RELEASE_NUMBER_DIGITS)


def _verdict_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, filesystem.child(output, "verdicts"), release_gate.VERDICTS_SCHEMA
    )


def _format_taken_at(snapshot: DataFrame) -> str | None:
    micros = snapshot.agg(F.min(unix_micros("taken_at"))).first()[0]
    return (
        None
        if micros is None
        else (_EPOCH + timedelta(microseconds=micros)).isoformat()
    )


def _compute_content_hash(stations: DataFrame) -> str:
    """Return an order-independent hash of the rows to detect changes from late-arriving records."""
    hash_df = stations.agg(bit_xor(xxhash64(to_json(struct("*")))).alias("hash"))
    return hash_df.select(F.hex("hash")).first()[0]
