"""Maintain a register of every station ever listed by upserting snapshots into it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargegap import schemas
from chargegap.operators import history
from chargegap.operators.lookups import create_local_dataframe
from chargegap.plans.archive import read_records
from chargegap.schemas import BOOLEAN, CLEAN_STATIONS, LONG, TEXT
from chargegap.sources.versioned import VersionedTable

# ``record_id`` breaks ties between records of the same snapshot that arrive in different merges.
REGISTER_SCHEMA = schemas.table(
    CLEAN_STATIONS,
    first_snapshot_id=LONG,
    last_snapshot_id=LONG,
    is_open=BOOLEAN,
    record_id=LONG,
)


def merge_snapshots(
    spark: SparkSession,
    station_history: str,
    table: str,
    snapshot_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert snapshots into the register and mark stations that are no longer listed as closed.

    The first merge creates the table. Without ``snapshot_ids`` the full history is merged.
    """
    return merge_records(read_records(spark, station_history, snapshot_ids), table)


def merge_records(
    records: DataFrame, table: str, latest_snapshot_id: int | None = None
) -> DataFrame:
    """Upsert cleaned records into the register and return the stored table.

    A snapshot updates nearly every station, so each merge writes a full new version. The
    previous version stays readable until the write completes.
    """
    register = VersionedTable(records.sparkSession, table, REGISTER_SCHEMA)
    merged_df = history.merge_into_register(
        register.read(), records, latest_snapshot_id
    )
    return register.replace(merged_df, register.next_version()).drop("record_id")


def superseded_versions(spark: SparkSession, table: str) -> DataFrame:
    """List the version folders of the register or a streaming table that are safe to delete.

    A run deletes only the versions it wrote; this finds those left by previous runs.
    """
    folders = VersionedTable(spark, table, schemas.table()).superseded_folders()
    return create_local_dataframe(
        spark, [[folder] for folder in folders], schemas.table(folder=TEXT)
    )


def read_register(spark: SparkSession, table: str) -> DataFrame:
    """Read the register as of its last completed merge."""
    return VersionedTable(spark, table, REGISTER_SCHEMA).read().drop("record_id")
