"""Test data builders. All stations, places and phone numbers are fictional."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chargegap import schemas
from chargegap.operators.cleaning import clean_stations
from chargegap.operators.lookups import create_local_dataframe

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def make_station(
    id: object = "1", level2: object = 2, dcfc: object = None, **overrides: object
) -> dict:
    """Build a raw station record with all non-null values as strings."""
    values = {
        "id": id,
        "station_name": f"Lot {id}",
        "status_code": "E",
        "state": "CA",
        "city": "Oak",
        "zip": "90001",
        "latitude": 35.0,
        "longitude": -120.0,
        schemas.LEVEL2: level2,
        schemas.DCFC: dcfc,
    } | overrides
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_history_record(
    record_id: int, snapshot_id: int, *station_args: object, **overrides: object
) -> dict:
    """Build a station history row."""
    metadata = {"record_id": record_id, "snapshot_id": snapshot_id, "fetched_at": NOON}
    return metadata | make_station(*station_args, **overrides)


def make_feed_page(
    page_id: int, stations: Iterable[dict] | str | None, total: int = 0, **overrides
) -> dict:
    """Build a feed page row whose body is a JSON payload of electric stations or the given text."""
    body = stations
    if not isinstance(stations, str | None):
        fuel_stations = [{"fuel_type_code": "ELEC"} | station for station in stations]
        body = json.dumps({"total_results": total, "fuel_stations": fuel_stations})
    metadata = {"page_id": page_id, "snapshot_id": 1, "pull_id": 1, "page_offset": 0}
    return metadata | {"fetched_at": NOON, "body": body} | overrides


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from mappings keyed by column name; missing columns are null."""
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def make_clean_stations(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of cleaned stations from raw records."""
    return clean_stations(frame(spark, schemas.RAW_STATIONS, rows))


def write_parquet(path: Path, schema: StructType, rows: Iterable[Mapping]) -> str:
    """Write a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data folder; unspecified tables are empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def read_csv_folder(location: str | Path) -> list[dict]:
    """Read CSV part files in name order without Spark, as an external tool would."""
    records = []
    for part_path in sorted(Path(location).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records
