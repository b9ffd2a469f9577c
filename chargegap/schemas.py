"""Schema definitions and validation for the input and stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()

LEVEL2 = "ev_level2_evse_num"
DCFC = "ev_dc_fast_num"

# The fields of a station record, in the order of the flat export.
STATION_COLUMNS = (
    "id",
    "station_name",
    "status_code",
    "ev_network",
    "ev_network_web",
    "city",
    "county",
    "state",
    "zip",
    "latitude",
    "longitude",
    "ev_dc_fast_num",
    "ev_level2_evse_num",
    "ev_connector_types",
    "access_days_time",
    "facility_type",
    "station_phone",
)

# Station columns shown in shortlists and maps.
SITE_COLUMNS = (
    "id",
    "station_name",
    "city",
    "county",
    "state",
    "latitude",
    "longitude",
    "ev_level2_evse_num",
    "ev_dc_fast_num",
    "ev_network",
)

# Station columns required to compute county supply and the watchlist, respectively.
SUPPLY_INPUT_COLUMNS = ("zip", LEVEL2, DCFC)
WATCHLIST_INPUT_COLUMNS = ("station_name", "city", *SUPPLY_INPUT_COLUMNS)


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order; a repeated name overrides the type in place."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


RAW_STATIONS = table(**dict.fromkeys(STATION_COLUMNS, TEXT))
STATION_HISTORY = table(
    table(record_id=LONG, snapshot_id=LONG, fetched_at=TIMESTAMP), RAW_STATIONS
)
FEED_PAGES = table(
    page_id=LONG,
    snapshot_id=LONG,
    pull_id=LONG,
    page_offset=LONG,
    fetched_at=TIMESTAMP,
    body=TEXT,
)
FEED_SNAPSHOTS = table(snapshot_id=LONG, taken_at=TIMESTAMP, body=TEXT)
TEXT_FILES = table(file_id=LONG, file_name=TEXT, content=TEXT)
COUNTIES = table(county_fips=TEXT, county=TEXT)
ZIP_CROSSWALK = table(zip=TEXT, county_fips=TEXT)
CROSSWALK_HISTORY = table(table(edition_date=DATE), ZIP_CROSSWALK)
EV_COUNTS = table(county=TEXT, ev_count=TEXT)
EV_COUNT_HISTORY = table(table(release_date=DATE), EV_COUNTS)

INPUT_TABLES = {
    "raw_stations": RAW_STATIONS,
    "station_history": STATION_HISTORY,
    "feed_pages": FEED_PAGES,
    "feed_snapshots": FEED_SNAPSHOTS,
    "station_files": TEXT_FILES,
    "demand_files": TEXT_FILES,
    "counties": COUNTIES,
    "zip_crosswalk": ZIP_CROSSWALK,
    "crosswalk_history": CROSSWALK_HISTORY,
    "ev_counts": EV_COUNTS,
    "ev_count_history": EV_COUNT_HISTORY,
}

CLEAN_STATIONS = table(
    RAW_STATIONS,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ev_dc_fast_num=LONG,
    ev_level2_evse_num=LONG,
    region=TEXT,
)
CLEAN_RECORDS = table(table(record_id=LONG, snapshot_id=LONG), CLEAN_STATIONS)
PORT_TOTALS = table(level2_ports=LONG, dcfc_ports=LONG, ports_total=LONG)
COUNTY_SUMMARY = table(table(county=TEXT), PORT_TOTALS, dcfc_share=DOUBLE)
REGION_SUMMARY = table(table(region=TEXT), PORT_TOTALS, dcfc_share=DOUBLE)
SITING_SCORES = table(
    table(county=TEXT),
    PORT_TOTALS,
    ev_count=LONG,
    ports_per_1000_evs=DOUBLE,
    dcfc_share=DOUBLE,
    siting_score=DOUBLE,
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by a job."""

    def __init__(self, source: str, missing: list[str]) -> None:
        super().__init__(f"{source} lacks needed columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing = [name for name in required_columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(source, missing)
