"""Parse ingested CSV files that each have their own header: station lists and EV counts.

The ``files`` DataFrame has one row per file with its full text. Files are parsed in parallel
without a shuffle. For one large export with a single header, use ``tables.read_table``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    transform,
    xxhash64,
)

from chargegap.functions import csv_text
from chargegap.functions.numbers import parse_count
from chargegap.functions.text import name_key, null_if_missing
from chargegap.schemas import EV_COUNTS, STATION_COLUMNS, WATCHLIST_INPUT_COLUMNS


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per file; ``file_id`` is a hash of the path."""
    files = spark.read.text(str(folder), wholetext=True, recursiveFileLookup=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("content"),
    )


def station_records(files: DataFrame) -> DataFrame:
    """Parse all files into the 17 station columns, matched by exact header name.

    Absent columns, missing trailing fields and missing-value markers become null. Records with
    more fields than their header are excluded; ``find_overlong_records`` reports them.
    """
    records = _extract_columns(_with_header(files), STATION_COLUMNS)
    return records.withColumns(
        {name: null_if_missing(col(name)) for name in STATION_COLUMNS}
    )


def find_overlong_records(files: DataFrame) -> DataFrame:
    """Return records with more fields than their header; the header is record 0."""
    return (
        _explode_records(_with_header(files))
        .filter(csv_text.count_fields(col("record")) > col("width"))
        .select("file_id", "file_name", "record_no", "record")
    )


def check_station_files(files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns and its counts of short and long records."""
    header = col("header")
    field_counts = col("widths")
    extra_columns = F.filter(header, lambda name: ~name.isin(*STATION_COLUMNS))
    records = csv_text.split_records(coalesce("content", lit("")))
    record_counts = {
        "records": greatest(size(field_counts) - 1, lit(0)),
        "short_records": size(
            F.filter(field_counts, lambda count: count < size(header))
        ),
        "long_records": size(
            F.filter(field_counts, lambda count: count > size(header))
        ),
    }
    return (
        _with_header(files)
        .withColumn("widths", transform(records, csv_text.count_fields))
        .select(
            "file_id",
            array_join(_missing_columns(STATION_COLUMNS), ",").alias("missing_columns"),
            array_join(extra_columns, ",").alias("extra_columns"),
            (size(_missing_columns(WATCHLIST_INPUT_COLUMNS)) == 0).alias("usable"),
            *[count.cast("long").alias(name) for name, count in record_counts.items()],
        )
    )


def parse_demand_records(files: DataFrame, counties: DataFrame) -> DataFrame:
    """Parse EV counts for known counties from the files that have both required columns."""
    valid_files = _with_normalized_header(files).filter(
        size(_missing_columns(EV_COUNTS.names)) == 0
    )
    fips_lookup = counties.groupBy(name_key(col("county")).alias("name_key")).agg(
        F.min("county_fips").alias("county_fips")
    )
    return (
        _extract_columns(valid_files, EV_COUNTS.names)
        .withColumn("name_key", name_key(col("county")))
        .join(fips_lookup, "name_key")
        .withColumn("ev_count", parse_count(col("ev_count")))
        .select("file_id", "county", "county_fips", "ev_count")
    )


def find_rejected_demand_files(files: DataFrame) -> DataFrame:
    """Return the EV count files that lack a required column, with the missing column names."""
    missing_columns = array_join(_missing_columns(EV_COUNTS.names), ",")
    return (
        _with_normalized_header(files)
        .select("file_id", "file_name", missing_columns.alias("missing_columns"))
        .filter(col("missing_columns") != "")
    )


def _with_header(files: DataFrame) -> DataFrame:
    names = csv_text.split_fields(csv_text.extract_header(col("content")))
    return files.withColumn("header", coalesce(names, array()))


def _with_normalized_header(files: DataFrame) -> DataFrame:
    return _with_header(files).withColumn("header", transform("header", name_key))


def _missing_columns(names: Sequence[str]) -> Column:
    return array_except(lit(list(names)), "header")


def _explode_records(files: DataFrame) -> DataFrame:
    records = posexplode(csv_text.split_records(col("content")))
    return (
        files.withColumn("width", size("header"))
        .select("*", records.alias("record_no", "record"))
        .filter(col("record_no") > 0)
    )


def _extract_columns(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``file_id`` and the named columns from each record, skipping overlong records."""
    indices = transform(
        lit(list(names)), lambda name: (array_position("header", name) - 1).cast("int")
    )
    columns = [
        get("fields", get("places", i)).alias(name) for i, name in enumerate(names)
    ]
    return (
        _explode_records(files.withColumn("places", indices))
        # Wrap the split in a generator so it runs once and is not re-evaluated for the filter.
        .withColumn("fields", explode(array(csv_text.split_fields(col("record")))))
        .filter(size("fields") <= col("width"))
        .select("file_id", *columns)
    )
