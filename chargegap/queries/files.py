"""Queries over landed CSV files, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegap.plans import intake
from chargegap.sources import scratch
from chargegap.sources.tables import input_location


def station_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all station files into the 17 string columns, quarantining records with extra fields."""
    output = scratch.allocate_folder(spark, "station-files")
    return intake.scan_station_files(
        spark, input_location(data_dir, "station_files"), output
    )


def station_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station file has the required columns and well-formed records."""
    return intake.check_station_files(spark, input_location(data_dir, "station_files"))


def demand_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load EV counts for known counties from publishers' files and report invalid files."""
    input_paths = [
        input_location(data_dir, name) for name in ("demand_files", "counties")
    ]
    return intake.load_demand_files(
        spark, *input_paths, scratch.allocate_folder(spark, "demand-files")
    )
