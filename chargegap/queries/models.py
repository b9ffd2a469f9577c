"""Queries that train and save a model, then return its predictions for every station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegap.plans import training
from chargegap.sources import scratch
from chargegap.sources.tables import input_location


def county_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each point's county, training on the stations that match the ZIP crosswalk."""
    table_names = ("raw_stations", "zip_crosswalk", "counties")
    input_paths = [input_location(data_dir, name) for name in table_names]
    return training.train_county_locator(
        spark, *input_paths, scratch.allocate_folder(spark, "locator")
    )


def dcfc_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's propensity to have DCFC ports."""
    stations_path = input_location(data_dir, "raw_stations")
    return training.train_dcfc_propensity(
        spark, stations_path, scratch.allocate_folder(spark, "propensity")
    )


def facility_type_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's facility type, training on the names of labelled stations."""
    stations_path = input_location(data_dir, "raw_stations")
    return training.train_facility_classifier(
        spark, stations_path, scratch.allocate_folder(spark, "hosts")
    )
