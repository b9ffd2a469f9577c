"""Jobs that train models, save them with their holdout metrics, and run batch inference."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from chargegap import schemas
from chargegap.models import county_locator, dcfc_propensity, facility_type, holdout
from chargegap.models.base import Model
from chargegap.models.county_locator import CountyLocator
from chargegap.models.dcfc_propensity import DcfcPropensity
from chargegap.models.facility_type import FacilityClassifier
from chargegap.operators.cleaning import clean_stations
from chargegap.sources import filesystem, scratch, tables

log = logging.getLogger(__name__)

_MODEL_TYPES = {
    cls.__name__: cls for cls in (CountyLocator, DcfcPropensity, FacilityClassifier)
}


def train_county_locator(
    spark: SparkSession, raw_stations: str, crosswalk: str, counties: str, output: str
) -> DataFrame:
    """Train a county classifier on coordinates and return a prediction for every point."""
    examples = county_locator.build_labelled_points(
        _load_stations(spark, raw_stations),
        tables.read_table(spark, crosswalk, schemas.ZIP_CROSSWALK),
        tables.read_table(spark, counties, schemas.COUNTIES),
    )
    return train(CountyLocator, examples, output)


def train_dcfc_propensity(
    spark: SparkSession, raw_stations: str, output: str
) -> DataFrame:
    """Train a propensity model and return each station's probability of having DCFC ports."""
    examples = dcfc_propensity.build_labelled_stations(
        _load_stations(spark, raw_stations)
    )
    return train(DcfcPropensity, examples, output)


def train_facility_classifier(
    spark: SparkSession, raw_stations: str, output: str
) -> DataFrame:
    """Train a facility type classifier on station names and return each station's prediction."""
    examples = facility_type.labelled_stations(_load_stations(spark, raw_stations))
    return train(FacilityClassifier, examples, output)


def train(model_cls: type[Model], examples: DataFrame, output: str) -> DataFrame:
    """Train and save a ``model`` with its ``report.json``, and return predictions for all examples.

    Holdout examples are excluded from training.
    """
    spark = examples.sparkSession
    model_path = filesystem.child(output, "model")
    examples = scratch.checkpoint(examples)
    train_df = holdout.get_training_rows(examples, model_cls.label)
    if train_df.isEmpty():
        log.warning("no labelled examples, so no %s was trained", model_cls.__name__)
        return model_cls.guess(examples).drop("features")
    model_cls.train(train_df, model_path)
    predictions = model_cls.load(spark, model_path).predict(examples).drop("features")
    report = json.dumps({"model": model_cls.__name__, **model_cls.quality(predictions)})
    filesystem.write_text(spark, filesystem.child(output, "report.json"), report)
    log.info("trained %s", report)
    return predictions


def score_stations(spark: SparkSession, model: str, raw_stations: str) -> DataFrame:
    """Clean new stations and add predictions from a model saved by a training job."""
    model_cls = _MODEL_TYPES[read_report(spark, model)["model"]]
    trained_model = model_cls.load(spark, filesystem.child(model, "model"))
    return trained_model.predict(
        model_cls.prepare(_load_stations(spark, raw_stations))
    ).drop("features")


def read_report(spark: SparkSession, model: str) -> dict:
    """Read the model type and holdout metrics from a training job's output folder."""
    report = filesystem.read_text(spark, filesystem.child(model, "report.json"))
    if report is None:
        raise FileNotFoundError(f"no trained model in {model}")
    return json.loads(report)


def _load_stations(spark: SparkSession, location: str) -> DataFrame:
    return clean_stations(tables.read_raw_stations(spark, location))
