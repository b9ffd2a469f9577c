"""Propensity model for whether a station has DC fast charging (DCFC) ports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, get, lit

from chargegap.functions.text import name_key, network_key
from chargegap.models import features, holdout
from chargegap.models.base import Model
from chargegap.schemas import DCFC

# Port counts and connectors are excluded to avoid label leakage.
_FEATURE_COLUMNS = ("ev_network", "facility_type", "station_name", "access_days_time")
# L2 penalty on the summed loss; regularisation weakens as the training set grows.
_PENALTY = 10.0


def build_labelled_stations(stations: DataFrame) -> DataFrame:
    """Return one feature row per id, labelled ``has_dcfc`` if any of its rows has DCFC ports."""
    label = bool_or(col(DCFC) > 0).alias("has_dcfc")
    examples = DcfcPropensity.prepare(
        features.aggregate_by_station(stations, _FEATURE_COLUMNS, label)
    )
    return examples.drop(*_FEATURE_COLUMNS).withColumn(
        "held_out", holdout.is_held_out("id")
    )


@dataclass(frozen=True)
class DcfcPropensity(Model):
    """Logistic regression on network, facility type, opening hours and station name tokens."""

    regression: LogisticRegressionModel

    label = "has_dcfc"
    prediction = "probability"

    @staticmethod
    def prepare(stations: DataFrame) -> DataFrame:
        return features.with_features(
            stations,
            network=network_key(col("ev_network")),
            host=col("facility_type"),
            hours=name_key(col("access_days_time")),
        )

    @classmethod
    def train(cls, training: DataFrame, location: str) -> None:
        estimator = LogisticRegression(
            regParam=_PENALTY / training.count(),
            standardization=False,
            maxIter=20,
            tol=1e-3,
        )
        model = estimator.fit(
            training.withColumn("label", col(cls.label).cast("double"))
        )
        model.write().overwrite().save(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> DcfcPropensity:
        return cls(LogisticRegressionModel.read().session(spark).load(location))

    def predict(self, examples: DataFrame) -> DataFrame:
        # A model trained only on stations without DCFC ports has no positive class.
        probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
        scored = self.regression.transform(examples)
        return scored.select(*examples.columns, probability.alias(self.prediction))

    @classmethod
    def guess(cls, examples: DataFrame) -> DataFrame:
        return examples.withColumn(cls.prediction, lit(0.5))

    @classmethod
    def quality(cls, predictions: DataFrame) -> holdout.Metrics:
        return holdout.evaluate_ranking(predictions, cls.label, cls.prediction)
