"""The model interface used by the training and scoring jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chargegap.models import holdout


class Model(ABC):
    """A model with target column ``label`` and output column ``prediction``; a classifier by default."""

    label: ClassVar[str]
    prediction: ClassVar[str]

    @staticmethod
    def prepare(stations: DataFrame) -> DataFrame:
        """Add the ``features`` column to cleaned stations, if ``predict`` requires it."""
        return stations

    @classmethod
    @abstractmethod
    def train(cls, training: DataFrame, location: str) -> None:
        """Train on labelled examples and overwrite the model saved at ``location``."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the model saved at ``location``."""

    @abstractmethod
    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the prediction to every row."""

    @classmethod
    def guess(cls, examples: DataFrame) -> DataFrame:
        """Add a fallback prediction for use when there is no training data."""
        return examples.withColumn(cls.prediction, lit(None).cast("string"))

    @classmethod
    def quality(cls, predictions: DataFrame) -> holdout.Metrics:
        """Compute evaluation metrics on the held-out rows."""
        return holdout.evaluate_accuracy(predictions, cls.label, cls.prediction)
