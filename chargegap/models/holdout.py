"""Deterministic train/holdout split and holdout evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, pmod, xxhash64

HOLDOUT_PERCENT = 20

_ROC_BINS = 2_000

Metrics = dict[str, float | None]


def is_held_out(*key_columns: str) -> Column:
    """Flag about ``HOLDOUT_PERCENT`` percent of keys by hash, so the split is reproducible."""
    return pmod(xxhash64(*key_columns), 100) < HOLDOUT_PERCENT


def get_training_rows(examples: DataFrame, label_column: str) -> DataFrame:
    """Return the labelled examples that aren't held out; models must train only on these."""
    return examples.filter(col(label_column).isNotNull() & ~col("held_out"))


def evaluate_accuracy(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> Metrics:
    """Return the row count and accuracy of the holdout set."""
    is_correct = (col(label_column) == col(prediction_column)).cast("double")
    metrics = [count("*").alias("held_out"), avg(is_correct).alias("accuracy")]
    return predictions.filter("held_out").agg(*metrics).first().asDict()


def evaluate_ranking(
    predictions: DataFrame, label_column: str, probability_column: str
) -> Metrics:
    """Return the holdout row count, positive rate, mean predicted probability and ROC AUC.

    The ROC curve uses fixed-width probability bins, which takes one pass and avoids sorting the rows.
    """
    bins = (
        predictions.filter("held_out")
        .groupBy(floor(col(probability_column) * _ROC_BINS))
        .agg(
            count_if(label_column),
            count_if(~col(label_column)),
            F.sum(probability_column),
        )
    )
    positives = negatives = probability_sum = concordant_pairs = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    total = positives + negatives
    pairs = positives * negatives
    return {
        "held_out": total,
        "true_share": positives / total if total else None,
        "mean_probability": probability_sum / total if total else None,
        "area_under_roc": concordant_pairs / pairs if pairs else None,
    }
