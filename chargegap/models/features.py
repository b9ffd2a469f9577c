"""Bag-of-words station features, using feature hashing so that no vocabulary is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from chargegap.operators.history import filter_records_with_id

# Saved models have one weight per hash bucket, so changing this value requires retraining.
NUM_FEATURES = 2**14


def aggregate_by_station(
    stations: DataFrame, columns: Sequence[str], label: Column
) -> DataFrame:
    """Return one row per id with the aggregate ``label`` and a representative row's ``columns``.

    The row is selected using only those columns, so the selection cannot leak the label.
    """
    representative = F.max(struct(*columns)).alias("chosen")
    examples = filter_records_with_id(stations).groupBy("id").agg(label, representative)
    return examples.select("*", "chosen.*").drop("chosen")


def tokens(**categories: Column) -> Column:
    """Return category tokens and the name's distinct lowercased words; null is its own category."""
    name = lower(coalesce("station_name", lit("")))
    name_tokens = array_distinct(regexp_extract_all(name, lit(r"\p{L}+"), 0))
    category_tokens = [
        concat_ws("=", lit(field), value) for field, value in categories.items()
    ]
    return concat(array(*category_tokens), name_tokens)


def with_features(stations: DataFrame, **categories: Column) -> DataFrame:
    """Add a ``features`` vector by hashing each station's ``tokens``."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.transform(
        stations.withColumn("tokens", tokens(**categories))
    ).drop("tokens")
