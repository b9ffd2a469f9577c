"""Predict the facility type from the station name, for the many stations where it is missing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    lower,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from chargegap.functions.text import network_key
from chargegap.models import features, holdout
from chargegap.models.base import Model
from chargegap.schemas import DCFC, LEVEL2, LONG, TEXT, table
from chargegap.sources import scratch, tables

# One entry per facility type seen with a token: the type's log prior, its log probability for an
# unseen token, and this token's log lift over that baseline.
_EVIDENCE = table(kind=TEXT, prior=LONG, unseen=LONG, lift=LONG)
WEIGHTS = table(token=TEXT, evidence=ArrayType(_EVIDENCE))

_FIELDS = ("station_name", "ev_network", LEVEL2, DCFC)
# Most tokens never occur with a given type, so add-one smoothing would over-smooth rare types.
_SMOOTHING = 0.05
# Evidence entries to aggregate per task and to broadcast; neither setting affects predictions.
_EVIDENCE_PER_TASK = 2_000_000
_BROADCAST_EVIDENCE = 200_000


def labelled_stations(stations: DataFrame) -> DataFrame:
    """Return one feature row per id, with ``known_type`` if any of its rows has a facility type."""
    lowercased = stations.withColumn("station_name", lower("station_name"))
    label = F.min("facility_type").alias("known_type")
    examples = FacilityClassifier.prepare(
        features.aggregate_by_station(lowercased, _FIELDS, label)
    )
    held_out = col("known_type").isNotNull() & holdout.is_held_out("id")
    return examples.drop(*_FIELDS).withColumn("held_out", held_out)


@dataclass(frozen=True)
class FacilityClassifier(Model):
    """Naive Bayes on station name tokens, network and port counts.

    The model is a sparse table of observed (token, type) pairs and scoring is a join, so it scales
    to any number of either. A station's candidate types are those that share a token with it.
    Out-of-vocabulary tokens are ignored; if no tokens remain, the most frequent type is predicted.
    """

    weights: DataFrame

    label = "known_type"
    prediction = "predicted_type"

    @staticmethod
    def prepare(stations: DataFrame) -> DataFrame:
        tokens = features.tokens(
            network=network_key(col("ev_network")),
            fast=col(DCFC) > 0,
            size=floor(log2(greatest(col(LEVEL2), lit(1)))),
        )
        return stations.withColumn("features", tokens)

    @classmethod
    def train(cls, training: DataFrame, location: str) -> None:
        examples = training.select(col(cls.label).alias("kind"), "features")
        pairs = examples.select("kind", explode("features").alias("token"))
        pairs = scratch.store(pairs.groupBy("kind", "token").count(), "token-counts")
        smoothed_total = (
            F.sum(size("features"))
            + _SMOOTHING * pairs.select("token").distinct().count()
        )
        class_stats = examples.groupBy("kind").agg(
            _fixed_point_log(count("*")).alias("prior"),
            _fixed_point_log(_SMOOTHING / smoothed_total).alias("unseen"),
        )
        weights = (
            pairs.join(scratch.store(class_stats, "facility-types"), "kind")
            .withColumn("lift", _fixed_point_log(1 + col("count") / _SMOOTHING))
            .groupBy("token")
            .agg(collect_list(struct(*_EVIDENCE.names)).alias("evidence"))
        )
        tables.write_table(weights, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FacilityClassifier:
        return cls(tables.read_stored(spark, location, WEIGHTS))

    def predict(self, examples: DataFrame) -> DataFrame:
        score = F.max("prior") + F.max(col("known") * col("unseen")) + F.sum("lift")
        keyed_examples = examples.withColumn("_bag", xxhash64("features"))
        token_bags = scratch.store(
            keyed_examples.select("_bag", "features").dropDuplicates(["_bag"]), "bags"
        )
        predictions = (
            self._evidence_for(token_bags)
            .groupBy("_bag", "kind")
            .agg(score.alias("score"))
            .groupBy("_bag")
            .agg(_argmax_kind("score").alias("_answer"))
        )
        fallback_type = (
            self.weights.select(inline("evidence"))
            .agg(_argmax_kind("prior"))
            .first()[0]
        )
        return keyed_examples.join(
            scratch.store(predictions, "answers"), "_bag", "left"
        ).select(
            *examples.columns,
            coalesce("_answer", lit(fallback_type)).alias(self.prediction),
        )

    def _evidence_for(self, token_bags: DataFrame) -> DataFrame:
        """Return one row per bag, token and type; ``known`` counts the bag's in-vocabulary tokens.

        These rows far outnumber the bags, so their count sets the number of partitions. Evidence for
        common tokens is broadcast-joined last, so that its copies are never shuffled or sorted.
        """
        tokens = token_bags.select("_bag", explode("features").alias("token"))
        token_weights = scratch.store(
            tokens.groupBy("token").count().join(self.weights, "token"), "tokens"
        )
        num_entries = (
            token_weights.agg(F.sum(col("count") * size("evidence"))).first()[0] or 0
        )
        parallelism = token_bags.sparkSession.sparkContext.defaultParallelism

        is_common = col("count") > num_entries / _BROADCAST_EVIDENCE
        common_weights = token_weights.filter(is_common).select(
            "token", col("evidence").alias("common_evidence")
        )
        common_tokens = broadcast(common_weights.select("token"))
        return (
            tokens.join(common_tokens, "token", "left_anti")
            .join(token_weights.filter(~is_common).drop("count"), "token")
            .unionByName(
                tokens.join(common_tokens, "token", "left_semi"),
                allowMissingColumns=True,
            )
            .repartition(
                max(parallelism, num_entries // _EVIDENCE_PER_TASK + 1), "_bag"
            )
            .withColumn("known", count("*").over(Window.partitionBy("_bag")))
            .join(broadcast(common_weights), "token", "left")
            .select("_bag", "known", inline(coalesce("evidence", "common_evidence")))
        )


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm scaled by 1e6 as a long, so that sums are order-independent."""
    return F.round(log(value) * 1e6).cast("long")


def _argmax_kind(score_column: str) -> Column:
    return F.min(struct(-col(score_column), "kind"))["kind"]
