"""Detect personal data (PII) by bootstrapping context patterns.

The seeds are fixed-format email addresses, IP addresses, card numbers and phone numbers. Patterns
are the words surrounding an identifier. Spark scores the bipartite graph of patterns and
identifiers iteratively: a pattern's confidence comes from its identifiers, and an unlabelled
identifier's from its best pattern. Reliable patterns then label identifiers that match no fixed
format, such as a phone number in local notation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    nvl2,
    sqrt,
    struct,
    transform,
    when,
)

from chargegap.llm import spans
from chargegap.llm.frames import select_keyed_texts
from chargegap.llm.mentions import SEED_KINDS, find_mentions
from chargegap.sources import scratch

DISCOVERED_SUFFIX = "_context"

_KINDS = (*SEED_KINDS, *(kind + DISCOVERED_SUFFIX for kind in SEED_KINDS))
_MENTION_SCHEMA = "struct<kind: string, start: int, end: int, instance: long, patterns: array<string>>"
_Z_95 = 1.96


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that limit how far bootstrapping generalises from the seeds.

    A pattern is reliable for a kind if, with 95% confidence, the fraction of its distinct
    identifiers of that kind exceeds ``min_confidence``. Each of the ``iterations`` can build on the
    results of the previous one.
    """

    iterations: int = 3
    min_confidence: float = 0.5

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("bootstrapping needs at least one iteration")


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` found in each row's full ``text``.

    Seeds are the leftmost non-overlapping valid matches of each kind. Discovered spans never
    overlap a seed and have kinds such as ``phone_context``. Confidence ties go to the kind whose
    name sorts last. Null and empty texts have no spans. Rows with null or duplicate ids each get
    their own result, and duplicates add no evidence. Other columns are ignored, and empty input
    returns no rows.
    """
    doc_mentions = _extract_mentions(docs)
    patterns = _find_reliable_patterns(doc_mentions, config)
    discovered = (
        _explode_mention_patterns(doc_mentions)
        .filter("kind IS NULL")
        .drop("kind")
        .join(patterns, "pattern")
        .groupBy("row", "start", "end")
        .agg(F.max(struct("confidence", "kind"))["kind"].alias("kind"))
        .withColumn("kind", concat("kind", lit(DISCOVERED_SUFFIX)))
        .groupBy("row")
        .agg(collect_list(struct("kind", "start", "end")).alias("discovered"))
    )
    seed_spans = transform(
        spans.filter_by_kind(col("mentions"), *SEED_KINDS),
        lambda seed: struct(seed["kind"], seed["start"], seed["end"]),
    )
    all_spans = concat(
        seed_spans.cast(spans.SPANS_SCHEMA), coalesce("discovered", array())
    )
    return doc_mentions.join(discovered, "row", "left").select(
        "doc_id", spans.sort_spans(all_spans, _KINDS).alias("spans")
    )


def learn_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``pattern``, ``kind`` and ``confidence`` rows that ``find_personal_data`` uses."""
    return _find_reliable_patterns(_extract_mentions(docs), config)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract and materialise each row's mentions, so texts are read once and never shuffled."""
    mention_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "instance": pa.int64(),
            "patterns": pa.list_(pa.string()),
        }
    )

    @arrow_udf(f"array<{_MENTION_SCHEMA}>")
    def find_mentions_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [find_mentions(text.as_py()) for text in texts], pa.list_(mention_type)
            )

    doc_mentions = select_keyed_texts(docs).select(
        "doc_id", find_mentions_udf("text").alias("mentions")
    )
    return scratch.store(
        doc_mentions.withColumn("row", monotonically_increasing_id()), "mentions"
    )


def _explode_mention_patterns(doc_mentions: DataFrame) -> DataFrame:
    mentions = doc_mentions.select("row", inline("mentions"))
    return mentions.withColumn("pattern", explode("patterns")).drop("patterns")


def _find_reliable_patterns(
    doc_mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    edges = (
        _explode_mention_patterns(doc_mentions)
        .groupBy("pattern", "instance")
        .agg(F.min("kind").alias("seed"))
    )
    edges = scratch.store(edges, "pattern-graph")
    scored_edges = edges.withColumns({"kind": col("seed"), "belief": lit(1.0)})
    patterns, n_patterns = scratch.store_and_count(
        _score_patterns(scored_edges, config), "patterns"
    )
    for _ in range(config.iterations - 1 if n_patterns else 0):
        instance_scores = (
            edges.filter("seed IS NULL")
            .join(patterns, "pattern")
            .groupBy("instance")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
        )
        scored_edges = edges.join(
            scratch.store(instance_scores, "beliefs"), "instance", "left"
        ).withColumns(
            {
                "kind": coalesce("seed", "best.kind"),
                "belief": nvl2(col("seed"), lit(1.0), col("best.confidence")),
            }
        )
        patterns = scratch.store(_score_patterns(scored_edges, config), "patterns")
    return patterns


def _score_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    def score_kind(kind: str) -> Column:
        support = F.sum(when(col("kind") == kind, col("belief")).otherwise(0.0))
        lower_bound = _wilson_lower_bound(F.round(support, 6), count("*"))
        return struct(lower_bound.alias("confidence"), lit(kind).alias("kind"))

    return (
        edges.groupBy("pattern")
        .agg(greatest(*map(score_kind, SEED_KINDS)).alias("best"))
        .select("pattern", "best.kind", "best.confidence")
        .filter(col("confidence") > config.min_confidence)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_95 * sqrt(successes * (trials - successes) / trials + _Z_95**2 / 4)
    return (successes + _Z_95**2 / 2 - margin) / (trials + _Z_95**2)
