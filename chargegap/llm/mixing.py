"""Mix sources to target weights using deterministic hash-based sampling.

Each document has a fixed sampling hash (``draw``). A source meets its target with full epochs over
its documents, plus the documents whose hash is below a threshold. The threshold is found from
histograms of word counts per hash bucket, refining only the bucket that contains it, which avoids
sorting documents. Because the hashes are fixed, the mix for a smaller budget is a subset of the mix
for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from chargegap.llm.frames import (
    PositionalFrame,
    document_key,
    null_to_empty,
    select_typed_columns,
)
from chargegap.operators.lookups import broadcast_if_small
from chargegap.schemas import LONG, TEXT
from chargegap.sources import scratch

_DRAW_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating a budget across sources.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a sequence
    assigned cyclically to the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights of at least 0 and at least one epoch"
            )


def plan_mix(
    docs: DataFrame, budgets: Sequence[float], config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count for each budget (a multiple of the corpus size).

    Returns one row per input row and budget, with ``doc_id``, ``source``, ``budget``, ``size``
    (word count, split on ASCII whitespace), ``source_size``, the source's ``target``, ``copies``
    and ``taken`` (sampled words). Each source is within half a document of its target. Null and
    empty texts have size 0, and null is treated as a regular source. Rows with the same id and text
    share a hash, so each is counted and all are sampled together. Other columns are ignored, and
    empty input returns no rows.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    quotas = _compute_quotas(doc_sizes, budgets, config)
    plan = doc_sizes.join(quotas, doc_sizes.source.eqNullSafe(quotas.quota_source))
    return plan.withColumn("copies", _copy_count(col("draw"), config)).select(
        *("doc_id", "source", "budget", "size", "source_size", "target", "copies"),
        (col("size") * col("copies")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, budget: float = 1.5, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mixed corpus by repeating each row according to its ``plan_mix`` copy count.

    Copies are numbered from 1 in ``epoch``, which replaces any existing column of that name.
    """
    positional = PositionalFrame(docs, "doc_id", "text", "source")
    quotas = _compute_quotas(_compute_document_sizes(docs, config), [budget], config)
    plan = positional.frame.join(
        quotas, positional["source"].cast(TEXT).eqNullSafe(quotas.quota_source)
    )
    copies = _copy_count(
        _sampling_hash(positional["doc_id"], positional["text"], config), config
    )
    return positional.restore(
        plan, epoch=explode(when(copies > 0, sequence(lit(1), copies)))
    )


def _sampling_hash(doc_id: Column, text: Column, config: MixConfig) -> Column:
    seeded_hash = xxhash64(lit(config.seed), document_key(doc_id, text))
    return shiftrightunsigned(seeded_hash, 64 - _DRAW_BITS)


def _copy_count(sampling_hash: Column, config: MixConfig) -> Column:
    extra_copy = (sampling_hash < col("threshold")).cast("int")
    return least(col("epochs") + extra_copy, lit(config.max_epochs))


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    typed_docs = select_typed_columns(docs, doc_id=LONG, text=TEXT, source=TEXT)
    size = regexp_count(null_to_empty(typed_docs.text), lit(r"\S+")).cast("long")
    sampling_hash = _sampling_hash(typed_docs.doc_id, typed_docs.text, config)
    doc_sizes = typed_docs.select(
        "doc_id", "source", size.alias("size"), sampling_hash.alias("draw")
    )
    return scratch.store(doc_sizes, "sizes")


def _compute_quotas(
    doc_sizes: DataFrame, budgets: Sequence[float], config: MixConfig
) -> DataFrame:
    """Compute the target, full ``epochs`` and extra-copy ``threshold`` per budget and source."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.store(_allocate_targets(source_sizes, budgets, config), "targets")
    full_epoch_quotas = targets.filter("wanted <= 0").withColumn(
        "threshold", lit(0).cast("long")
    )
    partial_epoch_quotas = _with_sampling_thresholds(
        doc_sizes, targets.filter("wanted > 0")
    )
    return broadcast_if_small(
        full_epoch_quotas.unionByName(partial_epoch_quotas).drop("wanted")
    )


def _allocate_targets(
    source_sizes: DataFrame, budgets: Sequence[float], config: MixConfig
) -> DataFrame:
    """Allocate targets by water-filling over one row per source: target = min(cap, weight * level).

    Sources reach their caps in order of cap / weight. Each source yields a candidate level by
    assuming that only the preceding sources are capped. The true level is the maximum candidate.
    """
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    budget_window = Window.partitionBy("budget")
    ordered_window = budget_window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = (
        col("budget") * F.sum("source_size").over(budget_window)
        - F.sum(cap).over(running_window)
        + cap
    )
    remaining_weight = (
        F.sum(weight).over(budget_window) - F.sum(weight).over(running_window) + weight
    )
    level = coalesce(F.max("level").over(budget_window), lit(0.0))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return (
        source_sizes.withColumn("weight", _source_weight(config))
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn(
            "level", when(weight > 0, try_divide(remaining_words, remaining_weight))
        )
        .withColumn("target", least(cap.cast("double"), weight * level))
        .select(
            *("budget", col("source").alias("quota_source"), "source_size", "target"),
            epochs.alias("epochs"),
            (col("target") - epochs * col("source_size")).alias("wanted"),
        )
    )


def _source_weight(config: MixConfig) -> Column:
    source = col("source")
    if isinstance(config.weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(key), float(w)) for key, w in config.weights.items()
        ]
        return coalesce(*weight_cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return get(
        lit([float(w) for w in config.weights]), source_index % len(config.weights)
    )


def _with_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` that brings a source's sampled words closest to ``wanted``."""
    boundaries = targets.withColumn("bucket", lit(0).cast("long"))
    bucket_window = Window.partitionBy("budget", "quota_source").orderBy("bucket")
    words_before = F.sum("words").over(bucket_window) - col("words")
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        in_boundary_bucket = col("source").eqNullSafe(col("quota_source")) & (
            shiftright("draw", shift + _BUCKET_BITS) == col("bucket")
        )
        histogram = (
            doc_sizes.join(broadcast_if_small(boundaries), in_boundary_bucket)
            .groupBy(*targets.columns, shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                (F.min("draw") < F.max("draw")).alias("divisible"),
            )
        )
        candidates = histogram.withColumn("wanted", col("wanted") - words_before)
        boundaries = scratch.store(
            candidates.filter("0 <= wanted AND wanted < words"), "boundaries"
        )
        if boundaries.filter("divisible").isEmpty():
            break
    round_up = (2 * col("wanted") >= col("words")).cast("long")
    threshold = shiftleft(col("bucket") + round_up, shift)
    return boundaries.select(*targets.columns, threshold.alias("threshold"))
