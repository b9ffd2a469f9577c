"""Chosen Path self-join of documents on the Jaccard similarity of their word shingles.

Each run buckets the shingle sets by sampled tokens and recursively splits oversized buckets. Small
buckets, and those still oversized with near-duplicates after the last step, are compared by brute
force on the full sets. All runs needed to reach the target recall share the same shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    struct,
    to_json,
    zeroifnull,
)

from chargegap.llm.batches import find_run_starts, slice_batches
from chargegap.llm.chosen_paths import BranchingConfig, build_shingle_sets
from chargegap.llm.frames import (
    PositionalFrame,
    document_key,
    select_keyed_texts,
    checkpoint_phase,
)
from chargegap.llm.linking import (
    SimilarityMeasure,
    TilingConfig,
    cluster_nodes,
    drop_singleton_buckets,
)
from chargegap.operators.components import assign_node_ids
from chargegap.operators.ranking import get_top_n_per_group

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``recall`` is the probability of finding a pair exactly at the threshold that must survive all
    ``max_steps`` splits. Recall is much higher for more similar pairs and for those that reach a
    bucket of at most ``small_bucket`` sets early. Pairs below the threshold are never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 64
    max_steps: int = 4
    seed: int = 0
    tiling: TilingConfig = TilingConfig()


def cluster_by_jaccard(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row, with ``doc_id``, ``class_id`` (minimum id in the connected
    component) and ``n_links`` (number of other rows similar to it).

    Text is split on ASCII whitespace, with A-Z lower-cased; a text shorter than a shingle is
    treated as one shingle. Null and blank texts are never linked. Duplicate rows link to each
    other, and a cluster's id is null only if all its ids are null. Other columns are ignored, and
    empty input returns no rows.
    """
    return _assign_clusters(docs, similarity).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each ``cluster_by_jaccard`` cluster.

    Rows with that id and the same text are deduplicated; a different text with that id is also
    kept. Rows without links, such as blank ones, are all kept.
    """
    representatives = _assign_clusters(docs, similarity).filter("doc_id <=> class_id")
    representatives = representatives.groupBy("key").agg(
        ((count("*") > 1) & (F.max("n_links") > 0)).alias("repeated")
    )
    representatives = checkpoint_phase(representatives, "kept")
    positional = PositionalFrame(docs, "doc_id", "text")
    keyed_df = positional.frame.withColumn(
        "key", document_key(positional["doc_id"], positional["text"])
    )
    result_df = keyed_df.join(
        representatives.filter("NOT repeated").hint("shuffle_hash"), "key", "left_semi"
    )
    duplicate_keys = representatives.filter("repeated")
    if not duplicate_keys.isEmpty():
        order_by = [to_json(struct(*positional.frame.columns))]
        duplicates = keyed_df.join(duplicate_keys, "key", "left_semi")
        result_df = result_df.unionByName(
            get_top_n_per_group(duplicates, ["key"], order_by, 1).drop("rank")
        )
    return positional.restore(result_df)


def _assign_clusters(docs: DataFrame, similarity: JaccardConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    doc_paths = texts.mapInArrow(
        partial(_initialise_paths, similarity),
        "doc_id long, key long, content binary, paths array<long>",
    )
    doc_paths = checkpoint_phase(doc_paths, "first-paths")
    nodes = assign_node_ids(
        doc_paths.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            count("*").alias("weight"),
            F.min("doc_id").alias("first_id"),
            F.min("key").alias("key"),
            any_value("paths").alias("paths"),
        )
    )
    buckets = _build_buckets(nodes)
    sets = _build_candidate_sets(
        texts, nodes.join(buckets, "node", "left_semi"), similarity
    )
    leaf_buckets = _split_oversized_buckets(buckets, sets, similarity)
    clusters = cluster_nodes(
        nodes,
        leaf_buckets,
        sets,
        _jaccard_measure(similarity.threshold),
        similarity.tiling,
    )
    return doc_paths.join(clusters, "content", "left").withColumns(
        {"class_id": coalesce("class_id", "doc_id"), "n_links": zeroifnull("n_links")}
    )


def _build_buckets(nodes: DataFrame) -> DataFrame:
    return drop_singleton_buckets(
        nodes.select("node", explode("paths").alias("bucket"))
    )


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Build the full shingle sets for nodes that share a bucket with another node.

    Other nodes are skipped because a shingle set is larger than its source text.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            packed = pa.array([tokens.tobytes() for tokens in sets], pa.binary())
            yield batch.select(["node", "weight"]).append_column("tokens", packed)

    sets = (
        texts.join(
            candidates.select("key", "node", "weight").hint("shuffle_hash"), "key"
        )
        .groupBy("node", "weight")
        .agg(any_value("text").alias("text"))
        .mapInArrow(shingle_batches, "node long, weight long, tokens binary")
    )
    return checkpoint_phase(sets.withColumn("bytes", length("tokens")), "shingle-sets")


def _split_oversized_buckets(
    buckets: DataFrame, sets: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Split oversized buckets up to a depth of ``max_steps`` and return the leaf buckets."""
    branching = BranchingConfig(similarity.threshold)

    def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "tokens"):
            paths = branching.extend(_unpack_token_sets(batch), batch["paths"])
            yield pa.record_batch({"node": batch["node"], "paths": paths})

    is_small = col("size") <= similarity.small_bucket
    leaf_buckets = []
    for _ in range(similarity.max_steps - 1):
        oversized_buckets = buckets.filter(~is_small)
        if oversized_buckets.isEmpty():
            break
        leaf_buckets.append(buckets.filter(is_small))
        node_paths = oversized_buckets.groupBy("node").agg(
            collect_list("bucket").alias("paths")
        )
        node_paths = sets.select("node", "tokens").join(
            node_paths.hint("shuffle_hash"), "node"
        )
        extended_paths = node_paths.mapInArrow(
            extend_paths, "node long, paths array<long>"
        )
        buckets = _build_buckets(checkpoint_phase(extended_paths, "paths"))
    return reduce(DataFrame.unionByName, leaf_buckets, buckets)


def _initialise_paths(
    similarity: JaccardConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle set digest and its paths after the first step of every run."""
    branching = BranchingConfig(similarity.threshold)
    num_runs = branching.runs_for(similarity.recall, similarity.max_steps)
    roots = np.random.default_rng(similarity.seed).integers(1 << 63, size=num_runs)
    for batch in slice_batches(batches, "text"):
        sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets
        ]
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_runs
        paths = branching.extend(
            sets, pa.ListArray.from_arrays(offsets, np.tile(roots, len(sets)))
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["key"], pa.array(digests, pa.binary()), paths],
            names=["doc_id", "key", "content", "paths"],
        )


def _unpack_token_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(tokens, np.uint64) for tokens in batch["tokens"].to_pylist()]


def _jaccard_measure(threshold: float) -> SimilarityMeasure:
    """Build the Jaccard similarity measure.

    Jaccard distance is a metric, so the core radius is half the threshold distance.
    """
    return SimilarityMeasure(
        "tokens", _pairwise_jaccard, _consensus_set, threshold, (1 + threshold) / 2
    )


def _consensus_set(sets: pa.RecordBatch) -> bytes:
    """Return the packed set of tokens whose frequency exceeds half the maximum frequency."""
    tokens, counts = np.unique(
        np.concatenate(_unpack_token_sets(sets)), return_counts=True
    )
    return tokens[2 * counts > counts.max()].tobytes()


def _pairwise_jaccard(tile: pa.RecordBatch) -> np.ndarray:
    """Return pairwise Jaccard similarities, using incidence matrix products for intersections."""
    sets = _unpack_token_sets(tile)
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    counts = np.diff(find_run_starts(tokens[order]), append=len(tokens))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)

    intersections = np.zeros((len(sets), len(sets)))
    width = _MATRIX_CELLS // len(sets)
    for start in range(0, len(counts), width):
        cells = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), min(width, len(counts) - start)), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)
