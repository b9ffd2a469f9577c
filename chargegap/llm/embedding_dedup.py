"""Find near-duplicate embeddings: bucket by spherical-cap filter, then verify cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    lit,
    size,
    to_binary,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from chargegap.llm.cap_filters import NUM_BLOCKS, CapFilters, normalise_rows
from chargegap.llm.frames import select_typed_columns, checkpoint_phase
from chargegap.llm.linking import (
    SimilarityMeasure,
    TilingConfig,
    cluster_nodes,
    drop_singleton_buckets,
)
from chargegap.operators.components import assign_node_ids
from chargegap.schemas import DOUBLE, LONG, TEXT

# Scale the codebook with the input size to keep false-positive candidates per vector about constant.
_DIRECTIONS_PER_VECTOR = 100
_MIN_WORDS = 32
_DECODE_CELLS = 1 << 17


@dataclass(frozen=True)
class CosineConfig:
    """Cosine similarity threshold for a link, and the target recall for pairs at that threshold."""

    cosine: float = 0.93
    recall: float = 0.995
    seed: int = 0
    tiling: TilingConfig = TilingConfig()

    def __post_init__(self) -> None:
        if not (0 < self.cosine < 1 and 0 < self.recall < 1):
            raise ValueError("the cosine and the recall must lie between 0 and 1")


def cluster_embeddings(
    vectors: DataFrame, closeness: CosineConfig = CosineConfig()
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns one row per input row, with ``vec_id``, ``n_links`` (number of other rows linked
    directly), ``component_id`` (minimum id in the connected component) and ``kept`` (whether the
    row has that id). Similarity is computed in double precision.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null label. Vectors of different dimensions are never linked. Duplicate rows link to
    each other and get the same ``kept`` value. A component's id is null only if all its ids are
    null. Other columns are ignored, and empty input returns no rows.
    """
    df = select_typed_columns(
        vectors, vec_id=LONG, embedding=ArrayType(DOUBLE), label=TEXT
    )
    is_valid = (
        df.label.isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    # Use two 64-bit hashes, since a single one would collide across billions of vectors.
    hashes = [
        to_binary(F.hex(xxhash64(lit(seed), "label", "embedding"))) for seed in (0, 1)
    ]
    df = df.withColumn("content", when(is_valid, concat(*hashes)))
    nodes = assign_node_ids(
        df.filter(is_valid)
        .groupBy("content", "label")
        .agg(
            count("*").alias("weight"),
            F.min("vec_id").alias("first_id"),
            any_value("embedding").alias("embedding"),
        )
        .withColumn("bytes", 8 * size("embedding"))
    )
    num_codewords = max(
        _MIN_WORDS,
        math.ceil((_DIRECTIONS_PER_VECTOR * nodes.count()) ** (1 / NUM_BLOCKS)),
    )
    bucket_assignments = (
        nodes.select("node", xxhash64("label", "bytes").alias("space"), "embedding")
        .mapInArrow(
            partial(_assign_filters, closeness, num_codewords),
            "node long, space long, filter long",
        )
        .select("node", xxhash64("space", "filter").alias("bucket"))
    )
    buckets = drop_singleton_buckets(checkpoint_phase(bucket_assignments, "filters"))
    payloads = nodes.select("node", "weight", "bytes", "label", "embedding")
    clusters = cluster_nodes(
        nodes, buckets, payloads, _cosine_measure(closeness.cosine), closeness.tiling
    )
    component_id = coalesce("class_id", "vec_id")
    return df.join(clusters, "content", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_filters(
    closeness: CosineConfig, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @cache
    def get_filters(dim: int) -> CapFilters:
        return CapFilters(
            dim, words, closeness.cosine, closeness.recall, closeness.seed
        )

    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims).tolist():
            dim_batch = batch.filter(dims == dim)
            chunk_size = 1 + _DECODE_CELLS // max(words, dim)
            for start in range(0, len(dim_batch), chunk_size):
                chunk = dim_batch.slice(start, chunk_size)
                vectors = chunk["embedding"].flatten().to_numpy().reshape(-1, dim)
                rows, filters = get_filters(dim).passed_by(vectors)
                yield chunk.select(["node", "space"]).take(rows).append_column(
                    "filter", filters
                )


def _cosine_measure(threshold: float) -> SimilarityMeasure:
    """Build the cosine similarity measure.

    Angular distance is a metric, so the core threshold is the cosine of half the threshold angle.
    """
    return SimilarityMeasure(
        "embedding",
        _pairwise_cosines,
        _mean_direction,
        threshold,
        math.sqrt((1 + threshold) / 2),
    )


def _mean_direction(vectors: pa.RecordBatch) -> np.ndarray:
    values = vectors["embedding"].flatten().to_numpy()
    return normalise_rows(values.reshape(len(vectors), -1)).mean(axis=0)


def _pairwise_cosines(tile: pa.RecordBatch) -> np.ndarray:
    """Return pairwise cosine similarities.

    Pairs with different labels or dimensions, grouped together by a hash collision, score -1.
    """
    dims = pc.list_value_length(tile["embedding"]).to_numpy()
    labels = tile["label"].dictionary_encode().indices.to_numpy()
    vectors = np.zeros((len(tile), dims.max()))
    vectors[np.arange(dims.max()) < dims[:, None]] = (
        tile["embedding"].flatten().to_numpy()
    )
    vectors = normalise_rows(vectors)
    is_comparable = (labels[:, None] == labels) & (dims[:, None] == dims)
    return np.where(is_comparable, vectors @ vectors.T, -1.0)
