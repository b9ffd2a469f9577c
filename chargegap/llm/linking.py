"""Verify candidate buckets and cluster similar nodes without materialising a row per pair.

Similar nodes share many buckets, so verifying each bucket separately would shuffle and compare them
repeatedly. Instead, each node is a resident of its largest bucket (its home bucket) and is
replicated to the higher-ranked home buckets of the nodes it shares a bucket with. Each candidate
pair is therefore evaluated exactly once. Home buckets are compared in tiles of bounded size, and
each tile emits only per-node link counts and a spanning forest.

An oversized home bucket is mostly one large group of near-duplicates. Its core nodes, those within
half the distance threshold of its centre, are all linked by the triangle inequality. These links
are counted without comparison, so only pairs with a fringe (non-core) node are assigned to a tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from chargegap.llm.batches import iter_groups, find_run_starts, align_batches_to_groups
from chargegap.llm.frames import checkpoint_phase
from chargegap.operators.components import find_connected_components

_SIZE_BITS = 20
_ASSIGNMENT_COLUMNS = ["node", "home", "resident", "weight", "bytes"]
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilarityMeasure:
    """Similarity function and thresholds for comparing nodes on a payload ``column``.

    ``similarities`` returns the symmetric similarity matrix of a batch, and pairs at or above
    ``threshold`` are linked. ``core_threshold`` must guarantee that any two nodes at least that
    similar to a third are linked. ``centre`` returns a central value for a batch of similar nodes;
    a poor centre affects performance but not results.
    """

    column: str
    similarities: Callable[[pa.RecordBatch], np.ndarray]
    centre: Callable[[pa.RecordBatch], object]
    threshold: float
    core_threshold: float


@dataclass(frozen=True)
class TilingConfig:
    """Target size of one side of a tile, in nodes and bytes. Does not affect results."""

    nodes: int = 384
    bytes: int = 4 << 20


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the (``bucket``, ``node``) rows of multi-node buckets and add the bucket ``size``."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    sizes = checkpoint_phase(sizes, "bucket-sizes")
    return checkpoint_phase(
        members.join(sizes.hint("shuffle_hash"), "bucket"), "shared-buckets"
    )


def cluster_nodes(
    nodes: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
    tiling: TilingConfig,
) -> DataFrame:
    """Cluster similar nodes and return each node's ``content``, ``n_links`` and ``class_id``.

    A ``node`` represents ``weight`` rows with identical content. These rows are linked to each
    other, and their minimum id is ``first_id``. ``buckets`` is the output of
    ``drop_singleton_buckets``. For each node in it, ``payloads`` provides a ``weight``, a size in
    ``bytes`` and the columns that ``measure`` reads. ``class_id`` is the minimum id in the node's
    connected component.
    """
    assignments = _assign_home_buckets(buckets).join(
        payloads.select("node", "weight", "bytes"), "node"
    )
    links = _find_links(
        checkpoint_phase(assignments, "visits"),
        payloads.drop("weight", "bytes"),
        measure,
        tiling,
    )
    forest = links.selectExpr("node AS a", "root AS b")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        degrees.join(nodes.select("node", "first_id"), "node"), forest
    )
    components = checkpoint_phase(components, "components")
    class_ids = components.groupBy("component").agg(F.min("first_id").alias("class_id"))
    components = components.drop("first_id").join(
        checkpoint_phase(class_ids, "classes"), "component"
    )
    return nodes.join(components, "node", "left").select(
        "content",
        (zeroifnull("links") + col("weight") - 1).alias("n_links"),
        coalesce("class_id", "first_id").alias("class_id"),
    )


def _assign_home_buckets(buckets: DataFrame) -> DataFrame:
    """Assign each node to the home buckets it is compared in; ``resident`` flags its own."""
    size_rank = shiftleft(least("size", lit((1 << _SIZE_BITS) - 1)), 63 - _SIZE_BITS)
    home_key = size_rank + shiftrightunsigned("bucket", _SIZE_BITS + 1)
    node_homes = buckets.groupBy("node").agg(
        F.max(home_key).alias("own_home"), collect_list("bucket").alias("buckets")
    )
    members = checkpoint_phase(node_homes, "homes").withColumn(
        "bucket", explode("buckets")
    )
    neighbours = members.groupBy("bucket").agg(collect_set("own_home").alias("homes"))
    target_homes = F.filter("homes", lambda home: home >= col("own_home"))
    return (
        members.join(checkpoint_phase(neighbours, "neighbours"), "bucket")
        .groupBy("node", "own_home")
        .agg(array_distinct(flatten(collect_set(target_homes))).alias("homes"))
        .select("node", "own_home", explode("homes").alias("home"))
        .select("node", "home", (col("home") == col("own_home")).alias("resident"))
    )


def _find_links(
    assignments: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
    tiling: TilingConfig,
) -> DataFrame:
    """Return each ``node`` with its ``links`` count and a connected ``root``, per tile and core."""
    oversized_homes = assignments.groupBy("home").agg(
        _block_count(tiling, lit(True)).alias("blocks"),
        F.min("node").alias("first_node"),
    )
    oversized_homes = checkpoint_phase(
        oversized_homes.filter("blocks > 2"), "crowded-homes"
    )
    oversized_rows = checkpoint_phase(
        assignments.join(oversized_homes, "home"), "crowded-visits"
    )
    oversized_rows = _with_bucket_totals(
        _flag_core_nodes(oversized_rows, payloads, measure), tiling
    )
    single_tile_rows = assignments.join(
        oversized_homes, "home", "left_anti"
    ).selectExpr("*", "0L AS block", "0L AS other")
    tile_key = xxhash64("home", least("block", "other"), greatest("block", "other"))
    tile_rows = single_tile_rows.unionByName(
        _assign_fringe_tiles(oversized_rows)
    ).withColumn("tile", tile_key)
    tile_links = _repartition_and_sort(
        tile_rows.drop("bytes").join(payloads, "node"), "tile"
    ).mapInArrow(
        partial(_verify_candidates, measure), "node long, root long, links long"
    )
    return checkpoint_phase(
        tile_links.unionByName(_core_links(oversized_rows)), "links"
    )


def _flag_core_nodes(
    assignments: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Flag ``core`` nodes. A bucket's centre is computed from one block and replicated to all."""
    nodes = assignments.withColumn("block", _block_id("node", "blocks")).join(
        payloads, "node"
    )
    sample = nodes.filter(col("block") == _block_id("first_node", "blocks"))
    centres = _repartition_and_sort(sample, "home").mapInArrow(
        partial(_compute_centres, measure), nodes.schema
    )
    replicated_centres = checkpoint_phase(centres, "centres").withColumns(
        {"node": lit(None), "block": _explode_range(col("blocks"))}
    )
    block_rows = nodes.unionByName(replicated_centres).withColumn(
        "part", xxhash64("home", "block")
    )
    schema = assignments.select(*_ASSIGNMENT_COLUMNS, lit(True).alias("core")).schema
    flagged = _repartition_and_sort(block_rows, "part").mapInArrow(
        partial(_flag_core_batches, measure), schema
    )
    return checkpoint_phase(flagged, "cores")


def _with_bucket_totals(assignments: DataFrame, tiling: TilingConfig) -> DataFrame:
    is_core, weight = col("core"), col("weight")
    is_resident_core = is_core & col("resident")
    totals = assignments.groupBy("home").agg(
        _block_count(tiling, is_core).alias("core_blocks"),
        _block_count(tiling, ~is_core).alias("fringe_blocks"),
        F.sum(when(is_core, weight)).alias("core_weight"),
        F.sum(when(is_resident_core, weight)).alias("resident_weight"),
        F.min(when(is_resident_core, col("node"))).alias("root"),
    )
    return assignments.join(checkpoint_phase(totals, "home-totals"), "home")


def _core_links(assignments: DataFrame) -> DataFrame:
    """Count the links within each core.

    Pairs of non-residents are skipped, as they are handled in the home bucket of one of the two.
    """
    other_core_weight = col("core_weight") - col("weight")
    links = when(col("resident"), other_core_weight).otherwise(col("resident_weight"))
    return (
        assignments.filter("core")
        .select("node", "root", links.alias("links"))
        .filter("links > 0")
    )


def _assign_fringe_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each node's ``block`` with every ``other`` block to compare, except core-core pairs."""
    is_core = col("core")
    fringe_blocks = col("fringe_blocks")
    block = when(is_core, fringe_blocks + _block_id("node", "core_blocks"))
    n_paired_blocks = fringe_blocks + when(is_core, 0).otherwise(col("core_blocks"))
    return assignments.filter(fringe_blocks > 0).select(
        *_ASSIGNMENT_COLUMNS,
        block.otherwise(_block_id("node", "fringe_blocks")).alias("block"),
        _explode_range(n_paired_blocks).alias("other"),
    )


def _block_count(tiling: TilingConfig, condition: Column) -> Column:
    total_bytes = F.sum(when(condition, col("bytes")))
    return ceil(
        greatest(count_if(condition) / tiling.nodes, total_bytes / tiling.bytes)
    )


def _block_id(node_col: str, block_count_col: str) -> Column:
    return pmod(xxhash64(node_col), block_count_col)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, "node")


def _compute_centres(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per home bucket: the centre of the highest-degree node and its neighbours."""
    for sample in iter_groups(batches, "home"):
        adjacency = measure.similarities(sample) >= measure.threshold
        np.fill_diagonal(adjacency, True)
        neighbourhood = sample.filter(adjacency[adjacency.sum(axis=1).argmax()])
        centre = neighbourhood[:1].to_pylist()[0] | {
            measure.column: measure.centre(neighbourhood)
        }
        yield pa.RecordBatch.from_pylist([centre], sample.schema)


def _flag_core_batches(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag the rows near the centre of each ``part``. The centre has a null node, so sorts first."""
    for part in iter_groups(batches, "part"):
        home = part["home"].to_numpy()
        near_centre = (
            measure.similarities(part)[0] >= measure.core_threshold + _ROUNDING_MARGIN
        )
        flagged = part.select(_ASSIGNMENT_COLUMNS).append_column(
            "core", pa.array(near_centre & (home == home[0]))
        )
        yield flagged.filter(part["node"].is_valid())


def _verify_candidates(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "tile"):
        tile, home, block, other_block, node, weight, resident = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "home", "block", "other", "node", "weight", "resident")
        )
        link_counts = np.zeros(len(batch), np.int64)
        roots = node.copy()
        for start, end in pairwise([*find_run_starts(tile).tolist(), len(batch)]):
            rows = slice(start, end)
            candidate_mask = (resident[rows, None] | resident[rows]) & (
                home[rows, None] == home[rows]
            )
            candidate_mask &= block[rows, None] == other_block[rows]
            np.fill_diagonal(candidate_mask, False)
            if candidate_mask.any():
                adjacency = candidate_mask & (
                    measure.similarities(batch[rows]) >= measure.threshold
                )
                link_counts[rows] = adjacency @ weight[rows]
                roots[rows] = node[rows][_find_component_roots(adjacency)]
        has_links = link_counts > 0
        yield pa.record_batch(
            {
                "node": node[has_links],
                "root": roots[has_links],
                "links": link_counts[has_links],
            }
        )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
