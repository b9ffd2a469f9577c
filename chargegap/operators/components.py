"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from chargegap.sources import scratch


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row and materialise the result so the ids stay stable."""
    return scratch.store(df.withColumn("node", monotonically_increasing_id()), "nodes")


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component`` id, shared by all nodes connected by ``edges`` (a, b).

    Each iteration relabels every node as the lowest-hash node within two hops and updates the
    edges to match, until no edges remain. A star or clique contracts in one iteration, a long chain
    shrinks by a constant factor, and no component has to fit in a single task. Before each
    iteration, edges in the same Arrow batch are combined into stars to speed up convergence.
    """
    mappings = [nodes.withColumn("component", col("node"))]
    edges, edge_count = _simplify_and_store_edges(edges)
    while edge_count:
        mapping = scratch.store(
            _find_min_hash_neighbours(edges, seed=len(mappings)), "renaming"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges, edge_count = _simplify_and_store_edges(edges)
    return reduce(_compose_mappings, reversed(mappings))


def _simplify_and_store_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialise edges with the same connectivity and no self-loops; return them and their count."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return scratch.store_and_count(
        _build_star_edges(ordered.filter("a != b").distinct()), "links"
    )


def _build_star_edges(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest node reachable through the edges in its batch."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def convert_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.append(batch["a"], batch["b"]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            is_leaf = nodes[roots] != nodes
            yield pa.record_batch({"a": nodes[roots[is_leaf]], "b": nodes[is_leaf]})

    return edges.mapInArrow(convert_to_stars, edges.schema)


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, component)"
    )
    one_hop_minima = scratch.store(
        neighbours.groupBy(col("node").alias("via")).agg(min_hash_node), "adjacent"
    )
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, via)")
    return (
        symmetric_edges.join(one_hop_minima, "via").groupBy("node").agg(min_hash_node)
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Apply ``later`` to the components of ``earlier``, leaving unmatched components unchanged."""
    lookup = later.select(
        col("node").alias("component"), col("component").alias("_onward")
    )
    return (
        earlier.join(lookup, "component", "left")
        .withColumn("component", coalesce("_onward", "component"))
        .select(earlier.columns)
    )
