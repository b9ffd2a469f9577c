"""Test similarity linking on 1-D points, where all pairs are easy to verify."""

import numpy as np
import pytest

from chargegap.llm.linking import (
    SimilarityMeasure,
    TilingConfig,
    cluster_nodes,
    drop_singleton_buckets,
)
from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_connected_components

NODE_SCHEMA = (
    "node long, content long, first_id long, weight long, bytes int, place double"
)
MAX_LINK_DISTANCE = 0.2


@pytest.mark.parametrize(("centre_error", "compared_share"), [(0.0, 0.4), (0.1, None)])
def test_counts_dense_cluster_links_without_comparing_all_pairs(
    spark, centre_error, compared_share
):
    rng = np.random.default_rng(1)
    positions = np.append(
        rng.uniform(-0.05, 0.05, 1_200), [0.13, -0.22, 0.31, 0.5, 0.9, 1.0]
    )
    weights = rng.integers(1, 4, len(positions))
    rows = [
        (n, n, n, int(weights[n]), 8, float(position))
        for n, position in enumerate(positions)
    ]
    nodes = create_df(spark, NODE_SCHEMA, rows)
    # Assign each node to two of three buckets, so every pair shares a bucket and most buckets
    # also contain nodes whose primary bucket is a different one.
    memberships = [
        (n, (n + offset) % 3 << 40) for n in range(len(rows)) for offset in (0, 1)
    ]
    buckets = drop_singleton_buckets(
        create_df(spark, "node long, bucket long", memberships)
    )
    comparison_count = spark.sparkContext.accumulator(0)

    def compute_similarities(batch):
        comparison_count.add(len(batch) ** 2)
        batch_positions = batch["place"].to_numpy()
        return -np.abs(batch_positions[:, None] - batch_positions)

    def compute_centroid(batch):
        return batch["place"].to_numpy().mean() + centre_error

    measure = SimilarityMeasure(
        "place",
        compute_similarities,
        compute_centroid,
        -MAX_LINK_DISTANCE,
        -MAX_LINK_DISTANCE / 2,
    )
    result_df = cluster_nodes(nodes, buckets, nodes, measure, TilingConfig(nodes=16))

    adjacency = np.abs(positions[:, None] - positions) <= MAX_LINK_DISTANCE
    components = find_connected_components(
        range(len(rows)), lambda a, b: adjacency[a, b]
    )
    degrees = (adjacency @ weights - 1).tolist()
    assert_same_rows(
        result_df, [(n, degrees[n], cluster_id) for n, cluster_id, _ in components]
    )
    assert (
        compared_share is None
        or 0 < comparison_count.value < compared_share * adjacency.size
    )
