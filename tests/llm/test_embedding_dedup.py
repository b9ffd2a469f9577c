"""Test spherical-cap filters and embedding clustering against brute force."""

import math

import numpy as np
import pytest

from chargegap.llm.cap_filters import CapFilters, ProductCode, normalise_rows
from chargegap.llm.embedding_dedup import CosineConfig, cluster_embeddings
from chargegap.llm.linking import TilingConfig
from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import with_extra_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    rng = np.random.default_rng(1)
    code = ProductCode(48, 12, rng)
    vectors = normalise_rows(rng.standard_normal((200, 48)))
    a, b, c = code.block_products(vectors)
    cosines = (a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]).reshape(
        200, -1
    )
    decoded = sorted(zip(*code.decode(vectors, 0.33)))
    assert len(decoded) > 500 and decoded == list(zip(*np.nonzero(cosines >= 0.33)))


@pytest.mark.parametrize("length", [16, 64, 300])
def test_filters_have_high_recall_and_low_false_positive_rate(length):
    rng = np.random.default_rng(length)
    filters = CapFilters(length, words=128, cosine=0.93, recall=0.99, seed=0)
    vectors = normalise_rows(rng.standard_normal((1_000, length)))

    def count_colliding_pairs(others):
        collisions = set(zip(*filters.passed_by(vectors))) & set(
            zip(*filters.passed_by(others))
        )
        return len({row for row, _ in collisions})

    assert count_colliding_pairs(rotate_vectors(rng, vectors, 0.93)) >= 980
    assert count_colliding_pairs(rng.standard_normal(vectors.shape)) <= 20


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(nodes=8)])
def test_clusters_match_brute_force(spark, tiling):
    rng = np.random.default_rng(2)
    base = normalise_rows(rng.standard_normal((80, 32)))
    chain = [base[0]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.94))
    clustered = rotate_vectors(rng, np.tile(base[1], (70, 1)), 0.965)
    clustered = [
        *clustered,
        *rotate_vectors(rng, np.tile(base[6], (60, 1)), 0.99),
        rotate_vectors(rng, base[6], 0.94),
    ]
    edge_cases = [
        rotate_vectors(rng, base[2], 0.9301),
        rotate_vectors(rng, base[3], 0.9299),
        1e300 * base[4],
    ]
    vectors = [
        vector.tolist()
        for vector in [*base, *chain, *clustered, *edge_cases, *[base[5]] * 30]
    ]
    rows = [(int(n), v, 1) for n, v in zip(rng.permutation(len(vectors)), vectors)]
    rows += [
        rows[7],
        (None, vectors[8], 1),
        (900, vectors[9], 2),
        (901, vectors[9] + [0.0], 1),
    ]
    rows += [(902, [3.0, 4.0], 1), (903, [6.0, 8.1], 1)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    invalid_rows = [(1_000 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    invalid_rows += [(2_000, vectors[9], None), (2_001, vectors[9], None)]

    unit_vectors = [normalise_rows(np.array(vector)) for _, vector, _ in rows]

    def is_linked(a, b):
        comparable = rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(
            unit_vectors[b]
        )
        return comparable and unit_vectors[a] @ unit_vectors[b] >= 0.93

    expected = find_connected_components([row[0] for row in rows], is_linked) + [
        (n, n, 0) for n, _, _ in invalid_rows
    ]
    df = with_extra_columns(
        create_df(spark, EMBEDDING_SCHEMA, rows + invalid_rows),
        "content",
        "node",
        "kept",
    )
    assert_same_rows(
        cluster_embeddings(df, CosineConfig(recall=0.999999, tiling=tiling)),
        [
            (vec_id, degree, cluster_id, vec_id == cluster_id)
            for vec_id, cluster_id, degree in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_df(spark, EMBEDDING_SCHEMA, [])).count() == 0
