"""Test source mixing against manually calculated targets."""

import random
from collections import Counter

import pytest

from chargegap.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.llm.brute_force import tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, with_extra_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_corpus(word_counts_by_source):
    rng, rows = random.Random(1), []
    for source, remaining_words in word_counts_by_source.items():
        while remaining_words:
            size = min(remaining_words, rng.randint(1, 9))
            rows.append((len(rows), "w " * size, source))
            remaining_words -= size
    return rows


def test_targets_are_capped_redistributed_and_met_at_every_budget(spark):
    # Weights are assigned in code point order: B 3, a 1, z 2, é 3 and null 1.
    rows = make_corpus({"a": 30_000, "B": 1_000, "é": 9_000, None: 5_000, "z": 15_000})
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "size", "draw", "budget"
    )
    plan = plan_mix(docs, [0.0, 0.1, 1.5, 3.0]).toPandas().fillna({"source": "-"})
    source_totals = plan.groupby(["budget", "source"]).agg(
        {"target": "max", "taken": "sum"}
    )

    targets = {
        budget: dict(source_totals.loc[budget].target)
        for budget in (0.0, 0.1, 1.5, 3.0)
    }
    assert set(targets[0.0].values()) == {0}
    assert targets[0.1] == pytest.approx(
        {"B": 1800, "a": 600, "z": 1200, "é": 1800, "-": 600}
    )
    capped = {"B": 2_000, "z": 30_000, "é": 18_000, "-": 10_000}
    assert targets[1.5] == pytest.approx(capped | {"a": 30_000})
    assert targets[3.0] == capped | {"a": 60_000}
    assert (source_totals.taken - source_totals.target).abs().max() <= 4.5

    copies = plan.pivot(index="doc_id", columns="budget", values="copies")
    assert len(copies) == len(rows) and copies.to_numpy().max() == 2
    assert (copies.diff(axis=1).fillna(0) >= 0).all(axis=None)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = make_corpus({"web": 900, "books": 300, "spam": 200, None: 100})
    config = MixConfig({"web": 1, "books": 3, None: 1, "absent": 5}, max_epochs=3)
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "epoch", "threshold"
    )
    plan = plan_mix(docs.repartition(5), [1.0], config).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == {"web": 300, "books": 900, "spam": 0, None: 300}
    assert_same_rows(
        mix_sources(docs, 1.0, config),
        [
            (*rows[row.doc_id], epoch + 1, "extra")
            for row in plan
            for epoch in range(row.copies)
        ],
    )


def test_counts_edge_case_tokens_and_samples_duplicates_together(spark):
    rows = [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", "b")] * 7 + [(9, "one more", "b"), (10, None, "wordless")]
    plan = plan_mix(create_df(spark, DOCUMENT_SCHEMA, rows), [0.0001]).collect()
    expected_sizes = Counter((doc_id, len(tokenize(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row["size"]) for row in plan) == expected_sizes
    assert len({row.copies for row in plan if row.doc_id is None}) == 1
    assert [(row.target, row.taken) for row in plan if row.source == "wordless"] == [
        (0, 0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(create_df(spark, DOCUMENT_SCHEMA, []), [1.5]).count() == 0
