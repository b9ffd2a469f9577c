"""Test Wu-Manber search against brute-force n-gram matching."""

import random

import pytest

from chargegap.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import create_df
from tests.comparing import table_to_tuples
from tests.llm.brute_force import find_benchmark_matches
from tests.llm.corpora import (
    documents,
    generate_text,
    with_extra_columns,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1_500])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    passages = [
        generate_text(rng, length, "cc")
        for length in (40, 40, 40, 40, 25, 11, 10, 9, 4, 2)
    ]
    passages += [" ".join(rng.choices("ab", k=30)), "Solo!", "ha " * 12, passages[0]]
    items = [
        *enumerate(passages),
        (0, passages[0]),
        (None, "no id here"),
        (50, None),
        (51, "?!"),
    ]

    def sample_excerpt():
        words = rng.choice(passages).split()
        start = rng.choice([0, rng.randrange(len(words))])
        return rng.choice([" ", ", ", "\n_"]).join(
            words[start : start + rng.randrange(8, 30)]
        )

    texts = [
        f"{generate_text(rng, rng.randrange(90))} {sample_excerpt()}. {sample_excerpt()}"
        for _ in range(80)
    ]
    texts += [" ".join(rng.choices("aB", k=500)), "No ID here", passages[6].upper()]
    texts += [" ".join(passages[6].split()[:5]), " ".join(passages[6].split()[5:])]
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows, "found", "hit_words")
    benchmark = with_extra_columns(create_df(spark, ITEM_SCHEMA, items), "TEXT")

    actual = find_contamination(docs, benchmark, shard_bytes=shard_bytes).collect()
    expected = {text: find_benchmark_matches(text, items) for _, text in rows}
    assert len(actual) == len(rows) and sum(bool(row.hit_words) for row in actual) > 50
    for row in actual:
        assert (row.n_words, row.hit_words, row.item_ids) == expected[
            row.text
        ], row.text


def test_only_contaminated_rows_are_dropped(spark):
    benchmark = create_df(spark, ITEM_SCHEMA, [(1, "What is two plus two?")])
    clean_rows = [(1, "What is two plus three?"), (2, None), (2, None)]
    docs = documents(spark, [*clean_rows, (3, "Q: what is TWO plus two")], "n_words")
    assert table_to_tuples(drop_contaminated(docs, benchmark)) == [
        (*row, "extra") for row in clean_rows
    ]


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some words")]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert table_to_tuples(result_df) == [(1, "some words", 2, [], [])]
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
