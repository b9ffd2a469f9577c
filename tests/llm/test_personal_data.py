"""Test PII detection. All addresses, card numbers and phone numbers are synthetic."""

import random

from chargegap.llm.mentions import SEED_KINDS, find_mentions
from chargegap.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
)
from tests.comparing import assert_same_rows
from tests.llm.brute_force import seed_spans
from tests.llm.corpora import documents, generate_text, with_edge_case_rows

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "_",
    ".",
    "-",
    " ",
    "\n",
    "+",
    "(",
    ")",
    "1",
    "25",
    "256",
    "007",
    "😀",
]
TEXT_FRAGMENTS += [
    "1.2.3",
    "4111 1111 1111 1111",
    "30569309025904",
    "+1 (555) 010-0000",
    "x@y.example",
]


def generate_fuzz_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]


def test_seed_spans_match_reference_regexes():
    for text in generate_fuzz_texts(5_000):
        seeds = [mention[:3] for mention in find_mentions(text) if mention.kind]
        assert sorted(seeds) == sorted(seed_spans(text)), text


def test_long_character_runs_are_scanned_in_linear_time():
    for text in (
        "a" * 300_000 + "@",
        "7" * 300_000,
        "0" * 9_000 + "1.2.3.4",
        "+1" + " " * 300_000,
    ):
        assert len(find_mentions(text)) <= 1


def test_returns_ordered_seed_spans_for_every_row(spark):
    rows = with_edge_case_rows(generate_fuzz_texts(200))
    actual = find_personal_data(
        documents(spark, rows, "spans", "row", "mentions")
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, [tuple(s) for s in row.spans if s.kind in SEED_KINDS])
            for row in actual
        ],
        [(doc_id, seed_spans(text)) for doc_id, text in rows],
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    rng = random.Random(2)

    def make_sentence(context, identifier):
        return (
            f"{generate_text(rng, 4)} {context} {identifier} {generate_text(rng, 4)}."
        )

    local_numbers = [f"555-01{n:02}" for n in range(50)]
    texts = [make_sentence("ring me on", f"+1 (555) 010-0{n:03}") for n in range(300)]
    texts += [
        make_sentence(context, number)
        for number in local_numbers
        for context in ("ring me on", "mobile")
    ]
    texts += [make_sentence("invoice", f"2025-{n:04}") for n in range(50)]
    texts += [make_sentence("invoice", "+1 (555) 010-9999")] * 500
    texts += ["mobile 555 0777, invoice 555-0888"]
    docs = documents(spark, enumerate(texts))

    initial_patterns = {
        row.pattern
        for row in learn_patterns(docs, BootstrapConfig(iterations=1)).collect()
    }
    assert "ring me on _" in initial_patterns and not initial_patterns & {
        "mobile _",
        "invoice _",
    }
    actual = find_personal_data(docs).collect()
    discovered = {
        texts[row.doc_id][span.start : span.end]
        for row in actual
        for span in row.spans
        if span.kind == "phone_context"
    }
    assert discovered >= {*local_numbers, "555 0777"} and "555-0888" not in discovered


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
