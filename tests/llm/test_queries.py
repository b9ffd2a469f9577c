"""Test report queries on the sample tables against pure-Python reference implementations."""

import base64
import hashlib
import math
import zlib
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from chargegap.llm import queries
from chargegap.llm.mentions import SEED_KINDS
from chargegap.llm.secret_scan import RULE_KINDS
from tests.comparing import assert_same_rows, table_to_tuples
from tests.llm import brute_force


@pytest.fixture(scope="module")
def docs(medium_data):
    return pq.read_table(f"{medium_data}/documents.parquet")


@pytest.fixture(scope="module")
def texts(docs):
    return dict(table_to_tuples(docs.select(["doc_id", "text"])))


def get_hash_bucket(doc_id, num_buckets):
    return zlib.crc32(b"%d" % doc_id) % num_buckets


@pytest.mark.parametrize(
    ("query", "base_spans", "kinds"),
    [
        (queries.secret_findings, brute_force.rule_spans, RULE_KINDS),
        (queries.personal_data_findings, brute_force.seed_spans, SEED_KINDS),
    ],
)
def test_span_reports_do_not_flag_plain_prose(
    spark, medium_data, texts, query, base_spans, kinds
):
    rows = query(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            "{}:{}:{}".format(*span) for span in base_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert not spans or any(map(str.isdigit, texts[doc_id])), spans


def test_repeated_passages(spark, medium_data, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(removed_spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, removed_spans, deduped in brute_force.remove_repeated_spans(
            [*texts.items()], 100
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_data), expected)


def test_identifies_language_of_held_out_documents(spark, medium_data, docs):
    labels = dict(table_to_tuples(docs.select(["doc_id", "lang"])))
    rows = queries.document_languages(spark, medium_data).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if get_hash_bucket(n, 4) == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in rows) <= 0.03 * len(rows)


def test_similar_documents(spark, medium_data, texts):
    shingle_sets = [
        set(map(hash, brute_force.get_shingles(text))) for text in texts.values()
    ]

    def is_linked(a, b):
        smaller, larger = sorted((shingle_sets[a], shingle_sets[b]), key=len)
        is_candidate = smaller and 5 * len(smaller) >= 4 * len(larger)
        return is_candidate and 5 * len(smaller & larger) >= 4 * len(smaller | larger)

    expected = brute_force.find_connected_components(list(texts), is_linked)
    assert_same_rows(queries.similar_documents(spark, medium_data), expected)


def test_baseline_model_is_trained_on_four_of_five_folds(spark, medium_data, texts):
    tokens = {
        doc_id: [*brute_force.tokenize(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for n in tokens if get_hash_bucket(n, 5) != 1 for token in tokens[n]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        log_prob = sum(
            math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for t in doc_tokens
        )
        num_in_vocab = sum(token in counts for token in doc_tokens)
        expected.append(
            (
                doc_id,
                get_hash_bucket(doc_id, 5) == 1,
                len(doc_tokens),
                num_in_vocab,
                total,
                log_prob,
            )
        )
    assert_same_rows(
        queries.document_likelihoods(spark, medium_data).drop("score"), expected
    )


def test_source_mix_allocates_budget_by_weight_within_caps(spark, medium_data, docs):
    sizes = Counter()
    for source, text in table_to_tuples(docs.select(["source", "text"])):
        sizes[source] += len(brute_force.tokenize(text))
    weights, capped = dict(zip(sorted(sizes), cycle((3, 1, 2)))), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        tokens_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        if not (
            newly_capped := {
                s: 2 * sizes[s]
                for s in uncapped
                if uncapped[s] * tokens_per_weight > 2 * sizes[s]
            }
        ):
            break
        capped |= newly_capped

    mix = queries.source_mix(spark, medium_data).toPandas()
    assert len(mix) == len(docs) and (mix.taken <= 2 * mix["size"]).all()
    for source, group in mix.groupby("source"):
        target = capped.get(source, weights[source] * tokens_per_weight)
        assert {*group.source_size} == {
            sizes[source]
        } and group.target.max() == pytest.approx(target)
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2


def test_archive_round_trip_preserves_every_page(spark, medium_data):
    pages = table_to_tuples(
        pq.read_table(f"{medium_data}/pages.parquet", columns=["page_id", "html"])
    )
    expected = [
        (
            n,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )
        for n, html in pages
    ]
    index_df = queries.archived_pages(spark, medium_data)
    assert_same_rows(index_df.drop("record_type", "refers_to"), expected)
