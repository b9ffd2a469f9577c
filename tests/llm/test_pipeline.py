"""Test the corpus pipeline and report queries. The injected secret token is synthetic."""

import hashlib
import random

import pytest

import corpus_pipeline
from chargegap.llm import queries
from chargegap.llm.frames import DOCUMENTS
from chargegap.schemas import LONG, TEXT, table
from tests.builders import write_parquet
from tests.llm.corpora import SYLLABLES, replace_random_words, generate_text

EMPTY_DIGEST = hashlib.sha256().hexdigest()


def write_corpus_dir(data_dir, docs, benchmark_items):
    schema = table(DOCUMENTS, key=TEXT, epoch=TEXT, rejected=TEXT)
    write_parquet(data_dir / "documents.parquet", schema, docs)
    write_parquet(
        data_dir / "benchmark.parquet", table(item_id=LONG, text=TEXT), benchmark_items
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 20
    texts = [generate_text(rng, 150, language) for language in languages]
    benchmark_text = generate_text(rng, 30)
    docs = [
        {"doc_id": n, "text": text, "lang": language, "source": "web", "key": "extra"}
        for n, (text, language) in enumerate(zip(texts, languages))
    ]
    cases = {
        100: texts[0],
        101: replace_random_words(rng, texts[1], 1),
        102: f"{generate_text(rng, 60)} {benchmark_text}",
        103: f"{generate_text(rng, 60)} token = 0123456789abcdef0123",
        104: "1234 5678",
        105: None,
        106: "",
        107: generate_text(rng, 30_000),
        None: generate_text(rng, 80),
    }
    docs += [{"doc_id": n, "text": text, "source": "web"} for n, text in cases.items()]
    docs += [docs[5], {"doc_id": 108, "text": generate_text(rng, 80)}]
    benchmark_items = [
        {"item_id": item_id, "text": benchmark_text} for item_id in (9, 10)
    ]
    return write_corpus_dir(tmp_path_factory.mktemp("planted"), docs, benchmark_items)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, planted):
    mix_df = corpus_pipeline.run(spark, planted)
    assert mix_df.columns == [*DOCUMENTS.names, "epoch"]
    rows = mix_df.collect()
    first_epoch_rows = [row for row in rows if row.epoch == 1]
    assert {row.doc_id for row in first_epoch_rows} == {*range(60), 103, 107, 108, None}
    assert len(first_epoch_rows) == 64 < len(rows)
    assert [row.doc_id for row in first_epoch_rows if "[REDACTED]" in row.text] == [103]
    assert all(
        row.n_chars == len(row.text) and "abcdef" not in row.text for row in rows
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_dir(tmp_path, [], [])).count() == 0


def test_reports_include_counts_and_digests_of_findings(spark, planted):
    secrets = {
        row.doc_id: row for row in queries.secret_findings(spark, planted).collect()
    }
    rule_spans = ",".join(
        span for span in secrets[103].spans.split(",") if "random" not in span
    )
    assert secrets[103][1:5] == (
        1,
        0,
        1,
        hashlib.sha256(rule_spans.encode()).hexdigest(),
    )
    assert secrets[105][1:] == (0, 0, 0, EMPTY_DIGEST, "")

    report_df = queries.benchmark_contamination(spark, planted)
    contamination = {row.doc_id: row[1:] for row in report_df.collect()}
    assert contamination[102] == (90, 30, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert contamination[105] == (0, 0, 0, EMPTY_DIGEST, False)
