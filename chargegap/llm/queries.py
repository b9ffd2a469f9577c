"""Report queries that run each corpus operator on a data directory with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha2, size

from chargegap.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    lattice,
    lm_scoring,
    mixing,
    personal_data,
    randomness,
    secret_scan,
    spans,
    substring_dedup,
    warc,
)
from chargegap.llm.frames import DOCUMENTS, in_fold, load
from chargegap.llm.mentions import SEED_KINDS
from chargegap.sources import scratch, tables


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document using fixed rules and the randomness model."""
    docs = load_documents(spark, data_dir)
    model = randomness.train_model(randomness.generate_labelled_samples(docs))
    findings = secret_scan.scan_secrets(docs, model)
    return findings.select(
        "doc_id", *_summarise_spans(findings.secrets, secret_scan.RULE_KINDS)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages, keeping first occurrences, and report removals by document."""
    return substring_dedup.deduplicate_substrings(
        load_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load_documents(spark, data_dir).withColumn(
        "held_out", in_fold(col("doc_id"), 4, 2)
    )
    dictionaries = language_id.train_dictionaries(docs.filter("NOT held_out"))
    predictions = language_id.identify_language(docs, dictionaries)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings connected by a cosine similarity of at least 0.93."""
    return embedding_dedup.cluster_embeddings(load(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read them back and build a page index."""
    archive_dir = scratch.allocate_folder(spark, "warc")
    warc.write_warc(load(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_warc(spark, archive_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_join.cluster_by_jaccard(load_documents(spark, data_dir))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data in each document using fixed formats and patterns learned from them."""
    findings = personal_data.find_personal_data(load_documents(spark, data_dir))
    return findings.select("doc_id", *_summarise_spans(findings.spans, SEED_KINDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a weighted mix of 150% of the corpus size."""
    plan = mixing.plan_mix(load_documents(spark, data_dir), budgets=[1.5])
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 10-gram overlap with the benchmark and the matched items."""
    docs = load_documents(spark, data_dir)
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lattice and baseline scores for all documents, holding out a fifth from training."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(col("doc_id"), 5, 1)
    model = lm_scoring.train_model(docs.filter(~held_out), lattice.load_vocabulary())
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table from a data directory and conform it to the declared schema."""
    return tables.conform_to_schema(load(spark, data_dir, "documents"), DOCUMENTS)


def _summarise_spans(spans_col: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of the rule-based spans, plus all spans as text."""
    return [
        *(
            size(spans.filter_by_kind(spans_col, k)).cast("long").alias(f"n_{k}")
            for k in base_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_by_kind(spans_col, *base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    ]
