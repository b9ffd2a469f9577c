"""Build a training mix from raw documents in five stages, each materialized as Parquet.

Every stage selects the five document columns by exact name and drops any others to avoid name
collisions. All five columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chargegap.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    randomness,
    secret_scan,
)
from chargegap.llm.frames import DOCUMENTS, load
from chargegap.session import build_session
from chargegap.sources import scratch
from chargegap.sources.tables import conform_to_schema


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous compression-based language prediction.

    Dictionaries are trained on the documents' own labels, so fully unlabeled input yields no rows.
    Null texts, empty texts and ties between languages are dropped. Duplicates get the same result.
    """
    docs = conform_to_schema(docs, DOCUMENTS)
    return language_id.drop_rejected(docs, language_id.train_dictionaries(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact or near duplicates.

    Identical rows are kept once, and null IDs sort last. All null and blank texts are kept.
    """
    return jaccard_join.drop_near_duplicates(conform_to_schema(docs, DOCUMENTS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share any word 10-gram with a benchmark item.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    benchmark = load(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        conform_to_schema(docs, DOCUMENTS), benchmark
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, keeping every row.

    A null text stays null and has a null ``n_chars``.
    """
    docs = conform_to_schema(docs, DOCUMENTS)
    model = randomness.train_model(randomness.generate_labelled_samples(docs))
    redacted = secret_scan.redact_secrets(docs, model)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights, and add ``epoch``.

    Null counts as its own source, null and empty texts have zero weight, and duplicate rows tie.
    """
    return mixing.mix_sources(conform_to_schema(docs, DOCUMENTS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_credentials),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in a data folder.

    Each stage reads the previous stage's output from the shared checkpoint folder. Columns outside
    the document schema are dropped, and empty input produces an empty mix.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the mix of a data folder to a new location."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new location for the mix, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        scratch.release(spark)


if __name__ == "__main__":
    main()
