"""Corpus table loading and DataFrame utilities shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DataType

from chargegap.schemas import LONG, TEXT, require_columns, table
from chargegap.session import temporary_settings
from chargegap.sources import scratch, tables

DOCUMENTS = table(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(tables.input_location(data_dir, name))


def select_typed_columns(df: DataFrame, **types: DataType) -> DataFrame:
    """Select columns with exactly these names and types, dropping the rest to avoid collisions."""
    require_columns(df, list(types), "the input")
    return tables.conform_to_schema(df, table(**types))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (null replaced with an empty string) and the document ``key``."""
    df = select_typed_columns(docs, doc_id=LONG, text=TEXT)
    key = document_key(df.doc_id, df.text)
    return df.select("doc_id", null_to_empty(df.text).alias("text"), key.alias("key"))


def document_key(doc_id: Column, text: Column) -> Column:
    """Hash the id and text into a key that distinguishes documents with null or duplicate ids."""
    return xxhash64(doc_id.cast("long"), null_to_empty(text))


def uniform_draw(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace null with an empty string."""
    return coalesce(text.cast("string"), lit(""))


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return coalesce(crc32(doc_id.cast("string")) % num_folds == fold, lit(False))


def filter_most_frequent(df: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Keep the most frequent rows according to ``count_col``, whose values must be positive.

    The cutoff is the smallest power of two that leaves at most ``max_rows`` rows. Unlike a sort
    and limit, this avoids collecting ``max_rows`` rows from every partition.
    """
    histogram = df.groupBy(length(F.bin(count_col)).alias("digits")).agg(count("*"))
    total_rows = 0
    for bit_length, num_rows in sorted(histogram.collect(), reverse=True):
        total_rows += num_rows
        if total_rows > max_rows:
            return df.filter(col(count_col) >= 2**bit_length)
    return df


def checkpoint_phase(df: DataFrame, label: str) -> DataFrame:
    """Write a phase's result to shared scratch storage and let Spark clean up its shuffle files."""
    with temporary_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return scratch.store(df, label)


class PositionalFrame:
    """DataFrame wrapper that renames columns by position, for operators that pass them through."""

    def __init__(self, df: DataFrame, *required: str) -> None:
        require_columns(df, required, "the input")
        self._names = df.columns
        self.frame = df.toDF(*[f"_{i}" for i in range(len(self._names))])

    def __getitem__(self, name: str) -> Column:
        return col(f"_{self._names.index(name)}")

    def restore(self, df: DataFrame, /, **outputs: Column) -> DataFrame:
        """Select the input columns from ``df`` under their original names.

        Each of ``outputs`` replaces the column of the same name, or is appended if there is none.
        """
        new_columns = {
            name: value for name, value in outputs.items() if name not in self._names
        }
        input_columns = [
            outputs.get(name, col(f"_{i}")).alias(name)
            for i, name in enumerate(self._names)
            if name.lower() not in new_columns
        ]
        return df.select(
            *input_columns, *(value.alias(name) for name, value in new_columns.items())
        )
