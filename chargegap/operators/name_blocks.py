"""Blocking keys for fuzzy matching of names at most one edit apart, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, xxhash64

from chargegap.functions import spelling

# In shorter names, a one-letter difference is more likely a different name than a typo.
MIN_TYPO_LENGTH = 5


def with_name_blocks(
    df: DataFrame, name_column: str, exact_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each row once per blocking key (``name_block``) that it belongs to.

    Two rows share a block if and only if their ``name_column`` values are at most one edit apart
    and they match on ``exact_keys``. A name gets blocks beyond its exact-match block only where
    another name shares them. ``df`` is read more than once, so it should be materialized.
    """
    key_columns = [name_column, *exact_keys]
    length = F.length(name_column)
    # Names with the same pattern differ in one letter, so the alphabet bounds the partition size.
    block_size = count("*").over(Window.partitionBy("name_block"))
    shared_blocks = (
        df.filter(length >= MIN_TYPO_LENGTH)
        .select(key_columns)
        .distinct()
        .withColumn("place", explode(sequence(lit(1), length + 1)))
        .withColumn(
            "pattern",
            explode(spelling.single_edit_patterns(col(name_column), col("place"))),
        )
        .filter(col("pattern").isNotNull())
        .select(
            xxhash64(*key_columns).alias("_name"),
            xxhash64("pattern", *exact_keys).alias("name_block"),
        )
        .withColumn("_sharers", block_size)
        .filter(col("_sharers") > 1)
    )
    exact_blocks = df.withColumn("name_block", xxhash64(*key_columns))
    fuzzy_blocks = exact_blocks.withColumnRenamed("name_block", "_name").join(
        shared_blocks, "_name"
    )
    return exact_blocks.unionByName(fuzzy_blocks.select(exact_blocks.columns))
