"""Top-N and latest-record selection that prunes rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 256


def ascending(*cols: str) -> list[Column]:
    """Return ascending tie-breaker sort keys; strings sort by code point and nulls last."""
    return [asc_nulls_last(name) for name in cols]


def descending(*cols: str) -> list[Column]:
    """Return descending sort keys."""
    return [desc(name) for name in cols]


def sort_with_salt(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort a large DataFrame, salting by partition id to spread skewed keys across tasks."""
    salted = df.withColumn("_origin", spark_partition_id())
    return salted.orderBy(*order_by, "_origin").drop("_origin")


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Prepend a 1-based row number within each group; group sizes must be bounded."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.select(row_number.alias(rank_col), "*")


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``; each task emits only its local top ``n``."""
    return rank_within_groups(df.orderBy(*order_by).limit(n), [], order_by)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank, regardless of group size.

    Spark's window group limit keeps only each task's top ``n`` rows per group before the shuffle,
    up to a configured threshold. For larger ``n``, a first pass over salted groups does the same.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salted = df.withColumn("_salt", spark_partition_id() % _SALT_BUCKETS)
        candidates = rank_within_groups(
            salted, [*keys, "_salt"], order_by, rank_col
        ).filter(col(rank_col) <= n)
        df = candidates.drop(rank_col, "_salt")
    return rank_within_groups(df, keys, order_by, rank_col).filter(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``recency_cols`` values."""
    return get_top_n_per_group(df, keys, descending(*recency_cols), 1, "_place").drop(
        "_place"
    )
