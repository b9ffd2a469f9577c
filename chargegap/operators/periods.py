"""Helpers for ordered periods: snapshots, crosswalk editions and demand releases.

These tables grow with time, not with the number of stations, so unpartitioned windows are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lag, lead, lit


def get_adjacent_periods(df: DataFrame, period_column: str) -> DataFrame:
    """Return each distinct period with its ``previous_period`` and ``next_period``."""
    window = Window.orderBy(period_column)
    return (
        df.select(period_column)
        .distinct()
        .select(
            period_column,
            lag(period_column).over(window).alias("previous_period"),
            lead(period_column).over(window).alias("next_period"),
        )
    )


def cross_join_periods(
    df: DataFrame, periods_df: DataFrame, period_column: str
) -> DataFrame:
    """Cross join ``df`` with the distinct values of ``period_column`` in ``periods_df``."""
    periods = periods_df.agg(collect_set(period_column)).scalar()
    with_periods = df.withColumn("_periods", periods)
    return with_periods.select(explode("_periods").alias(period_column), *df.columns)


def join_publications_as_of(
    days: DataFrame, publications: DataFrame, date_column: str
) -> DataFrame:
    """As-of join each row of ``days`` to the latest publication date on or before its ``day``.

    Rows from before the first publication are dropped.
    """
    dates = publications.select(date_column, col(date_column).alias("day")).distinct()
    timeline = days.withColumn("_asked", lit(True)).unionByName(
        dates, allowMissingColumns=True
    )
    return (
        timeline.withColumn(date_column, F.max(date_column).over(Window.orderBy("day")))
        .filter(col("_asked") & col(date_column).isNotNull())
        .drop("_asked")
    )
