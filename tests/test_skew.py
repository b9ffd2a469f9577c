"""Tests for operators on skewed data, where one key, location or row dominates the table."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from chargegap.operators import history, nearest, sites
from chargegap.operators.ranking import descending, sort_with_salt
from chargegap.schemas import DCFC, LEVEL2
from tests.comparing import table_to_tuples

ROW_COUNT = 120_000


@pytest.fixture
def numbers(spark):
    return spark.range(0, ROW_COUNT, 1, 16).toDF("n")


def make_dense_points(numbers, latitude):
    """Build distinct points in a roughly 10-metre square, too many for pairwise comparison."""
    return numbers.select(
        (latitude + col("n") % 400 * 2.5e-7).alias("latitude"),
        (-120 + floor(col("n") / 400) * 3e-7).alias("longitude"),
        lit(1).alias(LEVEL2),
        lit(0).alias(DCFC),
    )


def test_salted_sort_spreads_hot_key_across_partitions(spark, numbers):
    scores_df = numbers.select(
        when(col("n") % 2 == 0, 7).otherwise(col("n")).alias("score")
    )
    sorted_df = sort_with_salt(scores_df, descending("score")).withColumn(
        "task", spark_partition_id()
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sorted_pdf = sorted_df.toArrow().to_pandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sorted_pdf) == ROW_COUNT and sorted_pdf["score"].is_monotonic_decreasing
    assert sorted_pdf["task"].value_counts().max() < ROW_COUNT / 4


def test_hot_station_key_has_at_most_one_version_per_snapshot(numbers):
    tracked_columns = [col("n").alias(name) for name in history.TRACKED_COLUMNS]
    records_df = numbers.selectExpr(
        "'hot' AS id", "n AS record_id", "n % 3 AS snapshot_id", "n"
    )
    versions_df = history.station_versions(records_df.select("*", *tracked_columns))
    expected = [(1, ROW_COUNT - 3), (2, ROW_COUNT - 2), (3, ROW_COUNT - 1)]
    assert sorted(table_to_tuples(versions_df.select("version_no", LEVEL2))) == expected


def test_dense_clusters_just_beyond_radius_remain_separate_sites(numbers):
    # The gap between the squares is 30.03 metres.
    points_df = make_dense_points(numbers, 35.0).union(
        make_dense_points(numbers, 35.0 + 399 * 2.5e-7 + 2.701e-4)
    )
    assert table_to_tuples(
        sites.cluster_colocated_stations(points_df).select("stations")
    ) == [(ROW_COUNT,), (ROW_COUNT,)]


def test_finds_nearest_target_for_origins_inside_dense_cluster(numbers):
    origins_df = make_dense_points(numbers.where("n % 23 = 0"), 35.0 + 1e-7)
    distances_df = nearest.compute_nearest_distances(
        origins_df, make_dense_points(numbers, 35.0)
    )
    distance_range = distances_df.agg(
        F.min("distance_km"), F.max("distance_km")
    ).first()
    assert tuple(distance_range) == pytest.approx((111.195e-7, 111.195e-7), rel=1e-4)
