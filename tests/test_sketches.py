"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from chargegap.operators import sketches
from chargegap.queries import shortlists, snapshots
from tests.comparing import table_to_tuples, run_duckdb


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sketches_merge_across_selected_snapshots(spark):
    records = spark.range(300_000).select(
        (col("id") / 100_000).cast("long").alias("snapshot_id"),
        (col("id") % 150_000).cast("string").alias("id"),
        lit("Volt").alias("ev_network"),
    )
    (estimate,) = sketches.estimate_distinct_stations(
        sketches.build_station_sketches(records), [0, 1]
    ).collect()
    assert estimate.station_rows == 200_000
    assert estimate.stations == pytest.approx(150_000, rel=0.03)


def test_busy_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    scores_by_county = defaultdict(list)
    for row in run_duckdb(shortlists.BUSY_WATCHLIST_JOB_SQL, data_dir).to_pylist():
        scores_by_county[row["county"]].append(row["likely_busy_score"])

    estimates = table_to_tuples(shortlists.approx_busy_quantiles(spark, data_dir))
    assert len(estimates) == len(scores_by_county)
    for county, count, *quantiles, max_score in estimates:
        sorted_scores = sorted(scores_by_county[county])
        assert (count, max_score) == (len(sorted_scores), sorted_scores[-1])
        for probability, score in zip((0.5, 0.9, 0.99), quantiles):
            assert score in sorted_scores
            assert (
                bisect_left(sorted_scores, score) <= (probability + 0.002) * count + 1
            )
            assert (
                bisect_right(sorted_scores, score) >= (probability - 0.002) * count - 1
            )


def test_finds_dominant_value_spread_across_partitions(spark):
    value = when(col("id") % 500 == 0, "default").otherwise(col("id").cast("string"))
    df = spark.range(0, 100_000, 1, 16).select(value.alias("phone"))
    assert table_to_tuples(sketches.find_dominant_values(df, ["phone"])) == [
        ("phone", "default", 200)
    ]
