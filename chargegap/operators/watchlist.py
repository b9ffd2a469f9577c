"""Watchlist of stations that are likely to be busy, scored by port counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from chargegap.functions.metrics import BusyWeights, station_ports
from chargegap.operators.geography import assign_counties_by_zip
from chargegap.operators.lookups import broadcast_if_small
from chargegap.operators.ranking import (
    ascending,
    descending,
    get_top_n,
    get_top_n_per_group,
)
from chargegap.schemas import DCFC, LEVEL2, WATCHLIST_INPUT_COLUMNS, require_columns

TOP_STATIONS = 25
BUSY_METRIC_COLUMNS = ("likely_busy_score", "dcfc_ports", "total_ports")

_LABEL_COLUMNS = ("station_name", "city", "zip", "county")


def busy_metrics(weights: BusyWeights = BusyWeights()) -> list[Column]:
    """Return a clean station's Level 2, DCFC and total ports and ``likely_busy_score`` columns."""
    level2, dcfc = col(LEVEL2), col(DCFC)
    return [
        level2.alias("level2_ports"),
        dcfc.alias("dcfc_ports"),
        station_ports().alias("total_ports"),
        weights.score(level2, dcfc).alias("likely_busy_score"),
    ]


def build_busy_watchlist(
    stations: DataFrame,
    crosswalk: DataFrame,
    counties: DataFrame,
    weights: BusyWeights = BusyWeights(),
) -> DataFrame:
    """Return every station row with its busy score, once per crosswalk row matching its ZIP."""
    require_columns(stations, WATCHLIST_INPUT_COLUMNS, "the clean stations")
    return assign_counties_by_zip(stations, crosswalk, counties).select(
        *_LABEL_COLUMNS, *busy_metrics(weights)
    )


def busy_order() -> list[Column]:
    """Return sort keys for descending busy metrics, breaking ties by name and location."""
    return [*descending(*BUSY_METRIC_COLUMNS), *ascending(*_LABEL_COLUMNS)]


def busiest(watchlist: DataFrame, n: int = TOP_STATIONS) -> DataFrame:
    """Return the top ``n`` watchlist rows with their rank; duplicates are ranked separately."""
    return get_top_n(watchlist, busy_order(), n)


def get_busiest_per_county(watchlist: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` distinct watchlist rows per county, treating null as its own group.

    No row below a county's ``n`` highest distinct scores can qualify, so a first pass over only
    county and score finds that cutoff. Only rows at or above it are shuffled for deduplication.
    """
    score = col("likely_busy_score")
    cutoffs = (
        get_top_n_per_group(
            watchlist.select("county", score).distinct(), ["county"], [score.desc()], n
        )
        .groupBy(col("county").alias("cutoff_county"))
        .agg(F.min(score).alias("cutoff"))
    )
    meets_cutoff = col("county").eqNullSafe(col("cutoff_county")) & (
        score >= col("cutoff")
    )
    candidates = watchlist.join(broadcast_if_small(cutoffs), meets_cutoff, "left_semi")
    return get_top_n_per_group(candidates.distinct(), ["county"], busy_order(), n)


def estimate_score_quantiles(watchlist: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each county's p50, p90 and p99 score, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx("likely_busy_score", [0.5, 0.9, 0.99], accuracy)
    return watchlist.groupBy("county").agg(
        count("*").alias("station_rows"),
        *[quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        F.max("likely_busy_score").alias("max_score"),
    )
