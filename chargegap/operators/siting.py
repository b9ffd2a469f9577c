"""Supply against demand: which counties most need new fast chargers.

Stations are summed per county first. The windows here span one row per row of EV counts, a
number set by the list of counties and not by the stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, sequence

from chargegap.functions.metrics import (
    SitingWeights,
    dcfc_share,
    min_max_scale,
    ports_per_1000_evs,
    sum_port_subtotals,
)
from chargegap.functions.numbers import parse_count
from chargegap.functions.text import name_key
from chargegap.operators.geography import compute_county_supply
from chargegap.operators.ranking import ascending, rank_within_groups, get_top_n
from chargegap.schemas import EV_COUNTS, PORT_TOTALS, SITING_SCORES, require_columns

TOP_COUNTIES = 10


def filter_demand_to_known_counties(
    ev_counts: DataFrame, counties: DataFrame
) -> DataFrame:
    """Filter EV counts to known counties and parse the counts as numbers, keeping duplicates."""
    require_columns(ev_counts, EV_COUNTS.names, "the EV counts")
    county_keys = counties.select(name_key(col("county")).alias("known_name"))
    matched = ev_counts.join(
        county_keys, name_key(col("county")) == col("known_name"), "left_semi"
    )
    return matched.withColumn("ev_count", parse_count(col("ev_count").cast("string")))


def compute_siting_scores(
    supply: DataFrame,
    demand: DataFrame,
    weights: SitingWeights = SitingWeights(),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Score each demand row; low coverage and a high EV count give a high score.

    ``demand`` is the output of ``filter_demand_to_known_counties``. Its county spelling and extra
    columns are preserved, and a county without supply gets zero ports. Rows are joined and
    scaled separately for each combination of ``group_cols`` values.
    """
    score = weights.score(col("coverage_gap"), col("demand_level"))
    passthrough_cols = [
        name for name in demand.columns if name not in (*group_cols, *EV_COUNTS.names)
    ]
    return (
        _with_score_components(
            _join_supply_to_demand(supply, demand, group_cols), group_cols
        )
        .withColumns({"dcfc_share": dcfc_share(), "siting_score": score})
        .select(*group_cols, *SITING_SCORES.names, *passthrough_cols)
    )


def score_counties(
    stations: DataFrame,
    crosswalk: DataFrame,
    counties: DataFrame,
    ev_counts: DataFrame,
    weights: SitingWeights = SitingWeights(),
) -> DataFrame:
    """Compute siting scores end to end from clean stations and raw EV counts."""
    supply = compute_county_supply(stations, crosswalk, counties)
    return compute_siting_scores(
        supply, filter_demand_to_known_counties(ev_counts, counties), weights
    )


def siting_order() -> list[Column]:
    """Return sort keys for descending score, breaking ties by county name, then EV count."""
    return [desc("siting_score"), *ascending("county", "ev_count")]


def top_counties(scores: DataFrame, n: int = TOP_COUNTIES) -> DataFrame:
    """Return the top ``n`` rows by siting score with their rank."""
    return get_top_n(scores, siting_order(), n)


def sweep_weights(scores: DataFrame, step_pct: int = 10) -> DataFrame:
    """Rank counties at each coverage gap weight from 0 to 100 percent, in steps of ``step_pct``."""
    weight_grid = sequence(lit(0), lit(100), lit(step_pct))
    gap_weight = col("gap_weight_pct") / 100
    score = gap_weight * col("coverage_gap") + (1 - gap_weight) * col("demand_level")
    rescored = (
        _with_score_components(scores, [])
        .withColumn("gap_weight_pct", explode(weight_grid))
        .withColumn("siting_score", score)
    )
    output_cols = ["county", "ev_count", "coverage_gap", "demand_level", "siting_score"]
    return rank_within_groups(rescored, ["gap_weight_pct"], siting_order()).select(
        "gap_weight_pct", "rank", *output_cols
    )


def _join_supply_to_demand(
    supply: DataFrame, demand: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    join_key = name_key(col("county")).alias("name_key")
    port_totals = supply.groupBy(*group_cols, join_key).agg(*sum_port_subtotals())
    return (
        demand.select("*", join_key)
        .join(port_totals, [*group_cols, "name_key"], "left")
        .fillna(0, PORT_TOTALS.names)
        .withColumn("ports_per_1000_evs", ports_per_1000_evs())
    )


def _with_score_components(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {
            "coverage_gap": 1 - min_max_scale(col("ports_per_1000_evs"), group_window),
            "demand_level": min_max_scale(col("ev_count"), group_window),
        }
    )
