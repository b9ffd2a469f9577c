"""Capacity planning from county scores: port shortfall, budget allocation and upgrade sites."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from chargegap.functions.metrics import SitingWeights
from chargegap.functions.numbers import ceil_div
from chargegap.functions.text import name_key
from chargegap.operators.geography import get_county_names, join_crosswalk_to_counties
from chargegap.operators.lookups import (
    broadcast_if_small,
    collect_small,
    create_local_dataframe,
)
from chargegap.operators.ranking import ascending, get_top_n_per_group
from chargegap.operators.shortlists import is_upgrade_candidate
from chargegap.schemas import DOUBLE, INT, LEVEL2, LONG, TEXT, table

DEFAULT_LOT_COUNT = 100
ALLOCATION_SCHEMA = table(
    round_no=INT, county=TEXT, siting_score=DOUBLE, added_ports=LONG, ports_after=LONG
)


def get_counties_with_evs(scores: DataFrame, counties: DataFrame) -> DataFrame:
    """Return one row per scored county with EVs: official name, max EV count and max ports."""
    return (
        _with_official_name(scores.filter(col("ev_count") > 0), counties)
        .groupBy("county")
        .agg(
            F.max("ev_count").alias("ev_count"),
            F.max("ports_total").alias("ports_total"),
        )
    )


def compute_port_shortfall(county_totals: DataFrame) -> DataFrame:
    """Compute the ports each county needs to reach the statewide average ports per EV.

    ``county_totals`` is the output of ``get_counties_with_evs``.
    """
    state_window = Window.partitionBy()
    # Cast to decimal because EVs times ports can overflow a 64-bit integer.
    numerator = col("ev_count").cast("decimal(19, 0)") * F.sum("ports_total").over(
        state_window
    )
    shortfall = greatest(col("target_ports") - col("ports_total"), lit(0))
    return county_totals.withColumn(
        "target_ports", ceil_div(numerator, F.sum("ev_count").over(state_window))
    ).withColumn("missing_ports", shortfall)


def expected_ports(county_totals: DataFrame) -> DataFrame:
    """Regress ln(ports) on ln(EVs) and compare each county's ports with the prediction.

    ``county_totals`` is the output of ``get_counties_with_evs``. Counties without ports are
    excluded from the fit but still get a prediction. With fewer than two distinct EV counts
    the regression is undefined and the new columns are null.
    """
    state_window = Window.partitionBy()
    has_ports = col("ports_total") > 0
    log_ports = when(has_ports, log("ports_total"))
    log_evs = log("ev_count")
    sample_evs = when(has_ports, col("ev_count"))
    can_fit = F.min(sample_evs).over(state_window) < F.max(sample_evs).over(
        state_window
    )
    slope = when(can_fit, regr_slope(log_ports, log_evs).over(state_window))
    expected = exp(
        regr_intercept(log_ports, log_evs).over(state_window) + slope * log_evs
    )
    return county_totals.withColumns(
        {"slope": slope, "expected_ports": expected}
    ).withColumn("supply_ratio", try_divide("ports_total", "expected_ports"))


def allocate_budget(
    county_totals: DataFrame,
    lots: int = DEFAULT_LOT_COUNT,
    lot_size: int | None = None,
    weights: SitingWeights = SitingWeights(),
) -> DataFrame:
    """Greedily allocate each lot of new ports to the county with the highest current score.

    ``county_totals`` is the output of ``get_counties_with_evs``. ``lot_size`` defaults to 0.1%
    of the existing ports. Each lot changes the scaling for the next, so allocation runs
    sequentially on the driver, using the county totals aggregated by Spark.
    """
    rows = sorted(
        collect_small(
            county_totals.select("county", "ev_count", "ports_total"), "counties"
        )
    )
    evs = np.array([row.ev_count for row in rows], dtype=np.int64)
    ports = np.array([row.ports_total for row in rows], dtype=np.int64)
    if lot_size is None:
        lot_size = max(1, (int(ports.sum()) + 999) // 1000)
    allocations = []
    for round_no in range(1, lots + 1) if rows else ():
        scores = weights.score(
            1 - _min_max_scale(ports / evs * 1000), _min_max_scale(evs)
        )
        best_idx = int(scores.argmax())
        ports[best_idx] += lot_size
        allocations.append(
            (
                round_no,
                rows[best_idx].county,
                scores[best_idx],
                lot_size,
                ports[best_idx],
            )
        )
    return create_local_dataframe(
        county_totals.sparkSession, allocations, ALLOCATION_SCHEMA
    )


def select_upgrade_sites(
    stations: DataFrame,
    top_counties: DataFrame,
    crosswalk: DataFrame,
    counties: DataFrame,
    sites_per_county: int = 20,
) -> DataFrame:
    """Return the largest upgrade candidates in each of the ranked ``top_counties``."""
    county_ranks = (
        _with_official_name(top_counties, counties)
        .groupBy("county")
        .agg(F.min("rank").alias("county_rank"))
    )
    zip_lookup = (
        join_crosswalk_to_counties(crosswalk, counties)
        .join(county_ranks, "county")
        .drop("county_fips")
    )
    site_cols = ["id", "station_name", "zip"]
    candidates = (
        stations.filter(is_upgrade_candidate())
        .select(*site_cols, col(LEVEL2).alias("level2_ports"))
        .join(broadcast_if_small(zip_lookup), "zip")
        .distinct()
    )
    order_by = [desc("level2_ports"), *ascending(*site_cols)]
    return get_top_n_per_group(
        candidates, ["county"], order_by, sites_per_county, "site_rank"
    ).select("county", "county_rank", "site_rank", *site_cols, "level2_ports")


def _with_official_name(df: DataFrame, counties: DataFrame) -> DataFrame:
    keyed = df.withColumn("name_key", name_key(col("county"))).drop("county")
    return keyed.join(get_county_names(counties), "name_key")


def _min_max_scale(values: np.ndarray) -> np.ndarray:
    return (values - values.min()) / (np.ptp(values) or 1)
