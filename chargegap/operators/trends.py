"""County and region totals over snapshots and crosswalk editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lag, lit, when

from chargegap.functions.instants import days_between, utc_date
from chargegap.functions.metrics import SitingWeights, station_ports
from chargegap.functions.numbers import ratio_or_null
from chargegap.operators import geography, periods, siting
from chargegap.operators.lookups import broadcast_if_small
from chargegap.operators.ranking import rank_within_groups
from chargegap.schemas import PORT_TOTALS, SITING_SCORES
from chargegap.sources import scratch


def compute_county_supply_trend(
    listings: DataFrame, crosswalk: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute each county's ports per snapshot in ``listings``, with period-over-period changes."""
    totals = scratch.checkpoint(geography.zip_totals(listings, "snapshot_id"))
    supply = geography.compute_supply_from_zips(
        totals, crosswalk, counties, ["snapshot_id"]
    )
    county_window = Window.partitionBy("county").orderBy("snapshot_id")
    ports = col("ports_total")
    dcfc_ports = col("dcfc_ports")
    previous_ports = lag(ports).over(county_window)
    changes = {
        "ports_change": ports - previous_ports,
        "dcfc_change": dcfc_ports - lag(dcfc_ports).over(county_window),
        "growth": ratio_or_null(ports - previous_ports, previous_ports),
    }
    return (
        periods.cross_join_periods(
            counties.select("county").distinct(), totals, "snapshot_id"
        )
        .join(supply, ["snapshot_id", "county"], "left")
        .fillna(0, PORT_TOTALS.names)
        .withColumns(changes)
    )


def compute_siting_history(
    listings: DataFrame,
    snapshots: DataFrame,
    crosswalk_history: DataFrame,
    ev_count_history: DataFrame,
    counties: DataFrame,
    weights: SitingWeights = SitingWeights(),
) -> DataFrame:
    """Compute each snapshot's siting ranking from the crosswalk and EV counts as of its UTC date."""
    totals = scratch.checkpoint(geography.zip_totals(listings, "snapshot_id"))
    snapshot_dates = snapshots.join(totals, "snapshot_id", "left_semi").select(
        "snapshot_id", utc_date(col("taken_at")).alias("day")
    )
    snapshot_dates = periods.join_publications_as_of(
        snapshot_dates, crosswalk_history, "edition_date"
    )
    snapshot_dates = periods.join_publications_as_of(
        snapshot_dates, ev_count_history, "release_date"
    )
    source_versions = broadcast_if_small(snapshot_dates.drop("day"))
    supply = geography.compute_supply_from_zips(
        totals.join(source_versions, "snapshot_id"),
        crosswalk_history,
        counties,
        ["snapshot_id", "edition_date"],
    )
    demand = siting.filter_demand_to_known_counties(ev_count_history, counties).join(
        source_versions, "release_date"
    )
    scores = siting.compute_siting_scores(supply, demand, weights, ["snapshot_id"])
    return rank_within_groups(scores, ["snapshot_id"], siting.siting_order()).select(
        "snapshot_id", "rank", *SITING_SCORES.names, "edition_date", "release_date"
    )


def compute_edition_impact(
    stations: DataFrame, crosswalk_history: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute each county's total, gained and lost ports under each crosswalk edition.

    The stations are held constant, so gains and losses come from the crosswalk alone.
    """
    editions = broadcast_if_small(
        periods.get_adjacent_periods(crosswalk_history, "edition_date")
    )
    # Each ZIP-county mapping emits +1 in its edition and -1 in the next; the sum is the net change.
    delta_rows = expr("stack(2, edition_date, 1, 1, next_period, 0, -1)")
    weights = (
        geography.join_crosswalk_to_counties(crosswalk_history, counties)
        .join(editions, "edition_date")
        .select("zip", "county", delta_rows.alias("edition_date", "weight", "rise"))
        .groupBy("edition_date", "zip", "county")
        .agg(F.sum("weight").alias("weight"), F.sum("rise").alias("rise"))
    )
    ports = col("ports_total")
    weight_delta = col("rise")
    zero = lit(0)
    port_changes = (
        weights.join(geography.zip_totals(stations), "zip")
        .groupBy("edition_date", "county")
        .agg(
            F.sum(ports * col("weight")).alias("ports_total"),
            F.sum(ports * greatest(weight_delta, zero)).alias("ports_gained"),
            F.sum(ports * greatest(-weight_delta, zero)).alias("ports_lost"),
        )
    )
    has_previous_edition = col("previous_period").isNotNull()
    return (
        periods.cross_join_periods(
            counties.select("county").distinct(), editions, "edition_date"
        )
        .join(editions, "edition_date")
        .join(port_changes, ["edition_date", "county"], "left")
        .fillna(0)
        .select(
            "edition_date",
            "county",
            "ports_total",
            when(has_previous_edition, col("ports_gained")).alias("ports_gained"),
            when(has_previous_edition, col("ports_lost")).alias("ports_lost"),
        )
    )


def forecast_region_ports(
    listings: DataFrame, snapshots: DataFrame, days_ahead: int = 90
) -> DataFrame:
    """Fit a least-squares trend to each region's ports and extrapolate it by ``days_ahead``.

    All regions share the snapshot times, so slope and forecast are weighted sums of a region's
    totals with weights that depend on the snapshot alone. A snapshot in which the region has no
    stations contributes nothing to these sums, so the series does not need to be zero-filled.
    """
    totals = scratch.checkpoint(
        listings.groupBy("snapshot_id", "region").agg(
            F.sum(station_ports()).alias("ports")
        )
    )
    weights = _compute_trend_weights(
        snapshots.join(totals, "snapshot_id", "left_semi"), days_ahead
    )
    ports = col("ports")
    return (
        totals.join(broadcast_if_small(weights), "snapshot_id")
        .groupBy("region")
        .agg(
            F.sum(when(col("is_latest"), ports).otherwise(0)).alias("latest_ports"),
            F.round(F.sum(ports * col("slope_weight")), 6).alias("ports_per_day"),
            F.round(F.sum(ports * col("forecast_weight")), 6).alias("forecast_ports"),
        )
    )


def _compute_trend_weights(snapshots: DataFrame, days_ahead: int) -> DataFrame:
    global_window = Window.partitionBy()
    day = col("day")
    slope_weight = ratio_or_null(day, F.sum(day * day).over(global_window))
    horizon = F.max(day).over(global_window) + days_ahead
    return (
        snapshots.withColumn(
            "day", days_between(F.min("taken_at").over(global_window), col("taken_at"))
        )
        .withColumn("day", day - avg(day).over(global_window))
        .select(
            "snapshot_id",
            (col("snapshot_id") == F.max("snapshot_id").over(global_window)).alias(
                "is_latest"
            ),
            slope_weight.alias("slope_weight"),
            (1 / count("*").over(global_window) + slope_weight * horizon).alias(
                "forecast_weight"
            ),
        )
    )
