"""Assignment of stations to counties using the ZIP-to-county crosswalk.

ZIPs and county codes are joined as exact strings. Totals are pre-aggregated by ZIP before the
crosswalk join, so a heavily skewed ZIP reaches the join as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    lit,
    sort_array,
    when,
)

from chargegap.functions.metrics import sum_ports, sum_port_subtotals
from chargegap.functions.numbers import ratio_or_zero
from chargegap.functions.text import name_key, network_key


def get_county_names(counties: DataFrame) -> DataFrame:
    """Return the canonical ``county`` name for each ``name_key``."""
    grouped = counties.groupBy(name_key(col("county")).alias("name_key"))
    return grouped.agg(F.min("county").alias("county"))


def join_crosswalk_to_counties(crosswalk: DataFrame, counties: DataFrame) -> DataFrame:
    """Inner join the crosswalk to counties to add the county name, keeping duplicates."""
    return crosswalk.join(counties, "county_fips")


def get_counties_per_zip(crosswalk: DataFrame, counties: DataFrame) -> DataFrame:
    """Return a sorted array of distinct ``counties`` for each ZIP that maps to a known county."""
    county_names = sort_array(collect_set("county")).alias("counties")
    return (
        join_crosswalk_to_counties(crosswalk, counties).groupBy("zip").agg(county_names)
    )


def zip_totals(stations: DataFrame, *keys: str) -> DataFrame:
    """Count station rows and sum ports by ZIP and any additional ``keys``."""
    return stations.groupBy("zip", *keys).agg(
        count("*").alias("station_rows"), *sum_ports()
    )


def assign_counties_by_zip(
    stations: DataFrame, crosswalk: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return one row per station and matching crosswalk row, overwriting the station's county.

    Unmatched stations are kept with a null county. While both lookups are under Spark's
    broadcast threshold no station is shuffled; above it, adaptive execution splits skewed ZIPs.
    """
    return (
        stations.drop("county")
        .join(crosswalk.select("zip", "county_fips"), "zip", "left")
        .join(counties.select("county_fips", "county"), "county_fips", "left")
        .drop("county_fips")
    )


def compute_county_supply(
    stations: DataFrame,
    crosswalk: DataFrame,
    counties: DataFrame,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Sum ports by county and any additional station columns in ``group_by``.

    A station counts in full for every crosswalk row of its ZIP and is dropped if there is none,
    so county totals may not add up to the state total. The feed's own county label is ignored.
    """
    return compute_supply_from_zips(
        zip_totals(stations, *group_by), crosswalk, counties, group_by
    )


def compute_supply_from_zips(
    totals: DataFrame,
    crosswalk: DataFrame,
    counties: DataFrame,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Roll up ZIP totals by county; ``group_by`` columns in the crosswalk are also join keys."""
    join_keys = ["zip", *[name for name in group_by if name in crosswalk.columns]]
    joined = totals.join(crosswalk, join_keys).join(counties, "county_fips")
    return joined.groupBy(*group_by, "county").agg(*sum_port_subtotals())


def apportion_supply(
    stations: DataFrame, crosswalk: DataFrame, counties: DataFrame
) -> DataFrame:
    """Allocate ports to counties so that every port counts exactly once.

    A station is assigned to the feed's county if that county is known. Otherwise it is split
    equally among the counties of its ZIP, falling back to a null county if there are none.
    """
    feed_counties = when(col("county").isNotNull(), array("county"))
    num_shares = coalesce(array_size("counties"), lit(1))
    # Sum integers first and divide last so that rounding error does not grow with the table.
    return (
        zip_totals(stations, "county")
        .withColumn("name_key", name_key(col("county")))
        .drop("county")
        .join(get_county_names(counties), "name_key", "left")
        .join(get_counties_per_zip(crosswalk, counties), "zip", "left")
        .withColumn("counties", coalesce(feed_counties, "counties"))
        .withColumn("county", explode_outer("counties"))
        .groupBy("county", num_shares.alias("shares"))
        .agg(*sum_port_subtotals())
        .groupBy("county")
        .agg(*sum_ports(expr("level2_ports / shares"), expr("dcfc_ports / shares")))
    )


def compute_network_shares(
    stations: DataFrame, crosswalk: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute each charging network's share of total and DCFC ports per county."""
    totals = zip_totals(stations, "ev_network").withColumn(
        "network", network_key(col("ev_network"))
    )
    county_window = Window.partitionBy("county")
    total_ports = col("ports_total")
    dcfc_ports = col("dcfc_ports")
    return compute_supply_from_zips(totals, crosswalk, counties, ["network"]).select(
        "county",
        "network",
        total_ports,
        dcfc_ports,
        ratio_or_zero(total_ports, F.sum(total_ports).over(county_window)).alias(
            "share_of_ports"
        ),
        ratio_or_zero(dcfc_ports, F.sum(dcfc_ports).over(county_window)).alias(
            "share_of_dcfc"
        ),
    )
