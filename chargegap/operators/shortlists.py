"""Shortlists of counties, regions and stations with notably high or low port counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from chargegap.functions.metrics import station_ports
from chargegap.operators.ranking import ascending, sort_with_salt, get_top_n
from chargegap.schemas import DCFC, LEVEL2, SITE_COLUMNS


@dataclass(frozen=True)
class Thresholds:
    """Filter thresholds for the opportunity lists and the row limit for top-station lists."""

    min_level2_ports: int = 8
    min_region_ports: int = 50
    max_dcfc_share: float = 0.20
    list_length: int = 200


def find_county_extremes(summary: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """Return the top and bottom counties by ports, and by DCFC share among those with ports."""
    with_ports = summary.filter(col("ports_total") > 0)
    tie_breakers = ascending("county")
    return {
        "top_ports": get_top_n(summary, [desc("ports_total"), *tie_breakers], n),
        "bottom_ports": get_top_n(summary, [asc("ports_total"), *tie_breakers], n),
        "top_share": get_top_n(with_ports, [desc("dcfc_share"), *tie_breakers], n),
        "bottom_share": get_top_n(with_ports, [asc("dcfc_share"), *tie_breakers], n),
    }


def find_regions_without_dcfc(summary: DataFrame) -> DataFrame:
    """Return regions with no DCFC ports, sorted by Level 2 ports descending."""
    without_dcfc = summary.filter(col("dcfc_ports") == 0)
    return without_dcfc.orderBy(desc("level2_ports"), *ascending("region"))


def find_regions_with_low_dcfc_share(
    summary: DataFrame,
    min_ports: int = Thresholds.min_region_ports,
    max_share: float = Thresholds.max_dcfc_share,
) -> DataFrame:
    """Return regions with many ports but a low, nonzero DCFC share, lowest rounded share first."""
    share = col("dcfc_share")
    is_underserved = (
        (col("ports_total") >= min_ports) & (share > 0) & (share <= max_share)
    )
    return summary.filter(is_underserved).orderBy(
        share, desc("ports_total"), *ascending("region")
    )


def is_upgrade_candidate(min_level2_ports: int = Thresholds.min_level2_ports) -> Column:
    """Return a predicate for clean stations with at least ``min_level2_ports`` and no DCFC ports."""
    return (col(DCFC) == 0) & (col(LEVEL2) >= min_level2_ports)


def stations_level2_only(
    stations: DataFrame, min_level2_ports: int = Thresholds.min_level2_ports
) -> DataFrame:
    """Return all upgrade candidates, sorted by Level 2 ports descending."""
    candidates = stations.filter(is_upgrade_candidate(min_level2_ports)).select(
        *SITE_COLUMNS
    )
    # A sort reads its input twice. Shuffling the few candidates first avoids a second source scan.
    return sort_with_salt(
        candidates.hint("rebalance"), [desc(LEVEL2), *ascending(*SITE_COLUMNS)]
    )


def get_top_stations_by_dcfc(
    stations: DataFrame, n: int = Thresholds.list_length
) -> DataFrame:
    """Return the top ``n`` stations by DCFC ports, excluding stations with none."""
    dcfc_stations = stations.filter(col(DCFC) > 0).select(*SITE_COLUMNS)
    return get_top_n(dcfc_stations, [desc(DCFC), *ascending(*SITE_COLUMNS)], n)


def top_stations_by_total_ports(
    stations: DataFrame, n: int = Thresholds.list_length
) -> DataFrame:
    """Return the top ``n`` stations by combined Level 2 and DCFC ports."""
    sites = stations.select(*SITE_COLUMNS, station_ports().alias("total_ports"))
    return get_top_n(sites, [desc("total_ports"), *ascending(*SITE_COLUMNS)], n)


def build_opportunity_lists(
    stations: DataFrame,
    region_summary: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> dict[str, DataFrame]:
    """Build the five shortlists of fast-charging gaps and likely hubs, keyed by list name."""
    return {
        "regions_without_dcfc": find_regions_without_dcfc(region_summary),
        "regions_low_dcfc_share": find_regions_with_low_dcfc_share(
            region_summary, thresholds.min_region_ports, thresholds.max_dcfc_share
        ),
        "stations_level2_only": stations_level2_only(
            stations, thresholds.min_level2_ports
        ),
        "top_stations_by_dcfc": get_top_stations_by_dcfc(
            stations, thresholds.list_length
        ),
        "top_stations_by_total_ports": top_stations_by_total_ports(
            stations, thresholds.list_length
        ),
    }
