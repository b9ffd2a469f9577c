"""Repairs for station records with malformed ZIP codes or invalid coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    lpad,
    regexp_extract,
    struct,
    translate,
    when,
)

from chargegap.functions.geo import BoundingBox
from chargegap.functions.numbers import parse_number
from chargegap.functions.text import strip
from chargegap.operators import geography

# Up to five digits, with an optional ZIP+4 extension or a ".0" suffix from a spreadsheet export.
_FIVE_DIGIT_CODE = r"\A(\d{5}(?=[- ]?\d{4}\z)|\d{3,5}(?=(?:\.0+)?\z))"


def normalize_five_digit_code(text: Column) -> Column:
    """Normalize a ZIP or county FIPS code to five zero-padded digits; other text is unchanged."""
    digits = regexp_extract(strip(text), _FIVE_DIGIT_CODE, 1)
    return when(digits != "", lpad(digits, 5, "0")).otherwise(text)


def zip_repair_gain(
    stations: DataFrame, crosswalk: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute each county's ports matched by exact ZIP and those recovered by normalizing codes.

    Only stations that currently match no county are repaired. They count once in each county of
    their normalized ZIP, looked up in a crosswalk whose codes are also normalized.
    """
    zip_code = col("zip")
    fips = col("county_fips")
    exact_lookup = geography.join_crosswalk_to_counties(crosswalk, counties).select(
        "zip", "county"
    )
    normalized_lookup = geography.join_crosswalk_to_counties(
        crosswalk.withColumn("county_fips", normalize_five_digit_code(fips)),
        counties.withColumn("county_fips", normalize_five_digit_code(fips)),
    ).select(
        normalize_five_digit_code(zip_code).alias("lost_zip"),
        col("county").alias("found_in"),
    )

    def sum_where(col_name: str, recovered: bool) -> Column:
        return F.sum(
            when(col("found_in").isNotNull() == recovered, col(col_name)).otherwise(0)
        )

    return (
        geography.zip_totals(stations)
        .join(exact_lookup, "zip", "left")
        .withColumn(
            "lost_zip",
            when(col("county").isNull(), normalize_five_digit_code(zip_code)),
        )
        .join(normalized_lookup.distinct(), "lost_zip", "left")
        .groupBy(coalesce("county", "found_in").alias("county"))
        .agg(
            sum_where("ports_total", recovered=False).alias("ports_total"),
            sum_where("station_rows", recovered=True).alias("recovered_rows"),
            sum_where("ports_total", recovered=True).alias("recovered_ports"),
        )
        .filter(col("county").isNotNull())
    )


def propose_coordinate_repairs(
    raw: DataFrame, bbox: BoundingBox = BoundingBox()
) -> DataFrame:
    """Propose a position and ``repair`` for each raw row with invalid or out-of-bounds coordinates.

    The first repair that falls inside the bounding box is used: 'notation' (decimal comma or
    degree sign), 'swapped', 'sign' (of the longitude), then 'zip_centre', the centroid of the
    in-bounds rows with the same ZIP. If none does, the repair is 'none' and the position is null.
    """
    raw_points = raw.selectExpr(
        "id", "zip", "latitude AS raw_latitude", "longitude AS raw_longitude"
    )
    raw_coords = [col("raw_latitude"), col("raw_longitude")]
    parsed_coords = [parse_number(text) for text in raw_coords]
    in_bounds = bbox.holds(*parsed_coords).eqNullSafe(True)
    zip_centroids = (
        raw_points.filter(in_bounds)
        .groupBy("zip")
        .agg(*map(avg, parsed_coords))
        .toDF("zip", "centre_north", "centre_east")
    )
    lat, lon = col("north"), col("east")
    candidates = {
        "notation": (lat, lon),
        "swapped": (lon, lat),
        "sign": (lat, -lon),
        "zip_centre": (col("centre_north"), col("centre_east")),
    }
    valid_candidates = [
        when(
            bbox.holds(y, x),
            struct(
                y.alias("latitude"), x.alias("longitude"), lit(repair).alias("repair")
            ),
        )
        for repair, (y, x) in candidates.items()
    ]
    normalized_coords = [
        parse_number(translate(text, ",°", ".")) for text in raw_coords
    ]
    return (
        raw_points.filter(~in_bounds)
        .withColumns(dict(zip(("north", "east"), normalized_coords)))
        .join(zip_centroids, "zip", "left")
        .withColumn("best", coalesce(*valid_candidates))
        .select("id", *raw_coords, "best.*")
        .fillna("none", ["repair"])
    )
