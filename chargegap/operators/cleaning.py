"""Clean raw text records into typed stations with coordinates, and expand stations into ports."""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    nullif,
    sequence,
    stack,
)

from chargegap.functions import text
from chargegap.functions.numbers import is_number, parse_count
from chargegap.schemas import DCFC, LEVEL2, STATION_COLUMNS, require_columns

LEVEL2_LABEL = "Level2"
DCFC_LABEL = "DCFC"

_PORT_PLACE_COLUMNS = ("ev_network", "county", "city", "state", "latitude", "longitude")
_PORTS_PER_CHUNK = 65_536


@cache
def is_mappable() -> Column:
    """Check whether a raw record has a numeric latitude and longitude."""
    return is_number(col("latitude")) & is_number(col("longitude"))


def clean_stations(raw_stations: DataFrame) -> DataFrame:
    """Cast and normalise raw records, drop those without coordinates, and add ``region``.

    Missing-value markers become null, unparseable port counts 0, and place names title case. The
    region is the county, falling back to the city. Duplicates are kept, and columns other
    than the 17 station fields pass through. No shuffle is involved.
    """
    require_columns(raw_stations, STATION_COLUMNS, "the raw stations")
    return normalize_columns(raw_stations.filter(is_mappable()))


def normalize_columns(raw_stations: DataFrame) -> DataFrame:
    """Apply the column transformations of ``clean_stations`` without its coordinate filter."""
    return reduce(
        lambda df, step: df.withColumns(step),
        _build_normalization_steps(),
        raw_stations,
    )


def expand_ports(stations: DataFrame) -> DataFrame:
    """Explode stations into one row per physical port; a count of 0 or less produces no rows.

    Counts are exploded within their input partition. Only extremely large counts are split into
    chunks and repartitioned across tasks to avoid skew.
    """
    levels = stack(lit(2), lit(LEVEL2_LABEL), LEVEL2, lit(DCFC_LABEL), DCFC)
    columns = ["id", *_PORT_PLACE_COLUMNS, levels.alias("label", "ports")]
    chunk_size = lit(_PORTS_PER_CHUNK)
    ports = col("ports")
    overflow_chunks = (
        stations.filter((col(LEVEL2) > chunk_size) | (col(DCFC) > chunk_size))
        .select(columns)
        .filter(ports > chunk_size)
        .withColumn("ports", explode(sequence(ports - chunk_size, lit(1), -chunk_size)))
        .repartition(
            stations.sparkSession.sparkContext.defaultParallelism, "id", "ports"
        )
    )
    return (
        stations.select(columns)
        .filter(ports > 0)
        .unionByName(overflow_chunks)
        .withColumn(
            "level",
            explode(array_repeat("label", least(ports, chunk_size).cast("int"))),
        )
        .select(col("id").alias("station_id"), "level", *_PORT_PLACE_COLUMNS)
    )


@cache
def _build_normalization_steps() -> list[dict[str, Column]]:
    """Build the ordered column transformations; cached because every job uses them."""
    empty_string = lit("")
    cleaned_columns = {
        name: text.null_if_missing(col(name)) for name in STATION_COLUMNS
    }
    typed_columns = cleaned_columns | {
        "city": text.normalise_city_name(cleaned_columns["city"]),
        "county": text.normalise_county_name(cleaned_columns["county"]),
        "latitude": col("latitude").try_cast("double"),
        "longitude": col("longitude").try_cast("double"),
        DCFC: parse_count(col(DCFC)),
        LEVEL2: parse_count(col(LEVEL2)),
        "ev_connector_types": coalesce(
            cleaned_columns["ev_connector_types"], empty_string
        ),
    }
    place_columns = {
        name: nullif(col(name), empty_string) for name in ("city", "county")
    }
    return [typed_columns, place_columns, {"region": coalesce("county", "city")}]
