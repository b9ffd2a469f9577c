"""Data quality checks on the station export: invalid values, column profiles and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    rint,
    stack,
    struct,
    when,
)

from chargegap.functions.metrics import station_ports
from chargegap.functions.numbers import is_number, ratio_or_null
from chargegap.functions.text import null_if_missing
from chargegap.operators.cleaning import is_mappable
from chargegap.operators.lookups import create_local_dataframe
from chargegap.schemas import DCFC, LEVEL2, LONG, STATION_COLUMNS, TEXT, table

_COORDINATES = ("latitude", "longitude")


def find_invalid_values(raw: DataFrame) -> DataFrame:
    """Return one row per invalid coordinate or port count.

    These are the values that cleaning drops, sets to zero, truncates or leaves negative.
    """
    errors = {name: _classify_coordinate_error(col(name)) for name in _COORDINATES}
    errors |= {name: _classify_count_error(col(name)) for name in (DCFC, LEVEL2)}
    stack_args = [arg for name in errors for arg in (lit(name), name, f"{name}_fault")]
    row_dropped = coalesce(*[f"{name}_fault" for name in _COORDINATES]).isNotNull()
    return (
        raw.withColumns({f"{name}_fault": error for name, error in errors.items()})
        .select(
            "id",
            stack(lit(len(errors)), *stack_args).alias(
                "column_name", "raw_value", "fault"
            ),
            row_dropped.alias("row_dropped"),
        )
        .filter(col("fault").isNotNull())
    )


def find_dropped_rows(raw: DataFrame) -> DataFrame:
    """Return the full raw rows that cleaning drops, with a ``reason`` such as "latitude missing"."""
    reasons = [
        concat(lit(f"{name} "), _classify_coordinate_error(col(name)))
        for name in _COORDINATES
    ]
    return raw.filter(~is_mappable()).withColumn("reason", concat_ws(", ", *reasons))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each station column: missing and distinct counts, maximum length and mode."""
    value_counts = (
        raw.unpivot([], list(STATION_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
        .withColumn("value", null_if_missing(col("value")))
    )
    # Ensure every column gets a profile row even if the input is empty.
    placeholders = create_local_dataframe(
        raw.sparkSession,
        [(name, None, 0) for name in STATION_COLUMNS],
        table(column_name=TEXT, value=TEXT, rows=LONG),
    )
    value, row_count = col("value"), col("rows")
    non_null_count = when(value.isNotNull(), row_count).otherwise(0)
    return (
        value_counts.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count - non_null_count).alias("missing_rows"),
            count(value).alias("distinct_values"),
            coalesce(F.max(length(value)), lit(0)).cast("long").alias("max_length"),
            F.min(struct(-non_null_count, value))["value"].alias("top_value"),
            F.max(non_null_count).alias("top_rows"),
        )
    )


def measure_duplicate_inflation(stations: DataFrame) -> DataFrame:
    """Compare each region's reported ports with its ports after deduplicating by station id.

    Each row with a null id counts as a separate station.
    """
    has_id = col("id").isNotNull()
    row_count, ports = count("*"), station_ports()
    has_conflict = (F.min(LEVEL2) < F.max(LEVEL2)) | (F.min(DCFC) < F.max(DCFC))
    per_id_aggs = {
        "station_rows": row_count,
        "stations": when(has_id, 1).otherwise(row_count),
        "conflicting_stations": (has_id & has_conflict).cast("long"),
        "ports_reported": F.sum(ports),
        "ports_once": when(has_id, F.max(ports)).otherwise(F.sum(ports)),
    }
    return (
        stations.groupBy("region", "id")
        .agg(*[agg_expr.alias(name) for name, agg_expr in per_id_aggs.items()])
        .groupBy("region")
        .agg(*[F.sum(name).alias(name) for name in per_id_aggs])
        .withColumn(
            "inflation", ratio_or_null(col("ports_reported"), col("ports_once"))
        )
    )


def _classify_coordinate_error(text: Column) -> Column:
    return (
        when(is_number(text), None)
        .when(null_if_missing(text).isNull(), "missing")
        .otherwise("unreadable")
    )


def _classify_count_error(text: Column) -> Column:
    number = text.try_cast("double")
    return (
        when(null_if_missing(text).isNull(), None)
        .when(~is_number(text), "unreadable")
        .when(number < 0, "negative")
        .when(number != rint(number), "fraction")
    )
