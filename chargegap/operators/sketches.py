"""Fixed-size sketches that avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from chargegap.functions.text import network_key
from chargegap.operators.history import filter_records_with_id
from chargegap.operators.lookups import broadcast_if_small

DOMINANCE_COLUMNS = ("id", "station_name", "city", "zip", "latitude", "station_phone")


def build_station_sketches(records: DataFrame, precision: int = 14) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of station ids per network and snapshot.

    At the default precision a sketch takes up to 16 KB and has a standard error under 1%.
    """
    network = network_key(col("ev_network")).alias("network")
    return (
        filter_records_with_id(records)
        .groupBy(network, "snapshot_id")
        .agg(
            count("*").alias("station_rows"),
            hll_sketch_agg("id", precision).alias("sketch"),
        )
    )


def estimate_distinct_stations(
    sketches: DataFrame, snapshot_ids: Sequence[int] | None = None
) -> DataFrame:
    """Estimate distinct stations per network across ``snapshot_ids`` (default: all snapshots)."""
    if snapshot_ids is not None:
        sketches = sketches.filter(col("snapshot_id").isin(list(snapshot_ids)))
    return sketches.groupBy("network").agg(
        F.sum("station_rows").alias("station_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("stations"),
    )


def estimate_station_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per network and snapshot; a null snapshot is the network rollup."""
    per_snapshot = sketches.withColumn("stations", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )
    return per_snapshot.unionByName(
        estimate_distinct_stations(sketches), allowMissingColumns=True
    )


def find_dominant_values(
    raw: DataFrame, columns: Sequence[str] = DOMINANCE_COLUMNS, min_share: float = 0.002
) -> DataFrame:
    """Find each column's heavy hitters: values that occur in at least ``min_share`` of all rows.

    A frequent-items sketch returns at most ``2 / min_share`` candidates per column, with no false
    negatives. A second pass counts the candidates and groups all other values into one bucket.
    """
    col_names = list(columns)
    candidates = (
        raw.freqItems(col_names, min_share / 2)
        .toDF(*col_names)
        .unpivot([], col_names, "column_name", "values")
        .select("column_name", explode("values").alias("value"))
        .withColumn("raw_value", col("value"))
    )
    row_count = col("estimated_rows")
    return (
        raw.unpivot([], col_names, "column_name", "value")
        .join(broadcast_if_small(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "share",
            row_count / F.sum(row_count).over(Window.partitionBy("column_name")),
        )
        .filter(col("raw_value").isNotNull() & (col("share") >= min_share))
        .drop("share")
    )
