"""Clustering of co-located stations that the feed lists separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from chargegap.functions.metrics import BusyWeights, sum_ports
from chargegap.operators.components import assign_node_ids, find_connected_components
from chargegap.operators.proximity import build_proximity_edges


def cluster_colocated_stations(
    points: DataFrame, radius_m: float = 30.0, weights: BusyWeights = BusyWeights()
) -> DataFrame:
    """Cluster distinct stations into sites, one per connected component of the radius graph.

    Each site takes the coordinates of its southernmost station and is scored on all its ports.
    """
    nodes = assign_node_ids(
        points.distinct()
        .groupBy("latitude", "longitude")
        .agg(count("*").alias("stations"), *sum_ports())
    )
    sum_cols = ("stations", "level2_ports", "dcfc_ports")
    return (
        find_connected_components(nodes, build_proximity_edges(nodes, radius_m / 1000))
        .groupBy("component")
        .agg(
            F.min(struct("latitude", "longitude")).alias("anchor"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .select("anchor.*", *sum_cols)
        .withColumn(
            "likely_busy_score", weights.score(col("level2_ports"), col("dcfc_ports"))
        )
    )
