"""Maintain the latest EV count per county and recompute the siting scores from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chargegap import schemas
from chargegap.functions.metrics import SitingWeights
from chargegap.functions.numbers import parse_whole_number
from chargegap.functions.text import name_key
from chargegap.operators import geography, siting
from chargegap.operators.ranking import get_latest_per_key
from chargegap.plans.publishing import WriteResult, publish
from chargegap.plans.reports import build_siting_tables
from chargegap.sources import filesystem, scratch, tables
from chargegap.sources.versioned import VersionedTable

DEMAND_SCHEMA = schemas.table(
    county=schemas.TEXT, ev_count=schemas.LONG, release_date=schemas.DATE
)


def refresh_demand(
    spark: SparkSession,
    releases: str,
    stations: str,
    crosswalk: str,
    counties: str,
    output: str,
    weights: SitingWeights = SitingWeights(),
) -> dict[str, WriteResult]:
    """Upsert EV count releases into the demand table and recompute the county scores."""
    releases_df = tables.read_table(
        spark, releases, schemas.EV_COUNT_HISTORY, loose_header=True
    )
    counties_df = tables.read_table(spark, counties, schemas.COUNTIES)
    supply = geography.compute_county_supply(
        tables.read_clean_stations(spark, stations, schemas.SUPPLY_INPUT_COLUMNS),
        tables.read_table(spark, crosswalk, schemas.ZIP_CROSSWALK),
        counties_df,
    )
    return publish_scores(
        supply, merge_releases(releases_df, counties_df, output), output, weights
    )


def merge_releases(releases: DataFrame, counties: DataFrame, output: str) -> DataFrame:
    """Upsert releases into the ``demand`` table in the output folder and return the stored table.

    Each county keeps its latest valid count, with ties within a release going to the highest, so
    merges are idempotent and order-independent. Rows with an unknown county or an unparseable
    count are written to ``rejected_demand.parquet``, partitioned by release date.
    """
    county_names = geography.get_county_names(counties).withColumnRenamed(
        "county", "official_name"
    )
    ev_count = parse_whole_number(col("ev_count"))
    rejection_reason = when(col("official_name").isNull(), "unknown county").when(
        ev_count.isNull(), "unreadable count"
    )
    validated_df = releases.join(
        county_names, name_key(col("county")) == col("name_key"), "left"
    ).withColumn("reason", rejection_reason)
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *releases.columns, "reason"
    )
    tables.replace_partitions(
        rejected_df, filesystem.child(output, "rejected_demand.parquet"), "release_date"
    )

    accepted_df = validated_df.filter("reason IS NULL").select(
        col("official_name").alias("county"), ev_count.alias("ev_count"), "release_date"
    )
    demand = VersionedTable(
        releases.sparkSession, filesystem.child(output, "demand"), DEMAND_SCHEMA
    )
    combined_df = demand.read().unionByName(accepted_df)
    merged_df = get_latest_per_key(
        combined_df, ["county"], ["release_date", "ev_count"]
    )
    return demand.replace(merged_df, demand.next_version())


def publish_scores(
    supply: DataFrame,
    demand: DataFrame,
    output: str,
    weights: SitingWeights = SitingWeights(),
) -> dict[str, WriteResult]:
    """Compute the siting scores and overwrite the score and top counties tables."""
    scores = scratch.checkpoint(siting.compute_siting_scores(supply, demand, weights))
    return publish(build_siting_tables(scores), output)
