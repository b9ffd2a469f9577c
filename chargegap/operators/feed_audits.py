"""Data quality audits for paginated downloads: completeness, duplicate pages and schema drift.

Pages are parsed map-side so that only the fields an audit needs are shuffled, never the bodies.
Rows that share a ``page_id`` are duplicates and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    posexplode_outer,
    sha2,
    to_json,
    when,
)

from chargegap.functions import json_text
from chargegap.sources import feed, scratch

PULL_KEYS = ("snapshot_id", "pull_id")


def audit_completeness(pages: DataFrame) -> DataFrame:
    """Return page, record and distinct id counts, the declared total and a status per download."""
    station_id = col("id")
    record_count = col("records")
    is_first_in_page = coalesce("place", lit(0)) == 0
    count_exprs = {
        "pages": count_if(is_first_in_page),
        "bad_pages": count_if("unreadable"),
        "records": count(station_id),
    }
    counts_per_id = (
        feed.page_station_ids(pages.select(*PULL_KEYS, "page_id", "body"))
        .distinct()
        .withColumn("unreadable", col("ids").isNull())
        .select("*", posexplode_outer("ids").alias("place", "id"))
        .groupBy(*PULL_KEYS, station_id)
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max("declared_total").alias("declared_total"),
        )
    )
    status = (
        when(col("declared_total") == 0, "no_total")
        .when(record_count < col("declared_total"), "short")
        .when(col("distinct_ids") + col("missing_ids") < record_count, "repeated")
        .otherwise("complete")
    )
    return (
        counts_per_id.groupBy(*PULL_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            count_if(station_id != "").alias("distinct_ids"),
            F.sum(when(station_id == "", record_count).otherwise(0)).alias(
                "missing_ids"
            ),
            coalesce(F.max("declared_total"), lit(0)).alias("declared_total"),
        )
        .withColumn("status", status)
    )


def find_replayed_pages(pages: DataFrame) -> DataFrame:
    """Find pages that list the same ids in the same order as an earlier page of their download.

    ``kind`` distinguishes a retry of the same offset from a server that ignores the offset.
    """
    content_keys = [*PULL_KEYS, "digest", "records"]
    digests = scratch.checkpoint(
        feed.page_station_ids(pages)
        .select(
            *PULL_KEYS,
            "page_id",
            "page_offset",
            sha2(to_json("ids"), 256).alias("digest"),
            array_size("ids").cast("long").alias("records"),
        )
        .distinct()
    )
    first_pages = digests.groupBy(*content_keys).agg(
        count("*").alias("pages"),
        F.min("page_id").alias("first_page_id"),
        min_by("page_offset", "page_id").alias("first_offset"),
    )
    replayed = scratch.store(
        first_pages.filter("pages > 1 AND records > 0"), "replayed-pages"
    )
    is_retry = col("page_offset") == col("first_offset")
    return (
        digests.join(replayed, content_keys)
        .filter(col("page_id") > col("first_page_id"))
        .withColumn("kind", when(is_retry, "retry").otherwise("offset_ignored"))
        .select("page_id", *PULL_KEYS, "first_page_id", "records", "kind")
    )


def audit_field_drift(pages: DataFrame) -> DataFrame:
    """Count station objects by snapshot, top-level field and JSON type."""
    items = json_text.marked_objects(col("body"), "fuel_stations")
    field_keys = ["snapshot_id", "field_name", "json_type"]
    counts_per_page = (
        pages.select("snapshot_id", "page_id", explode(items).alias("item"))
        .select("snapshot_id", "page_id", inline(json_text.member_types(col("item"))))
        .groupBy("page_id", *field_keys)
        .agg(count("*").alias("in_all_copies"))
    )
    copy_counts = pages.groupBy("page_id").agg(count("*").alias("copies"))
    return (
        counts_per_page.join(copy_counts, "page_id")
        .groupBy(*field_keys)
        .agg(F.sum(F.expr("in_all_copies div copies")).alias("objects"))
        .withColumn("expected", col("field_name").isin(*feed.FEED_FIELDS))
    )
