"""Parse free-text opening hours and compute port availability per hour of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    bool_or,
    ceil,
    col,
    collect_set,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from chargegap.functions import opening_hours
from chargegap.functions.metrics import sum_ports, sum_port_subtotals
from chargegap.functions.opening_hours import HOURS_PER_WEEK
from chargegap.sources import scratch

_ACCESS_HOURS_COLUMN = "access_days_time"


def parse_schedules(stations: DataFrame) -> DataFrame:
    """Parse each distinct opening-hours string into ``access`` and weekly ``open_hours``.

    Access is 'restricted' if the text reserves the station for a specific group, 'public' if it
    gives opening times that parse completely, and 'unknown' otherwise. An hour is open if a time
    range fully covers it and no closure overlaps it; day-specific hours override daily ones. Only
    public stations have open hours.
    """
    text = lower(_ACCESS_HOURS_COLUMN)
    clause = col("clause")
    is_closure = col("closure")
    hour = col("hour")
    start, end = (
        minutes / 60 for minutes in opening_hours.parse_time_range(col("time_range"))
    )
    bounds = {
        "first": when(is_closure, floor(start)).otherwise(ceil(start)),
        "last": when(is_closure, ceil(end)).otherwise(floor(end)) - 1,
    }
    hours = when(col("first") <= col("last"), sequence("first", "last"))
    access = (
        when(col("restricted"), "restricted")
        .when(bool_or(~is_closure), "public")
        .otherwise("unknown")
    )
    is_open = ~is_closure & ~col("restricted")
    is_daily = col("general")
    weekday = col("day") % 7
    hour_entry = struct(is_daily, weekday.alias("weekday"), hour)
    effective_entries = F.filter(
        "stated",
        lambda entry: ~entry.general | ~array_contains("named_days", entry.weekday),
    )
    open_hours = sort_array(array_except(effective_entries["hour"], "closed"))
    return (
        stations.select(_ACCESS_HOURS_COLUMN)
        .distinct()
        .withColumn("restricted", opening_hours.is_restricted(text))
        .withColumn("clause", opening_hours.normalise_hours_text(text))
        .withColumn(
            "clause",
            explode_outer(array_distinct(opening_hours.extract_clauses(clause))),
        )
        .withColumn("closure", opening_hours.is_closure(clause))
        .withColumn("general", opening_hours.applies_to_all_days(clause))
        .withColumn("time_range", explode(opening_hours.extract_time_ranges(clause)))
        .withColumns(bounds)
        .withColumn("day_span", explode(opening_hours.extract_day_spans(clause)))
        .withColumn("day", explode(opening_hours.expand_day_span(col("day_span"))))
        .withColumn("hour", explode_outer(when(clause.isNotNull(), hours)))
        .withColumn("hour", ((col("day") * 24 + hour) % HOURS_PER_WEEK).cast("int"))
        .groupBy(_ACCESS_HOURS_COLUMN, "restricted")
        .agg(
            access.alias("access"),
            collect_set(when(is_open & hour.isNotNull(), hour_entry)).alias("stated"),
            collect_set(when(is_open & ~is_daily, weekday)).alias("named_days"),
            collect_set(when(is_closure, hour)).alias("closed"),
        )
        .select(_ACCESS_HOURS_COLUMN, "access", open_hours.alias("open_hours"))
    )


def compute_hourly_coverage(stations: DataFrame) -> DataFrame:
    """Count ports by public availability for each region and hour of the week.

    Open, closed, restricted and unknown ports add up to the region's ``ports_total`` in every
    hour. ``always_open_ports`` are those open all week. Each distinct string is parsed only once.
    """
    port_subtotals = scratch.checkpoint(
        stations.fillna("", [_ACCESS_HOURS_COLUMN])
        .groupBy("region", _ACCESS_HOURS_COLUMN)
        .agg(*sum_ports())
    )
    hour = col("hour_of_week")
    access = col("access")
    is_open = array_contains("open_hours", hour)

    def sum_ports_if(condition: Column, port_column: str = "ports_total") -> Column:
        return F.sum(when(condition, col(port_column)).otherwise(0))

    return (
        port_subtotals.join(parse_schedules(port_subtotals), _ACCESS_HOURS_COLUMN)
        .groupBy("region", "access", "open_hours")
        .agg(*sum_port_subtotals())
        # Regions have few schedules; repartitioning before the explode avoids a 168x larger shuffle.
        .repartition("region")
        .withColumn("hour_of_week", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .groupBy("region", hour)
        .agg(
            get(lit(list(opening_hours.DAYS)), (hour / 24).cast("int")).alias(
                "weekday"
            ),
            (hour % 24).alias("hour"),
            sum_ports_if(is_open).alias("open_ports"),
            sum_ports_if(is_open, "level2_ports").alias("open_level2_ports"),
            sum_ports_if(is_open, "dcfc_ports").alias("open_dcfc_ports"),
            sum_ports_if(size("open_hours") == HOURS_PER_WEEK).alias(
                "always_open_ports"
            ),
            sum_ports_if((access == "public") & ~is_open).alias("closed_ports"),
            sum_ports_if(access == "restricted").alias("restricted_ports"),
            sum_ports_if(access == "unknown").alias("unknown_ports"),
            F.sum("ports_total").alias("ports_total"),
        )
    )
