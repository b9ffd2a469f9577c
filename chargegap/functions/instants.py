"""Timestamp parsing and UTC bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone; return null for other formats or invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_DAY * 1e6)
