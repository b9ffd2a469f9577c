"""Spark session creation and the default settings the jobs are tuned for."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing text costs far more than opening a file, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
# Stack of previous values per (session, config key), one per active ``temporary_settings`` block.
_originals: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)


def build_session(
    app_name: str = "chargegap", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session; ``settings`` override the defaults above.

    The library also works with an externally created session: no result depends on these settings.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the session's SQL settings for the duration of a ``with`` block.

    Blocks may overlap across threads; the last to exit restores the value saved by the first.
    """
    with _lock:
        for key, value in settings.items():
            _originals[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                _restore_if_last(spark, key)


def _restore_if_last(spark: SparkSession, key: str) -> None:
    original = _originals[spark, key].pop()
    if _originals[spark, key]:
        return
    del _originals[spark, key]
    if original is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, original)
