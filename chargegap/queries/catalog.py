"""Discover the named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chargegap.queries import (
    audits,
    counties,
    feed,
    files,
    maps,
    models,
    repairs,
    shortlists,
    snapshots,
    stations,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stations,
    shortlists,
    counties,
    feed,
    files,
    audits,
    repairs,
    snapshots,
    maps,
    models,
    streams,
)


def get_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL for each query that defines it, keyed by query name."""
    statements = {
        name: getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None)
        for name, function in get_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
