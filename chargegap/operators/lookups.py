"""Helpers for small tables, with size checks before broadcasting or collecting.

File-backed lookups such as the crosswalk do not need these: Spark broadcasts them while their
files are under its threshold and shuffles them otherwise. Derived tables have no known size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_BYTES = 32 << 20


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting a Python worker."""
    columns = [pa.array(values) for values in zip(*rows, strict=True)]
    if not columns:
        return create_empty_dataframe(spark, schema)
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Materialize ``df`` with a broadcast hint if it is small; otherwise return it unchanged."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > SMALL_TABLE_BYTES:
        return df
    if arrow_table.num_rows == 0:
        return create_empty_dataframe(df.sparkSession, df.schema)
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def collect_small(
    df: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a small table, such as counties or snapshots; raise if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
