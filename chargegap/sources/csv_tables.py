"""Read an arbitrary CSV table as strings, from one or more files with the same header.

By default, Spark renames columns that differ only in case and silently shifts records with too many
fields. This module reads the header once, binds columns by position and flags such records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, btrim, coalesce, col, concat, lit, when

from chargegap.functions import csv_text
from chargegap.schemas import TEXT, table
from chargegap.sources import scratch

# Escape quotes by doubling them and preserve whitespace, as other CSV tools expect.
DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CORRUPT_RECORD_COLUMN = "_uneven_record"


@dataclass(frozen=True)
class CsvTable:
    """A ``header`` and positional ``records``; ``overlong`` holds an overlong record's raw text."""

    header: list[str]
    records: DataFrame

    def fitting(self) -> DataFrame:
        """Drop overlong records and apply the header names; short records are null-padded."""
        return (
            self.records.filter("overlong IS NULL").drop("overlong").toDF(*self.header)
        )

    def overlong(self) -> DataFrame:
        """Return the raw text of each ``record`` with more fields than the header."""
        return self.records.filter("overlong IS NOT NULL").selectExpr(
            "overlong AS record"
        )

    def all_or_error(self) -> DataFrame:
        """Return records like ``fitting``, but fail at read time on an overlong record."""
        message = concat(
            lit("CSV record with more fields than its header: "), "overlong"
        )
        assertion = assert_true(col("overlong").isNull(), message)
        return (
            self.records.filter(assertion.isNull()).drop("overlong").toDF(*self.header)
        )

    def spread(self) -> CsvTable:
        """Repartition the table to use all cores, and materialize it so it is parsed only once."""
        parallelism = self.records.sparkSession.sparkContext.defaultParallelism
        repartitioned = self.records.repartition(
            max(parallelism, len(self.records.inputFiles()))
        )
        return CsvTable(self.header, scratch.store(repartitioned, "csv-records"))


def read_csv(spark: SparkSession, location: str, single_line: bool = False) -> CsvTable:
    """Read the CSV files at a location, which must all have the same header.

    Quoted fields may contain line breaks, so each file is parsed by one task. Set ``single_line``
    only if no field contains one; files can then be split across tasks.
    """
    header = _read_header(spark, location)
    positional_names = [f"_{i}" for i in range(len(header))]
    # Spark can validate file headers only against non-empty, case-insensitively unique names.
    has_unique_names = len({name.lower() for name in header if name}) == len(header)
    schema = table(
        **dict.fromkeys(
            [
                *(header if has_unique_names else positional_names),
                _CORRUPT_RECORD_COLUMN,
            ],
            TEXT,
        )
    )
    options = {
        "multiLine": not single_line,
        "enforceSchema": not has_unique_names,
        "columnPruning": False,
    }
    records = spark.read.load(
        str(location),
        "csv",
        schema,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **DIALECT,
        **options,
    )
    for file in [] if has_unique_names else records.inputFiles():
        if _read_header(spark, file) not in (header, []):
            raise ValueError(f"{file} has another header than the rest of {location}")

    raw_text = btrim(col(_CORRUPT_RECORD_COLUMN), lit("\r\n"))
    # Spark disallows querying only the corrupt record column, so reference a data column too.
    overlong = when(
        csv_text.count_fields(raw_text) > len(header),
        coalesce(raw_text, *positional_names[:1]),
    )
    records = records.toDF(*positional_names, _CORRUPT_RECORD_COLUMN).select(
        *positional_names, overlong.alias("overlong")
    )
    return CsvTable(header, records if header else records.limit(0))


def _read_header(spark: SparkSession, location: str) -> list[str]:
    first_row = spark.read.csv(
        str(location), **DIALECT | {"header": False, "multiLine": True}
    ).first()
    return [(name or "").removeprefix("\ufeff") for name in first_row or []]
