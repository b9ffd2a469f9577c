"""Read tables by column name against a declared schema, and write them in overwrite mode."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace
from pyspark.sql.types import DataType, StructField, StructType

from chargegap import schemas
from chargegap.functions.numbers import parse_whole_number
from chargegap.sources import csv_tables, filesystem

_READ_OPTIONS = {
    # Without header validation, a file with different columns is silently read by position.
    "csv": {**csv_tables.DIALECT, "multiLine": True, "enforceSchema": False},
    "json": {"primitivesAsString": True},
}
_WRITE_OPTIONS = {"csv": {**csv_tables.DIALECT, "emptyValue": ""}}

_FORMAT_OF_SUFFIX = {
    ".parquet": "parquet",
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
}


def input_location(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in a data folder."""
    return filesystem.child(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``name`` from a data folder."""
    return read_stored(
        spark, input_location(data_dir, name), schemas.INPUT_TABLES[name]
    )


def load_geography(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the ZIP crosswalk and counties tables from a data folder."""
    return load(spark, data_dir, "zip_crosswalk"), load(spark, data_dir, "counties")


def read_stored(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table with a known ``schema``, skipping schema inference."""
    file_format = detect_format(spark, location)
    df = spark.read.load(
        str(location), file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )
    # Spark moves partition columns to the end.
    return df if df.columns == schema.names else df.select(schema.names)


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    required: Sequence[str] | None = None,
    loose_header: bool = False,
) -> DataFrame:
    """Read an arbitrary Parquet, CSV or JSON Lines table and conform it to ``schema``.

    Columns are matched by exact name; ``loose_header`` ignores case and surrounding whitespace. A
    missing ``required`` column (by default any column) is an error; other missing columns are null.
    A CSV record with more fields than its header is also an error.
    """
    file_format = detect_format(spark, location)
    if file_format == "csv":
        df = csv_tables.read_csv(spark, location).all_or_error()
    else:
        df = spark.read.load(
            str(location), file_format, **_READ_OPTIONS.get(file_format, {})
        )
    if loose_header:
        df = df.toDF(*[name.strip().lower() for name in df.columns])
    schemas.require_columns(
        df, schema.names if required is None else required, str(location)
    )
    return conform_to_schema(df, schema)


def read_raw_stations(spark: SparkSession, location: str) -> DataFrame:
    """Read a raw station export as strings; missing columns are null."""
    return read_table(spark, location, schemas.RAW_STATIONS, required=())


def read_clean_stations(
    spark: SparkSession, location: str, required: Sequence[str]
) -> DataFrame:
    """Read cleaned stations; port counts left empty or malformed by other tools default to 0."""
    stations = read_table(spark, location, schemas.CLEAN_STATIONS, required)
    return stations.fillna(0, [schemas.LEVEL2, schemas.DCFC])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, dropping extras and adding missing ones as null.

    If column names are duplicated, the first is used. Values that cannot be cast become null.
    """
    names = df.columns
    types = [field.dataType for field in df.schema]

    def conform_column(field: StructField) -> Column:
        if field.name not in names:
            return lit(None).cast(field.dataType)
        index = names.index(field.name)
        return _cast(col(f"_{index}"), types[index], field.dataType)

    # Positional names avoid Spark's case-insensitive resolution, which would match ZIP to zip.
    positional_df = df.toDF(*[f"_{i}" for i in range(len(names))])
    return positional_df.select([conform_column(field) for field in schema]).toDF(
        *schema.names
    )


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` and read it back.

    The path suffix selects CSV or JSON Lines; the default is Parquet. Part files are numbered
    in partition order, so sorted output does not need to be coalesced to one partition.
    """
    file_format = _infer_format_from_suffix(location) or "parquet"
    df.write.save(
        str(location), file_format, "overwrite", **_WRITE_OPTIONS.get(file_format, {})
    )
    return read_stored(df.sparkSession, location, df.schema)


def write_documents(documents: DataFrame, location: str) -> None:
    """Overwrite ``location`` with UTF-8 JSON Lines from a single column of JSON strings."""
    # Well-formed JSON has raw line breaks only between tokens, so replacing them is safe.
    lines = documents.select(regexp_replace(documents[0], r"[\r\n]+", " "))
    lines.write.mode("overwrite").text(str(location))


def replace_partitions(
    df: DataFrame,
    location: str,
    partition_col: str,
    partition_values: Sequence[int] = (),
) -> None:
    """Dynamically overwrite the Parquet partitions present in ``df``, preserving the others.

    Existing partitions listed in ``partition_values`` are emptied if ``df`` has no rows for them.
    """
    spark = df.sparkSession
    folders = [
        filesystem.child(location, f"{partition_col}={value}")
        for value in partition_values
    ]
    old_files = {
        folder: filesystem.find_first_data_file(spark, folder) for folder in folders
    }
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(str(location), mode="overwrite", partitionBy=partition_col)
    for folder, old_file in old_files.items():
        if old_file and filesystem.exists(spark, filesystem.child(folder, old_file)):
            df.drop(partition_col).limit(0).write.parquet(folder, mode="overwrite")


def detect_format(spark: SparkSession, location: str, default: str = "parquet") -> str:
    """Infer the file format from the location's suffix, falling back to a data file inside it."""
    return (
        _infer_format_from_suffix(location)
        or _infer_format_from_suffix(
            filesystem.find_first_data_file(spark, location) or ""
        )
        or default
    )


def _infer_format_from_suffix(location: str) -> str | None:
    return _FORMAT_OF_SUFFIX.get(
        PurePosixPath(str(location).lower().removesuffix(".gz")).suffix
    )


def _cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return column
    if source_type == schemas.TEXT and target_type == schemas.LONG:
        # Tools that coerce integers to floats write them as "12.0".
        return coalesce(column.try_cast(target_type), parse_whole_number(column))
    return column.try_cast(target_type)
