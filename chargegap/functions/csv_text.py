"""Column expressions for parsing CSV files stored in a string column.

Spark's CSV reader maps every file to one header by position and doesn't report a record's field
count, so files with differing headers are parsed with these expressions instead. All quantifiers
are possessive, which keeps matching linear and avoids stack overflows for any field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quote opens quoted text only at the start of a field; elsewhere it is a literal character.
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+{_UNQUOTED_TEXT}'
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(content: Column) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and empty lines."""
    return regexp_extract_all(content, lit(_RECORD))


def extract_header(content: Column) -> Column:
    """Return the file's first record, or null if it has none."""
    return nullif(regexp_extract(content, _RECORD, 1), lit(""))


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoted but not trimmed."""
    return transform(_split_raw_fields(record), _unquote)


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return size(_split_raw_fields(record))


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
