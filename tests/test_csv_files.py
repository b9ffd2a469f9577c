"""Tests for parsing landed CSV files, using Python's csv module as the reference."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from chargegap.functions.text import MISSING_MARKERS
from chargegap.queries import files
from chargegap.schemas import STATION_COLUMNS, WATCHLIST_INPUT_COLUMNS
from tests.comparing import assert_same_rows


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_csv_files(data_dir, table_name):
    for file in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist():
        content = (file["content"] or "").removeprefix("\ufeff")
        header, *records = [row for row in csv.reader(io.StringIO(content)) if row] or [
            []
        ]
        yield file["file_id"], header, records


def records_to_dicts(header, records):
    for fields in records:
        if len(fields) <= len(header):
            yield dict(reversed(list(zip(header, fields))))


def test_csv_scan_resolves_station_columns_by_name(spark, data_dir):
    expected = [
        (
            file_id,
            *[
                None if row.get(c) in MISSING_MARKERS else row.get(c)
                for c in STATION_COLUMNS
            ],
        )
        for file_id, header, records in parse_csv_files(data_dir, "station_files")
        for row in records_to_dicts(header, records)
    ]
    assert_same_rows(files.station_csv_scan(spark, data_dir), expected)


def test_file_check_validates_header_and_field_counts_per_file(spark, data_dir):
    expected = [
        (
            file_id,
            ",".join(name for name in STATION_COLUMNS if name not in header),
            ",".join(name for name in header if name not in STATION_COLUMNS),
            set(WATCHLIST_INPUT_COLUMNS) <= set(header),
            len(records),
            sum(len(fields) < len(header) for fields in records),
            sum(len(fields) > len(header) for fields in records),
        )
        for file_id, header, records in parse_csv_files(data_dir, "station_files")
    ]
    assert_same_rows(files.station_file_check(spark, data_dir), expected)
