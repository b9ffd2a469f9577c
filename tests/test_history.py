"""Tests for shuffle volume and edge-case handling in the station history operators.

All station data here is synthetic.
"""

import pytest
from pyspark.sql.functions import col, expr, lit

from chargegap import schemas
from chargegap.operators import history
from chargegap.schemas import DCFC, LEVEL2
from chargegap.sources import scratch
from tests.builders import frame, make_history_record
from tests.comparing import assert_same_rows

STATIONS, SNAPSHOTS, TASKS = 1_000, 4, 2
HISTORY_ROW_COUNT = STATIONS * SNAPSHOTS


def make_clean_records(spark, rows):
    return history.clean_records(frame(spark, schemas.STATION_HISTORY, rows))


def make_numbered_records(spark, count, station_id_expr=f"n % {STATIONS}"):
    """Build clean records numbered ``n`` in arrival order; stations gain one port per snapshot."""
    snapshot_id = expr(f"n * {SNAPSHOTS} DIV {count}")
    columns = {
        field.name: lit(None).cast(field.dataType) for field in schemas.CLEAN_RECORDS
    } | {
        "record_id": col("n"),
        "snapshot_id": snapshot_id,
        "id": expr(station_id_expr).cast("string"),
        LEVEL2: snapshot_id,
        DCFC: lit(0),
    }
    return spark.range(0, count, 1, TASKS).toDF("n").withColumns(columns).drop("n")


def get_executed_plan_nodes(df):
    """Execute the DataFrame and return the nodes of its final physical plan."""

    def walk(node):
        yield node
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def count_shuffled_rows(*dfs):
    shuffles = [
        node
        for df in dfs
        for node in get_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture DataFrames written to scratch tables, as the result's plan omits their work."""
    captured_dfs, original_store = [], scratch.store

    def store_spy(df, label):
        captured_dfs.append(df)
        return original_store(df, label)

    monkeypatch.setattr(scratch, "store", store_spy)
    return captured_dfs


@pytest.mark.parametrize(
    ("count", "station", "shuffles_per_listing"),
    [
        pytest.param(HISTORY_ROW_COUNT, f"n % {STATIONS}", 1, id="no repeats"),
        pytest.param(
            5_000, "greatest(n % 1250 - 250, 0)", 1, id="one id is a fifth of all"
        ),
        pytest.param(
            10 * HISTORY_ROW_COUNT,
            f"n % {STATIONS}",
            2,
            id="every page comes ten times",
        ),
    ],
)
def test_change_detection_bounds_shuffle_volume_despite_duplicates(
    spark, stored, count, station, shuffles_per_listing
):
    changes = history.detect_snapshot_changes(
        make_numbered_records(spark, count, station)
    )
    assert (
        HISTORY_ROW_COUNT
        <= count_shuffled_rows(changes, *stored)
        < shuffles_per_listing * HISTORY_ROW_COUNT + 50
    )
    expected = [
        (snapshot_id, str(station_id), "changed", LEVEL2, 1, 0)
        for snapshot_id in range(1, SNAPSHOTS)
        for station_id in range(STATIONS)
    ]
    assert_same_rows(changes, expected)


def test_change_detection_sorts_once_before_and_once_after_shuffle(spark):
    changes = history.detect_snapshot_changes(
        make_numbered_records(spark, HISTORY_ROW_COUNT)
    )
    names = [node.nodeName() for node in get_executed_plan_nodes(changes)]
    assert [name for name in names if name in ("Sort", "Exchange")] == [
        "Sort",
        "Exchange",
        "Sort",
    ]


@pytest.mark.parametrize("copies", [1, 20])
def test_change_detection_handles_edge_cases(spark, copies):
    unchanged_rows = [
        make_history_record(100 * snapshot_id + n, snapshot_id, f"steady {n}")
        for snapshot_id in (1, 2, 5)
        for n in range(60)
    ]
    edge_case_rows = [
        make_history_record(1, 1, "relisted", 2),
        make_history_record(3, 2, "relisted", 5),
        make_history_record(2, 2, "relisted", 9),
        make_history_record(4, 5, "relisted", 5, zip=None),
        make_history_record(5, 1, "paused", 3),
        make_history_record(6, 2, "paused", 3, latitude="north"),
        make_history_record(7, 5, "paused", 4),
        # Snapshots 3 and 4 have no valid stations, so snapshot 5 is compared with snapshot 2.
        make_history_record(8, 3, None),
        make_history_record(9, 3, ""),
        make_history_record(10, 4, "paused", longitude=None),
        make_history_record(11, None, "paused"),
    ]
    assert_same_rows(
        history.detect_snapshot_changes(
            make_clean_records(spark, unchanged_rows + edge_case_rows * copies)
        ),
        [
            (2, "relisted", "changed", LEVEL2, 3, 0),
            (5, "relisted", "changed", "zip", 0, 0),
            (2, "paused", "removed", None, -3, 0),
            (5, "paused", "added", None, 4, 0),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [make_history_record(1, 1), make_history_record(2, 2, None)]]
)
def test_no_changes_without_two_snapshots_with_valid_stations(spark, rows):
    assert (
        history.detect_snapshot_changes(make_clean_records(spark, rows)).collect() == []
    )


def test_deduplication_shuffles_only_latest_record_per_station_and_partition(spark):
    latest_records = history.one_row_per_station(
        make_numbered_records(spark, HISTORY_ROW_COUNT)
    )
    assert count_shuffled_rows(latest_records) == TASKS * STATIONS
    expected = [
        (record_id,)
        for record_id in range(HISTORY_ROW_COUNT - STATIONS, HISTORY_ROW_COUNT)
    ]
    assert_same_rows(latest_records.select("record_id"), expected)


def test_deduplication_handles_edge_cases(spark):
    rows = [
        make_history_record(9, 1, "late", 1),
        make_history_record(2, 2, "late", 2),
        make_history_record(2, 2, "late", 2),
        make_history_record(3, 3, "late", 3, latitude=None),
        make_history_record(4, 1, "tied", 5),
        make_history_record(4, 1, "tied", 4),
        make_history_record(5, 1, "undated", 6),
        make_history_record(6, None, "undated", 7),
        make_history_record(None, None, "unnumbered", 8),
        *[make_history_record(7, 1, None, 9)] * 3,
        *[make_history_record(None, None, "N/A", 10)] * 2,
    ]
    latest_records = history.one_row_per_station(make_clean_records(spark, rows))
    assert latest_records.columns == schemas.CLEAN_RECORDS.names
    expected_with_id = [("late", 2), ("tied", 4), ("undated", 6), ("unnumbered", 8)]
    assert_same_rows(
        latest_records.select("id", LEVEL2),
        expected_with_id + [(None, 9)] * 3 + [(None, 10)] * 2,
    )
    assert_same_rows(history.one_row_per_station(latest_records), latest_records)
    assert history.one_row_per_station(make_clean_records(spark, [])).collect() == []
