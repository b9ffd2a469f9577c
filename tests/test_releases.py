"""Tests for snapshot validation and dashboard releases across reruns, late data and failures."""

from datetime import timedelta
from pathlib import Path

import pytest

from chargegap import schemas
from chargegap.operators import release_gate
from chargegap.operators.lookups import create_local_dataframe
from chargegap.plans import releases
from chargegap.sources import filesystem
from tests.builders import (
    NOON,
    frame,
    read_csv_folder,
    make_history_record,
    write_parquet,
)
from tests.comparing import assert_same_rows

INITIAL_SNAPSHOT = [
    make_history_record(1, 1, "a", 2, 1, county="Elm County"),
    make_history_record(2, 1, "b", 3),
]
SMALLER_SNAPSHOT = [make_history_record(3, 2, "a", 2, 1)]
LARGER_SNAPSHOT = [
    make_history_record(4, 3, "a", 4, 1),
    make_history_record(5, 3, "b", 3),
]


class ReleaseHarness:
    """Appends batches to a station history, runs the release job and inspects its output."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.history = folder / "history"
        self.output = str(folder / "out")
        snapshot_rows = [
            {"snapshot_id": n, "taken_at": NOON + timedelta(days=n)} for n in (1, 2)
        ]
        self.snapshots = write_parquet(
            folder / "times.parquet", schemas.FEED_SNAPSHOTS, snapshot_rows
        )
        self.deliveries = 0

    def deliver(self, records):
        self.deliveries += 1
        write_parquet(
            self.history / f"{self.deliveries}.parquet",
            schemas.STATION_HISTORY,
            records,
        )
        return releases.release_snapshot(
            self.spark, str(self.history), self.snapshots, self.output
        )

    def live(self):
        return releases.get_live_release(self.spark, self.output)

    def shown(self, table_name, *columns):
        rows = read_csv_folder(
            f"{self.live().folder.removeprefix('file:')}/{table_name}.csv"
        )
        return sorted(tuple(row[column] for column in columns) for row in rows)

    def files(self):
        return {
            path: path.stat().st_mtime_ns
            for path in Path(self.output, "releases").rglob("*")
        }


@pytest.fixture
def desk(spark, tmp_path):
    return ReleaseHarness(spark, tmp_path)


def run_release_gate(spark, metrics, *validation_args):
    return release_gate.validate_snapshots(
        create_local_dataframe(spark, metrics, release_gate.SNAPSHOT_METRICS_SCHEMA),
        *validation_args,
    )


def test_snapshot_metrics_deduplicate_records_and_stations(spark):
    records = [
        *[make_history_record(1, 1, "a", 9)] * 2,
        make_history_record(2, 1, "a", 4, -1),
        make_history_record(3, 1, "a", 7, latitude="north"),
        make_history_record(4, 1, None, 5),
        make_history_record(5, 2, "N/A", 5),
    ]
    metrics = release_gate.compute_snapshot_metrics(
        frame(spark, schemas.STATION_HISTORY, records),
        frame(spark, schemas.FEED_SNAPSHOTS, [{"snapshot_id": 1}, {"snapshot_id": 3}]),
    )
    assert_same_rows(metrics, [(1, 4, 1, 3), (2, 1, 0, 0), (3, 0, 0, 0)])


def test_validation_uses_last_released_snapshot_as_baseline(spark):
    expected = [
        (-1, 5, 0, 0, None, "empty", False),
        (0, 111, 100, 200, None, "released", False),
        (1, 100, 89, 10, 0, "records_dropped", False),
        (2, 89, 89, 200, 0, "shrunk", False),
        (3, 100, 100, 179, 0, "shrunk", False),
        (4, 100, 90, 180, 0, "released", False),
        (5, 81, 81, 162, 4, "released", True),
        (6, 0, 0, 0, 5, "empty", False),
    ]
    assert_same_rows(
        run_release_gate(spark, [row[:4] for row in reversed(expected)]), expected
    )


def test_threshold_is_compared_exactly_and_must_be_a_valid_fraction(spark):
    assert run_release_gate(spark, [(1, 100, 7, 7)], 0.07).first().status == "released"
    with pytest.raises(ValueError, match="share"):
        run_release_gate(spark, [], 90)


def test_live_release_is_unchanged_by_duplicates_and_rejected_snapshots(spark, desk):
    desk.deliver(INITIAL_SNAPSHOT)
    metadata = desk.live().stamp
    files_before = desk.files()
    assert (metadata.snapshot_id, metadata.taken_at) == (1, "2025-03-02T12:00:00+00:00")
    assert desk.shown("stations", "id", "region") == [("a", "Elm"), ("b", "Oak")]
    assert desk.shown("ports", "level") == [("DCFC",)] + [("Level2",)] * 5
    assert desk.shown("county_summary", "county", "ports_total") == [
        ("", "3"),
        ("Elm", "3"),
    ]
    assert desk.shown("region_summary", "region", "dcfc_ports") == [
        ("Elm", "1"),
        ("Oak", "0"),
    ]

    desk.deliver(SMALLER_SNAPSHOT + INITIAL_SNAPSHOT)
    assert desk.files() == files_before
    assert_same_rows(
        releases.read_verdicts(spark, desk.output),
        [(1, 2, 2, 6, None, "released", True), (2, 1, 1, 3, 1, "shrunk", False)],
    )


def test_late_records_republish_or_roll_back_live_snapshot(desk):
    desk.deliver(SMALLER_SNAPSHOT)
    desk.deliver([make_history_record(9, 2, "c", 1)])
    assert desk.shown("stations", "id") == [("a",), ("c",)]
    desk.deliver(INITIAL_SNAPSHOT)
    assert desk.live().stamp.snapshot_id == 1
    assert desk.shown("stations", "id") == [("a",), ("b",)]


def test_interrupted_publish_keeps_previous_release_until_rerun(desk, monkeypatch):
    desk.deliver(INITIAL_SNAPSHOT)
    previous_release = desk.live()
    original_write_text = filesystem.write_text

    def fail_after_partial_write(spark, location, text):
        original_write_text(spark, location, text[:9])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", fail_after_partial_write)
        desk.deliver(LARGER_SNAPSHOT)
    assert desk.live() == previous_release and len(desk.shown("ports", "level")) == 6

    desk.deliver([])
    assert (desk.live().stamp.snapshot_id, desk.live().stamp.taken_at) == (3, None)
    assert len(desk.shown("ports", "level")) == 8


def test_nothing_is_published_without_a_valid_snapshot(desk):
    validation_results = desk.deliver(
        [make_history_record(1, 1, "a"), make_history_record(2, 1, "b", latitude=None)]
    )
    assert sorted(row.status for row in validation_results.collect()) == [
        "empty",
        "records_dropped",
    ]
    assert desk.live() is None and not desk.files()
