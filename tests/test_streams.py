"""Tests that streams converge to the batch result when input is split, replayed or interrupted."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chargegap import schemas
from chargegap.functions.metrics import BusyWeights
from chargegap.sources.tables import load
from chargegap.streaming import stations
from chargegap.streaming.job import TriggerConfig
from tests.builders import read_csv_folder, make_history_record, write_parquet
from tests.comparing import assert_same_rows, table_to_tuples


class LandingZone:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, folder, schema=schemas.STATION_HISTORY):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.files = 0

    def __str__(self):
        return str(self.folder)

    def land(self, *rows):
        self.files += 1
        temp_path = self.folder / f".{self.files}.parquet"
        write_parquet(temp_path, self.schema, rows)
        temp_path.rename(self.folder / f"{self.files}.parquet")


@pytest.mark.parametrize(
    ("job_type", "first_row"),
    [
        (stations.RegionSummary, ("Oak", 1_399, 0, 1_399, 0.0)),
        (stations.BusyWatchlist, (1, "1", "Lot 1", "Oak", "90001", 2, 0, 2, 0.5)),
        (stations.PortLosses, ("0", 2, 1, 2, 1, 0, 0)),
    ],
)
def test_small_batch_reads_only_affected_state_buckets(
    spark, tmp_path, job_type, first_row
):
    landing = LandingZone(tmp_path / "in")
    job = job_type(spark, tmp_path / "out")
    state_table = job.counts if job_type is stations.PortLosses else job.stations
    state_table.bucket_rows = 50
    landing.land(*[make_history_record(n, 1, n, 2) for n in range(700)])
    job.run(landing)
    files = list(Path(state_table.location).rglob("*.parquet"))
    unaffected_files = [
        file for file in files if "0" not in pq.read_table(file)["id"].to_pylist()
    ]
    assert (len(files), len(unaffected_files)) == (16, 15)
    for file in unaffected_files:
        file.write_text("made unreadable for the test")
    landing.land(make_history_record(900, 2, 0, 1))
    assert (
        min(table_to_tuples(job_type(spark, tmp_path / "out").run(landing)))
        == first_row
    )


def test_changing_weights_reranks_all_stations(spark, tmp_path):
    landing = LandingZone(tmp_path / "in")
    output_dir = tmp_path / "out"
    for weights, busiest_id in (
        (BusyWeights(), "fast"),
        (BusyWeights(dcfc_weight=0.0), "slow"),
    ):
        landing.land(
            make_history_record(1, 1, "fast", 1, 9),
            make_history_record(2, 1, "slow", 9),
        )
        job = stations.BusyWatchlist(spark, output_dir, 1, weights)
        job.reserve = 0
        assert [row.id for row in job.run(landing).collect()] == [busiest_id]


def test_ports_are_reassigned_when_station_changes_region(spark, tmp_path):
    landing = LandingZone(tmp_path / "in")
    job = stations.RegionSummary(spark, tmp_path / "out")
    landing.land(
        make_history_record(5, 2, "a", 4, city="Old"),
        make_history_record(6, 2, "b", 0, city=None),
    )
    assert_same_rows(job.run(landing), [("Old", 4, 0, 4, 0.0), (None, 0, 0, 0, 0.0)])
    landing.land(
        make_history_record(1, 3, "a", 3, 1, city="New"),
        make_history_record(9, 1, "b", 50, city="Late"),
    )
    assert_same_rows(job.run(landing), [("New", 3, 1, 4, 0.25), (None, 0, 0, 0, 0.0)])


@pytest.mark.parametrize("reserve", [0, 1])
def test_watchlist_promotes_earlier_station_when_top_station_loses_ports(
    spark, tmp_path, reserve
):
    landing = LandingZone(tmp_path / "in")
    job = stations.BusyWatchlist(spark, tmp_path / "out", top_n=2)
    job.reserve = reserve
    query = job.start(landing, TriggerConfig(interval="100 milliseconds"))

    def ingest_and_get_ranked_ids(*rows):
        landing.land(*rows)
        query.processAllAvailable()
        return [row.id for row in job.result().orderBy("rank").collect()]

    try:
        first_batch = [
            make_history_record(1, 1, "a", 9),
            make_history_record(2, 1, "b", 8),
            make_history_record(3, 1, "c", 7),
        ]
        assert ingest_and_get_ranked_ids(*first_batch) == ["a", "b"]
        assert ingest_and_get_ranked_ids(
            make_history_record(4, 2, "d", 20), make_history_record(5, 2, "a", 10)
        ) == ["d", "a"]
        assert ingest_and_get_ranked_ids(make_history_record(6, 3, "d", 1)) == [
            "a",
            "b",
        ]
        assert ingest_and_get_ranked_ids(make_history_record(7, 3, "a", 2)) == [
            "b",
            "c",
        ]
    finally:
        query.stop()


def test_late_records_update_and_retract_alerts(spark, tmp_path):
    landing = LandingZone(tmp_path / "in")
    job = stations.PortLosses(spark, tmp_path / "out")
    landing.land(make_history_record(1, 1, "a", 8), make_history_record(3, 3, "a", 4))
    assert table_to_tuples(job.run(landing)) == [("a", 3, 1, 8, 4, 0, 0)]
    landing.land(make_history_record(2, 2, "a", 2))
    assert table_to_tuples(job.run(landing)) == [("a", 2, 1, 8, 2, 0, 0)]
    landing.land(make_history_record(4, 1, "a", 2))
    assert table_to_tuples(job.run(landing)) == []


def test_file_with_old_mtime_is_processed_and_exported_to_csv(spark, tmp_path):
    landing = LandingZone(tmp_path / "in")
    job = stations.RegionSummary(spark, tmp_path / "out")
    landing.land(make_history_record(1, 1, "a", 4))
    job.run(landing, export_csv=True)
    landing.land(make_history_record(2, 1, "b", 3))
    os.utime(landing.folder / "2.parquet", (1, 1))
    job.run(landing, export_csv=True)
    assert [
        row["ports_total"] for row in read_csv_folder(tmp_path / "out/latest.csv")
    ] == ["7"]
