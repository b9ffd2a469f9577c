"""End-to-end tests for the batch jobs: external inputs, reruns and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from chargegap import schemas
from chargegap.plans import demand_refresh, publishing, reports, station_register
from chargegap.plans.full_refresh import full_refresh, is_complete
from chargegap.queries import feed, snapshots
from chargegap.sources import tables
from tests.builders import make_feed_page, read_csv_folder, make_station, write_parquet
from tests.comparing import assert_matches_sql, assert_same_rows


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def get_lookup_paths(data_dir):
    return [
        f"{data_dir}/{name}.parquet"
        for name in ("zip_crosswalk", "counties", "ev_counts")
    ]


def list_part_files(directory):
    return {path for path in Path(directory).rglob("part-*")}


def test_kpi_job_reads_csv_export_by_column_name(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "longitude,ZIP,city,latitude,ev_level2_evse_num,note\n"
        '-120,90001,"two\nlines",35,3,x\n-120,90001,"the ""mill""",35,4.0,x\n-120,9,Lost,NA,9,x\n'
    )
    outputs = reports.station_kpis(spark, str(export_path), str(tmp_path / "out"))
    assert_same_rows(
        outputs["stations_clean"].table.select("id", "zip", "city", schemas.LEVEL2),
        [(None, None, "Two\nLines", 3), (None, None, 'The "Mill"', 4)],
    )
    regions = read_csv_folder(outputs["region_summary"].location)
    assert [row["region"] for row in regions] == ['The "Mill"', "Two\nLines"]
    assert outputs["ports_table"].row_count == 7


def test_siting_reads_csv_codes_as_strings_and_normalizes_demand_header(
    spark, tmp_path
):
    files = {
        "stations": "zip,ev_level2_evse_num,ev_dc_fast_num\n00501,3.0,\n501,9,9\n",
        "crosswalk": "zip,county_fips\n00501,06001\n",
        "counties": "county_fips,county\n06001,Oak\n",
        "demand": "\ufeff EV_Count ,County\n1000, OAK\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    input_paths = [str(tmp_path / f"{name}.csv") for name in files]
    scores = reports.county_siting(spark, *input_paths, str(tmp_path / "out"))[
        "county_siting"
    ]
    assert_same_rows(scores.table, [(" OAK", 3, 0, 3, 1000, 3.0, 0.0, 0.6)])


def test_jobs_report_missing_columns_before_writing_output(spark, small_data, tmp_path):
    invalid_csv = tmp_path / "wrong.csv"
    invalid_csv.write_text("county,zip,ev_level2_evse_num\nOak,90001,1\n")
    invalid_csv = str(invalid_csv)
    output_dir = str(tmp_path / "out")
    crosswalk, counties, ev_counts = get_lookup_paths(small_data)
    with pytest.raises(schemas.MissingColumnsError, match=": ev_dc_fast_num$"):
        reports.county_siting(
            spark, invalid_csv, crosswalk, counties, ev_counts, output_dir
        )
    with pytest.raises(
        schemas.MissingColumnsError, match=": station_name, city, ev_dc_fast_num$"
    ):
        reports.busy_watchlist(spark, invalid_csv, crosswalk, counties, output_dir)
    with pytest.raises(schemas.MissingColumnsError, match=": id, station_name"):
        reports.opportunity_lists(spark, invalid_csv, invalid_csv, output_dir)
    with pytest.raises(schemas.MissingColumnsError, match=": ev_count$"):
        full_refresh(
            spark,
            f"{small_data}/feed_pages.parquet",
            crosswalk,
            counties,
            invalid_csv,
            output_dir,
        )
    assert not Path(output_dir).exists()


def test_resumed_refresh_writes_only_unfinished_tables(
    spark, odd_data, tmp_path, monkeypatch
):
    job_args = [
        f"{odd_data}/feed_pages.parquet",
        *get_lookup_paths(odd_data),
        str(tmp_path),
    ]
    original_write = publishing.write

    def fail_after_partial_write(df, location):
        if "region_summary" in location:
            original_write(df.limit(1), location)
            raise SimulatedJobFailure
        return original_write(df, location)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(publishing, "write", fail_after_partial_write)
        full_refresh(spark, *job_args)
    assert not is_complete(spark, str(tmp_path))
    completed_files = list_part_files(tmp_path / "stations_clean.parquet")

    outputs = full_refresh(spark, *job_args)
    assert is_complete(spark, str(tmp_path))
    assert list_part_files(tmp_path / "stations_clean.parquet") == completed_files
    assert_matches_sql(
        publishing.summarize_outputs(spark, outputs),
        feed.FULL_REFRESH_JOB_SQL,
        odd_data,
    )
    assert all(output.table.count() == output.row_count for output in outputs.values())


def test_refresh_deduplicates_replayed_stations_unless_keep_repeats_is_set(
    spark, odd_data, tmp_path
):
    rows = [
        make_feed_page(page_id, [make_station(1, page_id), make_station(None, 10)])
        for page_id in (3, 1, 2)
    ]
    pages_path = write_parquet(tmp_path / "pages.parquet", schemas.FEED_PAGES, rows)
    job_args = [pages_path, *get_lookup_paths(odd_data), str(tmp_path / "out")]
    assert full_refresh(spark, *job_args)["ports_table"].table.count() == 3 + 30
    assert (
        full_refresh(spark, *job_args, keep_repeats=True)["ports_table"].table.count()
        == 6 + 30
    )


def test_interrupted_refresh_restarts_when_input_changes(
    spark, odd_data, tmp_path, monkeypatch
):
    def write_page(page_id):
        rows = [make_feed_page(page_id, [make_station(page_id)])]
        write_parquet(
            tmp_path / "pages" / f"{page_id}.parquet", schemas.FEED_PAGES, rows
        )

    def fail_job(_):
        raise SimulatedJobFailure

    job_args = [
        str(tmp_path / "pages"),
        *get_lookup_paths(odd_data),
        str(tmp_path / "out"),
    ]
    write_page(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(reports, "summary_tables", fail_job)
        full_refresh(spark, *job_args)
    write_page(2)
    assert full_refresh(spark, *job_args)["stations_clean"].row_count == 2


def test_snapshot_merge_is_idempotent_and_order_independent(spark, odd_data, tmp_path):
    history_path = f"{odd_data}/station_history.parquet"
    register_path = str(tmp_path / "register")
    for snapshot_ids in ([10], [25, 3], [25], [9, 4, 28]):
        station_register.merge_snapshots(
            spark, history_path, register_path, snapshot_ids
        )
    register = station_register.read_register(spark, register_path)
    assert_matches_sql(register, snapshots.STATION_UPSERT_JOB_SQL, odd_data)


def test_demand_refresh_keeps_latest_valid_count_regardless_of_arrival_order(
    spark, odd_data, tmp_path
):
    releases = {
        date(2025, 6, 1): [(" OAK", "0"), ("McFern", "n/a"), ("Abroad", "5")],
        date(2025, 1, 1): [("Oak", "100"), ("mcfern", "20.9"), ("McFern", "7")],
    }
    stations = reports.store_clean_stations(
        spark, f"{odd_data}/raw_stations.parquet", tmp_path
    )
    for release_date in [*releases, date(2025, 6, 1)]:
        rows = [
            {"release_date": release_date, "county": name, "ev_count": n}
            for name, n in releases[release_date]
        ]
        release_path = write_parquet(
            tmp_path / f"{release_date}.parquet", schemas.EV_COUNT_HISTORY, rows
        )
        outputs = demand_refresh.refresh_demand(
            spark,
            release_path,
            stations.location,
            *get_lookup_paths(odd_data)[:2],
            str(tmp_path),
        )
    assert_same_rows(
        outputs["county_siting"].table.select("county", "ev_count", "release_date"),
        [("Oak", 0, date(2025, 6, 1)), ("McFern", 20, date(2025, 1, 1))],
    )
    rejected = spark.read.parquet(str(tmp_path / "rejected_demand.parquet"))
    expected = [("McFern", "unreadable count"), ("Abroad", "unknown county")]
    assert_same_rows(rejected.select("county", "reason"), expected)
