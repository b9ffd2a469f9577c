"""Tests for the CLI, run against the shared test SparkSession."""

import re
import shlex
from pathlib import Path

import pytest

from chargegap import cli
from chargegap.queries.catalog import get_queries
from tests.builders import read_csv_folder


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda command: cli.main(shlex.split(command))


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_queries_are_listed(capsys):
    cli.main(["queries"])
    assert (
        "The ten counties that most need new fast chargers." in capsys.readouterr().out
    )


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^### (\w+)$", guide, re.MULTILINE)) == set(get_queries())


def test_query_saves_result_as_csv(run, small_data, tmp_path):
    run(
        f"query siting_top_counties --data-dir {small_data} --top-n 25 --save {tmp_path}/top.csv"
    )
    assert [int(row["rank"]) for row in read_csv_folder(tmp_path / "top.csv")] == [
        *range(1, 26)
    ]


def test_save_does_not_overwrite_existing_path(run, small_data, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        run(f"query statewide_kpis --data-dir {small_data} --save {tmp_path}")


def test_jobs_accept_path_and_weight_options(run, small_data, tmp_path):
    run(
        f"station-kpis --raw-stations {small_data}/raw_stations.parquet --output {tmp_path}"
    )
    run(
        f"busy-watchlist --stations {tmp_path}/stations_clean.parquet --output {tmp_path}"
        f" --crosswalk {small_data}/zip_crosswalk.parquet --counties {small_data}/counties.parquet"
        " --dcfc-weight 0 --level2-weight 1 --top-n 3"
    )
    rows = read_csv_folder(tmp_path / "busy_top_stations.csv")
    assert [
        float(row["likely_busy_score"]) - int(row["level2_ports"]) for row in rows
    ] == [0] * 3


def test_sql_command_queries_stations_file(run, tmp_path):
    (tmp_path / "stations.csv").write_text("zip,ev_dc_fast_num\n00501,2\n00501,\n")
    statement = "SELECT zip, avg(ev_dc_fast_num) AS fast FROM stations_ca GROUP BY zip"
    run(
        f"sql --stations {tmp_path}/stations.csv --statement '{statement}' --save {tmp_path}/a.csv"
    )
    assert read_csv_folder(tmp_path / "a.csv") == [{"zip": "00501", "fast": "1.0"}]


def test_streams_accept_lookup_table_paths(run, small_data, tmp_path, capsys):
    run(
        f"stream-siting-scores --source {small_data}/station_history.parquet --output {tmp_path}"
        f" --crosswalk {small_data}/zip_crosswalk.parquet --counties {small_data}/counties.parquet"
        f" --ev-counts {small_data}/ev_counts.parquet --files-per-batch 1"
    )
    assert "siting_score" in capsys.readouterr().out


def test_missing_columns_exit_with_clear_error(run, small_data, tmp_path):
    with pytest.raises(SystemExit, match="lacks needed columns: level2_ports"):
        run(
            f"county-extremes --county-summary {small_data}/counties.parquet --output {tmp_path}"
        )
