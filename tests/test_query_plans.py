"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from chargegap.queries.catalog import get_queries
from chargegap.sources import scratch

# These queries are fully lazy, so their physical plan includes all of their work.
LAZY_QUERIES = [
    "stations_clean",
    "ports_table",
    "region_summary",
    "kpi_drilldown",
    "connector_mix",
    "busy_top_stations",
    "feed_completeness",
    "station_file_check",
    "map_point_sample",
    "stations_level2_only",
    "zip_repair_gain",
    "one_row_per_station",
]
LARGE_TABLES = ("raw_stations", "station_history", "feed_pages", "station_files")


@pytest.fixture
def plan_of(spark, small_data):
    """Yield a function that runs a query and returns its final physical plan as a string."""

    def get_final_plan(name):
        df = get_queries()[name](spark, small_data)
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_large_table_scans(plan):
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    return [line for line in scans if any(table in line for table in LARGE_TABLES)]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_query_scans_once_without_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert len(find_large_table_scans(plan)) == 1
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["stations_clean", "ports_table", "snapshot_stamp"])
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize("name", ["busy_top_stations", "top_stations_by_total_ports"])
def test_top_n_queries_use_take_ordered_without_exchange(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and not re.search(r"\bExchange", plan)


@pytest.mark.parametrize("name", ["one_row_per_station", "map_point_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_station_versions_scans_history_once_with_partial_group_limit(
    plan_of, monkeypatch
):
    monkeypatch.setattr(scratch, "store", lambda df, label: df)
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("station_versions"))
    monkeypatch.undo()
    assert find_large_table_scans(plan_of("station_versions")) == []


def test_page_bodies_are_parsed_once_and_never_shuffled(plan_of):
    plan_lines = plan_of("feed_completeness").splitlines()
    (parse_index,) = [
        index for index, line in enumerate(plan_lines) if "from_json" in line
    ]
    assert not any("Exchange" in line for line in plan_lines[parse_index:])
