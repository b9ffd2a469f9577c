"""Tests for the reports, using six stations with hand-calculated expected results."""

import pytest
from pyspark.sql.functions import col

from chargegap.functions.geo import BoundingBox
from chargegap.functions.metrics import BusyWeights, SitingWeights
from chargegap.operators import cleaning, geography, maps, siting, watchlist
from chargegap.operators.ranking import ascending, get_top_n_per_group
from chargegap.schemas import MissingColumnsError
from tests.builders import make_clean_stations, make_station, create_df
from tests.comparing import assert_same_rows, table_to_tuples


@pytest.fixture(scope="module")
def stations(spark):
    return make_clean_stations(
        spark,
        [
            make_station(1, 31, 1, city="fernby", county=" alder COUNTY ", zip="90001"),
            make_station(2, 8, None, city="o'neals", zip="90002"),
            make_station(3, "7.9", "abc", city="  ", zip=None),
            make_station(4, 5, 5, city="Birch", county="Birch", latitude="north"),
            make_station(5, 40, 10, city="dell", zip="90005", latitude=38.5),
            make_station(6, 0, 0, city="Elm", county="", zip="00501"),
        ],
    )


@pytest.fixture(scope="module")
def lookups(spark):
    crosswalk_rows = [
        ("90001", "01"),
        ("90002", "02"),
        ("90005", "03"),
        ("90005", "04"),
    ]
    county_rows = [
        ("01", "Alder"),
        ("02", "Maple"),
        ("03", "Yew"),
        ("04", "Spruce"),
        ("05", "Moor"),
    ]
    return (
        create_df(spark, "zip string, county_fips string", crosswalk_rows),
        create_df(spark, "county_fips string, county string", county_rows),
    )


@pytest.fixture(scope="module")
def ev_counts(spark):
    rows = [(" ALDER ", "1000"), ("Yew", "500"), ("Spruce", "n/a"), ("Moor", "250")]
    return create_df(
        spark, "county string, ev_count string", [*rows, ("Abroad", "9999")]
    )


def column(df, name):
    return [value for (value,) in table_to_tuples(df.select(name))]


def test_region_falls_back_to_city(stations):
    assert column(stations, "region") == ["Alder", "O'Neals", None, "Dell", "Elm"]


def test_expand_ports_returns_one_row_per_port(stations):
    port_counts = cleaning.expand_ports(stations).groupBy("level").count()
    assert_same_rows(port_counts, [("Level2", 86), ("DCFC", 11)])


def test_expand_ports_handles_large_counts_and_skips_negative_counts(spark):
    edge_case_stations = make_clean_stations(
        spark, [make_station(1, 200_001, -3), make_station(2, 65_536, 0)]
    )
    port_counts = (
        cleaning.expand_ports(edge_case_stations).groupBy("station_id", "level").count()
    )
    assert_same_rows(port_counts, [("1", "Level2", 200_001), ("2", "Level2", 65_536)])


def test_multi_county_zip_counts_toward_each_county_supply(stations, lookups):
    supply = geography.compute_county_supply(stations, *lookups).select(
        "county", "ports_total"
    )
    assert_same_rows(supply, [("Alder", 32), ("Maple", 8), ("Spruce", 50), ("Yew", 50)])


def test_apportioning_counts_every_port_once(stations, lookups):
    supply = geography.apportion_supply(stations, *lookups).select(
        "county", "ports_total"
    )
    expected = [
        ("Alder", 32.0),
        ("Maple", 8.0),
        ("Spruce", 25.0),
        ("Yew", 25.0),
        (None, 7.0),
    ]
    assert_same_rows(supply, expected)


def test_siting_ranks_demand_rows_for_known_counties(stations, lookups, ev_counts):
    top_counties = siting.top_counties(
        siting.score_counties(stations, *lookups, ev_counts)
    )
    assert_same_rows(
        top_counties.select("rank", "county", "siting_score"),
        [(1, " ALDER ", 0.808), (2, "Moor", 0.7), (3, "Spruce", 0.6), (4, "Yew", 0.2)],
    )


def test_siting_weights_and_top_n_are_configurable(stations, lookups, ev_counts):
    scores = siting.score_counties(stations, *lookups, ev_counts, SitingWeights(0, 1))
    assert column(siting.top_counties(scores, 2), "county") == [" ALDER ", "Yew"]


def test_single_county_score_equals_gap_weight(stations, lookups, ev_counts):
    scores = siting.score_counties(
        stations, *lookups, ev_counts.filter("county = 'Yew'")
    )
    assert column(scores, "siting_score") == [0.6]


def test_watchlist_keeps_stations_without_a_county(stations, lookups):
    busiest = watchlist.busiest(watchlist.build_busy_watchlist(stations, *lookups))
    assert column(busiest, "likely_busy_score") == [25, 25, 9.25, 2, 1.75, 0]
    assert column(busiest, "county") == ["Spruce", "Yew", "Alder", "Maple", None, None]


def test_busy_weights_are_configurable(stations, lookups):
    watchlist_df = watchlist.build_busy_watchlist(stations, *lookups, BusyWeights(0, 1))
    assert column(watchlist.busiest(watchlist_df, 3), "likely_busy_score") == [
        40,
        40,
        31,
    ]


def test_watchlist_reports_missing_columns(stations, lookups):
    with pytest.raises(MissingColumnsError, match="city, ev_dc_fast_num"):
        watchlist.build_busy_watchlist(
            stations.drop("city", "ev_dc_fast_num"), *lookups
        )


def test_map_bounding_box_is_configurable(stations):
    assert column(maps.get_map_points(stations, BoundingBox(south=38.5)), "id") == ["5"]


def test_top_n_per_group_is_complete_for_large_n(spark):
    df = spark.range(5_000).withColumn("group", (col("id") < 100).cast("int"))
    top_n_df = get_top_n_per_group(df, ["group"], ascending("id"), 1_500)
    expected = [(n + 1, n, 1) for n in range(100)] + [
        (n + 1, n + 100, 0) for n in range(1_500)
    ]
    assert_same_rows(top_n_df, expected)
