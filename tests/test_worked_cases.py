"""Tests for report, audit and history queries on tables small enough to verify by hand."""

from datetime import UTC, date, datetime, timedelta

import pytest

from chargegap.queries.catalog import get_queries
from tests.builders import make_history_record, make_station, write_data_dir
from tests.comparing import assert_same_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def make_crosswalk_rows(*pairs, **extra_fields):
    return [
        {"zip": zip_code, "county_fips": f"0600{n}"} | extra_fields
        for zip_code, n in pairs
    ]


def demand(*pairs, **extra_fields):
    return [
        {"county": county, "ev_count": count} | extra_fields for county, count in pairs
    ]


# Ash maps to ZIP 1 (31 ports) and ZIP 2 (10), Birch to ZIP 2 and a duplicated ZIP 3 (4). Cedar has no ZIPs.
TABLES = {
    "counties": [
        {"county_fips": f"0600{n}", "county": name}
        for n, name in enumerate(("Ash", "Birch", "Cedar"), start=1)
    ],
    "zip_crosswalk": make_crosswalk_rows(
        ("00001", 1),
        ("00002", 1),
        ("00002", 2),
        ("00003", 2),
        ("00003", 2),
        ("00004", 9),
    ),
    "ev_counts": demand(
        ("Ash", "1000"), (" ASH", "2000"), ("Cedar", "n/a"), ("Ash County", "5")
    ),
    "raw_stations": [
        *[make_station("a", 8, zip="00001", county="Ash", ev_network="Volt ")] * 2,
        make_station(
            "a",
            9,
            6,
            zip="00001",
            county="ash County",
            ev_connector_types="ccs, J1772,CCS,",
        ),
        make_station(
            "b", 10, zip="00002", county="Cedar", ev_network="VOLT", latitude=35.99
        ),
        make_station(
            "c", 1, 3, zip="00003", ev_connector_types="CCS", longitude=-120.01
        ),
        make_station(None, -1, zip="00004", latitude=-120, longitude=35),
        make_station(None, 5, zip="00002-1234", longitude=120),
        make_station("d", 7, 1, zip="00003", latitude="north"),
        make_station("e", 0, zip=None, latitude="35,5"),
    ],
    "station_history": [
        make_history_record(1, 1, "a", 8, zip="00001", ev_network="Volt"),
        make_history_record(2, 1, "b", 9, zip="00002", ev_network="Volt"),
        make_history_record(3, 1, "c", 7, zip="00003", ev_network="Amp"),
        make_history_record(5, 2, "a", 8, 2, zip="00001", ev_network="Amp"),
        make_history_record(4, 2, "a", 50, zip="00001"),
        *[make_history_record(6, 2, "c", 8, zip="00003", ev_network="Amp")] * 2,
        make_history_record(
            0, 4, "c", "8.0", zip="00003", ev_network="Amp", city=" OAK"
        ),
        make_history_record(7, 4, None, 99, zip="00001"),
    ],
    "feed_snapshots": [
        {
            "snapshot_id": snapshot_id,
            "taken_at": datetime(2025, 1, 22, 23, tzinfo=UTC)
            + timedelta(days=10 * index),
            "body": (
                '{"last_updated": "2025-01-01T01:00:00+01:00"}'
                if snapshot_id == 1
                else "{"
            ),
        }
        for index, snapshot_id in enumerate((1, 2, 4))
    ],
    "crosswalk_history": make_crosswalk_rows(
        ("00001", 1), ("00003", 1), edition_date=JANUARY
    )
    + make_crosswalk_rows(
        ("00001", 1), ("00003", 2), ("00003", 2), edition_date=date(2025, 2, 2)
    ),
    "ev_count_history": demand(("Ash", "100"), ("Birch", "100"), release_date=FEBRUARY)
    + demand(("Ash", "1"), release_date=date(2025, 2, 12)),
}


@pytest.fixture(scope="module")
def worked_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("worked"), **TABLES)


def test_top_dcfc_share_breaks_ties_by_name_and_limits_to_ten(spark, tmp_path):
    rows = [
        make_station(n, 1, 1, county=county)
        for n, county in enumerate([None, *"JIHGFEDCBA"])
    ]
    rows += [
        make_station(20, 9_999, 10_000, county="Z"),
        make_station(21, -5, 5, county="Portless"),
    ]
    ranked_df = get_queries()["sql_top_dcfc_share"](
        spark, write_data_dir(tmp_path, raw_stations=rows)
    )
    assert_same_rows(
        ranked_df.select("rank", "county"), enumerate("ZABCDEFGHI", start=1)
    )


@pytest.mark.parametrize(
    ("name", "rank", "length"),
    [("busy_top_per_county", "rank", 10)],
)
def test_county_top_n_breaks_ties_lexicographically(
    spark, tmp_path, name, rank, length
):
    tied_stations = [make_station(n, 8, zip="00001") for n in range(30)]
    data_dir = write_data_dir(tmp_path, **TABLES | {"raw_stations": tied_stations})
    ranked_df = get_queries()[name](spark, data_dir)
    expected_names = sorted(row["station_name"] for row in tied_stations)[:length]
    assert_same_rows(
        ranked_df.select(rank, "station_name"), enumerate(expected_names, start=1)
    )
