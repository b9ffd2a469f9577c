"""Generate a full set of input tables with frequent edge-case values, ties and duplicates.

All data is synthetic, including the intentionally malformed pages and files.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from chargegap.schemas import STATION_COLUMNS
from tests.builders import make_feed_page

COUNTIES = {
    "01": "Oak",
    "02": "McFern",
    "03": "O'Lake 9th",
    "04": "Él Río",
    "05": "Nowhere",
}
SNAPSHOT_IDS = (3, 4, 9, 10, 25)

_ZIPS = (
    "90001",
    "90002",
    "90003",
    "00501",
    "90005",
    " 90001",
    "501",
    "90002-1234",
    "N/A",
    None,
)
_COUNTS = (
    None,
    None,
    "0",
    "0",
    "1",
    "2",
    "8",
    "9.0",
    "7.9",
    "-1",
    "-2.5",
    " 12 ",
    "+3",
    "2e1",
)
_INVALID_NUMBERS = (
    "",
    "NaN",
    "inf",
    "1e999",
    "2d",
    "1,200",
    "1_000",
    "0x10",
    "two",
    "4\n",
    " ",
)
_MALFORMED_COORDINATES = ("-120,5", "-119.25°", "36", "36", "", None)
_PLACE_NAMES = (
    *COUNTIES.values(),
    " oak county ",
    "OAK\u00a0",
    "\tmcfern County County",
    "County",
    " County",
    "st.mary-by-the-sea",
    "él  río",
    "   ",
    " NA ",
    "None",
    "",
    None,
    None,
    None,
)
_STATION_FIELD_VALUES = {
    "id": (*map(str, range(1, 25)), "007", "1", "1", "", "NULL", None),
    "station_name": (
        "Deck",
        "deck",
        'The "Mill", East',
        "a\\b",
        "Two\r\nlines",
        " 駅 ",
        "😀",
        None,
    ),
    "status_code": ("E",) * 8 + ("P", None),
    "ev_network": ("Volt", " VOLT ", "Ampère", "AMPÈRE", " ", "n/a", None),
    "ev_network_web": ("https://volt.example/", None),
    "city": _PLACE_NAMES,
    "county": _PLACE_NAMES + (None,) * 10,
    "state": ("CA",) * 8 + ("ca", None),
    "zip": _ZIPS + ("90001",) * 4,
    "latitude": ("32", "42", "35.5", "35.5001", " 36.25 ", "3.7e1", "0", "-120") * 9
    + _INVALID_NUMBERS,
    "longitude": ("-125", "-114", "-120.01", "-120.0101", "-118.", "0", "120") * 6
    + _MALFORMED_COORDINATES,
    "ev_dc_fast_num": _COUNTS * 2 + _INVALID_NUMBERS,
    "ev_level2_evse_num": _COUNTS * 3 + _INVALID_NUMBERS,
    "ev_connector_types": ("J1772", "j1772, CCS ,J1772,", " , ", "", "N/A", None),
    "access_days_time": ("24/7", "Mon-Fri 8am-6pm", "Guests only", "ask\nfirst", None),
    "facility_type": ("HOTEL", "PARK", "<NA>", None),
    "station_phone": ("200-555-0100", None),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "raw_stations": _with_duplicates(
            rng, [_generate_station(rng) for _ in range(400)]
        ),
        "station_history": _with_duplicates(rng, _generate_history(rng)),
        "feed_pages": _with_duplicates(rng, _generate_feed_pages(rng)),
        "feed_snapshots": _generate_snapshots(),
        "station_files": _generate_csv_files(
            rng, STATION_COLUMNS, lambda: _generate_station(rng)
        ),
        "demand_files": _generate_csv_files(
            rng, ("county", "ev_count"), lambda: _generate_ev_count_row(rng)
        ),
        "counties": [
            {"county_fips": code, "county": name} for code, name in COUNTIES.items()
        ],
        "zip_crosswalk": _generate_crosswalk(rng),
        "crosswalk_history": [
            row | {"edition_date": date(2025, 1, day)}
            for day in (4, 9, 20)
            for row in _generate_crosswalk(rng)
        ],
        "ev_counts": _with_duplicates(
            rng, [_generate_ev_count_row(rng) for _ in range(16)]
        ),
        "ev_count_history": [
            _generate_ev_count_row(rng) | {"release_date": date(2025, 1, day)}
            for day in (1, 10, 30)
            for _ in range(10)
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_station(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _STATION_FIELD_VALUES.items()}


def _get_snapshot_timestamp(snapshot_id: int) -> datetime:
    return datetime(2025, 1, snapshot_id, 23, 30, tzinfo=UTC)


def _generate_history(rng: random.Random) -> list[dict]:
    base_stations = [_generate_station(rng) for _ in range(45)]
    rows = []
    for record_id in rng.sample(range(10_000), 200):
        snapshot_id = rng.choice(SNAPSHOT_IDS)
        updates = {
            name: rng.choice(_STATION_FIELD_VALUES[name])
            for name in _STATION_FIELD_VALUES
            if rng.random() < 0.08
        }
        fetched_at = _get_snapshot_timestamp(snapshot_id) + timedelta(
            minutes=rng.choice((0, 30, 45, 200))
        )
        metadata = {
            "record_id": record_id,
            "snapshot_id": snapshot_id,
            "fetched_at": fetched_at,
        }
        rows.append(metadata | rng.choice(base_stations) | updates)
    invalid_row = {
        "record_id": 10_000,
        "snapshot_id": 28,
        "fetched_at": _get_snapshot_timestamp(28),
        "id": "1",
    }
    return [*rows, invalid_row]


def _generate_feed_pages(rng: random.Random) -> list[dict]:
    def generate_feed_station() -> dict:
        fields = {
            name: value
            for name, value in _generate_station(rng).items()
            if rng.random() < 0.95
        }
        typed_fields = {
            "id": rng.randrange(20),
            "latitude": 35.25,
            "ev_connector_types": rng.choice((["J1772", "CCS"], [], ["a"])),
            "fuel_type_code": "CNG",
            "extra": rng.choice((True, {"id": 1}, [1], 2.5)),
        }
        return fields | {
            name: value for name, value in typed_fields.items() if rng.random() < 0.25
        }

    station_lists = [
        [generate_feed_station() for _ in range(rng.randrange(9))] for _ in range(25)
    ]
    malformed_bodies = (
        None,
        "",
        "<html>",
        '{"error": {}}',
        '{"total_results": 99, "fuel_stations": [{"id"',
    )
    malformed_bodies += (
        '{"total_results": 99, "fuel_stations": null}',
        '{"fuel_stations": []} x',
        "[]",
    )
    return [
        make_feed_page(
            page_id,
            rng.choice([*station_lists, *station_lists, *malformed_bodies]),
            total=rng.choice((0, 0, 3, 30)),
            snapshot_id=rng.choice(SNAPSHOT_IDS[-2:]),
            pull_id=min(rng.randrange(20), 12),
            page_offset=rng.choice((0, 200)),
        )
        for page_id in range(90)
    ]


def _generate_snapshots() -> list[dict]:
    bodies = {
        3: '{"last_updated": "2025-01-02T03:04:05.678-08:00"}',
        4: '{\n"last_updated": "2025-02-30T00:00:00Z"\n}',
        5: '{"last_updated": "2025-01-02T03:04:05Z"}',
        6: '{"last_updated": "2025-01-02 03:04:05"}',
        7: '{"last_updated": "2025-01-02T03:04:05Z"} trailing',
        8: '{"last_updated": null}',
        10: '{"last_updated": "20',
        25: None,
    }
    return [
        {
            "snapshot_id": snapshot_id,
            "taken_at": _get_snapshot_timestamp(snapshot_id),
            "body": body,
        }
        for snapshot_id, body in bodies.items()
    ]


def _generate_crosswalk(rng: random.Random) -> list[dict]:
    fips_codes = ("01", "02", "03", "04") * 2 + ("1", "99", None)
    rows = [
        {"zip": rng.choice(_ZIPS), "county_fips": rng.choice(fips_codes)}
        for _ in range(12)
    ]
    return _with_duplicates(rng, [*rows, {"zip": "90001", "county_fips": "01"}])


def _generate_ev_count_row(rng: random.Random) -> dict:
    names = (
        *COUNTIES.values(),
        *COUNTIES.values(),
        " OAK\u00a0",
        "mcfern",
        "Oak County",
        "",
        None,
    )
    counts = ("100", "100", "2500", "812.6", "40000", "0", "-5", "n/a", "12,105", None)
    return {"county": rng.choice(names), "ev_count": rng.choice(counts)}


def _generate_csv_files(
    rng: random.Random, columns: tuple[str, ...], make_row
) -> list[dict]:
    contents = [None, "", "\ufeff", "\n\r\n", ",".join(columns)]
    for _ in range(25):
        header = [name for name in columns if rng.random() < 0.9]
        header += rng.sample(
            ("ZIP", "note", " County ", columns[0], ""), rng.randrange(1, 3)
        )
        rng.shuffle(header)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(("\n", "\r\n")),
            quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        writer.writerow(header)
        for _ in range(rng.randrange(8)):
            row = make_row()
            values = [row.get(name, "x") for name in header]
            writer.writerow(
                rng.choice([values] * 5 + [values[:-2], [*values, "surplus"], []])
            )
        content = rng.choice(("", "\ufeff", "\n")) + buffer.getvalue()
        contents.append(rng.choice((content, content.rstrip("\r\n"))))
    return [
        {"file_id": file_id, "file_name": "drop.csv", "content": content}
        for file_id, content in enumerate(contents)
    ]
