"""Tests for feed page ingestion. The invalid pages used here are synthetic."""

import json
from pathlib import Path

from chargegap import schemas
from chargegap.operators import feed_audits
from chargegap.plans import feed_ingest
from tests.builders import frame, make_feed_page, make_station
from tests.comparing import assert_same_rows, table_to_tuples

IN_SCOPE_JSON_FIELDS = '"fuel_type_code": "ELEC", "state": "CA", "status_code": "E"'


def read_json_lines(directory: Path) -> list[dict]:
    part_files = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def test_ingests_pages_from_json_files(spark, tmp_path):
    stations_by_file = {
        "snapshot_id=7/page-012.json": [make_station("a")],
        "download.json": [make_station("b")],
    }
    for name, stations in stations_by_file.items():
        path = tmp_path / "landed" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(make_feed_page(0, stations)["body"].replace(", ", ",\n"))
    records = feed_ingest.ingest_pages(
        spark, str(tmp_path / "landed"), str(tmp_path / "out")
    )
    assert_same_rows(
        records.selectExpr("id", "snapshot_id", "page_id = 12"),
        [("a", 7, True), ("b", 0, False)],
    )


def test_audits_detect_ignored_pagination_offset(spark):
    stations = [make_station(1), make_station(2)]
    offsets = {1: 0, 2: 0, 3: 2}
    rows = [
        make_feed_page(page_id, stations, total=4, page_offset=offset)
        for page_id, offset in offsets.items()
    ]
    pages = frame(
        spark,
        schemas.FEED_PAGES,
        [*rows, rows[0], make_feed_page(4, stations[::-1], total=4)],
    )
    assert_same_rows(
        feed_audits.find_replayed_pages(pages),
        [(2, 1, 1, 1, 2, "retry"), (3, 1, 1, 1, 2, "offset_ignored")],
    )
    assert table_to_tuples(feed_audits.audit_completeness(pages)) == [
        (1, 1, 4, 0, 8, 2, 0, 4, "repeated")
    ]


def test_saves_only_parseable_freshness_documents(spark, odd_data, tmp_path):
    for _ in range(2):
        feed_ingest.record_freshness(
            spark, f"{odd_data}/feed_snapshots.parquet", str(tmp_path)
        )
    documents = read_json_lines(tmp_path / "freshness.json")
    assert [document["snapshot_id"] for document in documents] == [3, 4, 5, 6, 8]
    assert documents[1]["document"] == {"last_updated": "2025-02-30T00:00:00Z"}
