"""Test WARC round trips and input splits. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from chargegap.llm import warc
from chargegap.llm.warc_records import ArchiveReader, CorruptArchiveError, encode_record
from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, with_extra_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(block, level=6):
    content = gzip.decompress(encode_record({"WARC-Type": "resource"}, block))
    return gzip.compress(content, level)


def read_record_offsets_by_split(data, split_bytes):
    reader = ArchiveReader(pa.BufferReader(data), "test")
    splits = (
        reader.records_starting_in(start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    )
    return [record.start for records in splits for record in records]


@pytest.mark.parametrize("split", [1, 2, 97, 10**6])
def test_each_record_is_read_by_the_split_containing_its_start(split):
    members = [
        make_gzip_member(b"\x1f\x8b\x08 decoy %d" % n, level=n % 2) for n in range(12)
    ]
    expected = list(accumulate(map(len, members[:-1]), initial=0))
    assert read_record_offsets_by_split(b"".join(members), split) == expected


def test_archive_nested_in_payload_yields_no_records():
    rng = random.Random(1)
    nested_archive = b"".join(
        make_gzip_member(rng.randbytes(2_000)) for _ in range(100)
    )
    members = [
        make_gzip_member(b"first"),
        make_gzip_member(nested_archive, level=0),
        make_gzip_member(b"last"),
    ]
    assert nested_archive[:30_000] in members[1]
    expected = list(accumulate(map(len, members[:-1]), initial=0))
    assert read_record_offsets_by_split(b"".join(members), 10_000) == expected


@pytest.mark.parametrize("place", [5, 70_100, 150_000, -3])
def test_corrupt_archive_raises_error(place):
    rng = random.Random(2)
    data = bytearray(
        b"".join(make_gzip_member(rng.randbytes(2_000)) for _ in range(100))
    )
    del data[place : place + 2]
    with pytest.raises(CorruptArchiveError):
        read_record_offsets_by_split(bytes(data), 70_000)


def test_round_trip_preserves_pages(spark, tmp_path):
    rng = random.Random(3)
    output_dir = tmp_path / "my 100% archives"
    rows = [
        (n, f"http://example.org/{n}", f"<p>{generate_text(rng, 200, 'cc')}</p>")
        for n in range(40)
    ]
    rows += [(100 + n, None, rows[0][2]) for n in range(25)]
    rows += [
        (200, "http://x/\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
        rows[1],
        rows[1],
    ]
    rows += [
        (201, "", None),
        (202, "é", ""),
        (None, None, rows[2][2]),
        (None, None, "no id"),
    ]
    rows += [(203, "long", generate_text(rng, 200_000))]
    pages = with_extra_columns(
        create_df(spark, PAGE_SCHEMA, rows), "payload", "original", "HTML"
    )
    assert warc.write_warc(pages, str(output_dir)).groupBy().sum("records").first()[
        0
    ] == len(rows)

    expected_index, expected_responses = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        duplicate_ids = [
            other_id for other_id, _, text in rows if (text or "") == (html or "")
        ]
        max_id = max(
            (other_id for other_id in duplicate_ids if other_id is not None),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == max_id else ("revisit", max_id)
        )
        expected_index.append((page_id, len(payload), digest, *type_and_reference))
        expected_responses += [(page_id, payload)] * (page_id == max_id)
    records = warc.read_warc(spark, str(output_dir), split_bytes=60_000)
    assert_same_rows(warc.build_page_index(records), expected_index)
    responses = records.filter("record_type = 'response'")
    assert_same_rows(responses.select("page_id", "payload"), expected_responses)
    assert all(
        gzip.open(file).read(10) == b"WARC/1.1\r\n" for file in output_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, str(output_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_df(
        spark, PAGE_SCHEMA, [(n, "u", html) for n, html in enumerate(["ab", "abc"] * 2)]
    )
    warc.write_warc(pages, str(tmp_path), min_revisit_bytes=3)
    revisits = warc.read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert_same_rows(revisits.select("page_id"), [(1,)])


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        warc.write_warc(
            create_df(spark, PAGE_SCHEMA, []), str(tmp_path / "none")
        ).count()
        == 0
    )
    assert (
        warc.build_page_index(warc.read_warc(spark, str(tmp_path / "none"))).count()
        == 0
    )
