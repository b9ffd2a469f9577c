"""Write web pages as compressed WARC archives, and read archives in byte-range splits.

Tasks open the files through Arrow, so the directory must be on a file system that Arrow supports
and all executors share: a mounted one, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chargegap.llm.batches import slice_batches
from chargegap.llm.frames import null_to_empty, select_typed_columns
from chargegap.llm.warc_records import ArchiveReader, WarcRecord, encode_record
from chargegap.schemas import LONG, TEXT
from chargegap.sources import filesystem, scratch

SPLIT_BYTES = 16 << 20

_BATCH_BYTES = 4 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``); return each file's record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. Null html becomes an empty
    payload, and a null or empty URL becomes ``about:blank``. Null ids rank lowest, and rows tied
    for the largest id are all responses. Other columns are ignored; empty input writes no files.

    The output directory must not already contain files. Each file is renamed to its final name
    only once complete, and a retried task overwrites its own file.
    """
    if filesystem.find_first_data_file(pages.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    arrow_fs, directory = _resolve_filesystem(output_dir)
    arrow_fs.create_dir(directory)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(temp_path, None, _BATCH_BYTES) as file:
            for count, page in enumerate(chain([first_row], rows), start=1):
                file.write(_encode_page_record(page, date))
        arrow_fs.move(temp_path, f"{directory}/{filename}")
        yield pa.record_batch({"file": [filename], "records": [count]})

    records = _with_originals(pages, min_revisit_bytes)
    return scratch.store(
        records.mapInArrow(write_archive, "file string, records long"), "archives"
    )


def read_warc(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at a location as one row per record, without needing an index.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the gzip magic
    number, validates each candidate by decoding it, and reads the records that start in the split.
    ``payload_digest`` is the base32 SHA-1 of the payload read, or a revisit's declared digest.
    A corrupt file raises an error rather than dropping records. With no files, the result is empty.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = unquote(split["path"])
            start = split["start"]
            arrow_fs, fs_path = _resolve_filesystem(path)
            with arrow_fs.open_input_file(fs_path) as file:
                for record in ArchiveReader(file, path).records_starting_in(
                    start, start + split_bytes
                ):
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.block) + record.end - record.start
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.load(location, "binaryFile", pathGlobFilter="*.warc.gz").where(
        "length > 0"
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.select(
        col("_metadata.file_path").alias("path"), starts.alias("start")
    )
    partitioned_splits = splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    )
    return partitioned_splits.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def build_page_index(records: DataFrame) -> DataFrame:
    """Return each page's full payload size and digest, resolving revisits to their responses.

    ``refers_to`` is the response's page id. A revisit whose response is missing has a null size.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    captures = records.where(col("record_type").isin("response", "revisit"))
    captures = captures.withColumn("payload_bytes", length("payload").cast("long"))
    captures = scratch.store(
        captures.select(*columns, "record_id", "refers_to_record"), "captures"
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = (
        captures.where("record_type = 'revisit'")
        .drop("payload_bytes")
        .join(
            scratch.store(originals.distinct(), "responses"), "refers_to_record", "left"
        )
    )
    return responses.select(columns).unionByName(
        revisits.select(*columns, "refers_to"), allowMissingColumns=True
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for revisits, the id and URL of its ``original``."""
    payloads = (
        select_typed_columns(pages, page_id=LONG, url=TEXT, html=TEXT)
        .select(
            "page_id", "url", null_to_empty(col("html")).cast("binary").alias("payload")
        )
        .withColumn("content", unhex(sha2("payload", 256)))
    )
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    originals = scratch.store(originals, "originals")
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return payloads.join(originals.hint("shuffle_hash"), "content", "left").select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )


def _encode_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _payload_digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if original else payload)
    )


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    payload = record.payload()
    declared_digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {
        "path": path,
        "offset": record.start,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": (
            declared_digest
            if headers["warc-type"] == "revisit"
            else _payload_digest(payload)
        ),
        "payload": payload,
    }


def _record_id(page: dict, digest: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    """Percent-encode spaces and control characters in the page URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or _UNKNOWN_URL
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w+:/", location):
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", location), safe=":/@")
        )
    return fs.LocalFileSystem(), location
