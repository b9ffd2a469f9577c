"""Encode WARC 1.1 records as gzip members, and read the members that start in a byte range."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# A deflate stored block holds at most 65,535 uncompressed bytes. An archive nested in a record's
# payload can therefore appear verbatim, but never as a contiguous chain of members this long.
_VALIDATION_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not one complete WARC record in one gzip member."""


class WarcRecord(NamedTuple):
    """A record with lower-case header names, and the offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block without HTTP headers; transfer and content encodings are not decoded."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        head + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_FORMAT
    )


class ArchiveReader:
    """Streaming reader for an open archive; holds one buffer and one record in memory at a time."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records whose first byte is in the range, even if they end beyond it.

        Reads ahead as far as the next range does to validate its first record. Corruption that
        would make that range skip records therefore raises ``CorruptArchiveError`` here.
        """
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record_at(offset)
            yield record
            offset = record.end
        self._prove_chain(offset)

    def _first_member(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            magic_offset = -1
            while (magic_offset := chunk.find(_GZIP_MAGIC, magic_offset + 1)) >= 0:
                try:
                    self._prove_chain(chunk_start + magic_offset)
                except CorruptArchiveError:
                    continue
                return chunk_start + magic_offset
        return None

    def _prove_chain(self, offset: int) -> None:
        validation_end = min(offset + _VALIDATION_BYTES, self._size)
        while offset < validation_end:
            offset = self._record_at(offset).end

    def _record_at(self, start: int) -> WarcRecord:
        content, end = self._inflate(start)
        head, _, body = content.partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in head.decode(errors="replace").split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        block = body.removesuffix(_BLANK_LINE)
        content_length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not content_length.isdecimal()
            or int(content_length) != len(block)
        ):
            raise CorruptArchiveError(f"{self._name}: malformed record at byte {start}")
        return WarcRecord(start, end, headers, block)

    def _inflate(self, start: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"{self._name}: bad gzip member at byte {start}"
                ) from error
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                raise CorruptArchiveError(
                    f"{self._name}: no whole record at byte {start}"
                )
            offset += len(chunk)
        return bytes(content), offset - len(decompressor.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - length:
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]
