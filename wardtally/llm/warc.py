"""Executor-side WARC record reader that tolerates corrupt data.

Files are uncompressed, or have one gzip member per record if their name ends in ``.gz``. They are
opened with Arrow's file systems, which support local and mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20
_BLANK_LINE = b"\r\n\r\n"
_GZIP = zlib.MAX_WBITS | 16
_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(
    rb"\r\n(warc-record-id|content-length|warc-block-digest):[ \t]*(\S+)", re.I
)


class Record(NamedTuple):
    """A WARC record, or an unparseable byte range that extends to the next record.

    A record is ``intact`` if its framing matches its header and its checksum, if any, is valid.
    The checksum is that of the gzip member, or the block digest for uncompressed files.
    ``digest`` is the SHA-256 of the stored bytes.
    """

    offset: int
    length: int
    record_id: str | None
    intact: bool
    digest: str


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style URI to an Arrow file system and path."""
    prefix, path = re.fullmatch(r"(\w+:(?://[^/]*)?)?(.*)", uri, re.DOTALL).groups()
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", prefix or "file:") + quote(path)
    )


def list_archives(folder: str) -> dict[str, int]:
    """Recursively list the WARC files in a folder, mapping relative path to size in bytes."""
    file_system, root = resolve_uri(folder)
    return {
        info.path.removeprefix(root).lstrip("/"): info.size
        for info in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if info.is_file and info.path.endswith((".warc", ".warc.gz"))
    }


def read_records(uri: str, start: int, end: int) -> Iterator[Record]:
    """Yield the records that start within a byte range. Adjacent ranges leave no gaps."""
    file_system, path = resolve_uri(uri)
    with file_system.open_input_file(path) as file:
        yield from _WarcReader(file, is_zipped=path.endswith(".gz")).records(start, end)


class _WarcReader:
    """WARC file reader that uses a single fixed-size buffer regardless of record length."""

    def __init__(self, file: pa.NativeFile, is_zipped: bool) -> None:
        self._file = file
        self._size = file.size()
        self._is_zipped = is_zipped
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        offset = self._next_start(start, end) if start else 0
        if offset >= end:
            return
        # Unparseable bytes belong to the same range as the preceding record.
        while offset < self._size and (offset < end or not self._starts_record(offset)):
            fields = _fields(self._header(offset))
            framing = (
                self._unzip(offset) if self._is_zipped else self._check(offset, fields)
            )
            record_end, intact = framing or (
                self._next_start(offset + 1, self._size),
                False,
            )
            digest = _hash("sha256", self._chunks(offset, record_end)).hex()
            yield Record(
                offset,
                record_end - offset,
                fields.get("warc-record-id"),
                intact,
                digest,
            )
            offset = record_end

    def _check(self, offset: int, fields: dict[str, str]) -> tuple[int, bool] | None:
        """Return ``(end offset, intact)`` for an uncompressed record, or None if badly framed."""
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            return None
        block_start = offset + len(self._header(offset)) + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if self._read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        algorithm, _, expected = (
            fields.get("warc-block-digest", "").lower().partition(":")
        )
        intact = True
        if algorithm in ("md5", "sha1", "sha256", "sha512"):
            actual = _hash(algorithm, self._chunks(block_start, block_end))
            encoded_digests = actual.hex(), base64.b32encode(
                actual
            ).decode().lower().rstrip("=")
            intact = expected.rstrip("=") in encoded_digests
        return block_end + len(_BLANK_LINE), intact

    def _unzip(self, offset: int) -> tuple[int, bool] | None:
        """Return ``(end offset, True)`` for a gzip member, or None if truncated or corrupt."""
        decompressor = zlib.decompressobj(_GZIP)
        try:
            for chunk in self._chunks(offset, self._size):
                decompressor.decompress(chunk)
                offset += len(chunk)
                if decompressor.eof:
                    return offset - len(decompressor.unused_data), True
        except zlib.error:
            pass
        return None

    def _header(self, offset: int) -> bytes:
        """Return the header at ``offset`` without its trailing blank line; empty if not found."""
        decompressor = zlib.decompressobj(_GZIP)
        data = b""
        try:
            for chunk in self._chunks(offset, offset + _MAX_HEADER_BYTES, 512):
                data += decompressor.decompress(chunk) if self._is_zipped else chunk
                if (
                    _BLANK_LINE in data
                    or not b"WARC/".startswith(data[:5])
                    or decompressor.eof
                ):
                    break
        except zlib.error:
            pass
        return data.partition(_BLANK_LINE)[0] if _RECORD_START.match(data) else b""

    def _starts_record(self, offset: int) -> bool:
        return bool(self._header(offset))

    def _next_start(self, start: int, end: int) -> int:
        """Return the offset of the first record in a byte range, or ``end`` if there is none."""
        marker = _GZIP_START if self._is_zipped else _RECORD_START
        for offset in range(start, end, _CHUNK_BYTES):
            for match in marker.finditer(self._read(offset, _CHUNK_BYTES + 16)):
                if self._starts_record(offset + match.start()):
                    return min(offset + match.start(), end)
        return end

    def _chunks(
        self, start: int, end: int, chunk_size: int = _CHUNK_BYTES
    ) -> Iterator[bytes]:
        for offset in range(start, min(end, self._size), chunk_size):
            yield self._read(offset, min(chunk_size, end - offset))

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset >= end:
            return b""
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]


def _fields(header: bytes) -> dict[str, str]:
    return {
        k.decode().lower(): v.decode(errors="replace")
        for k, v in _FIELD.findall(header)
    }


def _hash(algorithm: str, chunks: Iterable[bytes]) -> bytes:
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    return hasher.digest()
