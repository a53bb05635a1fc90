"""WARC 1.1 record serialization, and recovery of intact records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice
from math import inf
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 2**30
_MAX_HEADER_BYTES = 2**24
_READ_CHUNK_BYTES = 2**13
# Gzip members above this decompressed size are decompressed again for the scan, not buffered.
_MAX_BUFFER_BYTES = 2**24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_SYNC_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_SYNC_MARKER_BYTES = len(b"WARC/1.1\r\n")


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the validation error at its start."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message identifies the failed check."""


class _GzipMemberReader:
    """A reader that lazily decompresses a gzip member and buffers the data until released."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self._pieces = _decompress_member(file, offset)
        self._held = bytearray()
        self._start = self._place = 0

    def seek(self, position: int) -> None:
        self._place = position

    def read(self, length: int) -> bytes:
        buffer_offset = self._place - self._start
        # Treat corruption as EOF; the first decompression pass already recorded the error.
        with suppress(_CorruptRecordError, StopIteration):
            while len(self._held) < buffer_offset + length:
                self._held += next(self._pieces)[0]
        data = bytes(memoryview(self._held)[buffer_offset : buffer_offset + length])
        self._place += len(data)
        return data

    def release(self, position: int) -> None:
        n_bytes = min(position - self._start, len(self._held))
        del self._held[:n_bytes]
        self._start += n_bytes


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as is conventional in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block length and digest. ``None`` fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into header fields and a body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records of a seekable file and the gaps between them, in order.

    Records may be uncompressed or in gzip members. After a validation error, the scan resumes at
    the next member or version line that passes all checks. Members are streamed record by record,
    so they can be of any size; a record larger than ``max_record_bytes`` is reported as a gap.

    If a member is truncated, the records before the truncation are recovered. If it fails gzip's
    integrity checks, only records with a verified digest are recovered, except that a
    single-record member is rejected outright.
    """
    return _scan_records(
        file, file.seek(0, io.SEEK_END), max_record_bytes, may_inflate=True
    )


def _scan_records(
    file: BinaryIO, size: int, max_record_bytes: int, may_inflate: bool
) -> Iterator[Record | Gap]:
    offset, gap = 0, None
    while offset < size:
        _release_buffer(file, offset)
        try:
            if may_inflate and _read(file, offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                items, end, problem = _scan_gzip_member(file, offset, max_record_bytes)
            else:
                record = _read_record(file, offset, size, max_record_bytes)
                items, end, problem = [record], offset + record.length, None
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_sync_marker(file, offset + 1, size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from items
        offset = end
        gap = Gap(end, 0, problem) if problem else None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _scan_gzip_member(
    file: BinaryIO, offset: int, max_record_bytes: int
) -> tuple[Iterator[Record | Gap], int, str | None]:
    """Scan one gzip member and return its records and gaps, its end offset and any error.

    Each item carries the member's compressed byte range. A corrupt member ends at its last
    recoverable record.
    """
    buffer, size, end, problem = io.BytesIO(), 0, offset, None
    try:
        for chunk, end in _decompress_member(file, offset):
            size += len(chunk)
            if size <= _MAX_BUFFER_BYTES:
                buffer.write(chunk)
    except _CorruptRecordError as error:
        problem = str(error)

    def iter_items() -> Iterator[Record | Gap]:
        reader = (
            buffer if size <= _MAX_BUFFER_BYTES else _GzipMemberReader(file, offset)
        )
        for item in _scan_records(reader, size, max_record_bytes, may_inflate=False):
            may_be_corrupt = problem == "bad_gzip" and isinstance(item, Record)
            if may_be_corrupt and (item.length == size or not _has_digest(item)):
                item = Gap(item.offset, item.length, problem)
            yield item

    if problem:
        record_ends = (
            item.offset + item.length
            for item in iter_items()
            if isinstance(item, Record)
        )
        last_valid_end = max(record_ends, default=0)
        if not last_valid_end:
            raise _CorruptRecordError(problem)
        end = _find_compressed_offset(file, offset, last_valid_end)
        items = (item for item in iter_items() if item.offset < last_valid_end)
    else:
        remaining_items = iter_items()
        # Gaps are never adjacent, so two items are enough to tell whether there is a record.
        first_items = list(islice(remaining_items, 2))
        if not any(isinstance(item, Record) for item in first_items):
            raise _CorruptRecordError(
                first_items[0].problem if first_items else "no_version_line"
            )
        items = chain(first_items, remaining_items)
    return (
        (item._replace(offset=offset, length=end - offset) for item in items),
        end,
        problem,
    )


def _decompress_member(
    file: BinaryIO, offset: int, bytewise_from: float = inf
) -> Iterator[tuple[bytes, int]]:
    """Yield a member's decompressed chunks and their end offsets in the file, up to any error."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        data = _read(file, offset, _READ_CHUNK_BYTES if offset < bytewise_from else 1)
        if not data:
            raise _CorruptRecordError("truncated")
        snapshot = decompressor.copy()
        try:
            chunk = decompressor.decompress(data)
        except zlib.error as error:
            if len(data) == 1:
                raise _CorruptRecordError("bad_gzip") from error
            # A failed call also loses the output before the corruption, so retry byte by byte.
            decompressor, bytewise_from = snapshot, offset
            continue
        offset += len(data) - len(decompressor.unused_data)
        yield chunk, offset


def _find_compressed_offset(file: BinaryIO, offset: int, n_bytes: int) -> int:
    """Return the first file offset by which a member has decompressed to at least ``n_bytes``."""

    def find_offset_before_target(bytewise_from: float) -> int:
        size, previous_end = 0, offset
        for chunk, end in _decompress_member(file, offset, bytewise_from):
            size += len(chunk)
            if size >= n_bytes:
                break
            previous_end = end
        return previous_end

    return find_offset_before_target(bytewise_from=find_offset_before_target(inf)) + 1


def _read_record(
    file: BinaryIO, offset: int, size: int, max_record_bytes: int
) -> Record:
    header = _read_header(file, offset)
    fields, _ = parse_message(header)
    declared_length = fields.get("content-length", "")
    if "warc-type" not in fields or not re.fullmatch("[0-9]{1,18}", declared_length):
        raise _CorruptRecordError("bad_header")
    length = int(declared_length)
    end = offset + len(header) + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated")
    if end - offset > max_record_bytes:
        raise _CorruptRecordError("too_large")
    if _read(file, end - len(_BLANK_LINE), len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    block = _read(file, offset + len(header), length)
    if not _verify_digest(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("bad_digest")
    return Record(offset, end - offset, fields, block)


def _read_header(file: BinaryIO, offset: int) -> bytes:
    header = _read(file, offset, _READ_CHUNK_BYTES)
    if not _VERSION_LINE.match(header):
        raise _CorruptRecordError("no_version_line")
    while _BLANK_LINE not in header:
        chunk = file.read(len(header))
        if not chunk or len(header) >= _MAX_HEADER_BYTES:
            raise _CorruptRecordError("bad_header" if chunk else "truncated")
        header += chunk
    header = header[: header.index(_BLANK_LINE) + len(_BLANK_LINE)]
    # A truncated header runs into the next record's header; the two must not be parsed as one.
    next_version_line = _VERSION_LINE.search(header, 1)
    if (
        next_version_line
        and "warc-type" in parse_message(header[next_version_line.start() :])[0]
    ):
        raise _CorruptRecordError("bad_header")
    return header


def _verify_digest(labelled: str, block: bytes) -> bool:
    """Verify a base32 or hex digest. A missing digest or unknown algorithm is accepted."""
    algorithm, _, expected = labelled.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )


def _has_digest(record: Record) -> bool:
    return (
        record.fields.get("warc-block-digest", "").lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


def _find_next_sync_marker(file: BinaryIO, offset: int, size: int) -> int:
    for chunk_start in range(offset, size, _READ_CHUNK_BYTES):
        _release_buffer(file, chunk_start)
        if match := _SYNC_MARKER.search(
            _read(file, chunk_start, _READ_CHUNK_BYTES + _SYNC_MARKER_BYTES)
        ):
            return chunk_start + match.start()
    return size


def _release_buffer(file: BinaryIO, offset: int) -> None:
    """Discard buffered data before ``offset``, which the scan will not read again."""
    if isinstance(file, _GzipMemberReader):
        file.release(offset)


def _read(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)
