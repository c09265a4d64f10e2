"""Encode WARC records (ISO 28500) and recover all valid records from a corrupt file."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WINDOW = 31
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.17\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record. ``offset`` and ``length`` locate the record, or its gzip member, in the file."""

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. ``reason`` names the check that failed at its start."""

    offset: int
    length: int
    reason: str


class _ValidSegment(NamedTuple):
    """An uncompressed record or an intact gzip member, whose ``entries`` are decoded lazily."""

    offset: int
    length: int
    entries: Iterable[Record | Gap]


class _CorruptRecordError(Exception):
    pass


def encode_record(
    fields: Mapping[str, str], block: bytes, compression: int | None
) -> bytes:
    """Serialize a record with its length and block digest, gzipped at level ``compression`` unless that is None."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header_fields.items())]
    )
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record
        if compression is None
        else zlib.compress(record, compression, _GZIP_WINDOW)
    )


def recover_records(
    file: BinaryIO, size: int, max_record_bytes: int, span: range | None = None
) -> Iterator[Record | Gap]:
    """Yield a file's valid records and the gaps between them, in order; together they cover every byte.

    After a validation failure, the scan resumes at the next byte and looks for a gzip header or version
    line where all checks pass. An incorrect length therefore never causes later records to be skipped.
    With ``span``, reading begins at its first byte and only includes entries that start within it.
    """
    for segment in _walk(
        _BufferedSource(file, size),
        range(size) if span is None else span,
        max_record_bytes,
    ):
        yield from _get_entries(segment)


def find_valid_extent(
    file: BinaryIO, size: int, max_record_bytes: int, span: range
) -> tuple[int | None, int | None]:
    """Return the start of the first and end of the last record or intact member `recover_records` finds in ``span``."""
    start = end = None
    for segment in _walk(_BufferedSource(file, size), span, max_record_bytes):
        if not isinstance(segment, Gap):
            start = segment.offset if start is None else start
            end = segment.offset + segment.length
    return start, end


def _walk(
    source: _BufferedSource, span: range, max_record_bytes: int, members: bool = True
) -> Iterator[_ValidSegment | Gap]:
    """Yield each valid record or intact gzip member, and the byte ranges between them as gaps."""
    offset, gap = span.start, None
    while offset < span.stop:
        try:
            if members and source.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
                segment = _read_gzip_member(source, offset, max_record_bytes)
            else:
                record = _read_plain_record(source, offset, max_record_bytes)
                segment = _ValidSegment(offset, record.length, [record])
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = source.next_start(offset + 1, span.stop)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield segment
        offset, gap = offset + segment.length, None
    if gap:
        yield gap._replace(length=span.stop - gap.offset)


def _get_entries(segment: _ValidSegment | Gap) -> Iterable[Record | Gap]:
    return [segment] if isinstance(segment, Gap) else segment.entries


class _BufferedSource:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self.size = size
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if offset < self._start or end > self._start + len(self._buffer):
            self._file.seek(offset)
            self._start, self._buffer = offset, self._file.read(
                max(length, _BUFFER_BYTES)
            )
        return self._buffer[offset - self._start : end - self._start]

    def next_start(self, offset: int, stop: int) -> int:
        """Return the offset of the next gzip header or version line, or ``stop`` if that comes first."""
        for start in range(offset, stop, _CHUNK_BYTES):
            if match := _RECORD_START.search(
                self.read(start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return min(stop, start + match.start())
        return stop


class _ChunkStream(_BufferedSource):
    """Streaming reader over ``chunks``. The scan backtracks by at most one header, so older bytes are discarded."""

    def __init__(self, chunks: Iterator[bytes], size: int):
        self._pieces = chunks
        self.size = size
        self._start = 0
        self._buffer = bytearray()

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        while self._start + len(self._buffer) < end:
            self._buffer += next(self._pieces)
        if (discard_bytes := offset - _MAX_HEADER_BYTES - self._start) > 0:
            del self._buffer[:discard_bytes]
            self._start += discard_bytes
        return bytes(memoryview(self._buffer)[offset - self._start : end - self._start])


def _read_gzip_member(
    source: _BufferedSource, offset: int, max_record_bytes: int
) -> _ValidSegment:
    """Read a gzip member. Its trailing checksum must be verified first, so a large member is decompressed twice."""
    buffered_chunks, size = [], 0
    for chunk, end in _decompress_member(source, offset):
        if (size := size + len(chunk)) <= _BUFFER_BYTES:
            buffered_chunks.append(chunk)
    if size == 0:
        raise _CorruptRecordError("no_version_line")
    chunks = (
        iter(buffered_chunks)
        if size <= _BUFFER_BYTES
        else (chunk for chunk, _ in _decompress_member(source, offset))
    )

    def iter_entries() -> Iterator[Record | Gap]:
        for segment in _walk(
            _ChunkStream(chunks, size), range(size), max_record_bytes, members=False
        ):
            if isinstance(segment, Gap) and segment.length > max_record_bytes:
                segment = segment._replace(reason="too_large")
            for entry in _get_entries(segment):
                yield entry._replace(offset=offset, length=end - offset)

    return _ValidSegment(offset, end - offset, iter_entries())


def _decompress_member(
    source: _BufferedSource, offset: int
) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed chunks of a gzip member, each with the file offset consumed so far."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (compressed := source.read(offset, _CHUNK_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip_member") from error
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _read_plain_record(
    source: _BufferedSource, offset: int, max_record_bytes: int
) -> Record:
    fields, start = _parse_header(source, offset)
    end = start + int(fields["content-length"]) + len(BLANK_LINE)
    if end > source.size:
        raise _CorruptRecordError("truncated")
    if end - offset > max_record_bytes:
        raise _CorruptRecordError("too_large")
    terminated_block = source.read(start, end - start)
    if not terminated_block.endswith(BLANK_LINE):
        raise _CorruptRecordError("wrong_length")
    block = terminated_block[: -len(BLANK_LINE)]
    if _has_digest_mismatch(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong_block_digest")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    is_complete = fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if (
        is_complete
        and "warc-block-digest" not in fields
        and _has_digest_mismatch(fields.get("warc-payload-digest", ""), payload)
    ):
        raise _CorruptRecordError("wrong_payload_digest")
    return Record(offset, end - offset, fields, http_head, payload)


def _parse_header(source: _BufferedSource, offset: int) -> tuple[dict[str, str], int]:
    """Return the fields keyed by lowercase name and the block's offset. Repeated fields are comma-joined."""
    head = source.read(offset, _CHUNK_BYTES)
    if not _VERSION_LINE.match(head):
        raise _CorruptRecordError("no_version_line")
    if BLANK_LINE not in head:
        head = source.read(offset, _MAX_HEADER_BYTES)
    length = head.find(BLANK_LINE)
    if length < 0:
        raise _CorruptRecordError(
            "bad_header" if offset + len(head) < source.size else "truncated"
        )
    fields: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", head[:length].decode(errors="replace")
    ).split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip()
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise _CorruptRecordError("bad_header")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields, offset + length + len(BLANK_LINE)


def _has_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Check whether a base16/32/64 digest such as ``sha1:...`` fails to match ``data``. Unknown algorithms pass."""
    algorithm, _, expected = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest, expected = (
        hashlib.new(algorithm, data).digest(),
        expected.rstrip("=").lower(),
    )
    encoders = (base64.b16encode, base64.b32encode, base64.b64encode)
    return all(
        encode(digest).decode().rstrip("=").lower() != expected for encode in encoders
    )
