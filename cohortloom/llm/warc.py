"""Locate records in a plain or per-record gzipped WARC file (ISO 28500), tolerating corruption."""

import base64
import hashlib
import re
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa

_MAGIC = b"WARC/1."
_DOUBLE_CRLF = b"\r\n\r\n"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_HEADER_END = re.compile(_DOUBLE_CRLF)
_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
# Search limit for the end of a header. Records with longer headers cannot be validated.
_MAX_HEADER_BYTES = 1 << 20
_HEADER_TEXT = re.compile(rb"WARC/1\.[0-9]\r\n[^\x00-\x08]*")
_CHUNK_BYTES = 1 << 14
_MAX_CACHED_BLOCKS = 4


class ArchiveReader:
    """Random-access file reader that keeps only a small LRU cache of blocks in memory."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = 4 << 20) -> None:
        size = self.size = file.size()

        @lru_cache(_MAX_CACHED_BLOCKS)
        def read_block(start: int) -> memoryview:
            return memoryview(file.read_at(min(block_bytes, size - start), start))

        self._block_at = read_block
        self._block_bytes = block_bytes

    def pieces(self, start: int, stop: int) -> Iterator[memoryview]:
        """Yield the bytes from ``start`` to ``stop`` in chunks, ending early at EOF."""
        stop = min(stop, self.size)
        while start < stop:
            offset = start % self._block_bytes
            chunk = self._block_at(start - offset)[offset:][
                : min(stop - start, _CHUNK_BYTES)
            ]
            if not chunk:
                raise EOFError("the archive was cut short while it was being read")
            yield chunk
            start += len(chunk)

    def read(self, start: int, length: int) -> bytes:
        """Read up to ``length`` bytes from offset ``start``."""
        return b"".join(self.pieces(start, start + length))

    def find(
        self, pattern: re.Pattern, start: int, stop: int
    ) -> tuple[int, bytes] | None:
        """Return the offset and bytes of the first match, which must be no longer than ``_MAGIC``."""
        overlap = b""
        for chunk in self.pieces(start, stop):
            window = overlap + chunk
            if match := pattern.search(window):
                return start - len(overlap) + match.start(), match[0]
            start = start + len(chunk)
            overlap = window[-len(_MAGIC) :]
        return None


def compute_digest(algorithm: str, chunks: Iterable[memoryview]) -> bytes:
    """Return the digest of the concatenated chunks."""
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    return hasher.digest()


class Extent(NamedTuple):
    """A byte range containing either a record or unparseable data.

    ``oversized`` marks an unparseable range that starts with a header too long to validate.
    """

    offset: int
    length: int
    intact: bool
    record_id: str | None = None
    uri: str | None = None
    oversized: bool = False


class _OversizedHeaderError(Exception):
    """Raised when a candidate header exceeds ``_MAX_HEADER_BYTES``."""


class _GzipMember:
    """Streaming decompressor for the gzip member at a given offset."""

    def __init__(self, archive: ArchiveReader, start: int) -> None:
        self._pieces = archive.pieces(start, archive.size)
        self.end = start
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._held = bytearray()

    def _inflate_more(self) -> bool:
        if self._inflater.eof:
            return False
        if (chunk := next(self._pieces, None)) is None:
            raise zlib.error("the member is cut short")
        self._held += self._inflater.decompress(chunk)
        self.end += len(chunk) - len(self._inflater.unused_data)
        return True

    def take(self, length: int) -> Iterator[bytearray]:
        """Yield up to ``length`` decompressed bytes in chunks."""
        while length and (self._held or self._inflate_more()):
            chunk = self._held[:length]
            del self._held[:length]
            length -= len(chunk)
            yield chunk

    def take_header(self) -> bytes:
        """Read through the next blank line, up to ``_MAX_HEADER_BYTES``."""
        while (end := self._held.find(_DOUBLE_CRLF, 0, _MAX_HEADER_BYTES)) < 0:
            if len(self._held) >= _MAX_HEADER_BYTES or not self._inflate_more():
                return b"".join(self.take(_MAX_HEADER_BYTES))
        return b"".join(self.take(end + len(_DOUBLE_CRLF)))


def _parse_header_fields(header: bytes) -> dict[bytes, str] | None:
    """Parse ``header``, or return None unless it is complete and has a valid Content-Length."""
    if (
        len(header) == _MAX_HEADER_BYTES
        and _DOUBLE_CRLF not in header
        and _HEADER_TEXT.fullmatch(header)
    ):
        raise _OversizedHeaderError
    if not (header.startswith(_MAGIC) and header.endswith(_DOUBLE_CRLF)):
        return None
    matches = _FIELD.findall(header)
    fields = {
        name.lower(): value.decode(errors="replace").strip() for name, value in matches
    }
    return (
        fields
        if re.fullmatch(r"[0-9]{1,18}", fields.get(b"content-length", ""))
        else None
    )


def _matches_digest(block: Iterable[memoryview], expected: str) -> bool:
    """Check a block against its expected digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = compute_digest(algorithm, block)
    base32 = base64.b32encode(digest).decode().lower()
    return value in (digest.hex(), base32, base32.rstrip("="))


def _build_extent(
    start: int, end: int, intact: bool, fields: dict[bytes, str]
) -> Extent:
    identifiers = fields.get(b"warc-record-id"), fields.get(b"warc-target-uri")
    return Extent(start, end - start, intact, *identifiers)


def _read_plain_record(archive: ArchiveReader, start: int) -> Extent | None:
    header_end = archive.find(_HEADER_END, start, start + _MAX_HEADER_BYTES)
    block_start = (
        header_end[0] + len(_DOUBLE_CRLF) if header_end else start + _MAX_HEADER_BYTES
    )
    if not (fields := _parse_header_fields(archive.read(start, block_start - start))):
        return None
    end = block_start + int(fields[b"content-length"])
    if archive.read(end, len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        return None
    intact = _matches_digest(
        archive.pieces(block_start, end), fields.get(b"warc-block-digest", "")
    )
    return _build_extent(start, end + len(_DOUBLE_CRLF), intact, fields)


def _read_gzipped_record(archive: ArchiveReader, start: int) -> Extent | None:
    """Return the extent of the gzip member at ``start``, with its first record's ID and URI.

    The member is intact only if all its records are. The gzip checksum alone cannot detect
    corruption that occurred before compression.
    """
    member = _GzipMember(archive, start)
    try:
        if not (first_fields := _parse_header_fields(member.take_header())):
            return None
        fields, intact = first_fields, True
        while fields and intact:
            block = member.take(int(fields[b"content-length"]))
            intact = _matches_digest(block, fields.get(b"warc-block-digest", ""))
            deque(block, 0)
            intact &= b"".join(member.take(len(_DOUBLE_CRLF))) == _DOUBLE_CRLF
            header = member.take_header()
            fields = _parse_header_fields(header)
            intact &= bool(fields) or not header
        deque(member.take(sys.maxsize), 0)
    except zlib.error:
        return None
    return _build_extent(start, member.end, intact, first_fields)


def extents(archive: ArchiveReader) -> Iterator[Extent]:
    """Yield ordered extents covering each byte once, resuming at the next record after corruption."""
    prev_end = cursor = 0
    oversized = False
    while match := archive.find(_RECORD_START, cursor, archive.size):
        start, magic = match
        try:
            record = (_read_plain_record if magic == _MAGIC else _read_gzipped_record)(
                archive, start
            )
        except _OversizedHeaderError:
            record, oversized = None, oversized or start == prev_end
        if record is None:
            cursor = start + len(magic)
            continue
        if record.offset > prev_end:
            yield Extent(prev_end, record.offset - prev_end, False, oversized=oversized)
        yield record
        prev_end = cursor = record.offset + record.length
        oversized = False
    if prev_end < archive.size:
        yield Extent(prev_end, archive.size - prev_end, False, oversized=oversized)
