"""Encode and parse gzip-compressed WARC 1.1 records (ISO 28500), scanning from any file offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,19}")
# Some servers terminate lines with LF instead of CRLF.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
# Maximum size of a stored (uncompressed) DEFLATE block.
_STORED_BLOCK_BYTES = 65_535
_FIRST_READ_BYTES = 2**13
_BUFFER_BYTES = 2**20


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of an HTTP message with chunked encoding removed, or else the raw block."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        body_start = _HTTP_HEADER_END.search(self.block).end()
        body = self.block[body_start:]
        return (
            _decode_chunked_body(body)
            if _CHUNKED.search(self.block, 0, body_start)
            else body
        )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, which the crawler may have truncated or already decoded."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return b"".join([*chunks, body[offset:]])


class GzipMember(NamedTuple):
    """The byte range [`start`, `end`) of a file. Empty `records` indicates a corrupt range."""

    start: int
    end: int
    records: list[Record]


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def parse_records(content: bytes) -> list[Record]:
    """Parse `content` into WARC records. Return an empty list if any part of it is malformed."""
    records, offset = [], 0
    while offset < len(content):
        header_end = content.find(_BLANK_LINE, offset)
        if header_end < 0 or not content.startswith(_VERSION_PREFIX, offset):
            return []
        header = content[offset:header_end].decode(errors="replace")
        lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
        pairs = (line.partition(":") for line in lines)
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        if "warc-type" not in fields or not _CONTENT_LENGTH_PATTERN.fullmatch(
            fields.get("content-length", "")
        ):
            return []
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if not content.startswith(_BLANK_LINE, block_end):
            return []
        records.append(Record(fields, content[block_start:block_end]))
        offset = block_end + len(_BLANK_LINE)
    return records


class ArchiveScanner:
    """Reads gzip members from an open archive of `size` bytes."""

    def __init__(self, file: pa.NativeFile, size: int):
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def owned_members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield members starting in [`start`, `end`) and any corrupt range directly after each.

        Across all splits of a file, each member is yielded exactly once, whatever the boundaries.
        """
        offset = 0
        if start:
            first_member = self._next_member(start, end)
            if first_member is None:
                return
            offset = first_member.start if self._is_top_level(first_member) else 0
        owner_offset = offset
        while offset < self._size:
            member = self._member_at(offset)
            if member:
                owner_offset = offset
            else:
                next_member = self._next_member(offset + 1, self._size)
                member = GzipMember(
                    offset, next_member.start if next_member else self._size, []
                )
            if owner_offset >= end:
                return
            if owner_offset >= start:
                yield member
            offset = member.end

    def _is_top_level(self, candidate: GzipMember) -> bool:
        """Return True if the member is definitely not part of an archive nested in a payload.

        A nested archive appears verbatim only in stored blocks, so a run of its members cannot span
        more than one block. If the check is inconclusive, the caller scans from the file's start.
        """
        member = candidate
        while (
            member.end < self._size
            and member.end - candidate.start <= _STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
            if member is None:
                return False
        return True

    def _next_member(self, start: int, end: int) -> GzipMember | None:
        """Scan a range for the gzip magic bytes and return the first member with valid records."""
        for chunk_start in range(start, end, _BUFFER_BYTES):
            data = self._read(
                chunk_start,
                min(_BUFFER_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            magic_index = -1
            while (magic_index := data.find(_GZIP_MAGIC, magic_index + 1)) >= 0:
                if member := self._member_at(chunk_start + magic_index):
                    return member
        return None

    def _member_at(self, start: int) -> GzipMember | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(
                offset, min(_FIRST_READ_BYTES + offset - start, _BUFFER_BYTES)
            )
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            offset += len(data)
        records = parse_records(bytes(content))
        return (
            GzipMember(start, offset - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _read(self, start: int, length: int) -> bytes:
        length = min(length, self._size - start)
        if not 0 <= start - self._buffer_start <= len(self._buffer) - length:
            read_size = min(max(length, _BUFFER_BYTES), self._size - start)
            self._buffer, self._buffer_start = (
                self._file.read_at(read_size, start),
                start,
            )
        buffer_offset = start - self._buffer_start
        return self._buffer[buffer_offset : buffer_offset + length]
