"""Encode and parse WARC 1.1 records (ISO 28500), and locate their gzip members in any byte range of an archive."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = zlib.MAX_WBITS + 16
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 13
# Maximum size of an uncompressed deflate block. An archive nested in a payload can look valid for at most this many bytes.
_STORED_BLOCK_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing complete WARC records."""


class WarcRecord(NamedTuple):
    """A parsed record: its gzip member's ``offset``, header ``fields`` keyed by lowercase name, and content ``block``."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode one record as a standalone gzip member, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WBITS)


class WarcReader:
    """Reader for a seekable ``.warc.gz`` stream of ``size`` bytes, using a fixed-size buffer."""

    def __init__(self, stream: BinaryIO, size: int, name: str):
        self._stream = stream
        self._size = size
        self._name = name
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records whose gzip member starts in ``[start, end)``, even if it extends past ``end``.

        Members just past the range are also validated. Otherwise, corruption there would make the next range
        silently skip its first records.
        """
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            records, offset = self._member(offset)
            yield from records
        self._check_chain(offset)

    def _first_member(self, start: int, end: int) -> int | None:
        while start < min(end, self._size):
            magic_index = self._read(
                start, min(_INFLATE_CHUNK_BYTES, end - start) + len(GZIP_MAGIC) - 1
            ).find(GZIP_MAGIC)
            if magic_index < 0:
                start += _INFLATE_CHUNK_BYTES
                continue
            try:
                self._check_chain(start + magic_index)
            except CorruptArchiveError:
                start += magic_index + 1
            else:
                return start + magic_index
        return None

    def _check_chain(self, offset: int) -> None:
        """Validate consecutive members from ``offset`` until EOF or until they span more than a maximum-size stored block."""
        limit = min(self._size, offset + _STORED_BLOCK_BYTES + 1)
        while offset < limit:
            _, offset = self._member(offset)

    def _member(self, offset: int) -> tuple[list[WarcRecord], int]:
        """Decode the member at ``offset``, verify its checksum, and return its records and end offset."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof:
                compressed = self._read(position, _INFLATE_CHUNK_BYTES)
                position += len(compressed)
                content += decompressor.decompress(compressed)
                if not compressed or not _VERSION_PREFIX.startswith(
                    content[: len(_VERSION_PREFIX)]
                ):
                    raise ValueError("it is cut off, or holds something else")
            return list(_parse_records(bytes(content), offset)), position - len(
                decompressor.unused_data
            )
        except (zlib.error, ValueError, KeyError) as error:
            raise CorruptArchiveError(
                f"{self._name} has no sound WARC member at byte {offset}: {error}"
            ) from error

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self._buffer_start or min(
            offset + length, self._size
        ) > self._buffer_start + len(self._buffer):
            self._stream.seek(offset)
            self._buffer, self._buffer_start = self._stream.read(_READ_BYTES), offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _parse_records(content: bytes, offset: int) -> Iterator[WarcRecord]:
    start = 0
    while start < len(content):
        header_end = content.index(_BLANK_LINE, start)
        header = (
            content[start:header_end].replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
        )
        pairs = (
            line.split(":", 1)
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, value in pairs}
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if block_end < block_start or not content.startswith(_BLANK_LINE, block_end):
            raise ValueError("a record does not have the length that it states")
        yield WarcRecord(offset, fields, content[block_start:block_end])
        start = block_end + len(_BLANK_LINE)
