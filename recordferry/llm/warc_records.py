"""Parse and serialise WARC records (ISO 28500), and locate the gzip members in an archive."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from pyarrow import NativeFile

BLANK_LINE = b"\r\n\r\n"
BUFFER_BYTES = 2**20
# The magic bytes of a gzip member, and the zlib wbits value that selects the gzip format.
MEMBER_START = b"\x1f\x8b\x08"
GZIP_MEMBER = 16 + zlib.MAX_WBITS
# DEFLATE data can expand up to about 1000x, so validate it in small chunks to bound memory use.
PROBE_BYTES = 2**13


class CorruptArchiveError(ValueError):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


class Record(NamedTuple):
    """A WARC record: header ``fields`` by lowercase name, the raw header in ``head``, and the content ``block``."""

    fields: dict[str, str]
    head: bytes
    block: bytes

    @property
    def payload(self) -> bytes:
        """The undecoded HTTP body, or the whole block for a non-HTTP record."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one WARC record, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, BUFFER_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("The last record is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Blocks are read by length, never scanned for delimiters."""
    while version := stream.readline(BUFFER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record but found {version[:20]!r}")
        header = bytearray(version)
        while not header.endswith((b"\n\r\n", b"\n\n")):
            if not (line := stream.readline()):
                raise CorruptArchiveError("A record's header does not end")
            header += line
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        pairs = (line.partition(":") for line in unfolded.split("\n"))
        fields = {
            name.strip().lower(): value.strip() for name, colon, value in pairs if colon
        }
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise CorruptArchiveError("A record does not state its length")
        yield Record(
            fields, bytes(header), _read_block(stream, int(fields["content-length"]))
        )


def _find_member_end(file: NativeFile, start: int) -> int | None:
    """Return the end offset of the member at ``start``, or None if it is truncated. Raise on a checksum mismatch."""
    decompressor = zlib.decompressobj(GZIP_MEMBER)
    position = start
    while not decompressor.eof and position < file.size():
        chunk = file.read_at(PROBE_BYTES, position)
        decompressor.decompress(chunk)
        position += len(chunk)
    return position - len(decompressor.unused_data) if decompressor.eof else None


def _find_next_member(file: NativeFile, position: int) -> int:
    for start in range(position, file.size(), PROBE_BYTES):
        if (
            offset := file.read_at(PROBE_BYTES + len(MEMBER_START), start).find(
                MEMBER_START
            )
        ) >= 0:
            return start + offset
    return file.size()


def find_valid_member_ranges(file: NativeFile) -> Iterator[range]:
    """Yield byte ranges of consecutive gzip members with valid checksums, including a truncated final member."""
    start, position, pending_range = 0, 0, None
    while position < file.size():
        try:
            end, is_corrupt = _find_member_end(file, position), False
        except zlib.error:
            end, is_corrupt = None, True
        if end is not None:
            # An unterminated member followed by a valid one was corrupt rather than truncated.
            if pending_range is not None:
                yield pending_range
            position, pending_range = end, None
            continue
        if pending_range is None and not is_corrupt:
            pending_range = range(start, position)
        elif start < position:
            yield range(start, position)
        start = position = _find_next_member(file, position + 1)
    yield range(start if pending_range is None else pending_range.start, file.size())
