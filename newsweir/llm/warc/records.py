"""Serialise and parse individual WARC records."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

# WARC extension fields that link a record to the pages table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_READ_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record. ``head`` holds the raw header: the version line, the fields and the trailing blank line."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, object], block: bytes) -> "Record":
        """Build a record from ``fields`` and ``block``, omitting fields whose value is None."""
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        return cls(
            "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
            + BLANK_LINE,
            block,
        )

    def to_bytes(self) -> bytes:
        return self.head + self.block + BLANK_LINE


def field(header: bytes, name: str) -> str | None:
    """Return the value of a WARC or HTTP header field, matching its name case-insensitively."""
    match = re.search(rb"(?im)^%b:(.*(?:\n[ \t].*)*)" % name.encode(), header)
    return match and b" ".join(match[1].split()).decode(errors="replace")


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, holding one in memory at a time. Raises ValueError if malformed.

    Record boundaries are determined only by ``Content-Length``, so a payload may itself look like an archive.
    """
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {line[:20]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline(_READ_BYTES))
        header = b"".join(lines)
        length = field(header, "Content-Length") or ""
        if not (lines[-1] and length.isdecimal()):
            raise ValueError("A record's head is cut short or states no length")
        yield Record(header, _read_exactly(stream, int(length)))


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read exactly ``n_bytes`` in chunks, so that a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while n_bytes:
        chunks.append(stream.read(min(n_bytes, _READ_BYTES)))
        if not chunks[-1]:
            raise ValueError("A record's block is cut short")
        n_bytes -= len(chunks[-1])
    return b"".join(chunks)
