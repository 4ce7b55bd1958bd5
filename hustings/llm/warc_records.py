"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 5

_VERSION = b"WARC/1.1\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_record_id(name: str) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def encode_target_uri(url: bytes | None) -> str:
    """Percent-encode header-unsafe bytes in ``url``; return ``about:blank`` if None or empty."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def build_http_headers(content_length: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML payload."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    return b"HTTP/1.1 200 OK\r\n" + format_header_fields(fields) + b"\r\n"


def format_header_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, adding its block length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    record = b"".join(
        [_VERSION, format_header_fields(fields), b"\r\n", block, _DOUBLE_CRLF]
    )
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in an uncompressed stream.

    Raises ``ValueError`` if a record is corrupt.
    """
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(4) != _DOUBLE_CRLF or digest(block) != fields.get(
            "WARC-Block-Digest"
        ):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block


def extract_payload(block: bytes) -> bytes:
    """Return the HTTP body from a record's block."""
    return block.partition(_DOUBLE_CRLF)[2]
