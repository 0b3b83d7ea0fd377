"""Encode and parse WARC 1.1 response and revisit records, each stored as a separate gzip member for random access."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile URI for revisits with an identical payload digest.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 16


@dataclass(frozen=True)
class PageFetch:
    """A single fetch of a page. `date` is a UTC timestamp such as `2024-03-01T12:00:00Z`."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target(self) -> str:
        """The URL with everything except printable ASCII percent-encoded, to prevent header injection."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.date} {self.page_id} {digest}').urn}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def encode_record(
    fetch: PageFetch, payload: bytes, original: PageFetch | None = None, level: int = 3
) -> bytes:
    """Encode a gzipped response record, or a revisit record if `original` already stores the payload.

    Page ids are stored in two extension header fields.
    """
    digest = payload_digest(payload)
    http_header = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": fetch.record_id(digest),
        "WARC-Date": fetch.date,
        "WARC-Target-URI": fetch.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": fetch.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": original.date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE, level, _GZIP_WBITS
    )


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with the offset and length of its compressed bytes. Header field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, offset: int, length: int, content: bytes) -> Record:
        header, _, body = content.partition(_BLANK_LINE)
        fields = _fields(header)
        content_length = int(fields.get("content-length", -1))
        if not header.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"malformed record at byte {offset}")
        http_header, _, payload = body[:content_length].partition(_BLANK_LINE)
        return cls(offset, length, fields, _fields(http_header), payload)

    @property
    def type(self) -> str | None:
        return self.fields.get("warc-type")

    def number(self, name: str) -> int | None:
        return int(self.fields[name]) if name in self.fields else None

    def verified_payload(self) -> tuple[int, str]:
        """Return the full payload's size and digest: computed for a response, read from the headers for a revisit."""
        declared_digest = self.fields.get("warc-payload-digest", "")
        if self.type == REVISIT:
            return int(
                self.http_fields.get("content-length", 0)
            ), declared_digest.removeprefix("sha1:")
        digest = payload_digest(self.payload)
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise ValueError(f"wrong payload digest at byte {self.offset}")
        return len(self.payload), digest


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream records one at a time from the current position. Raise ValueError on a corrupt or truncated record."""
    offset, buffer = stream.tell(), b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"cut-off record at byte {offset}")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"damaged record at byte {offset}") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield Record.parse(offset, length, b"".join(chunks))
        offset += length
