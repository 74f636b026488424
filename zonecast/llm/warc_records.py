"""Serialise and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member.

Output is deterministic: ids and digests are derived from the record's content.
"""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
# Standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when a file does not match its manifest entry or a record does not match its headers."""


class Capture(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The header-safe URL, with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, payload_digest: str) -> str:
        """Return the deterministic ``WARC-Record-ID`` for this page and payload."""
        return _record_id(f"{self.page_id} {payload_digest} {self.url}")


def warcinfo(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
    }
    block = b"software: zonecast\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` is given."""
    digest = _digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": digest,
        "Page-Id": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-Id": original.page_id,
        }
    return _build_gzip_member(
        headers, http_headers + _BLANK_LINE + (b"" if original else payload)
    )


def read_pages(file: BinaryIO) -> Iterator[dict]:
    """Stream the response and revisit records of a compressed file, validating their digests."""
    with gzip.open(file) as stream:
        while version_line := stream.readline():
            if version_line != _VERSION:
                raise CorruptArchiveError(
                    "a record does not start with the WARC version"
                )
            lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
            headers = dict(line.split(": ", 1) for line in lines)
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or _digest(block) != headers["WARC-Block-Digest"]
            ):
                raise CorruptArchiveError(
                    f"the block of {headers['WARC-Record-ID']} is damaged"
                )
            if headers["WARC-Type"] != "warcinfo":
                yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"the payload of {headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-Id", "Refers-To-Page-Id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers.rpartition(b" ")[2])
        ),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
