"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_HEADER_TERMINATOR = b"\r\n\r\n"
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 31


def warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date} {file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: idmend\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(
    page_id: int, url: str | None, payload: bytes, date: str, original: Mapping | None
) -> bytes:
    """Build a response record, or a headers-only revisit if the payload duplicates `original` (`page_id`, `url`)."""
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(f"{date} {page_id} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, http_headers + _HEADER_TERMINATOR + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(f"{date} {original['page_id']} {digest}"),
        "WARC-Refers-To-Target-URI": _target_uri(original["page_id"], original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _build_gzip_member(
        headers | revisit_headers, http_headers + _HEADER_TERMINATOR
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed archive. Raise on a truncated record or digest mismatch."""
    while first_line := stream.readline():
        if first_line.rstrip() != VERSION:
            raise OSError(f"A record begins with {first_line[:40]!r}.")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise OSError(f"Record {headers['WARC-Record-ID']} is damaged.")
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
    page_id = int(headers[PAGE_ID])
    url = headers["WARC-Target-URI"]
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise OSError(f"The payload of record {headers['WARC-Record-ID']} is damaged.")
    return {
        "page_id": page_id,
        "url": None if url == _target_uri(page_id, None) else url,
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else int(headers[REFERS_TO_PAGE_ID]),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_headers.split(b"\r\n"))["Content-Length"])
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
    }


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (line.decode().partition(": ") for line in lines)
    }


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, so readers can seek to any record."""
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items()
    ).encode()
    return zlib.compress(
        b"".join(
            [VERSION, header_bytes, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
        ),
        wbits=_GZIP_WBITS,
    )


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARACTERS) if url else f"urn:page:{page_id}"
