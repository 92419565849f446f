"""Serialize and parse WARC 1.1 response and revisit records, with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "Page-Id"
_DEFAULT_TARGET_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """The page capture that a record describes. ``identity`` is unique within an archive."""

    page_id: int | None
    url: str | None
    identity: str

    @property
    def record_id(self) -> str:
        """A deterministic ID derived from ``identity``, so that reruns produce identical bytes."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, self.identity)}>"

    @property
    def target(self) -> str:
        """The URL with spaces and control characters percent-encoded, so that it is safe to use in a header."""
        return _INVALID_URI_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", self.url or _DEFAULT_TARGET_URI
        )


class Record(NamedTuple):
    """A parsed record. A revisit has no payload; its ``refers_to`` is the ID of the response that stores it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    date: str
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def build_response_record(capture: Capture, date: str, payload: bytes) -> bytes:
    """Build a response record containing ``payload`` with synthetic HTTP headers."""
    headers = {"WARC-Payload-Digest": _compute_digest(payload)}
    return _build_record(
        RESPONSE, capture, date, headers, _build_http_headers(len(payload)) + payload
    )


def build_revisit_record(
    capture: Capture, date: str, original: Capture, sha1: bytes, payload_bytes: int
) -> bytes:
    """Build a revisit record indicating that ``capture`` has the same payload as ``original``."""
    headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Payload-Digest": _format_digest(sha1),
    }
    return _build_record(
        REVISIT, capture, date, headers, _build_http_headers(payload_bytes)
    )


def build_warcinfo_record(file_name: str, date: str, identity: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": Capture(None, None, f"{file_name} {identity}").record_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tollkeep\r\nformat: WARC File Format 1.1\r\n"
    )


def compress(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with no timestamp."""
    return zlib.compress(record, level, _GZIP_WINDOW)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the responses and revisits in a gzipped file. Raise ``ValueError`` on a length or digest mismatch."""
    with gzip.open(file) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.partition(b":")
                headers[name.decode().lower()] = value.strip().decode()
            block = stream.read(int(headers["content-length"]))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or headers[
                "warc-block-digest"
            ] != _compute_digest(block):
                raise ValueError(f"Record {headers['warc-record-id']} is damaged")
            if headers["warc-type"] in (RESPONSE, REVISIT):
                yield _parse_record(headers, block)


def _parse_record(headers: Mapping[str, str], block: bytes) -> Record:
    payload = (
        block.partition(_BLANK_LINE)[2] if headers["warc-type"] == RESPONSE else None
    )
    if payload is not None and headers["warc-payload-digest"] != _compute_digest(
        payload
    ):
        raise ValueError(
            f"The payload of record {headers['warc-record-id']} is damaged"
        )
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    return Record(
        record_id=headers["warc-record-id"],
        record_type=headers["warc-type"],
        page_id=None if page_id is None else int(page_id),
        url=headers["warc-target-uri"],
        date=headers["warc-date"],
        payload_digest=headers["warc-payload-digest"],
        refers_to=headers.get("warc-refers-to"),
        payload=payload,
    )


def _build_record(
    record_type: str,
    capture: Capture,
    date: str,
    extra_headers: Mapping[str, str],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        _PAGE_ID_HEADER: capture.page_id,
        **extra_headers,
        "Content-Type": "application/http;msgtype=response",
    }
    return _serialize_record(headers, block)


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_http_headers(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content, usedforsecurity=False).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
