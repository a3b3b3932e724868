"""Serialise and parse WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# WARC profile URI for revisit records identified by their payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A page's WARC record. A revisit has no ``payload``; ``refers_to`` is the page that stores it."""

    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None
    refers_to: int | None
    refers_to_url: str | None


def format_record(record: Record, warc_date: str) -> bytes:
    """Serialise a record deterministically, regenerating its headers, block length and block digest."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    target_uri = _target_uri(record.page_id, record.url)
    fields = {
        "WARC-Type": "response" if record.refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(record.page_id, target_uri, record.payload_digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(record.payload_digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": record.page_id,
    }
    if record.refers_to is not None:
        original_uri = _target_uri(record.refers_to, record.refers_to_url)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                record.refers_to, original_uri, record.payload_digest
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": record.refers_to,
        }
    return _format_headers(_VERSION, fields) + block + _BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ValueError if one is truncated or corrupt."""
    while first_line := stream.readline():
        if first_line.strip() != _VERSION.encode():
            raise ValueError("a record does not start with the format's version")
        fields = _fields(iter(lambda: stream.readline().strip(), b""))
        block = stream.read(int(fields["Content-Length"]))
        digest_matches = fields["WARC-Block-Digest"] == _format_digest(
            hashlib.sha1(block).digest()
        )
        if not digest_matches or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        http_headers, _, payload = block.partition(_BLANK_LINE)
        page_id, refers_to = (
            int(fields[name]) if name in fields else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        if fields["WARC-Type"] == "revisit":
            size = int(_fields(http_headers.split(b"\r\n")[1:])["Content-Length"])
            digest = base64.b32decode(
                fields["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex()
            payload = None
        else:
            size = len(payload)
            digest = hashlib.sha1(payload).hexdigest()
        url = fields["WARC-Target-URI"]
        original_uri = fields.get("WARC-Refers-To-Target-URI")
        yield Record(page_id, url, size, digest, payload, refers_to, original_uri)


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + _BLANK_LINE


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, target_uri: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
