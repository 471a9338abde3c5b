"""Encode and decode WARC 1.1 (ISO 28500) response and revisit records for web pages."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    """The page ID and URL that identify a record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url, safe=string.punctuation) if self.url else UNKNOWN_URI

    def record_id(self, payload_sha1: bytes, duplicate_index: int = 0) -> str:
        """Return a deterministic record ID that is stable across runs."""
        name = f"{self.page_id} {self.url!a} {payload_sha1.hex()} {duplicate_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Payload(NamedTuple):
    """A page's content, digest and size. Revisit records use only the digest and size."""

    sha1: bytes
    size: int
    content: bytes | None


def encode(
    page: Page, duplicate_index: int, payload: Payload, date: str, original: Page | None
) -> bytes:
    """Serialize a response record, or a revisit of ``original`` if given, regenerating length and digest headers."""
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload.size},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(payload.sha1, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload.sha1),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
            "WARC-Truncated": "length",
        }
    else:
        block += payload.content
    fields |= {
        "WARC-Payload-Digest": _format_digest(payload.sha1),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(VERSION, fields) + block + _BLANK_LINE


def decode(stream: BinaryIO) -> Iterator[dict]:
    """Parse records from an uncompressed stream. Raises ``ValueError`` on a length or digest mismatch."""
    while version := stream.readline():
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["Content-Length"]))
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_response = fields["WARC-Type"] == "response"
        digest_inputs = {"WARC-Block-Digest": block} | (
            {"WARC-Payload-Digest": payload} if is_response else {}
        )
        is_well_formed = (
            version.strip().decode() == VERSION
            and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        digests_match = all(
            fields[name] == _format_digest(hashlib.sha1(data).digest())
            for name, data in digest_inputs.items()
        )
        if not (is_well_formed and digests_match):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield {
            "page_id": _parse_optional_int(fields.get("Page-ID")),
            "uri": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
            "refers_to_record": fields.get("WARC-Refers-To"),
            "payload_bytes": int(
                _fields(http_header.split(b"\r\n")[1:])["Content-Length"]
            ),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if is_response else None,
        }


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
