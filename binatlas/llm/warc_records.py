"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import uuid
import zlib
from typing import NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP, _LEVEL = 16 + zlib.MAX_WBITS, 4
_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    @classmethod
    def from_member(cls, member: bytes) -> "Record":
        header_bytes, _, body = zlib.decompress(member, _GZIP).partition(
            _HEADER_TERMINATOR
        )
        version, *lines = header_bytes.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("Not a WARC record")
        headers = {
            name: value.strip()
            for name, value in (line.split(":", 1) for line in lines)
        }
        return cls(headers, body[: int(headers["Content-Length"])])

    def to_member(self) -> bytes:
        headers = self.headers | {"Content-Length": len(self.block)}
        header_text = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
        )
        return zlib.compress(
            header_text.encode() + _HEADER_TERMINATOR + self.block + _HEADER_TERMINATOR,
            _LEVEL,
            _GZIP,
        )

    @property
    def payload(self) -> bytes:
        """The HTTP response body, which is empty for revisit records."""
        return self.block.partition(_HEADER_TERMINATOR)[2]


def make_record_id(*parts: object) -> str:
    """Build a deterministic id from `parts`, so any task can reference another task's record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def build_warcinfo_record(file_name: str, date: str) -> Record:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(headers, b"software: binatlas\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    page_id: int,
    uri: str,
    payload: bytes,
    digest: str,
    date: str,
    original: tuple[int, str] | None,
) -> Record:
    """Build a response record, or a revisit record if `original` is given.

    `original` is the page id and URI of the response that contains the same payload.
    """
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_template % len(payload) + _HEADER_TERMINATOR
    if not original:
        return Record(headers, block + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(*original, digest, date),
        "WARC-Refers-To-Target-URI": original[1],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": str(original[0]),
    }
    return Record(headers, block)
