"""Serialise and parse WARC records (ISO 28500): a header, a content block of the declared length, and two CRLFs."""

import base64
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16_000_000
_BLOCK_CHUNK_BYTES = 1_000_000


class CorruptArchiveError(ValueError):
    """Raised when the input contains a malformed or truncated WARC record."""


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields that are None and percent-encoding control characters in values."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: "
                + re.sub(
                    r"[\x00-\x1f\x7f]",
                    lambda match: f"%{ord(match[0]):02X}",
                    str(value),
                )
            )
    return "\r\n".join(lines).encode() + RECORD_END + block + RECORD_END


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Skip blank lines and return the next header's raw bytes and fields keyed by lower-case name, or None at EOF."""
    line = b"\n"
    while line in (b"\n", b"\r\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a record, found {line[:20]!r}")
    raw_header, fields, name = bytearray(line), {}, ""
    while line not in (b"\n", b"\r\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        raw_header += line
        if not line.endswith(b"\n") or len(raw_header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    return bytes(raw_header), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in bounded chunks, using the Content-Length in its header `fields`."""
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _BLOCK_CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes | None:
    """Return the record's payload with any HTTP header removed, or None for a revisit record."""
    if fields.get("warc-type") == "revisit":
        return None
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    blank_line = re.search(rb"\r?\n\r?\n", block)
    return block[blank_line.end() :] if blank_line else b""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as `sha1:<base32>`, the convention in WARC headers."""
    return "sha1:" + base64.b32encode(sha1).decode()


def sha1_hex(labelled_digest: str | None) -> str | None:
    """Convert a labelled base32 or base16 SHA-1 digest to lower-case hex. Return None for any other input."""
    if match := re.fullmatch(
        r"(?i)sha-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", labelled_digest or "", re.ASCII
    ):
        return (
            base64.b32decode(match[1], casefold=True).hex()
            if match[1]
            else match[2].lower()
        )
    return None
