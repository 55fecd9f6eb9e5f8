"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"

_RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header: the start line, all fields that aren't None, and a terminating blank line."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase field name."""
    unfolded = _FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def number(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, returning None if it is missing or invalid."""
    return (
        int(value)
        if value and value.isascii() and value.isdigit() and len(value) < 19
        else None
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record from its header fields and content block."""
    return (
        head("WARC/1.1", {**fields, "Content-Length": len(block)}) + block + BLANK_LINE
    )


def parse_records(fragments: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from an archive split on blank lines.

    Data between records is skipped. If the archive is truncated, the last block is shorter than its Content-Length.
    """
    fragments = iter(fragments)
    for fragment in fragments:
        start_match = _RECORD_START_PATTERN.search(fragment)
        if not start_match:
            continue
        fields = parse_fields(fragment[start_match.end() :])
        content_length = number(fields.get("content-length")) or 0
        parts, bytes_read = [], 0
        # A block's trailing line breaks may be consumed as the delimiter, so restore it after the last fragment too.
        while (
            bytes_read < content_length and (part := next(fragments, None)) is not None
        ):
            parts += part, BLANK_LINE
            bytes_read += len(part) + len(BLANK_LINE)
        yield fields, b"".join(parts if bytes_read >= content_length else parts[:-1])[
            :content_length
        ]


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message, dechunked if necessary, or None if the framing is malformed.

    Chunk extensions and trailers are dropped. Content encoding is part of the payload and is not decoded.
    """
    header, blank_line, body = message.partition(BLANK_LINE)
    if not blank_line:
        return None
    if "chunked" not in parse_fields(header).get("transfer-encoding", "").lower():
        return body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        position = end + 2
    return None
