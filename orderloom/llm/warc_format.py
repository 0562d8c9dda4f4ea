"""Serialize and parse WARC 1.1 records and the chunked HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_BLOCK_BYTES = 2**31 - 2**20
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    head: str
    block: bytes
    problem: str | None = None


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF
        + CRLF
    )


def parse_fields(header: str) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-cased field name."""
    parts = (line.partition(":") for line in _HEADER_FOLD.sub(" ", header).split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def parse_non_negative_int(value: str | None) -> int | None:
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], Record]]:
    """Yield (fields, record) pairs from a plain or gzipped archive, decompressing one record at a time.

    Corrupt data is reported as a record with `problem` set. Parsing resumes at the next record if possible.
    """
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    skipping = False
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip() and not skipping:
                    skipping = True
                    yield {}, Record("", b"", "not_a_record")
                continue
            lines = []
            while (line := stream.readline()).strip():
                lines.append(line)
            header = b"".join(lines).decode(errors="replace")
            fields = parse_fields(header)
            length = parse_non_negative_int(fields.get("content-length"))
            skipping = length is None or length > _MAX_BLOCK_BYTES
            if skipping:
                yield fields, Record(header, b"", "bad_content_length")
            else:
                block = stream.read(length)
                yield fields, Record(
                    header, block, None if len(block) == length else "truncated"
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, Record("", b"", "bad_compression")


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes | None:
    """Decode chunked transfer encoding, dropping extensions and trailers. Return None if the body is malformed."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        line_end = _LINE_END.match(body, size_line.end() + size)
        if not line_end:
            break
        chunks.append(body[size_line.end() : line_end.start()])
        position = line_end.end()
    return None


def extract_http_payload(message: bytes) -> tuple[bytes | None, str | None]:
    """Extract an HTTP body, decoding any chunked encoding. Return (payload, None), or (None, problem) on failure."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        return (None, "bad_http_head") if message else (b"", None)
    fields = parse_fields(message[: header_end.start()].decode("latin-1"))
    body = message[header_end.end() :]
    if not body or not fields.get("transfer-encoding", "").lower().endswith("chunked"):
        return body, None
    payload = decode_chunked(body)
    return payload, "bad_chunks" if payload is None else None
