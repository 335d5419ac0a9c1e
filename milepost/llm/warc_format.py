"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CHUNKED_HTML_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_LINE_END = b"\r\n"
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")
_MAX_BLOCK_DIGITS = 10


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_uri(uri: str) -> str:
    """Percent-encode characters that could terminate a header line or make it ambiguous."""
    return _UNSAFE_URI_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", uri)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    encoded_headers = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return gzip.compress(
        encoded_headers + block + 2 * _LINE_END, compresslevel=4, mtime=0
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. The archive may be gzipped
    per record, gzipped as a whole or uncompressed. If it is corrupt, ``WarcFormatError`` is raised
    after the preceding valid records have been yielded.
    """
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = _read_headers(stream)
            length = headers.get("content-length", "")
            has_valid_length = length.isdecimal() and len(length) <= _MAX_BLOCK_DIGITS
            if not line.startswith(b"WARC/") or not has_valid_length:
                raise WarcFormatError("malformed_archive")
            block = stream.read(int(length))
            if len(block) < int(length):
                raise WarcFormatError("truncated_archive")
            yield headers, block
    except EOFError as error:
        raise WarcFormatError("truncated_archive") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("malformed_archive") from error


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding but not any content encoding."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        raise WarcFormatError("malformed_http")
    header_stream = io.BytesIO(message[: header_end.end()])
    header_stream.readline()
    transfer_encoding = (
        _read_headers(header_stream).get("transfer-encoding", "").lower()
    )
    body = message[header_end.end() :]
    return _decode_chunked_body(body) if transfer_encoding.endswith("chunked") else body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != _LINE_END:
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    raise WarcFormatError("bad_chunking")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the next empty line. An indented line continues the previous header."""
    headers: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            field, _, value = line.partition(":")
            name = field.strip().lower()
            headers[name] = value.strip(" \t")
    return headers
