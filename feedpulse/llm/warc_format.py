"""Serialize and parse WARC records (ISO 28500, versions 1.0 and 1.1) and their HTTP messages."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

Fields = list[tuple[str, str]]


class WarcError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


class Record(NamedTuple):
    """A WARC record: its ordered header fields, with lowercase names, and its content block."""

    fields: Fields
    block: bytes


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping ``None`` values."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode()


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, adding the content length and block digest."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
        format_fields({**fields, **computed_fields}),
        block,
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_records(file: pa.NativeFile) -> Iterator[Record]:
    """Stream the records of an uncompressed or gzipped archive."""
    is_gzipped = file.read(2) == _GZIP_MAGIC
    file.seek(0)
    uncompressed = pa.CompressedInputStream(file, "gzip") if is_gzipped else file
    stream = io.BufferedReader(uncompressed, 2**20)
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record should start where there is {line[:40]!r}")
        fields = read_fields(stream)
        length = dict(fields).get("content-length", "")
        if not length.isdecimal():
            raise WarcError("a record has no Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise WarcError("the last record is cut short")
        yield Record(fields, block)


def read_fields(stream: BinaryIO) -> Fields:
    """Parse ``name: value`` lines up to the first blank line, unfolding continuation lines."""
    fields: Fields = []
    for raw_line in stream:
        line = raw_line.decode("utf-8", "replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}".strip()))
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def split_http(message: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP message into its start line, headers and body, decoding a chunked body."""
    stream = io.BytesIO(message)
    start_line = stream.readline().decode("utf-8", "replace").strip()
    fields = read_fields(stream)
    body = stream.read()
    is_chunked = "chunked" in dict(fields).get("transfer-encoding", "").lower()
    return start_line, fields, _decode_chunked_body(body) if is_chunked else body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the original ``Transfer-Encoding`` header.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        return body
    return b"".join(chunks)
