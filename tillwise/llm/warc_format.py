"""Read and write WARC 1.1 records (ISO 28500) as byte streams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 << 20
_BLOCK_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header with its trailing blank line, omitting None values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + RECORD_END


def parse_header(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name."""
    unfolded = (
        header.replace(b"\r\n", b"\n").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    )
    lines = (
        line.partition(":")
        for line in unfolded.decode(errors="replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record from its header fields and content ``block``."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + RECORD_END
    )


def parse_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse one gzipped record into its WARC fields, HTTP fields (if any) and payload."""
    header, block = _split_header(zlib.decompress(member, _GZIP_WBITS))
    fields, http_header = parse_header(header), b""
    block = block[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, block = _split_header(block)
    return fields, parse_header(http_header), block


def iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Read an uncompressed stream in one pass, yielding each record's fields and gzip member.

    Records are delimited by Content-Length, so payloads may contain arbitrary bytes. Each record
    is compressed in chunks. Raises ``ValueError`` on the first malformed record.
    """
    while header := _read_header(stream):
        fields = parse_header(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining and (block := stream.read(min(remaining, _BLOCK_BYTES))):
            chunks.append(compressor.compress(block))
            remaining -= len(block)
        if remaining or stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("a record does not end where its Content-Length says")
        yield fields, b"".join(
            [*chunks, compressor.compress(RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, skipping leading blank lines. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES - len(header)):
        if line.strip(b"\r\n"):
            header += line
            if not header.startswith(b"WARC/"):
                raise ValueError("a record does not begin with its WARC version")
        elif header:
            return bytes(header + line)
    if header:
        raise ValueError("a record's header does not end")
    return b""


def _split_header(data: bytes) -> tuple[bytes, bytes]:
    line_end = b"\r\n" if data[: data.find(b"\n")].endswith(b"\r") else b"\n"
    header, _, body = data.partition(line_end * 2)
    return header, body
