"""Serialize and parse WARC 1.1 records (ISO 28500), using one gzip member per record."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or its content does not match its headers."""


def message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and the remaining bytes."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def pack_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member that can be decompressed independently."""
    record = message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def unpack_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield (offset, compressed length, headers, block), buffering one record at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise CorruptArchiveError(f"The record at offset {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The record at offset {offset}: {error}"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        record = b"".join(chunks)
        headers, body = parse_message(record)
        block = body.removesuffix(_BLANK_LINE)
        if not record.startswith(b"WARC/") or headers.get("content-length") != str(
            len(block)
        ):
            raise CorruptArchiveError(
                f"The member at offset {offset} is not one WARC record"
            )
        yield offset, length, headers, block
        offset += length
