"""Parse and serialize WARC records (ISO 28500), uncompressed or with one gzip member per record.

Members written here store their compressed size in the conventional gzip extra field ``sl``, so a
reader can skip a record after decompressing only its headers. Other tools ignore the field.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

Headers = dict[str, str]
# A record's headers, keyed by lowercase name, and a function that lazily reads its content block.
Record = tuple[Headers, Callable[[], bytes]]

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl": the member's compressed and uncompressed sizes.
_SIZED_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_SIZES_FORMAT = "<II"
_GZIP_HEADER_SIZE = len(_SIZED_HEADER) + struct.calcsize(_SIZES_FORMAT)
_HEADER_CHUNK_SIZE = 512


def compress_record(
    headers: Iterable[tuple[str, str]], block: bytes, level: int
) -> bytes:
    """Serialize one record as a gzip member. Line breaks in headers are percent-encoded."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers)]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE])
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    trailer = struct.pack(_SIZES_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _SIZES_FORMAT, _GZIP_HEADER_SIZE + len(body) + len(trailer), len(record)
    )
    return b"".join([_SIZED_HEADER, sizes, body, trailer])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file. Read a record's block before advancing to the next.

    Corrupt or truncated records raise an error instead of being silently skipped.
    """
    while (prefix := file.read(_GZIP_HEADER_SIZE)).startswith(_SIZED_HEADER) and len(
        prefix
    ) == _GZIP_HEADER_SIZE:
        size, _ = struct.unpack_from(_SIZES_FORMAT, prefix, len(_SIZED_HEADER))
        yield _read_sized_record(prefix + _read_exactly(file, size - _GZIP_HEADER_SIZE))
    file.seek(-len(prefix), io.SEEK_CUR)
    yield from _iter_stream_records(
        gzip.open(file) if prefix.startswith(_GZIP_MAGIC) else file
    )


def _read_sized_record(member: bytes) -> Record:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, _HEADER_CHUNK_SIZE)
    while BLANK_LINE not in buffer and decompressor.unconsumed_tail:
        buffer += decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    header_bytes, _, block_prefix = buffer.partition(BLANK_LINE)
    headers = _parse_headers(header_bytes.split(b"\r\n"))

    def read_block() -> bytes:
        block_stream = io.BytesIO(
            block_prefix + decompressor.decompress(decompressor.unconsumed_tail)
        )
        if not decompressor.eof:
            raise ValueError("A WARC record's gzip member doesn't end where it says")
        return _read_exactly(block_stream, int(headers["content-length"]))

    return headers, read_block


def _iter_stream_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        lines = []
        while line := line.rstrip(b"\r\n"):
            lines.append(line)
            line = stream.readline()
        if lines:
            headers = _parse_headers(lines)
            length = int(headers["content-length"])
            block_end = stream.tell() + length
            yield headers, lambda length=length: _read_exactly(stream, length)
            stream.seek(block_end)
            _read_exactly(stream, len(b"\r\n"))


def _parse_headers(lines: list[bytes]) -> Headers:
    headers, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines[1:]):
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not lines[0].startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"Not the start of a WARC record: {lines[0][:40]!r}")
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) != size:
        raise ValueError("The WARC file ends inside a record")
    return content
