"""Executor-side file I/O for the WARC jobs. Files are streamed one record at a time."""

import gzip
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader, BytesIO
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"
INDEX_SUFFIX = ".index.jsonl"

_BUFFER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid sequence of WARC records."""


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def open_random_access(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    fs, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at the end of the stream."""
    while (line := stream.readline(_BUFFER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
    lines, fields, name = [line], {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise CorruptArchiveError("the file ends inside a header")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and fields:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return b"".join((*lines, line)), fields


def _compress_record(
    header: bytes, length: int, stream: BinaryIO, compression_level: int
) -> bytes:
    """Compress a record, made up of ``header`` and the next ``length`` bytes of ``stream``, into one gzip member."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    compressed_chunks = [compressor.compress(header)]
    while length:
        chunk = stream.read(min(length, _BUFFER_BYTES))
        if not chunk:
            raise CorruptArchiveError("the file ends inside a record")
        length -= len(chunk)
        compressed_chunks.append(compressor.compress(chunk))
    return b"".join(
        (*compressed_chunks, compressor.compress(RECORD_END), compressor.flush())
    )


def normalise_file(
    source_uri: str, output_dir: str, name: str, compression_level: int
) -> tuple[int, str | None]:
    """Rewrite ``source_uri`` to ``output_dir/name`` in one pass, with one gzip member per record and a sidecar index.

    Returns the number of records written and an error message if the rest of the file is corrupt, or None otherwise.
    """
    num_records = 0
    with (
        BufferedReader(open_random_access(source_uri), _BUFFER_BYTES) as raw,
        _atomic_write(f"{output_dir}/{name}{INDEX_SUFFIX}") as index,
        _atomic_write(f"{output_dir}/{name}") as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        try:
            while parsed := _read_header(stream):
                (header, fields), offset = parsed, archive.tell()
                archive.write(
                    _compress_record(
                        header, int(fields["content-length"]), stream, compression_level
                    )
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                num_records += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return num_records, str(error)
    return num_records, None


def read_member(
    archive: pa.NativeFile, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    """Return the header fields and payload of the record stored in the given byte range."""
    record = BytesIO(zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS))
    _, fields = _read_header(record)
    block = record.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(RECORD_END)[2] if is_http else block
