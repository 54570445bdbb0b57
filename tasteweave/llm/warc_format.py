"""Streaming reader and writer for WARC records (ISO 28500). Both hold at most one payload chunk in memory."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 26
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)\r?$", re.MULTILINE)


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative length and SHA-1 through the end of the chunk."""

    path: str
    record_id: str | None
    chunk_no: int
    is_last: bool
    warc_header: str | None
    http_header: bytes | None
    data: bytes
    bytes_so_far: int
    digest_so_far: str | None
    damage: str | None = None


class Record(NamedTuple):
    """A record to write: its WARC and HTTP headers, followed by payload chunks that add up to `stored_bytes`."""

    head: bytes
    stored_bytes: int
    parts: Iterable[bytes]


def write_files(
    records: Iterable[Record], prefix: str, max_bytes: int, level: int
) -> Iterator[tuple[str, int]]:
    """Write one gzip member per record and yield each file's path and record count.

    Each file is written to a temporary path and renamed once complete. A retried task reuses the same final names.
    """
    file_system, local_prefix = FileSystem.from_uri(prefix)
    records = iter(records)
    for file_no, record in enumerate(records):
        temp_path = f"{local_prefix.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        n_records = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            while record:
                _write_member(stream, record, level)
                n_records += 1
                record = next(records, None) if stream.tell() < max_bytes else None
        suffix = f"-{file_no:05d}.warc.gz"
        file_system.move(temp_path, local_prefix + suffix)
        yield prefix + suffix, n_records


def _write_member(stream: BinaryIO, record: Record, level: int) -> None:
    compressor = zlib.compressobj(level, zlib.DEFLATED, _GZIP_WBITS)
    stream.write(compressor.compress(record.head))
    n_bytes = 0
    for chunk in record.parts if record.stored_bytes else ():
        stream.write(compressor.compress(chunk))
        n_bytes += len(chunk)
    if n_bytes != record.stored_bytes:
        raise ValueError(
            f"a record of {record.stored_bytes} bytes has chunks of {n_bytes}: {record.head[:200]!r}"
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_file(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of a plain or gzipped archive. For a corrupt file, a final chunk has the error in `damage`."""
    file_system, local_path = FileSystem.from_uri(path)
    with io.BufferedReader(
        file_system.open_input_stream(local_path, compression=None), 1 << 20
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            while header := _read_header(stream, _MAX_HEADER_BYTES):
                if header.strip():
                    yield from _read_record(
                        stream, path, header.decode(errors="replace"), chunk_bytes
                    )
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            yield Chunk(path, None, 0, True, None, None, b"", 0, None, str(exc))


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `limit` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_record(
    stream: BinaryIO, path: str, header: str, chunk_bytes: int
) -> Iterator[Chunk]:
    fields = {
        name.lower(): value for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    if not header.startswith("WARC/") or not fields.get("content-length", "").isdigit():
        raise ValueError(f"not a WARC header: {header[:80]!r}")
    block_bytes = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = (
        _read_header(stream, min(block_bytes, _MAX_HEADER_BYTES)) if is_http else b""
    )

    record_id = fields.get("warc-record-id")
    payload_bytes = block_bytes - len(http_header)
    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError(f"the file ends inside {record_id}")
        hasher.update(data)
        running_digest = base64.b32encode(hasher.digest()).decode()
        yield Chunk(
            path,
            record_id,
            chunk_no,
            end == payload_bytes,
            header,
            http_header,
            data,
            end,
            running_digest,
        )
