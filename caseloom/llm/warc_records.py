"""Parse and serialize WARC (ISO 28500) records, and read and write directories of WARC files."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from caseloom.session import ship_package

END_OF_RECORD = b"\r\n\r\n"
MAX_WHOLE_FILE_BYTES = 32 << 20

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_RECORD_SCHEMA = "file string, record binary"
_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Message":
        header, *body = _END_OF_HEADERS.split(content, maxsplit=1)
        first_line, *lines = header.decode(errors="replace").split("\n")
        field_parts: list[list[str]] = []
        for line in lines:
            if line[:1] in (" ", "\t") and field_parts:
                field_parts[-1].append(line.strip())
            elif ":" in line:
                field_parts.append([part.strip() for part in line.split(":", 1)])
        fields = [(name, " ".join(value)) for name, *value in field_parts]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of the named header (case-insensitive), or None if absent."""
        lower_name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == lower_name), None
        )

    def declared_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if length.isdecimal() and len(length) < 19 else None


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(declared_digest: str, content: bytes) -> bool | None:
    """Check a Base32 or hex digest against ``content``; return None for an unknown algorithm."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    value = value.rstrip("=")
    return value == actual.hex() or value == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record.

    Empty headers are omitted, and whitespace in values is collapsed to prevent header injection.
    """
    lines = [
        f"{name}: {' '.join(value.split())}" for name, value in headers.items() if value
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + END_OF_RECORD


def split_records(stream: BinaryIO) -> Iterator[bytes | None]:
    """Yield each record in the stream, followed by None if decompression fails before the end."""
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                header_lines = [line]
                while header_lines[-1].strip():
                    header_lines.append(stream.readline())
                remaining_bytes = (
                    Message.parse(b"".join(header_lines)).declared_length() or 0
                )
                block_chunks = []
                while remaining_bytes and (
                    chunk := stream.read(min(remaining_bytes, 1 << 24))
                ):
                    block_chunks.append(chunk)
                    remaining_bytes -= len(chunk)
                yield b"".join(
                    [
                        *header_lines,
                        *block_chunks,
                        b"" if remaining_bytes else END_OF_RECORD,
                    ]
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from one or more pieces split on ``END_OF_RECORD``."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = pieces
        self._unread = memoryview(next(pieces))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (piece := next(self._pieces, None)) is not None:
            self._unread = memoryview(END_OF_RECORD + piece)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _iter_record_batches(path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    for records in batched(split_records(stream), _RECORDS_PER_BATCH):
        columns = [pa.repeat(path, len(records)), pa.array(records, pa.binary())]
        yield pa.record_batch(columns, ["file", "record"])


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            yield path.as_py(), content.as_py()


def _split_whole_files(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _iter_file_contents(files):
        stream = io.BytesIO(content)
        is_gzipped = content.startswith(b"\x1f\x8b")
        yield from _iter_record_batches(
            path, gzip.GzipFile(fileobj=stream) if is_gzipped else stream
        )


def _split_streamed_files(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble streamed files and split them into records.

    Gzip files are not splittable in Spark, so all pieces of a file reach the same task in order.
    """
    for path, group in groupby(_iter_file_contents(pieces), itemgetter(0)):
        yield from _iter_record_batches(
            path, io.BufferedReader(_ReassembledStream(map(itemgetter(1), group)))
        )


def read_warc(
    spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into ``file`` and ``record`` columns.

    Data between records is skipped. A ``.gz`` file larger than ``max_whole_bytes`` is streamed and
    has no size limit; if it is truncated, the read fails unless Spark is configured to ignore
    corrupt files. All other files are loaded into memory and must be under 2 GB; for these, a
    truncated gzip stream is signalled by a null record.
    """
    ship_package(spark)
    is_large = col("_metadata.file_size") > max_whole_bytes
    is_streamed = is_large & col("_metadata.file_name").endswith(".gz")
    files = spark.read.format("binaryFile").load(path).filter(~is_streamed)
    whole_file_records = files.select("_metadata.file_path", "content").mapInArrow(
        _split_whole_files, _RECORD_SCHEMA
    )
    # The text reader decompresses incrementally and passes bytes through unchanged.
    lines = spark.read.text(path, lineSep=END_OF_RECORD.decode()).filter(is_streamed)
    pieces = lines.select("_metadata.file_path", col("value").cast("binary"))
    return whole_file_records.union(
        pieces.mapInArrow(_split_streamed_files, _RECORD_SCHEMA)
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, one file per partition."""
    # The text writer passes bytes through unchanged and appends the line separator to each value.
    unterminated = expr(
        f"substring(record, 1, length(record) - {len(END_OF_RECORD)})"
    ).cast("string")
    writer = records.filter("record IS NOT NULL").select(unterminated).write
    writer.text(path, compression=compression, lineSep=END_OF_RECORD.decode())
