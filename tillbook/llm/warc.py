"""Read and write WARC files (ISO 28500) as DataFrames with one raw ``record`` per row."""

import gzip
import io
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.gzip_members import GZIP_MAGIC, iter_intact_segments
from tillbook.llm.storage import create_file, open_file
from tillbook.llm.tasks import CHUNK_BYTES, map_batches
from tillbook.session import get_shuffle_partitions
from tillbook.sources import files

Headers = Sequence[tuple[str, str]]

_LENGTH = re.compile("[0-9]{1,18}")


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record's headers, in their original order and case, and its content block."""

    headers: Headers
    block: bytes

    @staticmethod
    def parse(record: bytes) -> "WarcRecord":
        """Parse a raw record, raising ``ValueError`` if it is malformed or truncated."""
        version, headers, body = split_message(record)
        length = _content_length(headers)
        if not version.startswith("WARC/") or length is None or length > len(body):
            raise ValueError("not a whole WARC record")
        return WarcRecord(headers, body[:length])

    def __getitem__(self, name: str) -> str | None:
        return get_header(self.headers, name)

    def to_bytes(self) -> bytes:
        headers = [
            header for header in self.headers if header[0].lower() != "content-length"
        ]
        headers.append(("Content-Length", str(len(self.block))))
        header_text = "".join(f"{name}: {value}\r\n" for name, value in headers)
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), self.block)


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    stream = io.BytesIO(message)
    start_line = stream.readline().decode(errors="replace").strip()
    headers = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return start_line, headers, stream.read()


def get_header(headers: Headers, name: str) -> str | None:
    """Return the first value of a header, matching its name case-insensitively."""
    name = name.lower()
    return next((value for key, value in headers if key.lower() == name), None)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a WARC file, glob or folder into a DataFrame of ``file, number, record``.

    Files may be gzipped. Each is streamed by a single task, so it need not fit in memory. Bytes
    between records are skipped. Where a file is truncated or corrupt, the partial record is
    returned, even if it is empty. After corruption, reading resumes at the next gzip member. For a
    folder created by ``write_warc``, only the files in its manifest are read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            buffer, buffered_bytes = [], 0
            for index, record in enumerate(_read_file_records(uri)):
                buffer.append({"file": uri, "number": index, "record": record})
                if (buffered_bytes := buffered_bytes + len(record)) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    if files.exists(spark, f"{path}/manifest"):
        files_df = spark.read.parquet(f"{path}/manifest")
    else:
        files_df = spark.read.load(path, "binaryFile")
    paths_df = files_df.select("path").repartition(get_shuffle_partitions(spark))
    return map_batches(
        paths_df, read_partition, "file string, number long, record binary"
    )


def write_warc(df: DataFrame, folder: str, compression_level: int = 6) -> None:
    """Write each partition's non-null ``record`` values as a file, one gzip member per record.

    ``<folder>/manifest`` lists the output files. The write fails if a manifest already exists.
    """
    folder = files.qualify_path(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (value.as_py() for batch in batches for value in batch["record"])
        for first_record in records:
            uri = f"{folder}/{uuid4().hex}.warc.gz"
            with create_file(uri) as file:
                for count, record in enumerate(chain([first_record], records), start=1):
                    file.write(gzip.compress(record, compression_level, mtime=0))
            yield pa.record_batch({"path": [uri], "n_records": [count]})

    manifest_df = map_batches(
        df.select("record").dropna(), write_partition, "path string, n_records long"
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def _read_file_records(uri: str) -> Iterator[bytes]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 2**20)
        if not stream.peek().startswith(GZIP_MAGIC):
            yield from (record for record, _ in _parse_records(stream))
            return
        for segment in iter_intact_segments(stream):
            is_complete = True
            for record, is_complete in _parse_records(
                io.BufferedReader(segment, 2**16)
            ):
                yield record
            if is_complete and segment.is_damaged:
                yield b""


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(record, is_complete)`` for each record in the stream."""
    chunks: list[bytes] = []
    for line in stream:
        if chunks or line.startswith(b"WARC/"):
            chunks.append(line)
        if chunks and not line.strip():
            remaining = _content_length(split_message(b"".join(chunks))[1]) or 0
            while remaining and (chunk := stream.read(min(remaining, CHUNK_BYTES))):
                chunks.append(chunk)
                remaining -= len(chunk)
            yield b"".join(
                chunks if remaining else [*chunks, b"\r\n\r\n"]
            ), not remaining
            chunks = []
    if chunks:
        yield b"".join(chunks), False


def _content_length(headers: Headers) -> int | None:
    value = get_header(headers, "Content-Length") or ""
    return int(value) if _LENGTH.fullmatch(value) else None
