"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of a ``header`` (the verbatim lines before the first blank line) and a ``block``.
Files may be uncompressed or gzipped, either per file or per record.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsvane.llm.batches import map_in_chunks
from newsvane.sources.storage import change_extensions

RECORDS_PER_FILE = 20_000

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_BYTES_PER_BATCH = 1 << 22


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records at ``path`` as ``file``, ``offset``, ``header``, ``block`` and ``problem``.

    ``offset`` is in uncompressed bytes. Corrupt data produces a row with ``problem`` set, and reading
    resumes at the next record if the file can still be decompressed. Each task holds one raw file in
    memory at a time and decompresses it record by record; Spark rejects files over 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = parse_records(
                    io.BufferedReader(pa.BufferReader(content.as_buffer()))
                )
                yield from to_record_batches(
                    ((file_path, *record) for record in records), _RECORDS_SCHEMA
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(_RECORDS_SCHEMA))


def write_warc(
    records: DataFrame,
    output_dir: str,
    extension: str = ".warc.gz",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write rows with a non-null ``header`` to a new ``output_dir``, one gzip member per record.

    Output goes through Spark's text writer, so it uses the commit protocol and works on any file
    system. The writer passes bytes through unchanged but appends a line separator to each row,
    which is used here to supply the gzip member's trailing zero byte.
    """
    blank_line = F.lit(b"\r\n\r\n")
    record = F.concat(
        F.col("header").cast("binary"),
        blank_line,
        F.coalesce("block", F.lit(b"")),
        blank_line,
    )
    members = records.where(F.col("header").isNotNull()).select(
        map_in_chunks(_to_unterminated_gzip_members, record, "string")
    )
    members.write.options(maxRecordsPerFile=records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    change_extensions(records.sparkSession, output_dir, ".txt", extension)


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract the value of the first field matching ``name`` (case-insensitive), or null if absent."""
    unfolded = F.regexp_replace(header, _FOLDED_LINE_PATTERN.pattern, " ")
    return F.nullif(
        F.trim(F.regexp_extract(unfolded, rf"(?i)\n{re.escape(name)}:([^\r\n]*)", 1)),
        F.lit(""),
    )


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse (name, value) pairs after a WARC or HTTP header's first line, preserving order and duplicates."""
    lines = (
        line.partition(":")
        for line in _FOLDED_LINE_PATTERN.sub(" ", header).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def parse_records(
    stream: io.BufferedReader,
) -> Iterator[tuple[int, str | None, bytes | None, str | None]]:
    """Yield (offset, header, block, problem) for each record in a file."""
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline(_BYTES_PER_BATCH):
            if _VERSION_LINE_PATTERN.fullmatch(line):
                header, block, problem = _read_record(line, stream)
                yield offset, header.rstrip(b"\r\n").decode(
                    errors="replace"
                ), block, problem
                offset, is_resyncing = (
                    offset + len(header) + len(block),
                    problem is not None,
                )
                continue
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield offset, None, line, "not_a_record"
            offset += len(line)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None, None, "broken_compression"


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of a few megabytes each."""
    buffer = []
    buffered_bytes = 0
    block_index = schema.get_field_index("block")
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[block_index] or b"") + 1000
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _read_record(
    version_line: bytes, stream: BinaryIO
) -> tuple[bytes, bytes, str | None]:
    lines = [version_line]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(stream.readline())
    header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
        return header, b"", "no_content_length"
    # Content-Length may be wrong, so read in chunks instead of preallocating.
    chunks, remaining = [], int(length_match[1])
    while remaining and (chunk := stream.read(min(remaining, _BYTES_PER_BATCH))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return header, b"".join(chunks), "cut_off" if remaining else None


def _to_unterminated_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte. At 16 MiB or more, an extra empty member supplies it."""
    members = (
        gzip.compress(record, compresslevel=1, mtime=0)
        for record in records.to_pylist()
    )
    zero_terminated = (
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in members
    )
    return pa.array([member[:-1] for member in zero_terminated], pa.binary()).view(
        pa.string()
    )
