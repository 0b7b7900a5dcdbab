"""Read and write the response and revisit records of WARC 1.1 archives (ISO 28500)."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from strongroom.llm.batches import BATCH_BYTES, ship_library
from strongroom.sources import files

# Maps column names to header fields. WARC-Page-ID is an extension field, which the format allows.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "stated_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {name: pa.string() for name in HEADER_FIELDS}
    | {"page_id": pa.int64(), "http_header": pa.binary(), "payload": pa.binary()}
    | {"payload_bytes": pa.int64(), "payload_digest": pa.string()}
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MEGABYTE = 1 << 20


def write_archives(
    records: DataFrame, output_dir: str, max_file_mb: int = 32, level: int = 1
) -> None:
    """Write records to a new directory as `.warc.gz` files of up to roughly `max_file_mb` MB each.

    Records must have the applicable `HEADER_FIELDS` columns, `http_header` and `payload`. Each is
    compressed at `level` as a separate gzip member, so that other tools can seek to it. Spaces and
    control characters in header values are percent-encoded.
    """
    spark = records.sparkSession
    ship_library(spark)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        members = (_gzip_member(format_record(row), level) for row in rows)
        for chunk in _chunk_by_size(members, len, _MEGABYTE):
            yield pa.record_batch({"value": [_strip_trailing_zero(b"".join(chunk))]})

    # The text writer passes arbitrary bytes through and commits exactly one attempt per task.
    lines = records.mapInArrow(serialize_batches, "value binary").selectExpr(
        "string(value)"
    )
    lines.write.option("maxRecordsPerFile", max_file_mb).text(output_dir, lineSep="\0")
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            file_system, txt_path = files.get_fs_and_path(spark, f"{output_dir}/{name}")
            _, warc_path = files.get_fs_and_path(
                spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not file_system.rename(txt_path, warc_path):
                raise OSError(f"could not rename {name} in {output_dir}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the plain or gzipped archives at `path`.

    In addition to the written columns, responses have `payload_bytes` and a hex SHA-256
    `payload_digest`, both computed from the bytes read. Each task holds one compressed archive and
    a few of its records in memory. A corrupt archive fails the job rather than dropping records.
    """
    ship_library(spark)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        records = (record for archive in archives for record in parse_archive(archive))
        for chunk in _chunk_by_size(records, _estimate_record_bytes, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def format_record(record: Mapping) -> bytes:
    """Serialize a record, recomputing its content length and block digest."""
    block = (record["http_header"] or b"") + (record.get("payload") or b"")
    fields = {
        name: _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), str(record[column])
        )
        for column, name in HEADER_FIELDS.items()
        if record.get(column) is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_archive(archive: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of one archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while fields := _read_header(stream):
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(
                f"the archive ends within record {fields.get('warc-record-id')}"
            )
        record = {
            column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
        }
        record["page_id"] = int(record["page_id"]) if record["page_id"] else None
        if record["record_type"] == "revisit":
            yield record | {"http_header": block}
        elif record["record_type"] == "response":
            separator = (
                _BLANK_LINE.search(block) if block.startswith(b"HTTP/") else None
            )
            payload = block[separator.end() :] if separator else block
            yield record | {
                "http_header": block[: len(block) - len(payload)],
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest(),
            }


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Read the next record's header fields, keyed by lowercase name. Return `{}` at EOF."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    fields = {"version": version.decode().strip()}
    name = ""
    for line in stream:
        if not line.strip():
            break
        text = line.decode(errors="replace")
        if text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def _gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, wbits=16 + zlib.MAX_WBITS)


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. For a larger record, an empty member is appended first.
    """
    return (members + _gzip_member(b"", 1) if members[-1] else members)[:-1]


def _estimate_record_bytes(record: dict) -> int:
    return 1024 + record.get("payload_bytes", 0)


def _chunk_by_size(items: Iterable, size_fn, limit: int) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
