"""Read and write web archives (WARC 1.1), streaming each file's records within a single task.

Records follow :data:`RECORD_SCHEMA`. A ``response`` contains its ``payload``; a ``revisit`` instead
references the response that contains it. Tasks access files through PyArrow, so the directory must
be on shared storage.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.storage.location import Location, resolve_filesystem
from ledgerlake.storage.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
# Maps column names to WARC header names.
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_NAMES, pa.string()),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_RECORD_LOCATION_SCHEMA = pa.schema(
    [
        *RECORD_SCHEMA,
        ("file", pa.string()),
        ("place", pa.int64()),
        ("checksum", pa.binary()),
    ]
)
# Matches a header line and any continuation lines.
_HEADER_FIELD_PATTERN = re.compile(rb"^([^\s:]+):(.*\n(?:[ \t].*\n)*)", re.MULTILINE)
_REFERENCE_HEADERS = ("warc-concurrent-to", "warc-refers-to")
_PARTIAL_RECORD_HEADERS = {"warc-truncated", "warc-segment-number"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
BYTES_PER_BATCH = 8 * 1024 * 1024
COMPRESSION_LEVEL = 3


class DamagedArchive(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


class _RawRecord(NamedTuple):
    """The raw bytes of a record of any type, with its headers keyed by lowercase name."""

    head: bytes
    block: bytes
    headers: dict[str, str]


def write_archives(records: DataFrame, output_dir: str) -> DataFrame:
    """Write each partition as a ``.warc.gz`` file and return ``file`` names and ``records`` counts.

    ``output_dir`` must be new or empty. Each record is compressed separately to allow access by
    offset, and gets newly computed lengths and digests. Whitespace and control characters in header
    values are percent-encoded. A file gets its final name only once complete, and a retried task
    overwrites it.
    """

    def encode(rows: Iterator[dict]) -> Iterator[Iterator[bytes]]:
        yield map(_encode_record, rows)

    return _write_files(records.select(RECORD_SCHEMA.names), output_dir, encode)


def rewrite_archives(
    input_dir: str, replacements: DataFrame, output_dir: str
) -> DataFrame:
    """Copy each archive to a new or empty directory, replacing the specified records.

    Each replacement identifies the original record by ``file``, ``place`` and ``replaced_id``, and
    inherits its extra headers. References to the original within the same file are updated. All
    other records, regardless of type, are copied byte for byte and in order. Only the replacements
    are shuffled, and a task holds one file's replacements in memory at a time.

    Returns the same file listing as :func:`write_archives`.
    """
    files = materialize(_list_archive_files(replacements.sparkSession, input_dir))
    replacement_rows = replacements.select(
        *RECORD_SCHEMA.names, "file", "place", "replaced_id"
    )
    work_items = files.unionByName(replacement_rows, allowMissingColumns=True)
    # The cost depends on the files, not these few rows, so Spark must not coalesce the partitions.
    partitioned = work_items.repartition(
        max(files.count(), 1), "file"
    ).sortWithinPartitions("file")

    def encode(rows: Iterator[dict]) -> Iterator[Iterator[bytes]]:
        for uri, file_rows in groupby(rows, itemgetter("file")):
            yield _rewrite_records(
                uri, [row for row in file_rows if row["place"] is not None]
            )

    return _write_files(partitioned, output_dir, encode)


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory's ``.warc`` and ``.warc.gz`` files.

    A response's digest and size are computed from the bytes read, not taken from its headers. If
    ``payloads`` is false, the ``payload`` column is null. A corrupt file raises
    :class:`DamagedArchive` with the file name.
    """

    def decode(uri: str) -> Iterator[dict]:
        records = map(_decode_record, filter(_is_capture, _read_file(uri)))
        return (
            records if payloads else (record | {"payload": None} for record in records)
        )

    return _read_files(spark, input_dir, decode, RECORD_SCHEMA)


def locate_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records with their ``file`` and record index (``place``).

    Payloads are replaced by a ``checksum``. Truncated and segmented responses are skipped.
    """

    def decode(uri: str) -> Iterator[dict]:
        for index, raw_record in enumerate(_read_file(uri)):
            is_response = raw_record.headers.get("warc-type") == RESPONSE
            if _is_capture(raw_record) and not (
                is_response and _PARTIAL_RECORD_HEADERS & raw_record.headers.keys()
            ):
                record = _decode_record(raw_record)
                checksum = (
                    xxhash.xxh3_64_digest(record.pop("payload"))
                    if is_response
                    else None
                )
                yield record | {"file": uri, "place": index, "checksum": checksum}

    return _read_files(spark, input_dir, decode, _RECORD_LOCATION_SCHEMA)


def _list_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(Location(spark, input_dir).pattern)
    return files.select(F.col("_metadata.file_path").alias("file"))


def _read_files(
    spark: SparkSession,
    input_dir: str,
    decode: Callable[[str], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch[0].to_pylist())
        return _to_record_batches(chain.from_iterable(map(decode, uris)), schema)

    return _list_archive_files(spark, input_dir).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _write_files(
    df: DataFrame,
    output_dir: str,
    encode: Callable[[Iterator[dict]], Iterator[Iterator[bytes]]],
) -> DataFrame:
    """Write archives, using ``encode`` to map a partition's rows to one record iterator per file."""
    target = Location(df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    filesystem, root = resolve_filesystem(target.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for file_index, records in enumerate(encode(rows)):
            if (first_record := next(records, None)) is None:
                continue
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index}.warc.gz"
            )
            temp_path = f"{root}/_writing-{uuid.uuid4().hex}"
            record_count = 0
            with filesystem.open_output_stream(
                temp_path, None, BYTES_PER_BATCH
            ) as file:
                for record in chain([first_record], records):
                    file.write(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))
                    record_count += 1
            filesystem.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    return materialize(df.mapInArrow(write_partition, "file string, records long"))


def _rewrite_records(uri: str, replacements: list[dict]) -> Iterator[bytes]:
    replacements_by_index = {record["place"]: record for record in replacements}
    new_ids = {record["replaced_id"]: record["record_id"] for record in replacements}

    def update_reference(field: re.Match[bytes]) -> bytes:
        name, value = _parse_header_field(field)
        if name in _REFERENCE_HEADERS and value in new_ids:
            return field[1] + f": {new_ids[value]}\r\n".encode()
        return field[0]

    for index, raw_record in enumerate(_read_file(uri)):
        head = _HEADER_FIELD_PATTERN.sub(update_reference, raw_record.head)
        if index not in replacements_by_index:
            yield head + raw_record.block + _BLANK_LINE
        elif replacements_by_index[index]["replaced_id"] == raw_record.headers.get(
            "warc-record-id"
        ):
            yield _encode_record(replacements_by_index[index], head)
        else:
            raise DamagedArchive(
                f"{uri}: it has changed since its records were located"
            )


def _encode_record(record: dict, former_head: bytes = b"") -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    digest = record["payload_digest"]
    is_http = block.startswith(b"HTTP/")
    headers = {header: record[column] for column, header in _HEADER_NAMES.items()} | {
        "WARC-Page-ID": record["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if record["record_type"] == REVISIT else None,
        "WARC-Payload-Digest": (
            f"sha1:{digest}" if digest and ":" not in digest else digest
        ),
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http;msgtype=response" if is_http else None,
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_escape_header_value(value)}"
        for name, value in headers.items()
        if value is not None
    ]
    inherited_fields = (
        field[0]
        for field in _HEADER_FIELD_PATTERN.finditer(former_head)
        if _parse_header_field(field)[0] not in map(str.lower, headers)
    )
    new_head = "\r\n".join(["WARC/1.1", *lines, ""]).encode()
    return b"".join([new_head, *inherited_fields, b"\r\n", block, _BLANK_LINE])


def _escape_header_value(value: str | int) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _read_file(uri: str) -> Iterator[_RawRecord]:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path, None, BYTES_PER_BATCH) as file:
        stream = gzip.open(file) if path.endswith(".gz") else io.BufferedReader(file)
        try:
            yield from _parse_raw_records(stream)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise DamagedArchive(f"{uri}: {exc}") from exc


def _parse_raw_records(stream: BinaryIO) -> Iterator[_RawRecord]:
    while version := stream.readline(len("WARC/1.1\r\n")):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        head = b"".join(lines)
        headers = dict(map(_parse_header_field, _HEADER_FIELD_PATTERN.finditer(head)))
        block = stream.read(int(headers.get("content-length", "")))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record does not end where its length says")
        yield _RawRecord(head, block, headers)


def _parse_header_field(field: re.Match[bytes]) -> tuple[str, str]:
    name, value = field.groups()
    return name.lower().decode(errors="replace"), b" ".join(value.split()).decode(
        errors="replace"
    )


def _is_capture(stored: _RawRecord) -> bool:
    return stored.headers.get("warc-type") in (RESPONSE, REVISIT)


def _decode_record(stored: _RawRecord) -> dict:
    _, block, headers = stored
    record = {
        column: headers.get(header.lower()) for column, header in _HEADER_NAMES.items()
    }
    record["page_id"] = (
        int(headers["warc-page-id"]) if "warc-page-id" in headers else None
    )
    if record["record_type"] == REVISIT:
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        return record | {"http_head": block, "payload_digest": digest or None}
    head_end = (
        re.search(rb"\r?\n\r?\n|\Z", block).end() if block.startswith(b"HTTP/") else 0
    )
    payload = block[head_end:]
    return record | {
        "http_head": block[:head_end],
        "payload": payload,
        "payload_digest": _digest(payload),
        "payload_bytes": len(payload),
    }


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for record in records:
        buffer.append(record)
        buffer_size += sum(
            len(value) for value in record.values() if isinstance(value, bytes | str)
        )
        if buffer_size >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
