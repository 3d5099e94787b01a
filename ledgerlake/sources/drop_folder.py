"""List, read and archive CSV files uploaded to a drop folder.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its streaming
file source processes each name only once. Instead, one task lists file names and sizes, and other
tasks read the contents. Processed files are archived to a subfolder, which limits the listing to
the backlog.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.schemas import UPLOAD_FILES
from ledgerlake.storage.location import Location, resolve_filesystem

logger = logging.getLogger(__name__)

ARCHIVE_FOLDER = "processed"
BYTES_PER_TASK = 128 * 1024 * 1024
BYTES_PER_BATCH = 32 * 1024 * 1024
FILES_PER_PAGE = 10_000
# Opening a file on an object store takes about as long as reading this many bytes.
OPEN_COST_BYTES = 64 * 1024


def open_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing folder to a PyArrow filesystem, usable on executors, and a path."""
    filesystem, root = resolve_filesystem(Location(spark, folder).uri)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"there is no folder at {folder}")
    return filesystem, root


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List top-level files as ``file_id``, ``file_path``, ``size_bytes`` and ``arrived_at``.

    A file re-uploaded under the same name gets a new id because its modification time differs. The
    folder is listed each time the result is evaluated, so materialize the result before using it.
    """
    filesystem, root = open_folder(spark, folder)

    def list_pages(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = filesystem.get_file_info(fs.FileSelector(root))
        files = (
            (entry.base_name, *_get_size_and_mtime(entry))
            for entry in entries
            if entry.is_file
        )
        for page in batched(files, FILES_PER_PAGE):
            yield pa.record_batch(list(zip(*page)), names=["name", "size", "micros"])

    single_partition_df = spark.range(1, numPartitions=1)
    modified_at = F.timestamp_micros("micros")
    return single_partition_df.mapInArrow(
        list_pages, "name string, size long, micros long"
    ).select(
        F.xxhash64("name", "size", modified_at).alias("file_id"),
        F.col("name").alias("file_path"),
        F.col("size").alias("size_bytes"),
        modified_at.alias("arrived_at"),
    )


def fetch_contents(listing_df: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Add each listed file's bytes as ``content``, or null if it is too large or access is denied.

    Files modified or deleted since the listing are omitted, so that a later run can read the
    modified ones in full.
    """
    filesystem, root = open_folder(listing_df.sparkSession, folder)

    def read_file(name: str, size: int) -> bytes | None:
        if size > max_bytes:
            return None
        try:
            with filesystem.open_input_file(f"{root}/{name}") as file:
                return file.read() if file.size() == size else None
        except (FileNotFoundError, PermissionError):
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in (chunk for batch in batches for chunk in _split_by_size(batch)):
            names = files["file_path"].to_pylist()
            sizes = files["size_bytes"].to_pylist()
            contents = pa.array(map(read_file, names, sizes), pa.binary())
            yield _filter_unchanged_files(
                files.append_column("content", contents), filesystem, root
            )

    read_cost = F.when(
        F.col("size_bytes") <= max_bytes, F.col("size_bytes") + OPEN_COST_BYTES
    )
    total_bytes = listing_df.agg(F.sum(read_cost)).first()[0] or 0
    schema = StructType([*listing_df.schema, UPLOAD_FILES["content"]])
    return _map_file_partitions(listing_df, total_bytes, read_batches, schema)


def archive_files(listing_df: DataFrame, folder: str) -> None:
    """Move the listed files to a new folder under ``processed`` without deleting or overwriting.

    Files modified since the listing are treated as new and left in place. If the folder is not
    writable, a warning is logged and no files are moved.
    """
    if not (file_count := listing_df.count()):
        return
    filesystem, root = open_folder(listing_df.sparkSession, folder)
    archive_dir = f"{root}/{ARCHIVE_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"
    try:
        filesystem.create_dir(archive_dir)
    except OSError as error:
        logger.warning("%d consumed files stay in %s: %s", file_count, folder, error)
        return

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            for name in _filter_unchanged_files(file, filesystem, root)[
                "file_path"
            ].to_pylist():
                if not filesystem.get_file_info(f"{archive_dir}/{name}").is_file:
                    filesystem.move(f"{root}/{name}", f"{archive_dir}/{name}")
        yield from ()

    move_df = _map_file_partitions(
        listing_df, file_count * OPEN_COST_BYTES, move_batches, listing_df.schema
    )
    move_df.write.format("noop").mode("append").save()


def _map_file_partitions(
    listing_df: DataFrame, cost_bytes: int, map_fn: Callable, schema: StructType
) -> DataFrame:
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = listing_df.repartition(
        max(parallelism, cost_bytes // BYTES_PER_TASK), "file_id"
    )
    return repartitioned_df.mapInArrow(map_fn, schema)


def _get_size_and_mtime(file: fs.FileInfo) -> tuple[int, int] | None:
    """Return a file's size and modification time in microseconds, or None if it does not exist."""
    return (file.size, file.mtime_ns // 1000) if file.is_file else None


def _filter_unchanged_files(
    files: pa.RecordBatch, filesystem: fs.FileSystem, root: str
) -> pa.RecordBatch:
    current_infos = filesystem.get_file_info(
        [f"{root}/{name}" for name in files["file_path"].to_pylist()]
    )
    listed_stats = zip(
        files["size_bytes"].to_pylist(),
        files["arrived_at"].cast(pa.int64()).to_pylist(),
    )
    return files.filter(
        [
            _get_size_and_mtime(info) == stats
            for info, stats in zip(current_infos, listed_stats)
        ]
    )


def _split_by_size(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of listed files into chunks by cumulative file size to bound memory usage."""
    start = chunk_bytes = 0
    for end, size in enumerate(files["size_bytes"].to_pylist(), start=1):
        chunk_bytes += size
        if chunk_bytes >= BYTES_PER_BATCH or end == files.num_rows:
            yield files.slice(start, end - start)
            start, chunk_bytes = end, 0
