"""Streaming sources for stored tables. Batch size scales with the cluster, not the table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.storage.location import Location
from ledgerlake.storage.scratch import scratch_folder

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
# By default, file streams skip files that are more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    folder: Location, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a folder, such as the Bronze log, as they arrive."""
    max_bytes = batch_bytes or _default_batch_bytes(folder.spark)
    return _file_stream(folder, schema, maxBytesPerTrigger=max_bytes)


def backfill(
    location: Location,
    schema: StructType,
    batch_bytes: int | None = None,
    min_batches: int = 3,
) -> DataFrame:
    """Stream an existing table in micro-batches, in no particular order.

    Batches consist of whole files. If the table has too few files to use all cores in every
    batch, it is first split into smaller files in scratch space, which requires no shuffle.
    """
    spark = location.spark
    estimated_batches = location.size_bytes() / (
        batch_bytes or _default_batch_bytes(spark)
    )
    num_batches = max(min_batches, math.ceil(estimated_batches))
    df = spark.read.schema(schema).parquet(location.pattern)
    target_file_count = max(
        num_batches, min_batches * spark.sparkContext.defaultParallelism
    )
    if len(df.inputFiles()) < target_file_count:
        location = scratch_folder(spark, "backfill") / "data"
        rows_per_file = math.ceil(df.count() / target_file_count)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(location.path)
        df = spark.read.schema(schema).parquet(location.pattern)
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return _file_stream(location, schema, maxFilesPerTrigger=files_per_batch)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").options(rowsPerBatch=1).load()


def _default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _file_stream(folder: Location, schema: StructType, **options: int) -> DataFrame:
    reader = folder.spark.readStream.schema(schema).options(
        maxFileAge=MAX_FILE_AGE, **options
    )
    return reader.parquet(folder.pattern, recursiveFileLookup=True)
