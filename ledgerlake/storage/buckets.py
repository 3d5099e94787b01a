"""Read and write Parquet tables that are bucketed and sorted by a key.

Spark tracks bucketing only in its catalog, so each folder is temporarily registered as an external
table while writing it or planning a read. Dropping the external table does not affect its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.storage.location import Location

BUCKETED_BYTES_SETTING = "spark.ledgerlake.bucketedBytes"
DEFAULT_BUCKETED_BYTES = 256 * 1024 * 1024
# Unless this option is false, Spark treats brackets and asterisks in a table path as glob patterns.
_GLOB_PATHS_OPTION = "__globPaths__"


def should_bucket(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size is too large to scan and shuffle for every batch."""
    return size_bytes >= int(
        spark.conf.get(BUCKETED_BYTES_SETTING, str(DEFAULT_BUCKETED_BYTES))
    )


def write_bucketed(df: DataFrame, folder: Location, key: str) -> int:
    """Write one bucket per shuffle partition to a new folder and return the bucket count.

    Matching the partition count avoids a second shuffle for data just shuffled by the key.
    """
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(
        int(df.sparkSession.conf.get(config_key)) for config_key in config_keys
    )
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=folder.absolute_path,
            **{_GLOB_PATHS_OPTION: False},
        )
    return num_buckets


def read_bucketed(
    folder: Location, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed`, exposing its bucketing to the query planner."""
    with _temporary_catalog_table(folder.spark) as table_name:
        escaped_path = folder.absolute_path.replace("\\", "\\\\").replace("'", "\\'")
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false) "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return folder.spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
