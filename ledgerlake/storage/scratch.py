"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import is_local
from ledgerlake.storage.location import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    return TemporaryFolder(
        Location(spark, _shared_folder(spark)), f"ledgerlake-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage."""
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def temporarily_materialize(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame and delete the scratch table when the context exits.

    This keeps long-running jobs from accumulating scratch tables.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.discard()


def _write_and_read_back(rows: DataFrame, folder: Location) -> DataFrame:
    table_location = folder / "data"
    rows.write.parquet(table_location.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_location.pattern)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
