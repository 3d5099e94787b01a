"""Partition sizing that scales the task count with the input, keeping task size bounded."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_BYTES_SETTING = "spark.ledgerlake.taskBytes"
# During a sort, log rows expand to about 15 times their Parquet size.
DEFAULT_TASK_BYTES = 16 * 1024 * 1024

_SPLITS = "spark.sql.files.minPartitionNum"
_PARTITIONS = "spark.sql.shuffle.partitions"


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target number of Parquet bytes for one task to sort."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


@contextmanager
def scale_partitions_for(spark: SparkSession, size_bytes: int) -> Iterator[None]:
    """Temporarily scale file splits and shuffle partitions for an input of ``size_bytes``.

    Session settings are only ever increased, and are restored on exit.
    """
    num_tasks = math.ceil(size_bytes / get_task_bytes(spark))
    effective_conf = {
        _SPLITS: spark.conf.get(_SPLITS, None) or spark.sparkContext.defaultParallelism,
        _PARTITIONS: spark.conf.get(_PARTITIONS),
    }
    saved_conf = {
        key: spark.conf.get(key, None)
        for key in effective_conf
        if int(effective_conf[key]) < num_tasks
    }
    for key in saved_conf:
        spark.conf.set(key, num_tasks)
    try:
        yield
    finally:
        for key, original_value in saved_conf.items():
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)
