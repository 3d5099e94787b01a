"""Tests that the task count scales with input size while task size stays bounded."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.sizing import TASK_BYTES_SETTING, scale_partitions_for
from ledgerlake.operators.skew import get_shuffle_partitions
from ledgerlake.plans.replay import replay_quarantine
from ledgerlake.schemas import CURRENCIES
from tests.support import create_bronze_transactions, make_log_row

TASK_BYTES = 32 * 1024


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(TASK_BYTES_SETTING, TASK_BYTES)
    yield
    spark.conf.unset(TASK_BYTES_SETTING)


@pytest.fixture
def long_log(spark, warehouse, small_tasks):
    ids_df = spark.range(6_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("transaction_id")
    )
    log_df = ids_df.crossJoin(
        create_bronze_transactions(spark, make_log_row(None)).drop("transaction_id")
    )
    warehouse.bronze_transactions.append(log_df.coalesce(1))
    return warehouse.bronze_transactions


def read_parquet_metadata(table) -> list[pq.FileMetaData]:
    return [
        pq.read_metadata(file) for file in Path(table.location.path).glob("*/*.parquet")
    ]


def test_partition_counts_only_increase_and_are_restored_after_failure(
    spark, small_tasks
):
    original_conf = spark.conf.getAll
    with scale_partitions_for(spark, TASK_BYTES):
        assert spark.conf.getAll == original_conf
    with pytest.raises(OSError), scale_partitions_for(spark, 50 * TASK_BYTES):
        assert get_shuffle_partitions(spark.range(1)) == 50
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "50"
        raise OSError("stopped on purpose")
    assert spark.conf.getAll == original_conf


def test_large_load_is_split_into_row_groups_for_parallel_reads(long_log):
    (metadata,) = read_parquet_metadata(long_log)
    assert (
        metadata.num_row_groups
        >= long_log.location.size_bytes() // (2 * TASK_BYTES)
        > 1
    )


def test_replay_scales_staging_task_count_with_log_size(
    warehouse, rates, long_log, as_if_huge
):
    replay_quarantine(warehouse, rates, CURRENCIES)
    bucket_row_counts = [
        metadata.num_rows
        for metadata in read_parquet_metadata(warehouse.stg_transactions)
    ]
    assert len(bucket_row_counts) == math.ceil(
        long_log.location.size_bytes() / TASK_BYTES
    )
    assert (
        max(bucket_row_counts) < 750
        and warehouse.stg_transactions.read().count() == 6_000
    )
