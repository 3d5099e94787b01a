"""Skew detection: finding hot keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.operators.broadcasts import broadcast_if_small
from ledgerlake.storage.scratch import materialize

HOT_ROWS_SETTING = "spark.ledgerlake.hotKeyRows"
# Groups up to this size are cheaper to sort in one task than to distribute, even in a small table.
LEAST_HOT_ROWS = 250_000
# Keep each split of a hot key well below the row limit, as several may land in one partition.
SPLITS_PER_ROW_LIMIT = 4


class HotKeys:
    """A materialized table that maps each hot key's hash to its number of splits."""

    def __init__(self, keys: Sequence[str], splits_by_hash: DataFrame):
        self._keys = list(keys)
        self._table = broadcast_if_small(materialize(splits_by_hash))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with regular keys and the rows with hot keys, in that order."""
        splits_col = unique_column_name("pieces", rows)
        return self._join(rows, splits_col, "left_anti"), self._join(
            rows, splits_col, "left_semi"
        )

    def with_pieces(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the number of splits for each row's key, which is 1 unless the key is hot."""
        return self._join(rows, name, "left").withColumn(
            name, F.coalesce(name, F.lit(1))
        )

    def _join(self, rows: DataFrame, splits_col: str, how: str) -> DataFrame:
        hash_col = unique_column_name("key_hash", rows)
        hashed = rows.withColumn(hash_col, F.xxhash64(*self._keys))
        return hashed.join(self._table.toDF(hash_col, splits_col), hash_col, how).drop(
            hash_col
        )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys whose row count exceeds :func:`max_rows_per_task`, or None if none does.

    Counting reads only the key columns and shuffles only their hashes. The result only selects
    between equivalent plans and never affects query output.
    """
    key_counts = rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    max_count, total = (
        count or 0 for count in key_counts.agg(F.max("count"), F.sum("count")).first()
    )
    row_limit = max_rows_per_task(rows, total)
    if max_count <= row_limit:
        return None
    num_splits = F.ceil(F.col("count") * SPLITS_PER_ROW_LIMIT / row_limit).alias(
        "pieces"
    )
    return HotKeys(
        keys,
        key_counts.filter(F.col("count") > row_limit).select("key_hash", num_splits),
    )


def max_rows_per_task(rows: DataFrame, total: int) -> int:
    """Return the per-task row limit for a table with ``total`` rows.

    Defaults to the average shuffle partition size, with a minimum of ``LEAST_HOT_ROWS``.
    """
    default_limit = max(LEAST_HOT_ROWS, total // get_shuffle_partitions(rows))
    return int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(default_limit)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
