"""Filters for withdrawn (rolled-back) loads, whose rows are soft-deleted and stay in the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.broadcasts import broadcast_if_small


def withdrawn_rows(log: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return the rows matching a withdrawal's ``source`` and ``[since, until)`` load time range."""
    return _join_withdrawals(log, withdrawals, "left_semi")


def exclude_withdrawn_rows(log: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return the rows that do not match any withdrawal."""
    return _join_withdrawals(log, withdrawals, "left_anti")


def _join_withdrawals(log: DataFrame, withdrawals: DataFrame, how: str) -> DataFrame:
    ingested_at = F.col("_ingested_at")
    in_range = (ingested_at >= F.col("since")) & (ingested_at < F.col("until"))
    join_condition = (F.col("_source") == F.col("source")) & in_range
    return log.join(broadcast_if_small(withdrawals), join_condition, how)
