"""Compaction of the load log, which grows by a full spreadsheet snapshot with every fetch."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlake.history.versions import without_resends
from ledgerlake.storage.tables import AppendLog
from ledgerlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class CompactionCounts(NamedTuple):
    rows_before: int
    rows_after: int


def compact_warehouse(source: Warehouse, target: Warehouse) -> CompactionCounts:
    """Copy the data that cannot be rebuilt into a new warehouse that can replace the source.

    This covers the budgets, the file audit, the withdrawals, the unresolved quarantined rows and
    the compacted log. The log is written last, so an interrupted copy can be rerun. A refresh
    rebuilds the remaining tables.
    """
    _require_empty(target.bronze_transactions)
    target.bronze_budgets.replace(source.bronze_budgets.read())
    target.file_audit.append(source.file_audit.read(), once_as="carried")
    target.withdrawals.append(source.withdrawals.read(), once_as="carried")
    target.rejected_rows.append(source.open_rejections(), once_as="carried")
    return compact_log(source.standing_log(), target.bronze_transactions)


def compact_log(log_df: DataFrame, target: AppendLog) -> CompactionCounts:
    """Write the log to a new table without resent duplicates. Both logs stage to the same Silver."""
    _require_empty(target)
    compacted = target.append(without_resends(log_df))
    counts = CompactionCounts(log_df.count(), compacted.count())
    logger.info("compacted the log: %s", counts)
    return counts


def _require_empty(log: AppendLog) -> None:
    if log.version():
        raise FileExistsError(f"{log.location} already holds rows")
