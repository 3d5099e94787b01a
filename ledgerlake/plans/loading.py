"""Ingestion of uploads and spreadsheet fetches into Bronze.

Valid rows are appended to the log and invalid rows to the quarantine, each with its source file
and row number. Rerunning an interrupted load never loses rows. Rerunning a spreadsheet load may
write duplicates, which staging removes.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import sum_or_zero
from ledgerlake.ingestion import sheets, uploads
from ledgerlake.ingestion.uploads import ACCEPTED, UploadRules
from ledgerlake.ingestion.validation import accepted, rejected
from ledgerlake.operators.joins import AllowedValues, lookup_join
from ledgerlake.plans.concurrency import run_concurrently
from ledgerlake.schemas import CURRENCIES, ROW_LINEAGE, UPLOAD_SOURCE
from ledgerlake.storage.scratch import materialize, temporarily_materialize
from ledgerlake.storage.tables import AppendLog
from ledgerlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class UploadCounts(NamedTuple):
    """File and row counts for one upload load. See ``file_audit`` for the per-file breakdown."""

    accepted_files: int
    rejected_files: int
    valid_rows: int
    skipped_rows: int


class RowCounts(NamedTuple):
    """Row counts for one spreadsheet load. Skipped rows are written to ``rejected_rows``."""

    total_rows: int
    valid_rows: int
    skipped_rows: int


def load_files(
    files: DataFrame,
    warehouse: Warehouse,
    load_time: Column,
    rules: UploadRules = UploadRules(),
    once_as: str | None = None,
) -> UploadCounts:
    """Load a DataFrame of files. An invalid file is rejected entirely without blocking the others.

    Audit records are written last, so a file counts as processed only once its rows are stored.
    Rows that an interrupted load wrote without an audit record are not written again. ``once_as``
    is an idempotency key: rerunning even a completed load with the same key is a no-op. A warning
    is logged for each rejected file and each accepted file with extra columns.
    """
    warehouse.bronze_transactions.create()
    timestamped_files = files.withColumn("_ingested_at", load_time)
    # Materialize the scan so that rows and audit records stay consistent, even if files change
    # and an executor is lost.
    with temporarily_materialize(
        uploads.scan_files(timestamped_files, rules)
    ) as scanned:
        audit_df = uploads.audit_files(scanned).filter(F.col("status") != "ignored")
        is_accepted = F.col("status") == ACCEPTED
        counts = UploadCounts(
            *audit_df.agg(
                F.count_if(is_accepted),
                F.count_if(~is_accepted),
                sum_or_zero("valid_rows"),
                sum_or_zero("skipped_rows"),
            ).first()
        )
        if counts.accepted_files or counts.rejected_files:
            has_rows = counts.valid_rows or counts.skipped_rows
            audit = warehouse.file_audit
            checkpoint = (
                _store_records(scanned, warehouse, once_as)
                if has_rows
                else audit.note()
            )
            _log_file_warnings(audit.append(audit_df, once_as, **checkpoint))
    logger.info("loaded uploads: %s", counts)
    return counts


def load_sheet(
    transactions_tab: DataFrame,
    budgets_tab: DataFrame,
    warehouse: Warehouse,
    currencies: AllowedValues = CURRENCIES,
) -> RowCounts:
    """Append every fetch of the transactions tab to the log and overwrite the budgets.

    Raises before anything is written if a transactions column is missing.
    """
    validated = sheets.validate_tab(transactions_tab, currencies)
    written_dfs, _ = run_concurrently(
        warehouse.spark,
        lambda: store_validated(validated, warehouse),
        lambda: replace_budgets(budgets_tab, warehouse),
    )
    valid_count, skipped_count = run_concurrently(
        warehouse.spark, *(df.count for df in written_dfs)
    )
    counts = RowCounts(valid_count + skipped_count, valid_count, skipped_count)
    logger.info("loaded the spreadsheet: %s", counts)
    return counts


def replace_budgets(budgets_tab: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the Bronze budgets with the tab's latest fetch and return the written rows."""
    return warehouse.bronze_budgets.replace(sheets.budget_rows(budgets_tab))


def load_sheet_changes(transactions_tab: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append only the latest fetch's new and changed rows, and return them with ``action``."""
    log = warehouse.bronze_transactions
    changes = materialize(
        sheets.get_new_or_changed_rows(transactions_tab, warehouse.standing_log())
    )
    log.append(changes)
    return changes.select(*log.schema.names, "action")


def store_validated(
    validated: DataFrame, warehouse: Warehouse, once_as: str | None = None
) -> list[DataFrame]:
    """Append valid rows to Bronze and invalid rows to the quarantine; return both as written."""
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze_transactions.append(accepted(validated), once_as),
        lambda: warehouse.rejected_rows.append(rejected(validated), once_as),
    )


def _store_records(
    scanned: DataFrame, warehouse: Warehouse, once_as: str | None
) -> dict[str, int]:
    """Write scanned records and return the log and quarantine versions for the audit checkpoint."""
    validated = uploads.records(scanned).withColumns(
        {
            "_source": F.lit(UPLOAD_SOURCE),
            "_file_id": F.col("file_id"),
            "_file_path": F.col("file_path"),
            "_row_number": F.col("record_number"),
        }
    )
    checkpoint = warehouse.file_audit.note()

    def append_new_rows(
        version_key: str, table: AppendLog, df: DataFrame
    ) -> tuple[str, int]:
        if table.version() > checkpoint.get(version_key, 0):
            unaudited = table.read(
                after=checkpoint.get(version_key, 0), bookkeeping=True
            )
            df = lookup_join(
                df,
                unaudited.select(ROW_LINEAGE.names).dropna(),
                ROW_LINEAGE.names,
                "left_anti",
            )
        table.append(df, once_as)
        return version_key, table.version()

    versions = run_concurrently(
        warehouse.spark,
        lambda: append_new_rows(
            "log_version", warehouse.bronze_transactions, accepted(validated)
        ),
        lambda: append_new_rows(
            "quarantine_version", warehouse.rejected_rows, rejected(validated)
        ),
    )
    return dict(versions)


def _log_file_warnings(audit_df: DataFrame) -> None:
    """Log a warning for each file that needs attention, collecting one partition at a time."""
    if logger.isEnabledFor(logging.WARNING):
        messages = audit_df.select(uploads.file_message().alias("message")).dropna()
        for (message,) in messages.toLocalIterator():
            logger.warning("%s", message)
