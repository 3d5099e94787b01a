"""Built-in queries that inspect uploads and spreadsheet fetches without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.ingestion import sheets, uploads, validation
from ledgerlake.schemas import LEDGER_FIELDS
from ledgerlake.sources.dataset import read_input
from ledgerlake.storage.warehouse import Warehouse

__all__ = [
    "csv_file_audit",
    "csv_read_records",
    "upload_dry_run",
    "rejected_rows",
    "text_cleaning",
    "ingest_counts",
    "sheet_snapshot_diff",
]


def _scan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.scan_files(
        read_input(spark, data_dir, "upload_files").drop("arrived_at")
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's status, rejection reason, header differences and counts."""
    return uploads.audit_files(_scan_uploads(spark, data_dir))


def csv_read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered records of accepted uploads as text, regardless of column order."""
    records = uploads.records(_scan_uploads(spark, data_dir))
    return records.select("file_id", "record_number", *LEDGER_FIELDS)


def upload_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation messages, counts and a preview of ten valid records."""
    return uploads.dry_run(_scan_uploads(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid spreadsheet rows and return each with its first validation error."""
    validated = sheets.validate_tab(read_input(spark, data_dir, "sheet_transactions"))
    quarantined = Warehouse.temporary(spark).rejected_rows.append(
        validation.rejected(validated)
    )
    return quarantined.select(
        F.col("_ingested_at").alias("fetched_at"),
        F.col("_row_number").alias("sheet_row"),
        "transaction_id",
        "reason",
        validation.bad_value().alias("bad_value"),
    )


def text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spreadsheet cell modified by text cleaning."""
    tab = read_input(spark, data_dir, "sheet_transactions")
    return validation.cleaning_changes(tab, "fetched_at", "sheet_row")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, valid rows and skipped rows by reason for each spreadsheet fetch."""
    tab = read_input(spark, data_dir, "sheet_transactions")
    return validation.count_outcomes(validation.validate(tab), "fetched_at")


def sheet_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions added, edited and removed between consecutive spreadsheet fetches."""
    return sheets.diff_fetches(read_input(spark, data_dir, "sheet_transactions"))
