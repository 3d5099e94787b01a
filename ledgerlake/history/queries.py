"""Built-in queries on the Bronze log in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.history import reconciliation, timeliness, versions
from ledgerlake.sources.dataset import read_input

__all__ = [
    "transaction_history",
    "load_run_stats",
    "dedup_tie_conflicts",
    "source_reconciliation",
    "arrival_lateness",
    "month_close_restatement",
]


def _read_bronze_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_transactions")


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each transaction with its validity period."""
    return versions.transaction_history(_read_bronze_log(spark, data_dir))


def load_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged transactions in each load."""
    return versions.load_statistics(_read_bronze_log(spark, data_dir))


def dedup_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose latest load contains conflicting rows."""
    return versions.find_tie_conflicts(_read_bronze_log(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest spreadsheet and upload versions of each transaction."""
    rates = read_input(spark, data_dir, "fx_rates")
    return reconciliation.reconcile_sources(_read_bronze_log(spark, data_dir), rates)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion lag statistics for each month's transactions."""
    return timeliness.arrival_lateness(_read_bronze_log(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's net cash flow at month end with its value after later loads."""
    rates = read_input(spark, data_dir, "fx_rates")
    return timeliness.month_close_restatement(_read_bronze_log(spark, data_dir), rates)
