"""Predefined backfills: each runs an input table through a streaming job in several micro-batches,
writes to a temporary warehouse, and returns the final result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.models.queries import read_silver_budgets
from ledgerlake.schemas import BRONZE_TRANSACTIONS, LEDGER_FIELDS
from ledgerlake.sources.dataset import INPUT_SCHEMAS, input_location, read_input
from ledgerlake.storage.warehouse import Warehouse
from ledgerlake.streaming import intake, monitors, upkeep
from ledgerlake.streaming.feeds import backfill

__all__ = [
    "stream_drop_folder",
    "stream_sheet_validation",
    "stream_drop_resends",
    "stream_silver_upsert",
    "stream_monthly_burn",
    "stream_budget_alerts",
    "stream_load_windows",
    "stream_feed_sessions",
]


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str = "bronze_transactions"
) -> DataFrame:
    return backfill(input_location(spark, data_dir, name), INPUT_SCHEMAS[name])


def stream_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads into Bronze and return the rows with their file ID and record number."""
    warehouse = Warehouse.temporary(spark)
    files_df = _read_input_stream(spark, data_dir, "upload_files")
    intake.load_arriving_files(files_df, warehouse).awaitTermination()
    return warehouse.bronze_transactions.read(bookkeeping=True).select(
        F.col("_file_id").alias("file_id"),
        F.col("_row_number").alias("record_number"),
        *BRONZE_TRANSACTIONS.names,
    )


def stream_sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed spreadsheet row with its destination, Bronze or quarantine."""
    warehouse = Warehouse.temporary(spark)
    sheet_df = _read_input_stream(spark, data_dir, "sheet_transactions")
    intake.validate_sheet_rows(sheet_df, warehouse).awaitTermination()
    outputs = {
        "bronze": warehouse.bronze_transactions,
        "quarantine": warehouse.rejected_rows,
    }
    bronze_df, quarantine_df = (
        table.read(bookkeeping=True).withColumn("destination", F.lit(name))
        for name, table in outputs.items()
    )
    return bronze_df.unionByName(quarantine_df, allowMissingColumns=True).select(
        F.col("_ingested_at").alias("fetched_at"),
        F.col("_row_number").alias("sheet_row"),
        "destination",
        "reason",
        *LEDGER_FIELDS,
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed log without duplicates caused by retries or resends."""
    warehouse = Warehouse.temporary(spark)
    intake.deduplicate_log_stream(
        _read_input_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.first_sendings.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver ledger built by upserting the streamed log."""
    warehouse = Warehouse.temporary(spark)
    rates_df = read_input(spark, data_dir, "fx_rates")
    upkeep.maintain_silver(
        _read_input_stream(spark, data_dir), warehouse, rates_df
    ).awaitTermination()
    return warehouse.live_transactions.read()


def stream_monthly_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category totals computed incrementally from the streamed log."""
    warehouse = Warehouse.temporary(spark)
    rates_df = read_input(spark, data_dir, "fx_rates")
    upkeep.maintain_monthly_burn(
        _read_input_stream(spark, data_dir), warehouse, rates_df
    ).awaitTermination()
    return warehouse.live_monthly_burn.read()


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the over-budget alerts still active after streaming the entire log."""
    warehouse = Warehouse.temporary(spark)
    rates_df = read_input(spark, data_dir, "fx_rates")
    log_df = _read_input_stream(spark, data_dir)
    budgets_df = read_silver_budgets(spark, data_dir)
    upkeep.maintain_budget_alerts(
        log_df, warehouse, rates_df, budgets_df
    ).awaitTermination()
    return upkeep.get_active_alerts(warehouse.budget_alerts.read())


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load volume and invalid row counts per source over three-day sliding windows."""
    warehouse = Warehouse.temporary(spark)
    rates_df = read_input(spark, data_dir, "fx_rates")
    monitors.watch_load_windows(
        _read_input_stream(spark, data_dir), warehouse, rates_df
    ).awaitTermination()
    return warehouse.load_windows.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's load activity sessions."""
    warehouse = Warehouse.temporary(spark)
    monitors.watch_feed_activity(
        _read_input_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return monitors.feed_sessions(warehouse.feed_activity.read())
