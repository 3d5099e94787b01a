"""Predefined dry runs: each runs a job on a directory of input tables in a temporary warehouse
and returns the stored result, to preview its effect before running it on a persistent warehouse.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.history.reconciliation import stage_with_ingestion_counts
from ledgerlake.ingestion.sheets import validate_tab
from ledgerlake.models.marts import aggregate_by_month
from ledgerlake.plans import compaction, incremental, loading, refresh, rollback, runs
from ledgerlake.schemas import UPLOAD_SOURCE
from ledgerlake.sources.dataset import MONTH_START, input_location, read_input
from ledgerlake.sources.sheet_export import read_tab
from ledgerlake.storage.warehouse import Warehouse

__all__ = [
    "sheet_snapshot_ingest",
    "budget_snapshot_overwrite",
    "sheet_changes_append",
    "combine_sources",
    "scheduled_sheet_run",
    "gated_refresh",
    "quarantine_refresh",
    "silver_incremental_merge",
    "gold_incremental_refresh",
    "bronze_compaction",
    "load_rollback",
]

logger = logging.getLogger(__name__)

UPLOAD_RUN_TIME = datetime(2026, 7, 10, tzinfo=UTC)
MID_JUNE_UPLOADS = rollback.LoadRange(
    UPLOAD_SOURCE, datetime(2026, 6, 10, tzinfo=UTC), datetime(2026, 6, 20, tzinfo=UTC)
)


def _read_sheet_tabs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tab_names = "sheet_transactions", "sheet_budgets"
    return [
        read_tab(spark, input_location(spark, data_dir, name).path)
        for name in tab_names
    ]


def _split_log_at(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> list[DataFrame]:
    """Split the Bronze log into rows ingested before the cutoff and rows ingested at or after it."""
    bronze_df = read_input(spark, data_dir, "bronze_transactions")
    is_before_cutoff = F.col("_ingested_at") < timestamp_literal(cutoff)
    return [bronze_df.filter(is_before_cutoff), bronze_df.filter(~is_before_cutoff)]


def create_warehouse_with_budgets(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with the input Bronze budgets."""
    warehouse = Warehouse.temporary(spark)
    warehouse.bronze_budgets.replace(read_input(spark, data_dir, "bronze_budgets"))
    return warehouse


def sheet_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every spreadsheet snapshot and return the Bronze log."""
    warehouse = Warehouse.temporary(spark)
    loading.load_sheet(*_read_sheet_tabs(spark, data_dir), warehouse)
    return warehouse.bronze_transactions.read()


def budget_snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Bronze budgets with the latest budget tab snapshot and return them."""
    warehouse = create_warehouse_with_budgets(spark, data_dir)
    return loading.replace_budgets(
        read_input(spark, data_dir, "sheet_budgets"), warehouse
    )


def sheet_changes_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only new and changed spreadsheet rows to a copy of the Bronze log and return them."""
    warehouse = Warehouse.temporary(spark)
    warehouse.bronze_transactions.append(
        read_input(spark, data_dir, "bronze_transactions")
    )
    return loading.load_sheet_changes(
        read_input(spark, data_dir, "sheet_transactions"), warehouse
    )


def create_warehouse_from_all_sources(
    spark: SparkSession, data_dir: str, run_time: datetime = UPLOAD_RUN_TIME
) -> Warehouse:
    """Create a temporary warehouse loaded with the Bronze log, the spreadsheet and the uploads."""
    warehouse = Warehouse.temporary(spark)
    loading.load_files(
        read_input(spark, data_dir, "upload_files"),
        warehouse,
        timestamp_literal(run_time),
    )
    warehouse.bronze_transactions.append(
        read_input(spark, data_dir, "bronze_transactions")
    )
    sheet_df = read_input(spark, data_dir, "sheet_transactions")
    loading.store_validated(validate_tab(sheet_df), warehouse)
    return warehouse


def combine_sources(
    spark: SparkSession, data_dir: str, run_time: datetime = UPLOAD_RUN_TIME
) -> DataFrame:
    """Return transactions deduplicated across the Bronze log, the spreadsheet and the uploads."""
    bronze_table = create_warehouse_from_all_sources(
        spark, data_dir, run_time
    ).bronze_transactions
    return stage_with_ingestion_counts(
        bronze_table.read(), read_input(spark, data_dir, "fx_rates")
    )


def scheduled_sheet_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled spreadsheet job through Bronze, Silver and Gold, and summarize each table."""
    warehouse = Warehouse.temporary(spark)
    tabs = _read_sheet_tabs(spark, data_dir)
    rates = read_input(spark, data_dir, "fx_rates")
    return refresh.run_and_summarize(
        warehouse, lambda: runs.run_sheet_pipeline(*tabs, warehouse, rates)
    )


def gated_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONTH_START
) -> DataFrame:
    """Summarize each table after a quality-gated refresh at the cutoff and another on the full log."""
    warehouse = create_warehouse_with_budgets(spark, data_dir)
    rates = read_input(spark, data_dir, "fx_rates")

    def load_and_refresh(run_number: int, batch_df: DataFrame) -> DataFrame:
        warehouse.bronze_transactions.append(batch_df)
        summary_df = refresh.run_and_summarize(
            warehouse, lambda: refresh.refresh(warehouse, rates)
        )
        return summary_df.select(F.lit(run_number).alias("run"), "*")

    earlier_df, later_df = _split_log_at(spark, data_dir, cutoff)
    first_run_df = load_and_refresh(1, earlier_df)
    return first_run_df.union(load_and_refresh(2, later_df))


def quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return the cash flow with each month's quarantined row count."""
    warehouse = create_warehouse_with_budgets(spark, data_dir)
    warehouse.bronze_transactions.append(
        read_input(spark, data_dir, "bronze_transactions")
    )
    refresh.refresh_with_quarantine(warehouse, read_input(spark, data_dir, "fx_rates"))
    quarantined_df = warehouse.quarantined_transactions.read()
    quarantine_counts_df = aggregate_by_month(
        quarantined_df, [], quarantined_rows=F.count("*")
    )
    cashflow = warehouse.income_vs_expense.read()
    return cashflow.join(quarantine_counts_df, "year_month", "left").fillna(
        {"quarantined_rows": 0}
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONTH_START
) -> DataFrame:
    """Build Silver as of the cutoff, merge later loads, and return each row with its merge action."""
    warehouse = Warehouse.temporary(spark)
    rates = read_input(spark, data_dir, "fx_rates")
    versions = []
    for batch_df in _split_log_at(spark, data_dir, cutoff):
        warehouse.bronze_transactions.append(batch_df)
        incremental.merge_new_loads(warehouse, rates)
        versions.append(warehouse.stg_transactions.version())
    return incremental.ledger_with_actions(warehouse, since_version=versions[0])


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONTH_START
) -> DataFrame:
    """Compare monthly totals as of the cutoff with the totals after applying later loads."""
    warehouse = Warehouse.temporary(spark)
    rates = read_input(spark, data_dir, "fx_rates")
    snapshots = []
    for batch_df in _split_log_at(spark, data_dir, cutoff):
        warehouse.bronze_transactions.append(batch_df)
        incremental.merge_new_loads(warehouse, rates)
        incremental.update_monthly_burn(
            warehouse.stg_transactions, warehouse.monthly_burn
        )
        snapshots.append(warehouse.monthly_burn.read())
    return incremental.burn_restatements(*snapshots)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the Bronze log by removing re-ingested duplicates and return the stored result."""
    target_table = Warehouse.temporary(spark).bronze_transactions
    compaction.compact_log(
        read_input(spark, data_dir, "bronze_transactions"), target_table
    )
    return target_table.read()


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    load_range: rollback.LoadRange = MID_JUNE_UPLOADS,
) -> DataFrame:
    """Roll back a range of loads and report the effect on each transaction in them."""
    warehouse = create_warehouse_with_budgets(spark, data_dir)
    rates = read_input(spark, data_dir, "fx_rates")
    warehouse.bronze_transactions.append(
        read_input(spark, data_dir, "bronze_transactions")
    )
    incremental.restage_log(warehouse, rates)
    version_before = warehouse.stg_transactions.version()
    try:
        rollback.roll_back(warehouse, load_range, rates)
    except refresh.GoldBlockedError as error:
        logger.warning("%s", error)
    return rollback.rollback_effects(warehouse, load_range, version_before)
