"""Predefined queries that build the Silver and Gold tables from a directory of input tables.

Each query writes its table to a temporary warehouse, without enforcing data quality checks, and
returns the stored result. Use :mod:`ledgerlake.plans.refresh` to build a persistent warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.models import marts, staging, subscriptions
from ledgerlake.operators.sizing import scale_partitions_for
from ledgerlake.sources.dataset import log_bytes, read_input
from ledgerlake.storage.scratch import materialize
from ledgerlake.storage.warehouse import Warehouse

__all__ = [
    "stg_transactions",
    "stg_budgets",
    "monthly_burn",
    "income_vs_expense",
    "budget_variance",
    "subscription_tracker",
    "merchant_medians",
    "subscription_charges",
]

# Transaction columns required by nearly every analysis.
CASHFLOW_INPUT_COLUMNS = ("date", "type", "amount_eur")


def read_silver_ledger(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the Silver ledger, optionally selecting ``columns``, for single-pass analyses.

    Uses the existing Silver table if ``data_dir`` is a warehouse that has one. Otherwise stages
    the Bronze transaction log.
    """
    silver_table = Warehouse(spark, data_dir).stg_transactions
    if silver_table.version():
        return silver_table.read(bookkeeping=True).select(*(columns or ["*"]))
    log = read_input(spark, data_dir, "bronze_transactions")
    return staging.stage_transactions(
        log, read_input(spark, data_dir, "fx_rates"), *columns
    )


def materialize_ledger(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The same as a stored table, for analyses that read it more than once."""
    ledger = read_silver_ledger(spark, data_dir, *columns)
    if Warehouse(spark, data_dir).stg_transactions.version():
        return ledger
    with scale_partitions_for(spark, log_bytes(spark, data_dir)):
        return materialize(ledger)


def build_monthly_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by category without materializing them."""
    return marts.monthly_burn(
        read_silver_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "category")
    )


def read_silver_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver budgets without materializing them."""
    return staging.stage_budgets(read_input(spark, data_dir, "bronze_budgets"))


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver ledger: each transaction's latest version, typed and converted to EUR."""
    with scale_partitions_for(spark, log_bytes(spark, data_dir)):
        return Warehouse.temporary(spark).stg_transactions.replace(
            read_silver_ledger(spark, data_dir)
        )


def stg_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver budgets table with trimmed categories and typed monthly amounts."""
    return Warehouse.temporary(spark).stg_budgets.replace(
        read_silver_budgets(spark, data_dir)
    )


def monthly_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of monthly and year-to-date totals by category and type."""
    return Warehouse.temporary(spark).monthly_burn.replace(
        build_monthly_burn(spark, data_dir)
    )


def income_vs_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of monthly cash flow and its three-month rolling average."""
    cashflow = marts.income_vs_expense(
        read_silver_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS)
    )
    return Warehouse.temporary(spark).income_vs_expense.replace(cashflow)


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of actual versus budgeted spending by month and category."""
    variance = marts.budget_variance(
        build_monthly_burn(spark, data_dir), read_silver_budgets(spark, data_dir)
    )
    return Warehouse.temporary(spark).budget_variance.replace(variance)


def subscription_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of merchants that charge a similar amount in three or more months."""
    tracker = subscriptions.subscriptions(
        materialize_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "merchant")
    )
    return Warehouse.temporary(spark).subscription_tracker.replace(tracker)


def merchant_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's exact median charge, regardless of its number of charges."""
    transactions = materialize_ledger(spark, data_dir, "type", "merchant", "amount_eur")
    return subscriptions.merchant_medians(transactions)


def subscription_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's charges, flagging those within tolerance of its median."""
    transactions = materialize_ledger(
        spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "merchant", "transaction_id"
    )
    return subscriptions.subscription_charges(transactions)
