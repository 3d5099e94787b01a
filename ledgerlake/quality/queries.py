"""Predefined data quality checks and audits over a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.models import marts, subscriptions
from ledgerlake.models.queries import (
    CASHFLOW_INPUT_COLUMNS,
    read_silver_ledger,
    monthly_burn,
    read_silver_budgets,
    materialize_ledger,
)
from ledgerlake.plans.concurrency import run_concurrently
from ledgerlake.quality import audits, suites
from ledgerlake.quality.checks import verdict
from ledgerlake.sources.dataset import read_input
from ledgerlake.storage.scratch import materialize

__all__ = [
    "silver_checks",
    "silver_check_failures",
    "gold_checks",
    "key_checks",
    "gate_history",
    "taxonomy_violations",
    "bronze_column_profile",
    "mart_reconciliation",
]

logger = logging.getLogger(__name__)


def _read_checked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_silver_ledger(spark, data_dir).drop("_raw_id", *suites.OPTIONAL_FIELDS)


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 19 Silver checks and log the overall result. Any failure would block Gold."""
    silver_dfs = _read_checked_columns(spark, data_dir), read_silver_budgets(
        spark, data_dir
    )
    report_df = materialize(suites.check_silver(*silver_dfs))
    logger.info("Silver: %s", verdict(report_df))
    return report_df


def silver_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows that fail each Silver check, so they can be corrected at the source."""
    transactions = materialize(_read_checked_columns(spark, data_dir))
    transaction_failures_df = suites.transaction_suite().failures(
        transactions, "transaction_id"
    )
    budget_failures_df = suites.budget_suite().failures(
        read_silver_budgets(spark, data_dir), "category"
    )
    return transaction_failures_df.union(budget_failures_df)


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four Gold tables, even if Silver fails validation, and report their 24 checks."""
    transactions = materialize_ledger(
        spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "category", "merchant"
    )
    burn, cashflow, subscription_tracker = run_concurrently(
        spark,
        lambda: materialize(marts.monthly_burn(transactions)),
        lambda: materialize(marts.income_vs_expense(transactions)),
        lambda: materialize(subscriptions.subscriptions(transactions)),
    )
    variance = marts.budget_variance(burn, read_silver_budgets(spark, data_dir))
    return suites.check_gold(burn, cashflow, variance, subscription_tracker)


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report six additional checks on FX rate validity and uniqueness of Gold's monthly keys."""
    burn = monthly_burn(spark, data_dir)
    variance = marts.budget_variance(burn, read_silver_budgets(spark, data_dir))
    return suites.check_keys(read_input(spark, data_dir, "fx_rates"), burn, variance)


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the transactions as of each load date would have blocked Gold."""
    bronze_df = read_input(spark, data_dir, "bronze_transactions")
    return audits.gate_history(bronze_df, read_input(spark, data_dir, "fx_rates"))


def taxonomy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that violate the taxonomy, with their EUR totals."""
    taxonomy = read_input(spark, data_dir, "category_taxonomy")
    return audits.taxonomy_violations(
        read_silver_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "category"),
        taxonomy,
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw ledger column per source."""
    return audits.column_profile(read_input(spark, data_dir, "bronze_transactions"))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's cash flow with the sum of its category totals."""
    return audits.mart_reconciliation(
        read_silver_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "category")
    )
