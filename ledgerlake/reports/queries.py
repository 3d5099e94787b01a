"""Predefined dashboard queries. Each builds the Gold table it needs and derives a report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.models import queries as gold
from ledgerlake.reports import panels
from ledgerlake.sources.dataset import REPORT_DATE

__all__ = [
    "ytd_summary",
    "expense_series",
    "cashflow_series",
    "budget_report",
    "budget_month_list",
    "subscription_report",
]


def ytd_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return year-to-date income, expense and net, comparing net with the same months last year."""
    return panels.ytd_summary(gold.income_vs_expense(spark, data_dir), as_of)


def expense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spending per category."""
    return panels.expense_series(gold.monthly_burn(spark, data_dir))


def cashflow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly income, expense and net in long format."""
    return panels.cashflow_series(gold.income_vs_expense(spark, data_dir))


def budget_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    month: str | None = None,
) -> DataFrame:
    """Return actual vs. budget per category for the given month or the default month."""
    return panels.budget_report(gold.budget_variance(spark, data_dir), as_of, month)


def budget_month_list(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List selectable budget months with a default flag and each month's over-budget categories."""
    return panels.budget_months(gold.budget_variance(spark, data_dir), as_of)


def subscription_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected subscriptions ordered by monthly cost, highest first."""
    return panels.subscription_report(gold.subscription_tracker(spark, data_dir))
