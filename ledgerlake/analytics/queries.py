"""Predefined analytics queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import (
    accounts,
    aliases,
    budgets,
    categories,
    charges,
    currency,
    estimates,
    recurring,
    refunds,
    transfers,
)
from ledgerlake.models import marts, subscriptions
from ledgerlake.models.queries import (
    CASHFLOW_INPUT_COLUMNS,
    build_monthly_burn,
    read_silver_ledger,
    monthly_burn,
    read_silver_budgets,
    materialize_ledger,
)
from ledgerlake.operators.sizing import scale_partitions_for
from ledgerlake.reports.panels import year_to_date
from ledgerlake.sources.dataset import REPORT_DATE, log_bytes, read_input
from ledgerlake.sources.rates import read_rates
from ledgerlake.storage.scratch import materialize

__all__ = [
    "currency_totals",
    "fx_restatement",
    "fx_dated_conversion",
    "budget_history_variance",
    "budget_breach_day",
    "budget_rollover",
    "category_year_over_year",
    "spend_rollup",
    "top_merchants",
    "duplicate_charges",
    "unusual_charges",
    "account_cashflow",
    "account_daily_balance",
    "account_ytd_summary",
    "account_subscriptions",
    "subscription_price_changes",
    "subscription_streaks",
    "refund_matching",
    "transfer_matching",
    "cashflow_without_transfers",
    "linked_account_groups",
    "merchant_alias_groups",
    "approx_subscriptions",
    "approx_spend_quantiles",
    "approx_distinct_counts",
    "frequent_merchants",
]

_CHARGE_COLUMNS = (*CASHFLOW_INPUT_COLUMNS, "merchant")
_PRICE_COLUMNS = (*CASHFLOW_INPUT_COLUMNS, "currency", "amount")
_LEG_COLUMNS = (
    "transaction_id",
    "type",
    "category",
    "account",
    "date",
    *transfers.MATCH_KEYS,
)


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals in each currency and in EUR, with unconverted row counts."""
    rates = read_input(spark, data_dir, "fx_rates")
    return currency.currency_totals(
        read_silver_ledger(spark, data_dir, *_PRICE_COLUMNS), rates
    )


def fx_restatement(
    spark: SparkSession, data_dir: str, rates_csv: str | None = None
) -> DataFrame:
    """Restate monthly totals at the rates in a CSV file, defaulting to the standard rate list."""
    return currency.restate(
        read_silver_ledger(spark, data_dir, *_PRICE_COLUMNS),
        read_rates(spark, rates_csv),
    )


def fx_dated_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction at the feed rate as of its date, alongside its fixed-rate value."""
    transactions = materialize_ledger(
        spark, data_dir, *_PRICE_COLUMNS, "transaction_id"
    )
    return currency.convert_at_dated_rates(
        transactions, read_input(spark, data_dir, "fx_quotes")
    )


def budget_history_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's spending with the budget in effect at the time, not the current one."""
    budget_tab = read_input(spark, data_dir, "sheet_budgets")
    return budgets.historical_budget_variance(monthly_burn(spark, data_dir), budget_tab)


def budget_breach_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first date in each month when a category exceeded its budget."""
    transactions = read_silver_ledger(
        spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "category"
    )
    return budgets.find_first_breach_dates(
        transactions, read_silver_budgets(spark, data_dir)
    )


def budget_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll over unspent budget from month to month within each year."""
    return budgets.compute_budget_rollover(
        monthly_burn(spark, data_dir), read_silver_budgets(spark, data_dir)
    )


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly total with the same month of the prior year."""
    return categories.year_over_year(build_monthly_burn(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending by month, quarter, year and all time, per category and overall."""
    with scale_partitions_for(spark, log_bytes(spark, data_dir)):
        transactions = read_silver_ledger(spark, data_dir, *_CHARGE_COLUMNS, "category")
        return materialize(categories.spend_rollup(transactions))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by spending per year and category."""
    return categories.top_merchants(
        read_silver_ledger(spark, data_dir, *_CHARGE_COLUMNS, "category")
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate entries and charges that have different transaction ids."""
    columns = "transaction_id", "type", "date", *charges.CHARGE_MATCH_KEYS
    return charges.duplicate_charges(materialize_ledger(spark, data_dir, *columns))


def unusual_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier charges far above their merchant's median."""
    transactions = materialize_ledger(
        spark, data_dir, "transaction_id", *_CHARGE_COLUMNS
    )
    return charges.unusual_charges(transactions)


def account_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cash flow and its rolling mean per account."""
    return accounts.account_cashflow(
        read_silver_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "account")
    )


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running balance and trailing 30-day spend for days with activity."""
    return accounts.daily_balance(
        read_silver_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "account")
    )


def account_ytd_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each account's YTD income, spending and savings with the same months last year."""
    return year_to_date(account_cashflow(spark, data_dir), as_of, per=["account"])


def account_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring charges per account and merchant, so each payer has its own median price."""
    transactions = materialize_ledger(spark, data_dir, "account", *_CHARGE_COLUMNS)
    return subscriptions.subscriptions(transactions, subscriptions.PAYER_KEYS)


def subscription_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a subscription changed from one stable price to another."""
    columns = "account", "currency", "amount", *_CHARGE_COLUMNS
    return recurring.price_changes(materialize_ledger(spark, data_dir, *columns))


def subscription_streaks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find streaks of consecutive paid months for each account's subscriptions."""
    return recurring.find_payment_streaks(
        materialize_ledger(spark, data_dir, "account", *_CHARGE_COLUMNS), as_of
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses, if any."""
    columns = (
        "transaction_id",
        "category",
        *CASHFLOW_INPUT_COLUMNS,
        *charges.CHARGE_MATCH_KEYS,
    )
    return refunds.match_refunds(materialize_ledger(spark, data_dir, *columns))


def transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the two legs of each unambiguous transfer between accounts."""
    return transfers.match_transfers(read_silver_ledger(spark, data_dir, *_LEG_COLUMNS))


def cashflow_without_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cash flow, excluding matched transfers from both income and spending."""
    transactions = materialize_ledger(
        spark, data_dir, *_LEG_COLUMNS, "amount_eur", "_raw_id"
    )
    return marts.income_vs_expense(transfers.exclude_transfers(transactions))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts connected by transfers, with their combined net cash flow."""
    transactions = materialize_ledger(spark, data_dir, "amount_eur", *_LEG_COLUMNS)
    return transfers.linked_account_groups(transactions)


def merchant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each merchant's name variants under the most frequent spelling."""
    return aliases.group_merchant_aliases(
        read_silver_ledger(spark, data_dir, "merchant")
    )


def approx_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions using an approximate median."""
    return estimates.approximate_subscriptions(
        materialize_ledger(spark, data_dir, *_CHARGE_COLUMNS)
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile charges per year and category."""
    return estimates.spend_quantiles(
        read_silver_ledger(spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "category")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of transactions, merchants and accounts in the Bronze log."""
    return estimates.distinct_counts(read_input(spark, data_dir, "bronze_transactions"))


def frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent merchants in the Bronze log, with estimated row counts."""
    return estimates.frequent_merchants(
        read_input(spark, data_dir, "bronze_transactions")
    )
