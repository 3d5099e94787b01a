"""Data quality suites for each table: 19 Silver checks, which gate Gold, and 24 Gold checks."""

from pyspark.sql import DataFrame

from ledgerlake import schemas
from ledgerlake.models.subscriptions import RecurrenceRule
from ledgerlake.operators.joins import AllowedValues
from ledgerlake.quality.checks import (
    CheckSuite,
    UniqueCheck,
    accepted_values,
    at_least,
    build_combined_report,
    not_null,
    positive,
)
from ledgerlake.schemas import BURN_KEY, CURRENCIES, SOURCES, TYPES

OPTIONAL_FIELDS = ("category", "account", "notes")


def transaction_suite(currencies: AllowedValues = CURRENCIES) -> CheckSuite:
    required_cols = [
        name for name in schemas.STG_TRANSACTIONS.names if name not in OPTIONAL_FIELDS
    ]
    checks = [
        *not_null(*required_cols),
        positive("amount"),
        positive("amount_eur"),
        accepted_values("currency", currencies),
        accepted_values("type", TYPES),
        accepted_values("_source", SOURCES),
    ]
    return CheckSuite("stg_transactions", checks, UniqueCheck("transaction_id"))


def budget_suite() -> CheckSuite:
    checks = [*not_null(*schemas.STG_BUDGETS.names), positive("monthly_budget_eur")]
    return CheckSuite("stg_budgets", checks, UniqueCheck("category"))


def burn_suite() -> CheckSuite:
    checks = [
        *not_null(*schemas.MONTHLY_BURN.names),
        accepted_values("type", TYPES),
        positive("total_eur"),
    ]
    return CheckSuite("monthly_burn", checks)


def cashflow_suite() -> CheckSuite:
    checks = not_null(*schemas.INCOME_VS_EXPENSE.names)
    return CheckSuite("income_vs_expense", checks, UniqueCheck("year_month"))


def variance_suite() -> CheckSuite:
    return CheckSuite(
        "budget_variance", not_null("year_month", "category", "actual_eur")
    )


def subscription_suite() -> CheckSuite:
    checks = [
        *not_null(*schemas.SUBSCRIPTION_TRACKER.names),
        positive("estimated_monthly_cost_eur"),
        at_least("occurrence_count", RecurrenceRule.min_months),
    ]
    return CheckSuite("subscription_tracker", checks, UniqueCheck("merchant"))


def check_silver(
    transactions: DataFrame,
    budgets: DataFrame,
    currencies: AllowedValues = CURRENCIES,
    sound: DataFrame | None = None,
) -> DataFrame:
    """Return the Silver check report. ``sound`` holds additional transactions known to be valid."""
    transaction_report_df = transaction_suite(currencies).report(transactions, sound)
    return transaction_report_df.union(budget_suite().report(budgets))


def check_gold(
    burn: DataFrame, cashflow: DataFrame, variance: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the Gold check report."""
    return build_combined_report(
        [
            (burn_suite(), burn),
            (cashflow_suite(), cashflow),
            (variance_suite(), variance),
            (subscription_suite(), subscriptions),
        ]
    )


def check_keys(rates: DataFrame, burn: DataFrame, variance: DataFrame) -> DataFrame:
    """Return the check report for FX rates and composite keys, where errors inflate or zero out amounts."""
    rate_checks = [*not_null(*schemas.FX_RATES.names), positive("rate_to_eur")]
    return build_combined_report(
        [
            (CheckSuite("fx_rates", rate_checks, UniqueCheck("currency")), rates),
            (CheckSuite("monthly_burn", unique=UniqueCheck(*BURN_KEY)), burn),
            (
                CheckSuite(
                    "budget_variance", unique=UniqueCheck("year_month", "category")
                ),
                variance,
            ),
        ]
    )
