"""Monthly Gold marts: category totals, cash flow and budget variance.

Each mart aggregates before shuffling, and its windows run over months rather than transactions.
Monthly sums are rounded once and all derived metrics use the rounded values, so the published
figures reconcile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.dates import label_year, month_index, month_label
from ledgerlake.functions.money import (
    amount_for_type,
    percent_of,
    sum_or_zero,
    to_cents,
)
from ledgerlake.models.staging import expenses
from ledgerlake.schemas import BURN_KEY, EXPENSE, INCOME

# Unrounded and additive, so a stored month can be updated without rereading its transactions.
BURN_SUM_COLUMNS = tuple(schemas.BURN_SUMS.names)
CASHFLOW_SUM_COLUMNS = tuple(schemas.CASHFLOW_SUMS.names)


def aggregate_by_month(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate by ``year_month`` and ``keys``. Rows without a date get a null month."""
    grouped = rows.groupBy(month_index("date").alias("year_month"), *keys)
    totals = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return totals.withColumn("year_month", month_label(F.col("year_month")))


def aggregate_category_sums(transactions: DataFrame) -> DataFrame:
    """Compute additive sums of categorised transactions by month, category and type."""
    return aggregate_by_month(
        transactions.filter(F.isnotnull("category")),
        ["category", "type"],
        _rows=F.count("*"),
        _priced_rows=F.count("amount_eur"),
        _exact_eur=sum_or_zero("amount_eur"),
    )


def burn_from_sums(sums: DataFrame) -> DataFrame:
    """Add the rounded monthly total and the calendar year-to-date total."""
    ytd_window = (
        Window.partitionBy(label_year("year_month"), "category", "type")
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.when(F.col("_priced_rows") > 0, to_cents(F.col("_exact_eur")))
    return sums.select(
        *BURN_KEY,
        total.alias("total_eur"),
        to_cents(F.sum(total).over(ytd_window)).alias("ytd_total_eur"),
        *BURN_SUM_COLUMNS,
    )


def monthly_burn(transactions: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date totals by category and type, plus their additive sums."""
    return burn_from_sums(aggregate_category_sums(transactions))


def income_vs_expense(
    transactions: DataFrame, per: Sequence[str] = (), rolling_months: int = 3
) -> DataFrame:
    """Compute monthly income, expense, net and rolling average net, optionally grouped by ``per``.

    Uncategorised rows are included. The average covers the most recent months with data, skipping
    any missing months.
    """
    sums = aggregate_cashflow_sums(transactions, per)
    return cashflow_from_sums(sums, per, rolling_months).drop(*CASHFLOW_SUM_COLUMNS)


def aggregate_cashflow_sums(
    transactions: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute additive sums of all transactions by month and the ``per`` columns."""
    return aggregate_by_month(
        transactions,
        per,
        _rows=F.count("*"),
        _income_eur=sum_or_zero(amount_for_type(INCOME)),
        _expense_eur=sum_or_zero(amount_for_type(EXPENSE)),
    )


def cashflow_from_sums(
    sums: DataFrame, per: Sequence[str] = (), rolling_months: int = 3
) -> DataFrame:
    """Return rounded totals, net cash flow and its rolling average, plus the additive sums."""
    income = to_cents(F.col("_income_eur"))
    expense = to_cents(F.col("_expense_eur"))
    net = to_cents(income - expense)
    rolling_window = (
        Window.partitionBy(*per)
        .orderBy("year_month")
        .rowsBetween(1 - rolling_months, 0)
    )
    return sums.select(
        *per,
        "year_month",
        income.alias("total_income_eur"),
        expense.alias("total_expense_eur"),
        net.alias("net_eur"),
        to_cents(F.avg(net).over(rolling_window)).alias(
            f"rolling_{rolling_months}m_avg_net_eur"
        ),
        *CASHFLOW_SUM_COLUMNS,
    )


def budget_variance(burn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compare each category's monthly spending with its current budget, if it has one."""
    actual = F.col("total_eur")
    budget = F.col("monthly_budget_eur")
    return (
        expenses(burn)
        .join(budgets, "category", "left")
        .select(
            "year_month",
            "category",
            actual.alias("actual_eur"),
            budget.alias("budget_eur"),
            to_cents(actual - budget).alias("variance_eur"),
            percent_of(actual - budget, budget, digits=8).alias("variance_pct"),
            (actual > budget).alias("over_budget"),
        )
    )
