"""One function per dashboard panel. Each returns a DataFrame, which is empty for empty input."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import label_month, label_year
from ledgerlake.functions.money import format_eur, format_signed, sum_or_zero, to_cents
from ledgerlake.functions.text import join_sorted
from ledgerlake.models.staging import expenses
from ledgerlake.operators.groups import with_row_number

# Mappings from column name to dashboard display label.
CASHFLOW_METRICS = {
    "total_income_eur": "Income",
    "total_expense_eur": "Expense",
    "net_eur": "Net",
}
BUDGET_METRICS = {"actual_eur": "Actual", "budget_eur": "Budget"}
SUBSCRIPTION_HEADINGS = {
    "merchant": "Merchant",
    "monthly_cost_eur": "Monthly Cost (EUR)",
    "months_seen": "Months Seen",
    "first_seen": "First Seen",
    "last_seen": "Last Seen",
}


def year_to_date(
    cashflow_df: DataFrame, as_of: date, per: Sequence[str] = ()
) -> DataFrame:
    """Compute income, expense and net for the ``as_of`` year, plus the comparable prior-year net.

    All months of the year are included, even those after ``as_of``. A prior-year month is included
    only if the same calendar month has data in the current year.
    """
    is_current_year = label_year("year_month") == as_of.year
    is_prior_year = label_year("year_month") == as_of.year - 1
    monthly_df = cashflow_df.groupBy(*per, label_month("year_month")).agg(
        F.sum(F.when(is_current_year, F.col("total_income_eur"))).alias("income"),
        F.sum(F.when(is_current_year, F.col("total_expense_eur"))).alias("expense"),
        F.when(
            F.bool_or(is_current_year), F.sum(F.when(is_prior_year, F.col("net_eur")))
        ).alias("before"),
    )
    income = sum_or_zero("income")
    expense = sum_or_zero("expense")
    prior_net = F.sum("before")
    totals_df = monthly_df.groupBy(*per).agg(
        to_cents(income).alias("ytd_income"),
        to_cents(expense).alias("ytd_expense"),
        to_cents(income - expense).alias("ytd_net"),
        to_cents(prior_net).alias("prev_net"),
        to_cents(income - expense - prior_net).alias("net_delta"),
        F.count("*").alias("months"),
    )
    return totals_df.filter(F.col("months") > 0).drop("months")


def ytd_summary(cashflow_df: DataFrame, as_of: date) -> DataFrame:
    """Return the :func:`year_to_date` totals with formatted display labels."""
    delta_suffix = F.lit(" EUR vs same period last year")
    return year_to_date(cashflow_df, as_of).withColumns(
        {
            "income_label": format_eur(F.col("ytd_income")),
            "expense_label": format_eur(F.col("ytd_expense")),
            "net_label": format_eur(F.col("ytd_net")),
            "delta_label": F.concat(format_signed(F.col("net_delta")), delta_suffix),
        }
    )


def expense_series(burn_df: DataFrame) -> DataFrame:
    """Return spending per month and category, ordered by month and category."""
    series_df = expenses(burn_df).select("year_month", "category", "total_eur")
    return series_df.orderBy("year_month", "category")


def cashflow_series(cashflow_df: DataFrame) -> DataFrame:
    """Return monthly income, expense and net in long format, ordered by metric and month."""
    return _unpivot_metrics(cashflow_df, ["year_month"], CASHFLOW_METRICS)


def budget_months(variance_df: DataFrame, as_of: date) -> DataFrame:
    """List selectable months, newest first, with a default flag and over-budget categories."""
    over_budget_categories = F.collect_list(
        F.when(F.col("over_budget"), F.col("category"))
    )
    months_df = (
        variance_df.dropna(subset="year_month")
        .groupBy("year_month")
        .agg(over_budget_categories.alias("over"))
    )
    newest_first_window = Window.orderBy(F.desc("year_month"))
    unbounded_window = newest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sort_key = _default_month_sort_key(as_of)
    return months_df.select(
        "year_month",
        F.row_number().over(newest_first_window).alias("position"),
        (sort_key == F.max(sort_key).over(unbounded_window)).alias("is_default"),
        F.when(F.size("over") > 0, join_sorted(F.col("over"))).alias(
            "over_budget_categories"
        ),
    ).orderBy("position")


def budget_report(
    variance_df: DataFrame, as_of: date, month: str | None = None
) -> DataFrame:
    """Return actual vs. budget per category in long format for one 'YYYY-MM' month.

    ``month`` defaults to the ``as_of`` month if it has spending, otherwise to the latest month.
    """
    if month is None:
        month = variance_df.agg(
            F.max(_default_month_sort_key(as_of))["year_month"]
        ).first()[0]
    status = F.when(F.col("over_budget"), "Over budget").otherwise("Within budget")
    month_df = variance_df.filter(F.col("year_month") == F.lit(month)).withColumn(
        "status", status
    )
    return _unpivot_metrics(
        month_df, ["year_month", "category", "status"], BUDGET_METRICS
    )


def subscription_report(tracker_df: DataFrame) -> DataFrame:
    """Rank subscriptions by monthly cost, highest first.

    The row count grows with the number of merchants, so ranking avoids a single-partition window.
    """
    renamed_df = tracker_df.withColumnsRenamed(
        {
            "estimated_monthly_cost_eur": "monthly_cost_eur",
            "occurrence_count": "months_seen",
        }
    )
    ranked_df = with_row_number(renamed_df, [F.desc("monthly_cost_eur"), "merchant"])
    return ranked_df.select("position", *SUBSCRIPTION_HEADINGS).orderBy("position")


def with_headings(report_df: DataFrame) -> DataFrame:
    """Select the subscription report columns, aliased to their display headings."""
    return report_df.select(
        *(F.col(name).alias(heading) for name, heading in SUBSCRIPTION_HEADINGS.items())
    )


def _default_month_sort_key(as_of: date) -> Column:
    """Build a sort key whose maximum is the ``as_of`` month if present, otherwise the latest."""
    return F.struct(
        (F.col("year_month") == f"{as_of:%Y-%m}").alias("is_current"), "year_month"
    )


def _unpivot_metrics(
    wide_df: DataFrame, keys: list[str], metrics: dict[str, str]
) -> DataFrame:
    """Unpivot to ``metric`` and ``eur`` columns, keeping nulls, ordered by metric and then keys."""
    labels = list(metrics.values())
    long_df = wide_df.withColumnsRenamed(metrics).unpivot(keys, labels, "metric", "eur")
    return long_df.orderBy(F.array_position(F.lit(labels), F.col("metric")), *keys)
