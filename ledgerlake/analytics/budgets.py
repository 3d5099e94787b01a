"""Budget overruns, historical variance, breach dates and rollover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import (
    label_index,
    label_year,
    month_index,
    month_label,
    utc_day,
)
from ledgerlake.functions.money import parse_amount, to_cents
from ledgerlake.functions.text import clean_text
from ledgerlake.models.staging import expenses, filter_positive_expenses
from ledgerlake.operators.joins import as_of_join
from ledgerlake.operators.latest import latest_by_key


def effective_budgets(budgets: DataFrame) -> DataFrame:
    """Return the largest positive staged budget per category as ``budget_eur``."""
    positive_budgets = budgets.filter(F.col("monthly_budget_eur") > 0)
    return positive_budgets.groupBy("category").agg(
        F.max("monthly_budget_eur").alias("budget_eur")
    )


def monthly_spending(burn: DataFrame) -> DataFrame:
    """Return spending as ``actual_eur`` per month and category, excluding null months."""
    dated_expenses = expenses(burn, "year_month")
    return dated_expenses.select(
        "year_month", "category", F.col("total_eur").alias("actual_eur")
    )


def find_budget_overruns(burn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the months and categories with spending strictly above budget, and the excess."""
    excess = to_cents(F.col("actual_eur") - F.col("budget_eur"))
    return (
        monthly_spending(burn)
        .join(effective_budgets(budgets), "category")
        .filter(excess > 0)
        .select(
            "year_month",
            "category",
            "actual_eur",
            "budget_eur",
            excess.alias("excess_eur"),
        )
    )


def historical_budget_variance(burn: DataFrame, budget_tab: DataFrame) -> DataFrame:
    """Compare monthly spending with the latest budget tab snapshot fetched before month end.

    A category missing from that snapshot has no budget, even if an earlier snapshot included it.
    """
    fetch_month = month_index(utc_day("fetched_at")).alias("fetch_month")
    snapshots = budget_tab.groupBy(fetch_month).agg(
        F.max("fetched_at").alias("budget_fetched_at")
    )
    entries = budget_tab.select(
        F.col("fetched_at").alias("budget_fetched_at"),
        clean_text("category").alias("category"),
        parse_amount(F.col("monthly_budget_eur")).alias("budget_eur"),
        "sheet_row",
    ).filter(F.col("budget_eur") > 0)
    join_keys = ["budget_fetched_at", "category"]

    spending = monthly_spending(burn).withColumn("month", label_index("year_month"))
    variance = F.col("actual_eur") - F.col("budget_eur")
    return (
        as_of_join(spending, snapshots, [], "month", "fetch_month")
        .join(latest_by_key(entries, join_keys, ["sheet_row"]), join_keys, "left")
        .select(
            "year_month",
            "category",
            "actual_eur",
            "budget_fetched_at",
            "budget_eur",
            to_cents(variance).alias("variance_eur"),
            (variance > 0).alias("over_budget"),
        )
    )


def find_first_breach_dates(transactions: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the first date in each month when a category's cumulative spending exceeded budget."""
    daily_totals = (
        filter_positive_expenses(transactions, "category", "date")
        .groupBy("category", "date")
        .agg(F.sum("amount_eur").alias("eur"))
        .withColumn("year_month", month_label(month_index("date")))
    )
    month_to_date_window = Window.partitionBy("year_month", "category").orderBy("date")
    # Month-to-date spending only increases, so the over-budget rows include the month's total.
    return (
        daily_totals.withColumn(
            "spent", to_cents(F.sum("eur").over(month_to_date_window))
        )
        .join(effective_budgets(budgets), "category")
        .filter(F.col("spent") > F.col("budget_eur"))
        .groupBy("year_month", "category", "budget_eur")
        .agg(
            F.min("date").alias("breach_date"),
            F.min("spent").alias("spent_by_then_eur"),
            F.max("spent").alias("month_total_eur"),
        )
    )


def compute_budget_rollover(burn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Roll over each category's unspent budget monthly within every year that has any spending.

    Shortfalls do not carry forward, which makes the rule recursive. Its closed form is the running
    surplus minus its running minimum (capped at 0), so two windows replace a loop over months.
    """
    spending = monthly_spending(burn)
    years = spending.agg(F.collect_set(label_year("year_month"))).scalar()
    january_index = F.col("year") * 12
    month_spine = (
        effective_budgets(budgets)
        .withColumn("years", years)
        .withColumn("year", F.explode("years"))
        .withColumn("month", F.explode(F.sequence(january_index, january_index + 11)))
        .withColumn("year_month", month_label(F.col("month")))
    )
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    zero = F.lit(0)
    unspent = F.col("budget_eur") - F.col("actual_eur")
    rollover = (
        month_spine.join(spending, ["category", "year_month"], "left")
        .withColumn("actual_eur", F.coalesce("actual_eur", zero))
        .withColumn("surplus", F.sum(unspent).over(ytd_window))
        .withColumn(
            "carried",
            F.col("surplus") - F.least(F.min("surplus").over(ytd_window), zero),
        )
        .withColumn("received", F.lag("carried", default=0).over(ytd_window))
    )
    return rollover.select(
        "category",
        "year_month",
        "budget_eur",
        "actual_eur",
        to_cents(F.col("received")).alias("carried_in_eur"),
        to_cents(F.col("carried")).alias("carried_out_eur"),
        to_cents(F.greatest(-(F.col("received") + unspent), zero)).alias(
            "shortfall_eur"
        ),
    )
