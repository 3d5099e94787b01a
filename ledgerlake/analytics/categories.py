"""Spending by category: year-over-year change, period rollups and top merchants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import label_index, month_index, month_label
from ledgerlake.functions.money import percent_of, to_cents
from ledgerlake.models.staging import filter_positive_expenses
from ledgerlake.operators.latest import top_n_by_key
from ledgerlake.schemas import TYPES
from ledgerlake.storage.scratch import materialize


def year_over_year(burn: DataFrame) -> DataFrame:
    """Compare each category's monthly total with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("category", "type")
        .orderBy(label_index("year_month"))
        .rangeBetween(-12, -12)
    )
    change = F.col("total_eur") - F.col("prior_eur")
    return (
        burn.filter(F.isnotnull("year_month") & F.col("type").isin(*TYPES))
        .select("year_month", "category", "type", "total_eur")
        .withColumn("prior_eur", F.max("total_eur").over(prior_year_window))
        .withColumns(
            {
                "change_eur": to_cents(change),
                "change_pct": percent_of(change, F.col("prior_eur")),
            }
        )
    )


def spend_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up charge counts, distinct merchants and spending by month, quarter, year and all time.

    Each period has one row per category and a total row. Charges are pre-aggregated by merchant,
    month and category, leaving few rows to sort per merchant. Only a merchant's first row in each
    group is counted, so a task keeps one counter per group instead of a set of merchants.
    """
    merchant_window = Window.partitionBy("merchant").orderBy("month", "category")
    merchant_category_window = Window.partitionBy("merchant", "category").orderBy(
        "month"
    )
    monthly = (
        filter_positive_expenses(transactions, "date")
        .groupBy("merchant", F.trunc("date", "month").alias("month"), "category")
        .agg(F.count("*").alias("charges"), F.sum("amount_eur").alias("eur"))
        .withColumn("previous", F.lag("month").over(merchant_window))
        .withColumn(
            "previous_in_category", F.lag("month").over(merchant_category_window)
        )
    )
    previous_month = F.when(F.col("all_categories"), F.col("previous"))
    exploded = monthly.withColumn(
        "all_categories", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "category": F.when(~F.col("all_categories"), F.col("category")),
            "counted_in": _period_labels(
                previous_month.otherwise(F.col("previous_in_category"))
            ),
        }
    )
    is_first_in_period = ~F.array_contains("counted_in", F.col("period")).eqNullSafe(
        True
    )
    return (
        exploded.withColumn("period", F.explode(_period_labels(F.col("month"))))
        .groupBy("period", "all_categories", "category")
        .agg(
            F.sum("charges").alias("charges"),
            F.count_if(F.isnotnull("merchant") & is_first_in_period).alias("merchants"),
            to_cents(F.sum("eur")).alias("total_eur"),
        )
    )


def top_merchants(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top merchants by spending per year and category, with their share of the total."""
    spending = materialize(
        filter_positive_expenses(transactions, "date", "category", "merchant")
        .groupBy(F.year("date").alias("year"), "category", "merchant")
        .agg(F.count("*").alias("charges"), F.sum("amount_eur").alias("eur"))
        .withColumn("total_eur", to_cents(F.col("eur")))
    )
    group_keys = ["year", "category"]
    category_totals = spending.groupBy(group_keys).agg(
        F.sum("eur").alias("category_eur")
    )
    top_ranked = top_n_by_key(
        spending, group_keys, [F.desc("total_eur"), "merchant"], top_n
    )
    share = F.col("eur").cast("double") / F.col("category_eur").cast("double")
    return top_ranked.join(category_totals, group_keys).select(
        *group_keys,
        "position",
        "merchant",
        "charges",
        "total_eur",
        share.alias("share")
    )


def _period_labels(month: Column) -> Column:
    """Return the month, quarter, year and all-time labels, or null if ``month`` is null."""
    year_month = month_label(month_index(month))
    year = F.substring(year_month, 1, 4)
    quarter = F.concat(year, F.lit("-Q"), F.quarter(month).cast("string"))
    return F.when(month.isNotNull(), F.array(year_month, quarter, year, F.lit("all")))
