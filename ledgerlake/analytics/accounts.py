"""Cash flow and balances per account.

Transactions are aggregated by month or day before windowing, so even the busiest account's window
partition has at most one row per month or day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import amount_for_type, signed_amount, sum_or_zero
from ledgerlake.models.marts import income_vs_expense
from ledgerlake.schemas import EXACT_TOTAL, EXPENSE, TYPES


def account_cashflow(transactions: DataFrame) -> DataFrame:
    """Return monthly income, expense, net and rolling mean net per account."""
    return income_vs_expense(
        transactions.dropna(subset=["account", "date"]), per=["account"]
    )


def daily_balance(transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each account's net, running balance and trailing spend for every day with activity."""
    daily_totals = (
        transactions.dropna(subset=["account", "date", "amount_eur"])
        .filter(F.col("type").isin(*TYPES))
        .groupBy("account", "date")
        .agg(
            F.sum(signed_amount()).alias("net_eur"),
            sum_or_zero(amount_for_type(EXPENSE)).alias("spent"),
        )
    )
    running_window = Window.partitionBy("account").orderBy("day")
    trailing_window = running_window.rangeBetween(1 - window_days, 0)
    return daily_totals.withColumn("day", F.unix_date("date")).select(
        "account",
        "date",
        "net_eur",
        F.sum("net_eur").over(running_window).cast(EXACT_TOTAL).alias("balance_eur"),
        F.sum("spent")
        .over(trailing_window)
        .cast(EXACT_TOTAL)
        .alias(f"spend_{window_days}d_eur"),
    )
