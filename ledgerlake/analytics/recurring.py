"""Subscription lifecycle per account: price changes, pauses and cancellations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index, month_label
from ledgerlake.functions.money import percent_of, to_cents
from ledgerlake.models.staging import expenses
from ledgerlake.models.subscriptions import (
    PAYER_KEYS,
    RecurrenceRule,
    apply_to_charge_groups,
    detect_subscriptions,
    with_median,
)
from ledgerlake.operators.groups import GroupOperations, apply_per_group


def price_changes(
    transactions: DataFrame, rule: RecurrenceRule = RecurrenceRule()
) -> DataFrame:
    """Detect subscription price changes: two charges at one price followed by two at another.

    Prices are compared in the original currency, so exchange rates cannot cause false positives.
    """
    price = F.struct("currency", "amount")
    previous = F.col("before")
    is_old_price_stable = (F.col("copies_before") > 1) | (
        F.col("two_before") == previous
    )
    is_new_price_stable = (F.col("count") > 1) | (F.col("after") == price)
    changed = (previous["currency"] == F.col("currency")) & (
        previous["amount"] != F.col("amount")
    )

    def detect_changes(spending: DataFrame, group_ops: GroupOperations) -> DataFrame:
        # Aggregate identical same-day charges into one row with a count, so the sort has no ties.
        charges = spending.dropna(subset=["date", "currency"]).filter(
            F.col("amount") > 0
        )
        sort_keys = ["currency", "date", "amount"]
        with_adjacent_prices = group_ops.with_neighbours(
            charges.groupBy(*PAYER_KEYS, *sort_keys).count(),
            sort_keys,
            two_before=(price, -2),
            before=(price, -1),
            copies_before=("count", -1),
            after=(price, 1),
        )
        with_medians = with_median(spending.dropna(subset="amount_eur"), group_ops)
        changes = with_adjacent_prices.filter(
            changed & is_old_price_stable & is_new_price_stable
        )
        return group_ops.only(
            changes, detect_subscriptions(with_medians, PAYER_KEYS, rule)
        ).select(
            *PAYER_KEYS,
            "currency",
            F.col("date").alias("changed_on"),
            previous["amount"].alias("old_amount"),
            F.col("amount").alias("new_amount"),
            percent_of(F.col("amount") - previous["amount"], previous["amount"]).alias(
                "change_pct"
            ),
        )

    return apply_per_group(
        expenses(transactions, *PAYER_KEYS), PAYER_KEYS, detect_changes
    )


def find_payment_streaks(
    transactions: DataFrame, as_of: date, rule: RecurrenceRule = RecurrenceRule()
) -> DataFrame:
    """Find each subscription's streaks of paid months, labelled 'resumed', 'active' or 'lapsed'."""
    payer_window = Window.partitionBy(*PAYER_KEYS).orderBy("month")
    full_window = payer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        F.when(F.max("month") < F.max("final_month"), "resumed")
        .when(F.max("month") >= month_index(F.lit(as_of)) - 1, "active")
        .otherwise("lapsed")
    )

    def build_streaks(charges: DataFrame, _: GroupOperations) -> DataFrame:
        monthly_totals = (
            charges.filter(rule.in_band() & F.isnotnull("date"))
            .groupBy(*PAYER_KEYS, month_index("date").alias("month"))
            .agg(F.sum("amount_eur").alias("eur"))
        )
        # Gaps and islands: month minus row number is constant within a streak and identifies it.
        with_streak_ids = monthly_totals.withColumns(
            {
                "run": F.col("month") - F.row_number().over(payer_window),
                "paid_months": F.count("*").over(full_window),
                "final_month": F.max("month").over(full_window),
            }
        )
        return (
            with_streak_ids.filter(F.col("paid_months") >= rule.min_months)
            .groupBy(*PAYER_KEYS, "run")
            .agg(
                month_label(F.min("month")).alias("first_month"),
                month_label(F.max("month")).alias("last_month"),
                F.count("*").cast("int").alias("months"),
                to_cents(F.sum("eur")).alias("paid_eur"),
                status.alias("status"),
            )
            .drop("run")
        )

    return apply_to_charge_groups(transactions, PAYER_KEYS, build_streaks)
