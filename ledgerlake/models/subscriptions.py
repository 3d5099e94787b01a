"""Gold mart of subscriptions: charges close to a merchant's median in several distinct months.

Medians are exact and computed by sorting, without collecting a merchant's amounts in memory.
The largest merchants are distributed across the cluster (see :mod:`ledgerlake.operators.groups`).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index
from ledgerlake.functions.money import to_cents
from ledgerlake.models.staging import expenses
from ledgerlake.operators.groups import GroupOperations, apply_per_group

MERCHANT_KEYS = ("merchant",)
PAYER_KEYS = ("account", "merchant")


@dataclass(frozen=True)
class RecurrenceRule:
    """Subscription detection thresholds: tolerance around the median and minimum month count."""

    tolerance: Decimal = Decimal("0.02")
    min_months: int = 3

    def in_band(self) -> Column:
        """Check whether ``amount_eur`` is within tolerance of ``median_eur``.

        Bounds are inclusive and compared in double precision.
        """
        median = F.col("median_eur")
        low = median * float(1 - self.tolerance)
        high = median * float(1 + self.tolerance)
        return F.col("amount_eur").cast("double").between(low, high)


def with_median(charges: DataFrame, group_ops: GroupOperations) -> DataFrame:
    """Add ``median_eur`` and ``group_size``. All charges must have a non-null EUR amount."""
    median = (
        F.col("lower_middle").cast("double") + F.col("upper_middle").cast("double")
    ) / 2
    return group_ops.with_middle(charges, "amount_eur").withColumn("median_eur", median)


def apply_to_charge_groups(
    transactions: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
) -> DataFrame:
    """Group expenses with a EUR amount by ``keys``, add the median and apply ``transform``."""
    charges = expenses(transactions, *keys, "amount_eur")
    return apply_per_group(
        charges,
        keys,
        lambda df, group_ops: transform(with_median(df, group_ops), group_ops),
    )


def merchant_medians(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's charge count and exact median charge."""

    def summarize_merchants(charges: DataFrame, _: GroupOperations) -> DataFrame:
        charge_count = F.col("group_size").alias("charges")
        return charges.select("merchant", charge_count, "median_eur").distinct()

    return apply_to_charge_groups(transactions, MERCHANT_KEYS, summarize_merchants)


def compute_recurrence_stats(
    charges: DataFrame, keys: Sequence[str], rule: RecurrenceRule
) -> DataFrame:
    """Compute the date range and distinct month count of in-band charges per key and median."""
    masked_charges = charges.withColumn("date", F.when(rule.in_band(), F.col("date")))
    return masked_charges.groupBy(*keys, "median_eur").agg(
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count_distinct(month_index("date")).cast("int").alias("occurrence_count"),
    )


def detect_subscriptions(
    charges: DataFrame, keys: Sequence[str], rule: RecurrenceRule
) -> DataFrame:
    """Return one row per key whose charges satisfy ``rule``. Requires a ``median_eur`` column."""
    stats = compute_recurrence_stats(charges.filter(rule.in_band()), keys, rule)
    return stats.filter(F.col("occurrence_count") >= rule.min_months).select(
        *keys,
        to_cents(F.col("median_eur")).alias("estimated_monthly_cost_eur"),
        "first_seen",
        "last_seen",
        "occurrence_count",
    )


def subscriptions(
    transactions: DataFrame,
    keys: Sequence[str] = MERCHANT_KEYS,
    rule: RecurrenceRule = RecurrenceRule(),
) -> DataFrame:
    """Detect subscriptions per merchant or payer, using the median charge as the monthly cost."""
    return apply_to_charge_groups(
        transactions, keys, lambda charges, _: detect_subscriptions(charges, keys, rule)
    )


def subscription_charges(
    transactions: DataFrame, rule: RecurrenceRule = RecurrenceRule()
) -> DataFrame:
    """Return all charges from subscription merchants, with an ``in_band`` flag."""

    def select_subscription_charges(
        charges: DataFrame, group_ops: GroupOperations
    ) -> DataFrame:
        return group_ops.only(
            charges, detect_subscriptions(charges, MERCHANT_KEYS, rule)
        ).select(
            "transaction_id",
            "merchant",
            "date",
            "amount_eur",
            "median_eur",
            rule.in_band().alias("in_band"),
        )

    return apply_to_charge_groups(
        transactions, MERCHANT_KEYS, select_subscription_charges
    )
