"""Flag likely duplicate charges and outliers for review."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.models.staging import expenses, filter_positive_expenses
from ledgerlake.operators.groups import GroupOperations, apply_per_group

CHARGE_MATCH_KEYS = ("account", "merchant", "currency", "amount")


def duplicate_charges(transactions: DataFrame, within_days: int = 3) -> DataFrame:
    """Find charges that closely follow one with the same account, merchant, currency and amount.

    Each charge is compared only with its predecessor, so many duplicates cost no more than a sort.
    """

    def find_duplicates(charges: DataFrame, group_ops: GroupOperations) -> DataFrame:
        with_previous = group_ops.with_neighbours(
            charges,
            ["date", "transaction_id"],
            previous_id=("transaction_id", -1),
            previous_date=("date", -1),
        )
        days_apart = F.datediff("date", "previous_date")
        return with_previous.filter(days_apart <= within_days).select(
            "transaction_id",
            *CHARGE_MATCH_KEYS,
            "date",
            "previous_id",
            days_apart.alias("days_apart")
        )

    return apply_per_group(
        expenses(transactions, *CHARGE_MATCH_KEYS, "date"),
        CHARGE_MATCH_KEYS,
        find_duplicates,
    )


def unusual_charges(
    transactions: DataFrame,
    min_charges: int = 10,
    spreads: int = 10,
    min_ratio: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Find charges more than ``spreads`` median absolute deviations above their merchant's median.

    Medians are used because they are robust to outliers. ``min_ratio`` avoids flagging every small
    increase at a fixed-price merchant, whose median absolute deviation (MAD) is 0.
    """
    midpoint = ((F.col("lower_middle") + F.col("upper_middle")) / 2).cast(
        "decimal(20,6)"
    )
    amount = F.col("amount_eur")
    median = F.col("median_eur")
    is_outlier = (amount > median + spreads * F.col("spread_eur")) & (
        amount > median * min_ratio
    )

    def find_outliers(charges: DataFrame, group_ops: GroupOperations) -> DataFrame:
        with_median = (
            group_ops.with_middle(charges, "amount_eur")
            .filter(F.col("group_size") >= min_charges)
            .select(
                "transaction_id",
                "merchant",
                "date",
                amount,
                midpoint.alias("median_eur"),
            )
        )
        deviations = with_median.withColumn("distance", F.abs(amount - median))
        with_mad = group_ops.with_middle(deviations, "distance")
        return with_mad.select(
            *with_median.columns, midpoint.alias("spread_eur")
        ).filter(is_outlier)

    return apply_per_group(
        filter_positive_expenses(transactions, "merchant"), ["merchant"], find_outliers
    )
