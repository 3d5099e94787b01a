"""Match refunds to the purchases they reverse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.analytics.charges import CHARGE_MATCH_KEYS
from ledgerlake.operators.groups import GroupOperations, apply_per_group
from ledgerlake.schemas import EXPENSE, INCOME

REFUND_CATEGORY = "Money Back"


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the latest unmatched purchase on or before its date (LIFO), if any.

    Rows are grouped by account, merchant, currency and amount, and ordered by date (purchases
    first), id and category. As in bracket matching, a running depth increases on each purchase and
    decreases on each refund, and a refund matches the previous row at the same depth. Two ordered
    passes therefore find all matches without comparing a refund with any other purchase.
    """
    is_refund = (F.col("type") == INCOME) & (F.col("category") == REFUND_CATEGORY)
    candidates = (
        transactions.dropna(subset=[*CHARGE_MATCH_KEYS, "date"])
        .filter((F.col("amount") > 0) & (is_refund | (F.col("type") == EXPENSE)))
        .withColumn("is_refund", is_refund)
    )

    def match_to_purchases(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        refund_flag = F.col("is_refund").cast("int")
        sort_keys = ["date", "is_refund", "transaction_id", "category"]
        with_sums = group_ops.with_running_sums(
            df, sort_keys, turn=F.lit(1), level=1 - 2 * refund_flag
        )
        with_depth = with_sums.withColumn("level", F.col("level") + refund_flag)
        row = F.struct("level", "transaction_id", "date", "category")
        with_previous = group_ops.with_neighbours(
            with_depth, ["level", "turn"], before=(row, -1)
        )
        purchase = F.when(F.col("before.level") == F.col("level"), F.col("before"))
        return with_previous.filter("is_refund").select(
            F.col("transaction_id").alias("refund_id"),
            F.col("date").alias("refunded_on"),
            "account",
            "merchant",
            "currency",
            "amount",
            "amount_eur",
            purchase.transaction_id.alias("purchase_id"),
            purchase.date.alias("purchased_on"),
            purchase.category.alias("purchase_category"),
        )

    return apply_per_group(candidates, CHARGE_MATCH_KEYS, match_to_purchases)
