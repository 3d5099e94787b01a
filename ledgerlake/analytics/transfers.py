"""Detect transfers between accounts, which would otherwise count as both income and spending."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import signed_amount, sum_or_zero
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.groups import GroupOperations, apply_per_group
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.latest import top_n_by_key
from ledgerlake.schemas import EXACT_TOTAL, EXPENSE, INCOME
from ledgerlake.storage.scratch import materialize

OUTGOING = (EXPENSE, "Transfer Out")
INCOMING = (INCOME, "Transfer In")
MATCH_KEYS = ("currency", "amount", "notes")

# If three accounts have legs with the same match keys on one day, every opposite leg in the date
# range has at least two candidates among them, even after excluding its own account. None of
# these legs can be matched, so dropping further accounts for that day does not affect the result.
MAX_CANDIDATE_ACCOUNTS = 3


def match_transfers(transactions: DataFrame, within_days: int = 3) -> DataFrame:
    """Match outgoing and incoming transfer legs that are each other's only candidate.

    Candidates have the same currency, amount and notes, belong to different accounts, and are
    received at most ``within_days`` after being sent. The result is exact, and join fan-out
    stays bounded no matter how many legs share the match keys.
    """
    outgoing = _aggregate_legs(transactions, *OUTGOING).toDF(
        *MATCH_KEYS, "sent_on", "from_account", "out_id", "out_legs"
    )
    incoming = _aggregate_legs(transactions, *INCOMING).toDF(
        *MATCH_KEYS, "received_on", "to_account", "in_id", "in_legs"
    )
    day_offsets = F.sequence(F.lit(0), F.lit(within_days))
    candidates = (
        outgoing.withColumn("delay", F.explode(day_offsets))
        .withColumn("received_on", F.date_add("sent_on", "delay"))
        .join(incoming, [*MATCH_KEYS, "received_on"])
        .filter(F.col("from_account") != F.col("to_account"))
    )
    out_window = Window.partitionBy(*MATCH_KEYS, "sent_on", "from_account")
    in_window = Window.partitionBy(*MATCH_KEYS, "received_on", "to_account")
    is_pair = (F.sum("in_legs").over(out_window) == 1) & (
        F.sum("out_legs").over(in_window) == 1
    )
    return (
        candidates.withColumn("is_pair", is_pair)
        .filter("is_pair")
        .select(
            "out_id",
            "in_id",
            "from_account",
            "to_account",
            "sent_on",
            "received_on",
            "currency",
            "amount",
        )
    )


def exclude_transfers(transactions: DataFrame) -> DataFrame:
    """Return the Silver rows that are not part of a matched transfer.

    Legs are keyed by ``_raw_id``, since ids that differ only in padding are separate transactions.
    """
    pairs = match_transfers(transactions.withColumn("transaction_id", F.col("_raw_id")))
    leg_ids = pairs.select(F.explode(F.array("out_id", "in_id")).alias("_raw_id"))
    return lookup_join(transactions, materialize(leg_ids), ["_raw_id"], "left_anti")


def linked_account_groups(transactions: DataFrame) -> DataFrame:
    """Return each account's group of transfer-linked accounts, with its size and net total."""
    edges = match_transfers(transactions).select("from_account", "to_account")
    components = connected_components(edges).withColumnRenamed("node", "account")
    accounts = (
        transactions.dropna(subset="account")
        .groupBy("account")
        .agg(sum_or_zero(signed_amount()).alias("net"))
        .join(components, "account", "left")
        .withColumn("component", F.coalesce("component", "account"))
    )

    def add_group_totals(members: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.with_totals(
            members,
            group_account=F.min("account"),
            group_size=F.count("*"),
            joint=F.sum("net"),
        )

    return apply_per_group(
        materialize(accounts), ["component"], add_group_totals
    ).select(
        "account",
        "group_account",
        "group_size",
        F.col("joint").cast(EXACT_TOTAL).alias("group_net_eur"),
    )


def _aggregate_legs(
    transactions: DataFrame, transaction_type: str, category: str
) -> DataFrame:
    """Return the minimum id and leg count per match key, date and account.

    At most ``MAX_CANDIDATE_ACCOUNTS`` accounts are kept per match key and date.
    """
    legs = transactions.filter(
        (F.col("type") == transaction_type) & (F.col("category") == category)
    )
    leg_counts = (
        legs.dropna(subset=[*MATCH_KEYS, "date", "account"])
        .groupBy(*MATCH_KEYS, "date", "account")
        .agg(F.min("transaction_id"), F.count("*"))
    )
    return top_n_by_key(
        leg_counts, [*MATCH_KEYS, "date"], ["account"], MAX_CANDIDATE_ACCOUNTS
    ).drop("position")
