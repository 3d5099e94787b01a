"""Group merchant name variants that differ by case, store number, accents or a single typo.

Pairwise comparison is avoided with a deletion index. Two names have edit distance 1 exactly when
deleting a character from one gives the other, or deleting the same position from both gives the
same string. Each name is therefore keyed by its single-character deletions, and matches are
linked within each key. Only 128-bit digests are shuffled, so the shuffle size for a name is
linear in its length rather than quadratic.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.operators.groups import GroupOperations, apply_per_group
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.skew import get_shuffle_partitions
from ledgerlake.schemas import STRING
from ledgerlake.storage.scratch import materialize

STORE_NUMBER_PATTERN = r" #[0-9]+\z"
# Shorter names that differ by one character are too often distinct merchants.
MIN_TYPO_LENGTH = 12


@F.pandas_udf(STRING)
def _normalize_nfc(text: pd.Series) -> pd.Series:
    """Apply Unicode NFC normalization, for which Spark has no built-in function."""
    return text.str.normalize("NFC")


def normalize_merchant(merchant: Column) -> Column:
    """Normalize a name to lowercase NFC, collapse spaces and strip any trailing store number."""
    single_spaced = F.regexp_replace(F.lower(_normalize_nfc(merchant)), " +", " ")
    return F.regexp_replace(single_spaced, STORE_NUMBER_PATTERN, "")


def group_merchant_aliases(
    transactions: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each spelling to the most frequent one in its connected component of similar names."""
    spellings = materialize(
        transactions.where(F.col("merchant") != "")
        .groupBy("merchant")
        .agg(F.count("*").alias("transactions"))
        .withColumn("form", normalize_merchant(F.col("merchant")))
    )
    normalized_names = spellings.select("form").where(
        F.length("form") >= min_typo_length
    )
    nodes = spellings.select(
        "merchant", "transactions", _digest(F.col("form")).alias("node")
    )
    joined = lookup_join(
        nodes, connected_components(build_typo_edges(normalized_names)), ["node"]
    )
    members = joined.withColumn("component", F.coalesce("component", "node")).drop(
        "node"
    )
    most_frequent = F.min(F.struct(-F.col("transactions"), "merchant"))

    def assign_canonical_merchant(
        df: DataFrame, group_ops: GroupOperations
    ) -> DataFrame:
        return group_ops.with_totals(
            df, commonest=most_frequent, spellings=F.count("*")
        ).select(
            "merchant",
            "transactions",
            F.col("commonest.merchant").alias("canonical_merchant"),
            "spellings",
        )

    return apply_per_group(
        materialize(members), ["component"], assign_canonical_merchant
    )


def build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges between digests to connect names at edit distance 1, at most one per deletion.

    Each window partition holds the normalized names one insertion away from a deletion key, so its
    size is bounded by the key's length and the alphabet. If the key is itself a name (position 0),
    all names link to it. Otherwise, names that differ at the same position are chained together.
    """
    name, position = F.col("form"), F.col("position")
    # Each name explodes into many rows, so Spark must not size partitions by the input alone.
    distinct_names = names.repartition(get_shuffle_partitions(names), "form").distinct()
    exploded = distinct_names.withColumn("node", _digest(name)).withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length(name)))
    )
    deletion_key = F.when(position == 0, name).otherwise(
        F.overlay(name, F.lit(""), position, 1)
    )
    key_window = Window.partitionBy("rest").orderBy("position", "node")
    target_node = F.when(F.first(position).over(key_window) == 0, F.col("rest")).when(
        F.lag(position).over(key_window) == position, F.lag("node").over(key_window)
    )
    deletions = exploded.select("node", "position", _digest(deletion_key).alias("rest"))
    return deletions.select("node", target_node.alias("other")).dropna()


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))
