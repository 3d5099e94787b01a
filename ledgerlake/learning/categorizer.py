"""Predict a category for uncategorised transactions.

The model is a decision list (Yarowsky, 1994). Each feature seen in training, such as a merchant or
a word in the notes, yields a rule that predicts its most frequent category with a confidence
score, and the highest-confidence matching rule is applied. Only a feature with a clear majority
can override the merchant, because narrow majorities flip whenever the spending mix shifts.

Training is a count aggregation and the model is a table, so both scale with the cluster, and
neither depends on the number of categories.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import sum_or_zero
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.latest import top_n_by_key
from ledgerlake.storage.scratch import materialize

# Smoothing pseudocount per feature kind, added to the denominator of the confidence. A single
# occurrence of a merchant is strong evidence, while a single occurrence of a word is weak.
SMOOTHING_BY_FEATURE = {
    "merchant": 0.2,
    "merchant_and_type": 0.2,
    "merchant_word": 1.0,
    "note_word": 1.0,
    "type": 10.0,
    "none": 20.0,
}
MAJORITY_THRESHOLD = 2 / 3
_WORD = r"[\p{L}\p{M}]{2,}+"


class Accuracy(NamedTuple):
    """Prediction accuracy against user-assigned categories."""

    rows: int
    correct: int

    @property
    def share(self) -> float | None:
        return self.correct / self.rows if self.rows else None


def train(transactions: DataFrame) -> DataFrame:
    """Learn and materialise one rule per feature (``kind``, ``clue``) from the labelled rows."""
    examples = transactions.dropna(subset="category")
    # Merchants and notes repeat, so aggregate first to avoid tokenising duplicates.
    merchant_counts = examples.groupBy("merchant", "type", "category").count()
    note_counts = examples.groupBy("notes", "type", "category").count()
    feature_counts = _explode_features(
        merchant_counts, _merchant_features(), "category", "count"
    ).union(
        _explode_features(
            note_counts, _note_features() | _common_features(), "category", "count"
        )
    )
    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), "category"))
    smoothing = F.coalesce(
        *(
            F.when(F.col("kind") == kind, value)
            for kind, value in SMOOTHING_BY_FEATURE.items()
        )
    )
    return materialize(
        feature_counts.groupBy("kind", "clue", "category")
        .agg(F.sum("count").alias("count"))
        .groupBy("kind", "clue")
        .agg(
            most_frequent["category"].alias("predicted_category"),
            (F.max("count") / (F.sum("count") + smoothing)).alias("confidence"),
        )
    )


def predict(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to Silver rows keyed by ``_raw_id``.

    The default rule matches every row, so both are null only if there are no rules. The default
    and type rules would be hot keys in the feature join, so they are applied after it.
    """
    is_trusted = (F.col("kind") == "merchant") | (
        F.col("confidence") > MAJORITY_THRESHOLD
    )
    sort_keys = (~is_trusted).alias("untrusted"), (-F.col("confidence")).alias("doubt")
    candidate = F.struct(*sort_keys, "predicted_category", "confidence")

    features = _explode_features(
        transactions, _merchant_features() | _note_features(), "_raw_id"
    )
    matches = lookup_join(features, rules, ["kind", "clue"], "inner").select(
        "_raw_id", candidate.alias("_own")
    )
    top_matches = top_n_by_key(matches, ["_raw_id"], ["_own"], 1).drop("position")
    type_rules = (
        rules.filter(F.col("kind") == "type")
        .select("clue", candidate)
        .toDF("type", "_usual")
    )
    default_rule = rules.filter(F.col("kind") == "none").select(candidate).scalar()

    joined = lookup_join(
        transactions.join(top_matches, "_raw_id", "left"), type_rules, ["type"]
    )
    predictions = joined.withColumn("_best", F.least("_own", "_usual", default_rule))
    return predictions.select(
        *transactions.columns, "_best.predicted_category", "_best.confidence"
    )


def accuracy(predictions: DataFrame) -> Accuracy:
    """Compute prediction accuracy on the labelled rows."""
    is_correct = F.col("category") == F.col("predicted_category")
    return Accuracy(
        *predictions.agg(F.count("category"), F.count_if(is_correct)).first()
    )


def accuracy_by_category(predictions: DataFrame) -> DataFrame:
    """Count actual, predicted and correct rows per category, using only labelled rows.

    ``precision`` is the fraction of a category's predictions that were correct, and ``recall``
    is the fraction of its rows that were predicted correctly.
    """
    confusion_counts = (
        predictions.dropna(subset="category")
        .groupBy(F.col("category").alias("filed_as"), "predicted_category")
        .count()
    )
    categories = F.array_distinct(
        F.array_compact(F.array("filed_as", "predicted_category"))
    )
    is_actual = F.col("category") == F.col("filed_as")
    is_predicted = F.col("category") == F.col("predicted_category")
    conditions = {
        "filed": is_actual,
        "suggested": is_predicted,
        "correct": is_actual & is_predicted,
    }
    return (
        confusion_counts.withColumn("category", F.explode(categories))
        .groupBy("category")
        .agg(
            *(
                sum_or_zero(F.when(cond, F.col("count"))).alias(n)
                for n, cond in conditions.items()
            )
        )
        .withColumn("precision", F.try_divide("correct", "suggested"))
        .withColumn("recall", F.try_divide("correct", "filed"))
    )


def _explode_features(
    df: DataFrame, features: dict[str, Column], *keep_cols: str
) -> DataFrame:
    """Explode to one row per non-null feature (``kind``, ``clue``), retaining ``keep_cols``."""
    feature_map = F.create_map(
        *(part for kind in features for part in (F.lit(kind), features[kind]))
    )
    return (
        df.select(*keep_cols, F.explode(feature_map).alias("kind", "clue"))
        .withColumn("clue", F.explode("clue"))
        .dropna(subset="clue")
    )


def _merchant_features() -> dict[str, Column]:
    return {
        "merchant": F.array("merchant"),
        "merchant_and_type": _cross_with_type(F.array("merchant")),
        "merchant_word": _cross_with_type(_distinct_words("merchant")),
    }


def _note_features() -> dict[str, Column]:
    return {"note_word": _cross_with_type(_distinct_words("notes"))}


def _common_features() -> dict[str, Column]:
    return {"type": F.array("type"), "none": F.lit([""])}


def _distinct_words(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), 0))


def _cross_with_type(values: Column) -> Column:
    """Prefix each value with the transaction type, as its meaning differs on purchases and refunds."""
    return F.transform(values, lambda value: F.concat("type", F.lit(":"), value))
