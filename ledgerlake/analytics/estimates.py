"""Low-cost approximate aggregations with known error, using fixed-size mergeable sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index, month_label, utc_day
from ledgerlake.functions.text import trim_to_null
from ledgerlake.models.staging import expenses, filter_positive_expenses
from ledgerlake.models.subscriptions import RecurrenceRule, compute_recurrence_stats
from ledgerlake.operators.joins import lookup_join
from ledgerlake.storage.scratch import materialize

# A quantile's relative rank error is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}
# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
COUNTED_FIELDS = {
    "transactions": "transaction_id",
    "merchants": "merchant",
    "accounts": "account",
}
# Merge sketches of the whole log across this many tasks to avoid a single-task bottleneck.
MERGE_TASKS = 256


def approximate_subscriptions(
    transactions: DataFrame, rule: RecurrenceRule = RecurrenceRule()
) -> DataFrame:
    """Flag subscription merchants using an approximate median to avoid sorting their charges."""
    charges = expenses(transactions, "merchant", "amount_eur")
    median = F.percentile_approx(
        F.col("amount_eur").cast("double"), 0.5, QUANTILE_ACCURACY
    )
    # The estimate depends on merge order, so materialize it to test all charges against one value.
    medians = materialize(
        charges.groupBy("merchant").agg(
            F.count("*").alias("charges"), median.alias("median_eur")
        )
    )
    stats = compute_recurrence_stats(
        lookup_join(charges, medians, ["merchant"]), ["merchant", "charges"], rule
    )
    return stats.select(
        *medians.columns,
        "occurrence_count",
        "first_seen",
        "last_seen",
        (F.col("occurrence_count") >= rule.min_months).alias("is_subscription"),
    )


def spend_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile charges per year and category."""
    estimates = F.percentile_approx(
        F.col("amount_eur").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_positive_expenses(transactions, "date")
        .groupBy(F.year("date").alias("year"), "category")
        .agg(
            F.count("*").alias("charges"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def distinct_counts(log: DataFrame) -> DataFrame:
    """Estimate distinct transactions, merchants and accounts by ingestion month, year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    monthly_sketches = log.groupBy(
        month_index(utc_day("_ingested_at")).alias("month")
    ).agg(
        F.count("*").alias("total_rows"),
        *(
            F.hll_sketch_agg(trim_to_null(field), HLL_LOG_REGISTERS).alias(name)
            for name, field in COUNTED_FIELDS.items()
        ),
    )
    year_month = month_label(F.col("month"))
    periods = F.array(year_month, F.substring(year_month, 1, 4), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in COUNTED_FIELDS
            ),
        )
    )


def frequent_merchants(
    log: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find heavy-hitter merchants with at least ``min_share`` of the log's rows, in one pass.

    Count error is at most ``error`` times the row count. Every merchant that reaches ``min_share``
    is therefore returned, and none that falls short of it by more than twice ``error``.
    """
    # A third of the error budget goes to the sketch, whose error is under 3.5 / num_counters of
    # the rows. The rest covers truncating each merge task's output to its top-k merchants.
    num_counters = math.ceil(3.5 / (error / 3))
    top_k = math.ceil(1 / (error * 2 / 3))
    sketch = F.call_function(
        "approx_top_k", F.col("merchant"), F.lit(top_k), F.lit(num_counters)
    )
    partial_counts = (
        log.select(trim_to_null("merchant").alias("merchant"))
        .dropna()
        .withColumn("part", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("part")
        .agg(F.count("*").alias("rows"), sketch.alias("leaders"))
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
    )
    return (
        partial_counts.select(
            "all_rows", F.inline("leaders").alias("merchant", "count")
        )
        .groupBy("all_rows", "merchant")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("all_rows") * (min_share - error))
        .drop("all_rows")
    )
