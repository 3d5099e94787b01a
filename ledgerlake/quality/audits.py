"""Diagnostic audits beyond pass/fail checks: profiling, taxonomy violations and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_day
from ledgerlake.functions.money import sum_or_zero, to_cents
from ledgerlake.functions.text import is_not_blank
from ledgerlake.models.marts import aggregate_by_month
from ledgerlake.models.staging import VERSION_ORDER, normalize_transactions
from ledgerlake.operators.latest import latest_by_key
from ledgerlake.quality.suites import transaction_suite
from ledgerlake.schemas import LEDGER_FIELDS, TYPES


def column_profile(bronze_df: DataFrame) -> DataFrame:
    """Profile null, blank, padded and exact distinct counts and max length per source and column.

    Values are pre-aggregated, so each distinct value is shuffled and inspected once.
    """
    unpivoted_df = bronze_df.unpivot(
        "_source", list(LEDGER_FIELDS), "column_name", "value"
    )
    value_counts_df = unpivoted_df.groupBy("_source", "column_name", "value").count()
    trimmed = F.trim("value")

    def count_rows_where(condition):
        return sum_or_zero(F.when(condition, F.col("count")))

    return value_counts_df.groupBy("_source", "column_name").agg(
        F.sum("count").alias("total_rows"),
        count_rows_where(F.isnull("value")).alias("null_rows"),
        count_rows_where(trimmed == "").alias("blank_rows"),
        count_rows_where((trimmed != "") & (trimmed != F.col("value"))).alias(
            "padded_rows"
        ),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def taxonomy_violations(transactions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the categories that violate the taxonomy, with transaction counts and EUR totals."""
    category_totals_df = (
        transactions.filter(F.isnotnull("category") & F.col("type").isin(*TYPES))
        .groupBy("category", "type")
        .agg(
            F.count("*").alias("transactions"),
            to_cents(sum_or_zero("amount_eur")).alias("total_eur"),
        )
    )
    case_variants_df = taxonomy.groupBy(F.lower("category").alias("folded")).agg(
        F.collect_set("category").alias("listed")
    )
    is_listed = F.array_contains("listed", F.col("category"))
    reason = (
        F.when(is_listed, "wrong_type")
        .when(~is_listed, "wrong_case")
        .otherwise("unknown")
    )
    canonical_name = F.when(is_listed, F.col("category")).otherwise(
        F.array_min("listed")
    )
    return (
        category_totals_df.join(taxonomy, ["category", "type"], "left_anti")
        .join(case_variants_df, F.lower("category") == F.col("folded"), "left")
        .select(
            "category",
            "type",
            reason.alias("reason"),
            canonical_name.alias("listed_as"),
            "transactions",
            "total_eur",
        )
    )


def mart_reconciliation(transactions: DataFrame) -> DataFrame:
    """Attribute the difference between cash flow and category totals to uncategorised amounts and rounding."""
    monthly_df = aggregate_by_month(
        transactions.filter(F.isnotnull("date")),
        ["type", "category"],
        rows=F.count("*"),
        eur=F.sum("amount_eur"),
    )
    # Report both transaction types for every month, even if it has no rows of either type.
    exploded_df = monthly_df.withColumn("side", F.explode(F.lit(list(TYPES))))
    matches_type = F.col("type") == F.col("side")
    is_categorised = matches_type & F.isnotnull("category")
    is_uncategorised = matches_type & F.isnull("category")
    amount_eur = F.col("eur")
    totals_df = exploded_df.groupBy("year_month", "side").agg(
        to_cents(sum_or_zero(F.when(matches_type, amount_eur))).alias("cashflow_eur"),
        to_cents(sum_or_zero(F.when(is_categorised, to_cents(amount_eur)))).alias(
            "burn_eur"
        ),
        sum_or_zero(F.when(is_uncategorised, F.col("rows"))).alias(
            "uncategorised_rows"
        ),
        to_cents(sum_or_zero(F.when(is_uncategorised, amount_eur))).alias(
            "uncategorised_eur"
        ),
    )
    rounding_diff = (
        F.col("cashflow_eur") - F.col("burn_eur") - F.col("uncategorised_eur")
    )
    return totals_df.withColumnRenamed("side", "type").withColumn(
        "rounding_eur", to_cents(rounding_diff)
    )


def gate_history(bronze_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Report whether the transactions as of each load date would have blocked Gold.

    Restaging the log once per day would be quadratic. Instead, each ID's latest version per day
    contributes a delta to the three counts, and the daily deltas are summed into running totals.
    Every window holds at most one row per day and raw ID.
    """
    # Blank IDs become null: those rows add nothing to the counts, but their load date is reported.
    dated_df = bronze_df.withColumns(
        {
            "transaction_id": F.when(
                is_not_blank("transaction_id"), F.col("transaction_id")
            ),
            "load_date": utc_day("_ingested_at"),
        }
    )
    latest_df = normalize_transactions(
        latest_by_key(dated_df, ["transaction_id", "load_date"], VERSION_ORDER), rates
    )
    invalid_flag = (F.isnotnull("_raw_id") & transaction_suite().is_faulty()).cast(
        "int"
    )
    daily_status_df = latest_df.select(
        "transaction_id", "_raw_id", "load_date", invalid_flag.alias("faulty")
    )

    raw_id_window = Window.partitionBy("transaction_id", "_raw_id").orderBy("load_date")
    id_variants_window = (
        Window.partitionBy("transaction_id")
        .orderBy("load_date", "_raw_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_new = F.isnotnull("_raw_id") & F.isnull("was_faulty")
    daily_deltas_df = (
        daily_status_df.repartition("transaction_id")
        .withColumn("was_faulty", F.lag("faulty").over(raw_id_window))
        .withColumn("spellings", F.count_if(is_new).over(id_variants_window))
        .groupBy("load_date")
        .agg(
            F.count_if(is_new).alias("staged_rows"),
            F.sum(F.col("faulty") - F.coalesce("was_faulty", F.lit(0))).alias(
                "faulty_rows"
            ),
            F.count_if(is_new & (F.col("spellings") == 2)).alias("repeated_ids"),
        )
    )
    cumulative_window = Window.orderBy("load_date")
    count_cols = ("staged_rows", "faulty_rows", "repeated_ids")
    history_df = daily_deltas_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_cols}
    )
    return history_df.withColumn(
        "blocked", F.col("faulty_rows") + F.col("repeated_ids") > 0
    )
