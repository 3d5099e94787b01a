"""Measure ingestion lag and restatements after month end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index, month_label, parse_date, utc_day
from ledgerlake.functions.money import amount_for_type, sum_or_zero, to_cents
from ledgerlake.models.marts import aggregate_by_month
from ledgerlake.models.staging import (
    filter_rows_with_id,
    get_latest_versions,
    nullify_unused_fields,
    normalize_transactions,
)
from ledgerlake.schemas import EXPENSE, INCOME


def arrival_lateness(log: DataFrame) -> DataFrame:
    """Compute monthly statistics on the lag in days from transaction date to first load.

    Percentiles are exact and use a histogram of lag days, whose size is bounded by the date range.
    """
    # The raw date is the first tie-breaker between versions, so the latest version's date can be
    # found without reading or shuffling any other field.
    arrivals = (
        filter_rows_with_id(log)
        .groupBy("transaction_id")
        .agg(
            parse_date(F.max(F.struct("_ingested_at", "date"))["date"]).alias("date"),
            utc_day(F.min("_ingested_at")).alias("arrival"),
        )
    )
    lag_counts = (
        arrivals.filter(F.isnotnull("date"))
        .groupBy(
            month_index("date").alias("month"),
            F.datediff("arrival", "date").alias("lag"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(month_index("arrival") > month_index("date")).alias("late_rows"),
        )
    )
    window = Window.partitionBy("month")
    ranked = lag_counts.withColumns(
        {
            "rank": F.sum("rows").over(window.orderBy("lag")),
            "size": F.sum("rows").over(window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("size") * percent, F.col("lag"))
        )

    summary = ranked.groupBy(F.col("month").alias("year_month")).agg(
        F.sum("rows").alias("transactions"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(95).alias("p95_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.sum("late_rows").alias("after_month_end"),
    )
    return summary.withColumn("year_month", month_label(F.col("year_month")))


def month_close_restatement(log: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each month's net cash flow as of month end with its current value.

    An id's latest version in a load month is valid until its next load month, so a single pass
    over the log finds the version in effect at every month end without restaging per month.
    """
    flows = nullify_unused_fields(log, "date", "type", "amount_eur")
    loads = flows.withColumn("load_month", month_index(utc_day("_ingested_at")))
    window = Window.partitionBy("_raw_id").orderBy("load_month")
    versions = normalize_transactions(
        get_latest_versions(loads, "load_month"), rates
    ).withColumn("replaced_in", F.lead("load_month").over(window))
    txn_month = month_index("date")
    is_current = F.isnull("replaced_in")
    valid_at_close = (F.col("load_month") <= txn_month) & (
        is_current | (F.col("replaced_in") > txn_month)
    )

    def net_cash_flow(condition: Column) -> Column:
        income, expense = (
            to_cents(sum_or_zero(F.when(condition, amount_for_type(txn_type))))
            for txn_type in (INCOME, EXPENSE)
        )
        return to_cents(income - expense)

    return aggregate_by_month(
        versions.filter(F.isnotnull("date") & (valid_at_close | is_current)),
        [],
        closed_rows=F.count_if(valid_at_close),
        current_rows=F.count_if(is_current),
        closed_net_eur=net_cash_flow(valid_at_close),
        current_net_eur=net_cash_flow(is_current),
    ).withColumn(
        "restated_eur", to_cents(F.col("current_net_eur") - F.col("closed_net_eur"))
    )
