"""Feed health monitoring: load volume, data quality failures and inactive accounts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import micros, period_index
from ledgerlake.functions.text import is_not_blank
from ledgerlake.models.staging import normalize_transactions
from ledgerlake.quality.suites import transaction_suite
from ledgerlake.storage.warehouse import Warehouse
from ledgerlake.streaming.runner import start

SESSION_GAP = timedelta(days=30)


def watch_load_windows(
    log_df: DataFrame,
    warehouse: Warehouse,
    rates_df: DataFrame,
    window_days: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Count total, blank-ID and invalid rows per source over sliding windows.

    A new window starts at every UTC midnight.
    """
    has_id = is_not_blank("transaction_id")
    flagged_df = normalize_transactions(log_df, rates_df).select(
        "_ingested_at",
        "_source",
        (~has_id).alias("is_blank"),
        (has_id & transaction_suite().is_faulty()).alias("is_faulty"),
    )
    counts_df = (
        flagged_df.groupBy(
            F.window("_ingested_at", f"{window_days} days", "1 day"), "_source"
        )
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if("is_blank").alias("blank_id_rows"),
            F.count_if("is_faulty").alias("faulty_rows"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    table = warehouse.load_windows
    return start(
        counts_df,
        warehouse,
        "load_windows",
        lambda batch: table.upsert(batch.rows),
        interval,
    )


def watch_feed_activity(
    log_df: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each account's first load, last load and row count in tumbling windows of ``gap``.

    Spark's session windows require either a watermark, which drops late rows, or rewriting all
    sessions in every batch. Loads within one window always belong to the same session, so these
    aggregates can be upserted incrementally, and :func:`feed_sessions` merges them into sessions.
    """
    activity_df = (
        log_df.filter(is_not_blank("account"))
        .groupBy(
            F.trim("account").alias("account"),
            period_index("_ingested_at", micros(gap)).alias("period"),
        )
        .agg(
            F.min("_ingested_at").alias("first_load"),
            F.max("_ingested_at").alias("last_load"),
            F.count("*").alias("total_rows"),
        )
    )
    table = warehouse.feed_activity
    return start(
        activity_df,
        warehouse,
        "feed_activity",
        lambda batch: table.upsert(batch.rows),
        interval,
    )


def feed_sessions(activity_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each account's loads, splitting on inactivity longer than ``gap``.

    Open sessions are included.
    """
    window = Window.partitionBy("account").orderBy("period")
    idle_micros = F.unix_micros("first_load") - F.unix_micros(
        F.lag("last_load").over(window)
    )
    return (
        activity_df.withColumn("starts", idle_micros > micros(gap))
        .withColumn("session", F.count_if("starts").over(window))
        .groupBy("account", "session")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("total_rows").alias("total_rows"),
        )
        .drop("session")
    )
