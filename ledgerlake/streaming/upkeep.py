"""Incrementally maintain a ledger, its monthly totals and budget alerts from a Bronze stream.

Streaming state holds the latest raw row per transaction ID. Each micro-batch emits the latest rows
for the IDs it contains and upserts them into ``live_transactions``; downstream steps then process
that table's changes. No data quality checks run in between, so the tables built by a batch refresh
are never modified.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.analytics.budgets import find_budget_overruns
from ledgerlake.models.staging import (
    VERSION_ORDER,
    filter_rows_with_id,
    normalize_transactions,
)
from ledgerlake.operators.latest import latest_by_key
from ledgerlake.plans.incremental import update_monthly_burn
from ledgerlake.storage.warehouse import Warehouse
from ledgerlake.streaming.runner import MicroBatch, start

ALERT_KEY = ["year_month", "category"]
ALERT_METRICS = ["actual_eur", "budget_eur", "excess_eur"]


def maintain_silver(
    log_df: DataFrame,
    warehouse: Warehouse,
    rates_df: DataFrame,
    post_batch_hooks: Sequence[Callable[[Warehouse], None]] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each transaction's latest version, running ``post_batch_hooks`` after each batch."""
    latest_df = (
        filter_rows_with_id(log_df)
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*VERSION_ORDER)).alias("winner"))
        .select("transaction_id", "winner.*")
    )

    def upsert_batch(batch: MicroBatch) -> None:
        warehouse.live_transactions.upsert(batch.rows, grouped=True)
        for hook in post_batch_hooks:
            hook(warehouse)

    return start(
        normalize_transactions(latest_df, rates_df),
        warehouse,
        "live_transactions",
        upsert_batch,
        interval,
    )


def maintain_monthly_burn(
    log_df: DataFrame,
    warehouse: Warehouse,
    rates_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the live ledger and ``live_monthly_burn``. A correction retracts the old amount."""
    return maintain_silver(log_df, warehouse, rates_df, [update_live_totals], interval)


def maintain_budget_alerts(
    log_df: DataFrame,
    warehouse: Warehouse,
    rates_df: DataFrame,
    budgets_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the live ledger and totals, and log alerts against the staged budgets."""
    hooks = [
        update_live_totals,
        lambda target: record_alert_changes(target, budgets_df),
    ]
    return maintain_silver(log_df, warehouse, rates_df, hooks, interval)


def update_live_totals(warehouse: Warehouse) -> None:
    """Apply the live ledger's changes to its monthly totals."""
    update_monthly_burn(warehouse.live_transactions, warehouse.live_monthly_burn)


def record_alert_changes(warehouse: Warehouse, budgets_df: DataFrame) -> None:
    """Append a 'raised', 'revised' or 'withdrawn' event for each alert that has changed.

    Overruns in the stored totals are diffed against the logged alerts, so a rerun adds no events.
    """
    alert_log = warehouse.budget_alerts

    def pack_metrics(alerts_df: DataFrame, alias: str) -> DataFrame:
        return alerts_df.select(*ALERT_KEY, F.struct(*ALERT_METRICS).alias(alias))

    overruns_df = pack_metrics(
        find_budget_overruns(warehouse.live_monthly_burn.read(), budgets_df), "due"
    )
    joined_df = overruns_df.join(
        pack_metrics(get_active_alerts(alert_log.read()), "logged"), ALERT_KEY, "full"
    )
    event_type = (
        F.when(F.isnull("logged"), "raised")
        .when(F.isnull("due"), "withdrawn")
        .otherwise("revised")
    )
    changed_df = joined_df.filter(~F.col("due").eqNullSafe(F.col("logged")))
    sequence = F.lit(alert_log.version() + 1).alias("sequence")
    alert_log.append(
        changed_df.select(sequence, event_type.alias("event"), *ALERT_KEY, "due.*")
    )


def get_active_alerts(events_df: DataFrame) -> DataFrame:
    """Return the alerts whose latest event is not 'withdrawn'."""
    latest_df = latest_by_key(events_df, ALERT_KEY, ["sequence"])
    return latest_df.filter(F.col("event") != "withdrawn").select(
        *ALERT_KEY, *ALERT_METRICS
    )
