"""Incremental updates of Silver and Gold, with cost proportional to the new data.

These steps do not run the Silver quality checks. :func:`ledgerlake.plans.refresh.refresh` can run
the steps with the quality gate in between.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import label_year
from ledgerlake.history.withdrawals import withdrawn_rows
from ledgerlake.models import marts
from ledgerlake.models.marts import BURN_SUM_COLUMNS, CASHFLOW_SUM_COLUMNS
from ledgerlake.models.staging import (
    expenses,
    filter_rows_with_id,
    get_latest_versions,
    stage_transactions,
)
from ledgerlake.models.subscriptions import subscriptions
from ledgerlake.operators.joins import null_safe_join, lookup_join
from ledgerlake.operators.latest import compute_timestamp_literal
from ledgerlake.schemas import BURN_KEY
from ledgerlake.storage.scratch import temporarily_materialize
from ledgerlake.storage.tables import ChangeSet, Table
from ledgerlake.storage.warehouse import Warehouse


def restage_log(warehouse: Warehouse, rates: DataFrame) -> None:
    """Rebuild the Silver ledger from the full log and record a checkpoint for later merges."""
    source_versions = _get_source_versions(warehouse, rates)
    log_df = warehouse.standing_log(through=source_versions["log_version"])
    size_bytes = warehouse.bronze_transactions.location.size_bytes()
    warehouse.stg_transactions.replace(
        stage_transactions(log_df, rates), size_bytes, **source_versions
    )


def merge_new_loads(warehouse: Warehouse, rates: DataFrame) -> None:
    """Apply the loads and withdrawals since the last merge or refresh to Silver.

    The checkpoint is committed in the same write as the rows, so a merge is atomic even if
    interrupted. The checkpoint tracks append versions rather than load times, so late-arriving
    loads with old timestamps are not missed. The first merge, and any merge after the rates
    change, has to restage the full log.
    """
    read_log = warehouse.standing_log
    silver = warehouse.stg_transactions
    checkpoint = silver.note()
    source_versions = _get_source_versions(warehouse, rates)
    if checkpoint.get("rates") != source_versions["rates"]:
        restage_log(warehouse, rates)
        return
    if checkpoint.get("withdrawals", 0) != source_versions["withdrawals"]:
        _apply_withdrawals(warehouse, rates, checkpoint, source_versions["withdrawals"])
    if checkpoint["log_version"] != source_versions["log_version"]:
        batch = read_log(
            after=checkpoint["log_version"], through=source_versions["log_version"]
        )
        candidates = _union_competing_versions(
            batch, read_log(through=checkpoint["log_version"])
        )
        silver.upsert(stage_transactions(candidates, rates), **source_versions)


def update_monthly_burn(ledger: Table, burn_table: Table) -> None:
    """Incrementally apply the ledger's upserts to the stored monthly totals.

    An updated transaction is subtracted from its old group and added to its new one. Only the
    affected years of the affected categories are written: new groups are inserted, later
    year-to-date totals are updated, and empty groups are deleted. If the ledger was overwritten,
    the totals are fully recomputed.
    """
    current_version = ledger.mark()
    if (applied_version := burn_table.note().get("silver")) == current_version:
        return
    if (changes := ledger.changes_after(applied_version)) is None:
        burn_table.replace(marts.monthly_burn(ledger.read()), silver=current_version)
        return

    ytd_key = F.struct(label_year("year_month").alias("year"), "category", "type")
    with temporarily_materialize(
        _compute_deltas(changes, marts.aggregate_category_sums, BURN_SUM_COLUMNS)
    ) as deltas:
        affected_keys = deltas.select(ytd_key.alias("touched"))
        existing = burn_table.read(bookkeeping=True).join(
            affected_keys, ytd_key == F.col("touched"), "left_semi"
        )
        updated = marts.burn_from_sums(
            _apply_deltas(existing, deltas, BURN_SUM_COLUMNS)
        )
        burn_table.upsert(updated, deleted=F.col("_rows") == 0, silver=current_version)


def update_cashflow(ledger: Table, cashflow_table: Table) -> None:
    """Apply the ledger's upserts to the cash flow table, which has one row per month."""
    current_version = ledger.mark()
    if (changes := ledger.changes_after(cashflow_table.note().get("silver"))) is None:
        sums = marts.aggregate_cashflow_sums(ledger.read())
    else:
        deltas = _compute_deltas(
            changes, marts.aggregate_cashflow_sums, CASHFLOW_SUM_COLUMNS
        )
        sums = _apply_deltas(
            cashflow_table.read(bookkeeping=True), deltas, CASHFLOW_SUM_COLUMNS
        )
    non_empty_months = sums.filter(F.col("_rows") > 0)
    cashflow_table.replace(
        marts.cashflow_from_sums(non_empty_months), silver=current_version
    )


def update_subscriptions(ledger: Table, subscriptions_table: Table) -> None:
    """Recompute subscriptions only for the merchants whose charges changed in the ledger.

    A median cannot be updated from deltas, so all charges of those merchants are read.
    A charge resent with the same merchant, date and amount does not count as a change.
    """
    current_version = ledger.mark()
    if (applied_version := subscriptions_table.note().get("silver")) == current_version:
        return
    if (changes := ledger.changes_after(applied_version)) is None:
        subscriptions_table.replace(
            subscriptions(ledger.read()), silver=current_version
        )
        return

    with temporarily_materialize(_find_affected_merchants(changes)) as merchants:
        merchant_charges = lookup_join(
            _select_charges(ledger.read()), merchants, ["merchant"], "left_semi"
        )
        with temporarily_materialize(merchant_charges) as charges:
            updates = merchants.join(subscriptions(charges), "merchant", "left")
            subscriptions_table.upsert(
                updates, F.isnull("occurrence_count"), silver=current_version
            )


def ledger_with_actions(warehouse: Warehouse, since_version: int) -> DataFrame:
    """Return the Silver ledger with each row's change since ``since_version`` as ``action``."""
    silver = warehouse.stg_transactions
    changes = silver.changes_since(since_version)
    if changes is None:
        raise ValueError(
            f"Silver has been rewritten whole since version {since_version}"
        )
    updated_ids = changes.withdrawn.select("_raw_id", F.lit("updated").alias("action"))
    upserted = changes.added.join(updated_ids, "_raw_id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged = changes.kept.withColumn("action", F.lit("untouched"))
    return upserted.unionByName(unchanged).select(*silver.schema.names, "action")


def burn_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly totals, with the change type in ``change``."""

    def pack_totals(burn_df: DataFrame, alias: str) -> DataFrame:
        return burn_df.select(
            *BURN_KEY, F.struct("total_eur", "ytd_total_eur").alias(alias)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    return null_safe_join(
        pack_totals(before, "old"), pack_totals(after, "new"), BURN_KEY, "full"
    ).select(
        *BURN_KEY,
        change_type.alias("change"),
        F.col("old.total_eur").alias("old_total_eur"),
        F.col("old.ytd_total_eur").alias("old_ytd_total_eur"),
        "new.*",
    )


def _compute_deltas(
    changes: ChangeSet,
    aggregate: Callable[[DataFrame], DataFrame],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Union the sums of the added rows with the negated sums of the withdrawn rows."""
    negated = {name: -F.col(name) for name in sum_cols}
    return aggregate(changes.added).unionByName(
        aggregate(changes.withdrawn).withColumns(negated)
    )


def _apply_deltas(
    existing: DataFrame, deltas: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    combined = existing.select(deltas.columns).unionByName(deltas)
    return combined.groupBy(combined.drop(*sum_cols).columns).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _select_charges(transactions: DataFrame) -> DataFrame:
    expenses_df = expenses(transactions, "merchant", "amount_eur")
    return expenses_df.select("merchant", "type", "date", "amount_eur")


def _find_affected_merchants(changes: ChangeSet) -> DataFrame:
    added = _select_charges(changes.added)
    withdrawn = _select_charges(changes.withdrawn)
    signed = added.withColumn("sign", F.lit(1)).union(
        withdrawn.withColumn("sign", F.lit(-1))
    )
    net_counts = signed.groupBy(added.columns).agg(F.sum("sign").alias("net"))
    return net_counts.filter(F.col("net") != 0).select("merchant").distinct()


def _get_source_versions(warehouse: Warehouse, rates: DataFrame) -> dict[str, int]:
    """Return the state of Silver's inputs: log and withdrawal versions and a rates fingerprint."""
    fingerprint = rates.agg(F.bit_xor(F.xxhash64("currency", "rate_to_eur"))).first()[0]
    return {
        "log_version": warehouse.bronze_transactions.version(),
        "withdrawals": warehouse.withdrawals.version(),
        "rates": fingerprint or 0,
    }


def _apply_withdrawals(
    warehouse: Warehouse, rates: DataFrame, checkpoint: dict[str, int], end_version: int
) -> None:
    """Restage the ids affected by new withdrawals, and delete those with no remaining rows."""
    withdrawals = warehouse.withdrawals.read(
        after=checkpoint.get("withdrawals", 0), through=end_version
    )
    bronze_df = filter_rows_with_id(
        warehouse.bronze_transactions.read(through=checkpoint["log_version"])
    )
    with temporarily_materialize(
        withdrawn_rows(bronze_df, withdrawals).select("transaction_id").distinct()
    ) as affected_ids:
        active_log = warehouse.standing_log(through=checkpoint["log_version"])
        staged = stage_transactions(
            lookup_join(active_log, affected_ids, ["transaction_id"], "left_semi"),
            rates,
        )
        updates = affected_ids.toDF("_raw_id").join(staged, "_raw_id", "left")
        new_checkpoint = checkpoint | {"withdrawals": end_version}
        warehouse.stg_transactions.upsert(
            updates, F.isnull("transaction_id"), **new_checkpoint
        )


def _union_competing_versions(batch: DataFrame, merged_log: DataFrame) -> DataFrame:
    """Union the batch with previously merged rows that may supersede its rows.

    Only rows at least as recent as the batch's oldest row qualify. When loads are appended in
    time order there are none, and the check reads only the ingestion timestamps.
    """
    overlapping = merged_log.filter(
        F.col("_ingested_at") >= compute_timestamp_literal(batch, F.min("_ingested_at"))
    )
    if overlapping.isEmpty():
        return batch
    batch_latest = get_latest_versions(batch)
    return batch_latest.unionByName(
        get_latest_versions(overlapping).join(
            batch_latest, "transaction_id", "left_semi"
        )
    )
