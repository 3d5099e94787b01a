"""Roll back erroneous loads while preserving later ones."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.history.withdrawals import withdrawn_rows
from ledgerlake.models.staging import filter_rows_with_id
from ledgerlake.operators.joins import AllowedValues
from ledgerlake.plans.refresh import refresh
from ledgerlake.quality.checks import ValidationResult
from ledgerlake.schemas import CURRENCIES, WITHDRAWALS
from ledgerlake.storage.warehouse import Warehouse

_COMPARED_COLUMNS = ("date", "category", "amount_eur")


class LoadRange(NamedTuple):
    """The loads from one source between ``since`` (inclusive) and ``until`` (exclusive)."""

    source: str
    since: datetime
    until: datetime

    def as_table(self, spark: SparkSession) -> DataFrame:
        literals = (
            F.lit(self.source),
            timestamp_literal(self.since),
            timestamp_literal(self.until),
        )
        return (
            spark.range(1, numPartitions=1).select(*literals).toDF(*WITHDRAWALS.names)
        )


def roll_back(
    warehouse: Warehouse,
    load_range: LoadRange,
    rates: DataFrame,
    currencies: AllowedValues = CURRENCIES,
) -> ValidationResult:
    """Permanently withdraw the loads, then refresh Silver and, if its checks pass, Gold.

    Each affected transaction reverts to its latest remaining version or is removed from Silver.
    Withdrawn rows remain readable in Bronze. Idempotent: repeating it changes no table's rows.
    """
    warehouse.withdrawals.append(
        load_range.as_table(warehouse.spark).exceptAll(warehouse.withdrawals.read())
    )
    return refresh(warehouse, rates, currencies, incremental=True)


def rollback_effects(
    warehouse: Warehouse, load_range: LoadRange, version_before: int
) -> DataFrame:
    """Classify each ID in the withdrawn loads as 'kept', 'reverted' or 'removed', with old and new values."""
    silver_table = warehouse.stg_transactions
    bronze_df = filter_rows_with_id(warehouse.bronze_transactions.read())
    range_df = load_range.as_table(warehouse.spark)
    affected_df = (
        withdrawn_rows(bronze_df, range_df)
        .groupBy(F.col("transaction_id").alias("_raw_id"))
        .count()
    )

    def read_snapshot(version: int | None, alias: str) -> DataFrame:
        values_struct = F.struct(*_COMPARED_COLUMNS, "_source", "_ingested_at").alias(
            alias
        )
        return silver_table.read(version, bookkeeping=True).select(
            "_raw_id", values_struct
        )

    old, new = F.col("old"), F.col("new")
    is_same_load = (old["_source"] == new["_source"]) & (
        old["_ingested_at"] == new["_ingested_at"]
    )
    action = (
        F.when(new.isNull(), "removed").when(is_same_load, "kept").otherwise("reverted")
    )
    return (
        affected_df.join(read_snapshot(version_before, "old"), "_raw_id", "left")
        .join(read_snapshot(None, "new"), "_raw_id", "left")
        .select(
            F.col("_raw_id").alias("transaction_id"),
            action.alias("action"),
            F.col("count").alias("withdrawn_rows"),
            *(old[name].alias(f"old_{name}") for name in _COMPARED_COLUMNS),
            "new.*",
        )
    )
