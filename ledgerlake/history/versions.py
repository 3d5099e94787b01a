"""Track changes to each transaction id across loads.

Rows are compared by raw text: case and spaces are significant, and null equals null but not ''.
A faulty feed can repeat one id in any number of loads, so everything here handles skew through
:func:`~ledgerlake.operators.groups.apply_per_group`, which shuffles regular ids once and splits
hot keys into slices.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import is_not_blank, join_matching_names
from ledgerlake.models.staging import filter_rows_with_id, get_latest_versions
from ledgerlake.operators.groups import GroupOperations, apply_per_group
from ledgerlake.schemas import BRONZE_TRANSACTIONS, DETAIL_FIELDS, LEDGER_FIELDS

OUTCOMES = ("new", "changed", "unchanged")


def _apply_to_versions(
    log: DataFrame, transform: Callable[[DataFrame, GroupOperations], DataFrame]
) -> DataFrame:
    """Deduplicate by id and load, add ``outcome`` and ``next_load``, then apply ``transform``."""
    details = F.struct(*DETAIL_FIELDS)
    outcome = (
        F.when(F.isnull("previous"), "new")
        .when(F.col("previous") != details, "changed")
        .otherwise("unchanged")
    )

    def compare_loads(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        deduplicated = group_ops.with_neighbours(
            get_latest_versions(df, "_ingested_at"),
            ["_ingested_at"],
            previous=(details, -1),
            next_load=("_ingested_at", 1),
        )
        return transform(
            deduplicated.withColumn("outcome", outcome).drop("previous"), group_ops
        )

    return apply_per_group(filter_rows_with_id(log), ["transaction_id"], compare_loads)


def transaction_history(log: DataFrame) -> DataFrame:
    """Return each transaction version with its validity period (SCD Type 2) and load count."""

    def build_versions(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        is_new_version = F.col("outcome") != "unchanged"
        numbered = group_ops.with_running_sums(
            df, ["_ingested_at"], version=is_new_version.cast("int"), sending=F.lit(1)
        )
        changes = group_ops.with_totals(numbered, sendings=F.count("*")).filter(
            is_new_version
        )
        periods = group_ops.with_neighbours(
            changes,
            ["_ingested_at"],
            valid_to=("_ingested_at", 1),
            next_start=("sending", 1),
        )
        return periods.select(
            *LEDGER_FIELDS,
            F.col("version").cast("int"),
            F.col("_ingested_at").alias("valid_from"),
            "valid_to",
            (F.coalesce("next_start", F.col("sendings") + 1) - F.col("sending")).alias(
                "loads"
            ),
        )

    return _apply_to_versions(log, build_versions)


def without_resends(log: DataFrame) -> DataFrame:
    """Compact the log to each id's first and last load and every change in between."""
    should_keep = (F.col("outcome") != "unchanged") | F.isnull("next_load")
    return _apply_to_versions(
        log, lambda df, _: df.filter(should_keep).select(log.columns)
    )


def load_statistics(log: DataFrame) -> DataFrame:
    """Count each load's total, blank-id and duplicate rows, and new, changed and unchanged ids."""
    row_counts = log.groupBy("_ingested_at").agg(
        F.count("*").alias("total_rows"),
        F.count_if(~is_not_blank("transaction_id")).alias("blank_id_rows"),
    )
    outcomes = _apply_to_versions(
        log, lambda df, _: df.select("_ingested_at", "outcome")
    )
    count_exprs = {
        f"{outcome}_ids": F.count_if(F.col("outcome") == outcome)
        for outcome in OUTCOMES
    }
    id_counts = outcomes.groupBy("_ingested_at").agg(
        F.count("*").alias("ids"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    duplicate_count = F.col("total_rows") - F.col("blank_id_rows") - F.col("ids")
    return (
        row_counts.join(id_counts, "_ingested_at", "left")
        .fillna(0)
        .select(
            *row_counts.columns, duplicate_count.alias("surplus_rows"), *count_exprs
        )
    )


def find_tie_conflicts(log: DataFrame) -> DataFrame:
    """Find ids whose latest load has conflicting rows that only the tie-breaker can resolve."""
    # Wrap each column in a struct so that min and max do not ignore nulls.
    conflict_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in (*DETAIL_FIELDS, "_source")
    }

    def find_conflicts(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        with_latest_time = group_ops.with_totals(df, newest=F.max("_ingested_at"))
        latest = with_latest_time.filter(F.col("_ingested_at") == F.col("newest"))
        tied = group_ops.with_totals(latest, tied_rows=F.count("*")).filter(
            F.col("tied_rows") > 1
        )
        return (
            tied.select(*BRONZE_TRANSACTIONS.names, "tied_rows")
            .distinct()
            .groupBy("transaction_id", "_ingested_at", "tied_rows")
            .agg(
                F.count("*").alias("versions"),
                join_matching_names(conflict_conditions).alias("differing_columns"),
            )
            .filter(F.col("versions") > 1)
        )

    return apply_per_group(filter_rows_with_id(log), ["transaction_id"], find_conflicts)
