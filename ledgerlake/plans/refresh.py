"""Rebuild Silver and Gold from Bronze, using the Silver checks as a quality gate for Gold."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import sum_or_zero
from ledgerlake.models import marts
from ledgerlake.models.staging import stage_budgets, stage_transactions
from ledgerlake.operators.joins import AllowedValues
from ledgerlake.operators.sizing import scale_partitions_for
from ledgerlake.plans.concurrency import run_concurrently
from ledgerlake.plans.incremental import (
    merge_new_loads,
    restage_log,
    update_cashflow,
    update_monthly_burn,
    update_subscriptions,
)
from ledgerlake.quality import suites
from ledgerlake.quality.checks import CheckSuite, ValidationResult, verdict
from ledgerlake.schemas import CURRENCIES, EXACT_TOTAL
from ledgerlake.storage.scratch import materialize, temporarily_materialize
from ledgerlake.storage.tables import Table
from ledgerlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each table built by a refresh to the column summed for its control total.
CONTROL_COLUMNS = {
    "stg_transactions": "amount_eur",
    "stg_budgets": "monthly_budget_eur",
    "monthly_burn": "total_eur",
    "income_vs_expense": "net_eur",
    "budget_variance": "variance_eur",
    "subscription_tracker": "estimated_monthly_cost_eur",
}


class GoldBlockedError(RuntimeError):
    """Raised when Silver fails its checks. Silver is stored for inspection; Gold is unchanged."""

    def __init__(self, result: ValidationResult):
        super().__init__(f"Gold was not rebuilt: {result}")
        self.verdict = result


def refresh(
    warehouse: Warehouse,
    rates: DataFrame,
    currencies: AllowedValues = CURRENCIES,
    *,
    incremental: bool = False,
) -> ValidationResult:
    """Rebuild and validate Silver, then rebuild Gold. Raise :class:`GoldBlockedError` if a check fails.

    Check results are written to the warehouse's ``silver_checks`` table, pass or fail. An
    ``incremental`` refresh produces the same tables, but stages and validates only new data.
    """
    stage_log = merge_new_loads if incremental else restage_log
    run_concurrently(
        warehouse.spark,
        lambda: stage_log(warehouse, warehouse.fx_rates.replace(rates)),
        lambda: warehouse.stg_budgets.replace(
            stage_budgets(warehouse.bronze_budgets.read())
        ),
    )
    result = _run_quality_gate(warehouse, currencies)
    logger.info("Silver: %s", result)
    if not result.passed:
        raise GoldBlockedError(result)
    rebuild_gold(warehouse)
    return result


def refresh_with_quarantine(
    warehouse: Warehouse, rates: DataFrame, currencies: AllowedValues = CURRENCIES
) -> None:
    """Rebuild Silver and Gold from the staged rows that pass every check, and quarantine the rest.

    An invalid transaction is excluded from Gold until corrected, with no fallback to an older version.
    """
    stored_rates = warehouse.fx_rates.replace(rates)
    with scale_partitions_for(
        warehouse.spark, warehouse.bronze_transactions.location.size_bytes()
    ):
        staged_df = materialize(
            stage_transactions(warehouse.standing_log(), stored_rates)
        )
    run_concurrently(
        warehouse.spark,
        lambda: _write_valid_and_quarantined(
            staged_df,
            suites.transaction_suite(currencies),
            warehouse.stg_transactions,
            warehouse.quarantined_transactions,
        ),
        lambda: _write_valid_and_quarantined(
            stage_budgets(warehouse.bronze_budgets.read()),
            suites.budget_suite(),
            warehouse.stg_budgets,
            warehouse.quarantined_budgets,
        ),
    )
    rebuild_gold(warehouse)


def rebuild_gold(warehouse: Warehouse) -> None:
    """Update the four Gold tables from the stored Silver tables."""
    silver_table = warehouse.stg_transactions
    budgets = warehouse.stg_budgets.read()

    def update_burn_and_variance() -> None:
        update_monthly_burn(silver_table, warehouse.monthly_burn)
        variance = marts.budget_variance(warehouse.monthly_burn.read(), budgets)
        warehouse.budget_variance.replace(variance)

    run_concurrently(
        warehouse.spark,
        update_burn_and_variance,
        lambda: update_cashflow(silver_table, warehouse.income_vs_expense),
        lambda: update_subscriptions(silver_table, warehouse.subscription_tracker),
    )


def check_stored_silver(
    warehouse: Warehouse, currencies: AllowedValues = CURRENCIES
) -> DataFrame:
    """Return the check report for the warehouse's Silver tables."""
    silver_dfs = warehouse.stg_transactions.read(), warehouse.stg_budgets.read()
    return suites.check_silver(*silver_dfs, currencies)


def check_stored_gold(warehouse: Warehouse) -> DataFrame:
    """Return the check report for the warehouse's Gold tables."""
    return suites.check_gold(
        warehouse.monthly_burn.read(),
        warehouse.income_vs_expense.read(),
        warehouse.budget_variance.read(),
        warehouse.subscription_tracker.read(),
    )


def run_and_summarize(
    warehouse: Warehouse, job: Callable[[], ValidationResult]
) -> DataFrame:
    """Run a refresh job and summarize each table, even if the quality gate blocks Gold.

    A table's ``status`` is 'written', 'kept' (unchanged from an earlier run), or 'absent'.
    """
    tables: dict[str, Table] = {
        name: getattr(warehouse, name) for name in CONTROL_COLUMNS
    }
    versions_before = {name: table.version() for name, table in tables.items()}
    try:
        result = job()
    except GoldBlockedError as error:
        logger.warning("%s", error)
        result = error.verdict

    def summarize_table(name: str) -> DataFrame:
        version = tables[name].version()
        status = (
            "written"
            if version > versions_before[name]
            else "kept" if version else "absent"
        )
        table_exists = F.lit(version > 0)
        control_total = sum_or_zero(CONTROL_COLUMNS[name]).cast(EXACT_TOTAL)
        return (
            tables[name]
            .read(version)
            .agg(
                F.lit(name).alias("table_name"),
                F.lit(status).alias("status"),
                F.when(table_exists, F.count("*")).alias("row_count"),
                F.when(table_exists, control_total).alias("control_total"),
                F.lit(len(result.failed)).alias("failed_checks"),
            )
        )

    return reduce(DataFrame.union, map(summarize_table, tables))


def _run_quality_gate(
    warehouse: Warehouse, currencies: AllowedValues
) -> ValidationResult:
    """Run the Silver checks and store the report along with the last Silver version that passed.

    Rows unchanged since that version remain valid, provided the accepted currencies are the same.
    """
    silver_table = warehouse.stg_transactions
    metadata = warehouse.silver_checks.note()
    currency_fingerprint = _fingerprint(currencies)
    currencies_unchanged = metadata.get("currencies") == currency_fingerprint
    if (
        currencies_unchanged
        and (changes := silver_table.changes_after(metadata["passed"])) is not None
    ):
        budgets = warehouse.stg_budgets.read()
        checks_df = suites.check_silver(
            changes.added, budgets, currencies, sound=changes.kept
        )
    else:
        checks_df = check_stored_silver(warehouse, currencies)

    with temporarily_materialize(checks_df) as report_df:
        result = verdict(report_df)
        if result.passed:
            metadata = {
                "passed": silver_table.mark(),
                "currencies": currency_fingerprint,
            }
        warehouse.silver_checks.replace(report_df, **metadata)
    return result


def _fingerprint(allowed: AllowedValues) -> int | list[str]:
    if isinstance(allowed, DataFrame):
        return allowed.agg(F.bit_xor(F.xxhash64(allowed[0]))).first()[0] or 0
    return sorted(allowed)


def _write_valid_and_quarantined(
    df: DataFrame, suite: CheckSuite, valid_table: Table, quarantine_table: Table
) -> None:
    """Write valid rows to one table, and invalid rows with their failed checks to another."""
    checked_df = suite.with_failures(df)
    check_names = F.transform(
        "failed", lambda check: F.concat_ws(" ", check.column_name, check.check_name)
    )
    is_valid = F.size("failed") == 0
    run_concurrently(
        df.sparkSession,
        lambda: quarantine_table.replace(
            checked_df.filter(~is_valid).withColumn("failed_checks", check_names)
        ),
        lambda: valid_table.replace(checked_df.filter(is_valid)),
    )
