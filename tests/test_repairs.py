"""Tests for load rollback and quarantine replay, including failure recovery."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.ingestion.validation import validate
from ledgerlake.plans.compaction import compact_warehouse
from ledgerlake.plans.loading import store_validated
from ledgerlake.plans.refresh import GoldBlockedError, refresh, refresh_with_quarantine
from ledgerlake.plans.replay import replay_outcomes, replay_quarantine
from ledgerlake.plans.rollback import LoadRange, roll_back, rollback_effects
from ledgerlake.schemas import FX_RATES
from ledgerlake.sources.rates import listed_currencies
from ledgerlake.storage.warehouse import Warehouse
from tests.support import (
    create_df,
    create_bronze_transactions,
    collect_sorted_rows,
    make_log_row,
    inject_failure,
    collect_sorted_strings,
    utc,
)

BAD_LOADS = LoadRange("csv_upload", utc("2026-06-10"), utc("2026-06-20"))


def collect_silver_rows(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.stg_transactions.read(), "transaction_id", "amount_eur"
    )


def test_rollback_restores_previous_versions_and_persists_across_rebuilds(
    spark, warehouse, rates
):
    rows = [
        make_log_row("reverted", "2026-06-09T23:59:59", amount="1"),
        make_log_row("reverted", "2026-06-10", amount="100"),
        *[make_log_row("removed", "2026-06-19T23:59:59", amount="200")] * 2,
        make_log_row("kept", "2026-06-15", amount="300"),
        make_log_row("kept", "2026-06-20", amount="2"),
        make_log_row("other source", "2026-06-15", amount="4", _source="google_sheets"),
    ]
    warehouse.bronze_transactions.append(create_bronze_transactions(spark, *rows))
    refresh(warehouse, rates)
    with inject_failure(warehouse.stg_transactions, "upsert"):
        roll_back(warehouse, BAD_LOADS, rates)
    roll_back(warehouse, BAD_LOADS, rates)

    effects_df = rollback_effects(warehouse, BAD_LOADS, version_before=1)
    assert collect_sorted_rows(
        effects_df, "action", "withdrawn_rows", "old_amount_eur", "amount_eur"
    ) == [
        ("kept", 1, 2, 2),
        ("removed", 2, 200, None),
        ("reverted", 1, 100, 1),
    ]
    assert collect_sorted_rows(warehouse.monthly_burn.read(), "total_eur") == [(7,)]
    assert collect_sorted_rows(warehouse.income_vs_expense.read(), "net_eur") == [(-7,)]
    assert warehouse.bronze_transactions.read().count() == len(rows)

    expected_rows = collect_silver_rows(warehouse)
    compacted_warehouse = Warehouse.temporary(spark)
    compact_warehouse(warehouse, compacted_warehouse)
    refresh_with_quarantine(warehouse, rates)
    refresh(compacted_warehouse, rates)
    assert (
        collect_silver_rows(warehouse)
        == collect_silver_rows(compacted_warehouse)
        == expected_rows
    )


def test_rollback_to_invalid_version_leaves_gold_unchanged(spark, warehouse, rates):
    log_df = create_bronze_transactions(
        spark, make_log_row("a", amount="-5"), make_log_row("a", "2026-06-15")
    )
    warehouse.bronze_transactions.append(log_df)
    refresh(warehouse, rates)
    with pytest.raises(GoldBlockedError):
        roll_back(warehouse, BAD_LOADS, rates)
    assert collect_silver_rows(warehouse) == [("a", -5)]
    assert collect_sorted_rows(warehouse.monthly_burn.read(), "total_eur") == [(10,)]


def test_replay_recovers_rows_with_original_load_time_and_keeps_invalid_rows_quarantined(
    spark, warehouse, rates
):
    def load(*rows: dict) -> None:
        lineage_columns = {"_file_path": F.lit(None), "_row_number": F.lit(2)}
        store_validated(
            validate(
                create_bronze_transactions(spark, *rows).withColumns(lineage_columns)
            ),
            warehouse,
        )

    load(
        make_log_row(" new ", currency="gbp"),
        make_log_row("corrected", currency="GBP"),
        make_log_row("corrected", "2026-06-02", amount="7"),
        make_log_row("doubly bad", currency="GBP", date="soon"),
    )
    extended_rates = rates.union(create_df(spark, [("GBP", Decimal("1.2"))], FX_RATES))
    with inject_failure(warehouse.replayed_rows, "replace"):
        replay_quarantine(warehouse, extended_rates, listed_currencies(extended_rates))
    revalidated_df = replay_quarantine(
        warehouse, extended_rates, listed_currencies(extended_rates)
    )

    outcomes_df = replay_outcomes(revalidated_df, warehouse)
    assert collect_sorted_rows(
        outcomes_df, "outcome", "reason", "transaction_id", "currency", "amount_eur"
    ) == [
        ("current", None, "new", "GBP", 12),
        ("rejected", "invalid_date", None, None, None),
        ("superseded", None, "corrected", "GBP", 12),
    ]
    assert collect_silver_rows(warehouse) == [("corrected", 7), ("new", 12)]
    assert collect_sorted_rows(warehouse.fx_rates.read()) == collect_sorted_rows(
        extended_rates
    )
    load(make_log_row("later", amount="tbd"))
    assert collect_sorted_strings(
        warehouse.open_rejections(), "transaction_id", "reason"
    ) == [
        "doubly bad | invalid_date",
        "later | invalid_amount",
    ]
