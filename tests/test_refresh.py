"""Tests for full and incremental refreshes of Silver and Gold, including failure recovery."""

from contextlib import suppress
from unittest.mock import patch

import pytest

from ledgerlake.models import marts
from ledgerlake.models.staging import stage_transactions
from ledgerlake.models.subscriptions import subscriptions
from ledgerlake.plans import refresh
from ledgerlake.plans.compaction import compact_log
from ledgerlake.plans.incremental import (
    merge_new_loads,
    update_cashflow,
    update_monthly_burn,
    update_subscriptions,
)
from ledgerlake.quality import suites
from ledgerlake.quality.checks import verdict
from ledgerlake.schemas import MONTHLY_BURN
from ledgerlake.storage.tables import OPEN_COST_BYTES
from ledgerlake.storage.warehouse import Warehouse
from tests.support import (
    create_bronze_budgets,
    create_bronze_transactions,
    collect_sorted_rows,
    make_log_row,
    inject_failure,
)

GOLD_TABLES = (
    "monthly_burn",
    "income_vs_expense",
    "budget_variance",
    "subscription_tracker",
)


def load(warehouse, *rows):
    warehouse.bronze_transactions.append(
        create_bronze_transactions(warehouse.spark, *rows)
    )


def collect_gold_tables(warehouse):
    return {
        name: collect_sorted_rows(getattr(warehouse, name).read())
        for name in GOLD_TABLES
    }


def run_incremental_refresh(warehouse, rates):
    merge_new_loads(warehouse, rates)
    update_monthly_burn(warehouse.stg_transactions, warehouse.monthly_burn)
    update_cashflow(warehouse.stg_transactions, warehouse.income_vs_expense)
    update_subscriptions(warehouse.stg_transactions, warehouse.subscription_tracker)


def assert_matches_full_refresh(warehouse, rates):
    ledger_df = stage_transactions(warehouse.bronze_transactions.read(), rates)
    assert collect_sorted_rows(
        warehouse.stg_transactions.read(bookkeeping=True)
    ) == collect_sorted_rows(ledger_df)
    expected_burn = collect_sorted_rows(
        marts.monthly_burn(ledger_df), *MONTHLY_BURN.names
    )
    assert collect_sorted_rows(warehouse.monthly_burn.read()) == expected_burn
    assert collect_sorted_rows(
        warehouse.income_vs_expense.read()
    ) == collect_sorted_rows(marts.income_vs_expense(ledger_df))
    assert collect_sorted_rows(
        warehouse.subscription_tracker.read()
    ) == collect_sorted_rows(subscriptions(ledger_df))


@pytest.fixture
def loaded(spark, warehouse):
    load(
        warehouse,
        *(make_log_row(f"m{month}", date=f"2026-{month}-1") for month in (1, 2, 3)),
    )
    warehouse.bronze_budgets.replace(create_bronze_budgets(spark, ("Food", "5")))
    return warehouse


def test_failed_check_blocks_gold_update_until_row_is_corrected(loaded, rates):
    refresh.refresh(loaded, rates)
    published_gold = collect_gold_tables(loaded)
    assert (
        all(published_gold.values())
        and verdict(refresh.check_stored_gold(loaded)).passed
    )
    assert collect_sorted_rows(loaded.fx_rates.read()) == collect_sorted_rows(rates)

    load(loaded, make_log_row("new", amount="-1"))
    with pytest.raises(
        refresh.GoldBlockedError, match="stg_transactions.amount positive"
    ):
        refresh.refresh(loaded, rates)
    assert (loaded.stg_transactions.read().count(), collect_gold_tables(loaded)) == (
        4,
        published_gold,
    )
    assert (
        collect_sorted_rows(loaded.silver_checks.read(), "passed")
        == [(False,)] * 2 + [(True,)] * 17
    )

    load(loaded, make_log_row("new", loaded="2026-06-02", amount="1"))
    refresh.refresh(loaded, rates)
    assert collect_sorted_rows(loaded.monthly_burn.read(), "total_eur") == [
        (10,),
        (10,),
        (11,),
    ]


def test_rerun_completes_refresh_after_partial_gold_write(loaded, rates):
    with inject_failure(loaded.budget_variance, "replace"):
        refresh.refresh(loaded, rates)
    refresh.refresh(loaded, rates)
    assert [len(rows) for rows in collect_gold_tables(loaded).values()] == [3, 3, 3, 1]


def test_quarantine_records_failed_checks_and_keeps_silver_valid(spark, loaded, rates):
    load(
        loaded,
        make_log_row("m1", loaded="2026-06-02", currency="GBP"),
        make_log_row(" m2"),
    )
    loaded.bronze_budgets.replace(
        create_bronze_budgets(spark, ("Food", "5"), ("Pets", "0"))
    )
    refresh.refresh_with_quarantine(loaded, rates)

    assert collect_sorted_rows(
        loaded.quarantined_transactions.read(), "transaction_id", "failed_checks"
    ) == [
        ("m1", ["amount_eur not_null", "currency accepted_values"]),
        ("m2", ["transaction_id unique"]),
        ("m2", ["transaction_id unique"]),
    ]
    assert collect_sorted_rows(loaded.quarantined_budgets.read(), "category") == [
        ("Pets",)
    ]
    assert verdict(refresh.check_stored_silver(loaded)).passed
    assert collect_sorted_rows(loaded.budget_variance.read(), "year_month") == [
        ("2026-03",)
    ]


@pytest.mark.parametrize("fold_every", [2, 20])
def test_incremental_merges_match_full_refresh(loaded, rates, fold_every):
    loaded.stg_transactions.least_fold_bytes = fold_every * OPEN_COST_BYTES
    refresh.refresh(loaded, rates)
    moved_and_new_rows = [
        make_log_row("m1", "2026-06-02", date="2026-3-9"),
        make_log_row("x", "2026-06-02", date=""),
    ]
    blank_and_invalid_rows = [
        make_log_row("m2", "2026-06-03", category=""),
        make_log_row("x", "2026-06-03", amount="?"),
    ]
    stale_and_tied_rows = [
        make_log_row("m1", "2026-05-01"),
        make_log_row("m3", amount="9"),
        make_log_row("m3", amount="1"),
    ]
    for rows in (moved_and_new_rows, blank_and_invalid_rows, stale_and_tied_rows):
        load(loaded, *rows)
        run_incremental_refresh(loaded, rates)
        assert_matches_full_refresh(loaded, rates)


def test_incremental_refresh_enforces_quality_gate_and_matches_full_refresh(
    loaded, rates
):
    refresh.refresh(loaded, rates)
    load(
        loaded,
        make_log_row("m1", "2026-06-02", amount="tbd"),
        make_log_row("m4", date="2026-4-1"),
    )
    with pytest.raises(refresh.GoldBlockedError):
        refresh.refresh(loaded, rates, incremental=True)
    load(loaded, make_log_row("m1", "2026-06-03", amount="7"))
    refresh.refresh(loaded, rates, incremental=True)

    assert loaded.stg_transactions.changes_since(1).added.count() == 2
    published_gold = collect_gold_tables(loaded)
    refresh.refresh(loaded, rates)
    assert published_gold == collect_gold_tables(loaded)


@pytest.mark.parametrize("huge", [False, True])
def test_incremental_quality_gate_checks_new_rows_and_reports_on_full_table(
    request, loaded, rates, huge
):
    def load_and_check(*rows):
        load(loaded, *rows)
        with patch.object(
            suites, "check_silver", wraps=suites.check_silver
        ) as check_silver_spy:
            with suppress(refresh.GoldBlockedError):
                refresh.refresh(loaded, rates, incremental=True)
        report_df = loaded.silver_checks.read()
        assert collect_sorted_rows(report_df) == collect_sorted_rows(
            refresh.check_stored_silver(loaded)
        )
        failed_checks = [check.check_name for check in verdict(report_df).failed]
        return check_silver_spy.call_args.args[0].count(), failed_checks

    if huge:
        request.getfixturevalue("as_if_huge")
    refresh.refresh(loaded, rates)
    assert load_and_check(make_log_row("bad", type="gift")) == (1, ["accepted_values"])
    assert load_and_check(make_log_row(" m2")) == (2, ["unique", "accepted_values"])
    assert load_and_check(make_log_row("bad", "2026-06-02")) == (2, ["unique"])


def test_valid_rows_are_rechecked_when_fewer_currencies_are_accepted(loaded, rates):
    refresh.refresh(loaded, rates)
    with pytest.raises(
        refresh.GoldBlockedError, match="currency accepted_values: 3 failures"
    ):
        refresh.refresh(loaded, rates, ["USD"], incremental=True)


@pytest.mark.parametrize("incremental", [False, True])
def test_refresh_detects_recreated_silver_table(spark, loaded, rates, incremental):
    refresh.refresh(loaded, rates)
    loaded.stg_transactions = Warehouse.temporary(spark).stg_transactions
    load(
        loaded,
        make_log_row("m1", "2026-06-02", amount="7"),
        make_log_row("bad", amount="-1"),
    )
    with pytest.raises(refresh.GoldBlockedError):
        refresh.refresh(loaded, rates, incremental=incremental)
    load(loaded, make_log_row("bad", "2026-06-02", merchant="Kiosk"))
    refresh.refresh(loaded, rates, incremental=incremental)
    assert_matches_full_refresh(loaded, rates)


def test_subscriptions_are_recomputed_only_for_merchants_with_changed_charges(
    spark, loaded, rates
):
    def make_monthly_charges(merchant, *months):
        return (
            make_log_row(f"{merchant}{n}", merchant=merchant, date=f"2026-{n}-1")
            for n in months
        )

    load(
        loaded,
        *make_monthly_charges("Gym", 1, 2),
        *make_monthly_charges("News", 1, 2, 3),
    )
    run_incremental_refresh(loaded, rates)
    load(
        loaded,
        make_log_row("m1", "2026-06-02", type="income"),
        *make_monthly_charges("Gym", 3),
        *make_monthly_charges("News", 3),
    )
    run_incremental_refresh(loaded, rates)
    upserted_df = spark.read.parquet(
        f"{loaded.subscription_tracker.location}/0000000002-upsert"
    )
    assert collect_sorted_rows(upserted_df, "merchant", "_deleted") == [
        ("Gym", False),
        ("Shop", True),
    ]
    assert_matches_full_refresh(loaded, rates)


def test_fx_rate_change_updates_previously_merged_rows(loaded, rates):
    run_incremental_refresh(loaded, rates)
    updated_rates = rates.withColumn("rate_to_eur", rates["rate_to_eur"] * 2)
    run_incremental_refresh(loaded, updated_rates)
    assert_matches_full_refresh(loaded, updated_rates)


def test_merge_writes_only_new_batch_and_is_idempotent(loaded, rates):
    run_incremental_refresh(loaded, rates)
    load(loaded, make_log_row("m1", "2026-06-02", amount="7"))
    for _ in range(2):
        run_incremental_refresh(loaded, rates)
    silver = loaded.stg_transactions
    assert (silver.version(), loaded.monthly_burn.version()) == (2, 2)
    assert collect_sorted_rows(silver.changes_since(1).added, "transaction_id") == [
        ("m1",)
    ]


def test_monthly_burn_upserts_only_affected_years_and_categories(spark, loaded, rates):
    load(
        loaded,
        make_log_row("last year", date="2025-12-31"),
        make_log_row("rent", category="Rent"),
    )
    run_incremental_refresh(loaded, rates)
    load(loaded, make_log_row("m2", "2026-06-02", date="2026-4-1"))
    run_incremental_refresh(loaded, rates)
    upserted_df = spark.read.parquet(
        f"{loaded.monthly_burn.location}/0000000002-upsert"
    )
    assert collect_sorted_rows(upserted_df, "year_month", "category", "_deleted") == [
        (f"2026-0{month}", "Food", month == 2) for month in (1, 2, 3, 4)
    ]
    assert_matches_full_refresh(loaded, rates)


def test_monthly_burn_catches_up_after_failed_upsert(loaded, rates):
    run_incremental_refresh(loaded, rates)
    load(loaded, make_log_row("m1", "2026-06-02", amount="7"))
    with inject_failure(loaded.monthly_burn, "upsert"):
        run_incremental_refresh(loaded, rates)
    load(loaded, make_log_row("m1", "2026-06-03", amount="8", type="income"))
    run_incremental_refresh(loaded, rates)
    assert_matches_full_refresh(loaded, rates)


def test_compaction_preserves_silver_and_is_idempotent(spark, rates):
    amounts = ["1", "1", "2", "2", "1", "1", "1"]
    rows = [
        make_log_row("a", f"2026-06-0{day}", amount=amount)
        for day, amount in enumerate(amounts, 1)
    ]
    log_df = create_bronze_transactions(spark, *rows, *rows, make_log_row(" "))
    compacted_log, recompacted_log = (
        Warehouse.temporary(spark).bronze_transactions for _ in range(2)
    )

    assert compact_log(log_df, compacted_log) == (15, 4)
    assert compact_log(compacted_log.read(), recompacted_log) == (4, 4)
    assert collect_sorted_rows(
        stage_transactions(recompacted_log.read(), rates)
    ) == collect_sorted_rows(stage_transactions(log_df, rates))
    with pytest.raises(FileExistsError):
        compact_log(log_df, compacted_log)
