"""Test staging, subscription and data quality rules not covered by the example ledger."""

from decimal import Decimal

import pytest

from ledgerlake.ingestion.validation import validate
from ledgerlake.models import queries
from ledgerlake.models.staging import stage_budgets
from ledgerlake.models.subscriptions import RecurrenceRule, subscriptions
from ledgerlake.quality.checks import verdict
from ledgerlake.quality.suites import check_silver, transaction_suite
from ledgerlake.schemas import STG_TRANSACTIONS
from ledgerlake.sources.rates import InvalidRatesError, listed_currencies, read_rates
from tests.support import (
    create_bronze_budgets,
    create_silver_transactions,
    create_bronze_transactions,
    collect_sorted_rows,
    make_log_row,
    collect_sorted_strings,
)


def make_monthly_charges(merchant: str, *amounts: str) -> list[dict]:
    return [
        make_log_row(
            f"{merchant}{month}",
            merchant=merchant,
            date=f"2026-{month}-1",
            amount=amount,
        )
        for month, amount in enumerate(amounts, start=1)
    ]


def test_deduplication_keeps_latest_version_even_if_invalid(rates):
    ledger_df = create_silver_transactions(
        rates, make_log_row("a"), make_log_row("a", loaded="2026-06-02", amount="tbd")
    )
    assert collect_sorted_rows(ledger_df, "transaction_id", "amount") == [("a", None)]


def test_deduplication_breaks_ties_by_greatest_raw_string(rates):
    ledger_df = create_silver_transactions(
        rates,
        make_log_row("a", amount="10"),
        make_log_row("a", amount="9"),
        make_log_row("a", amount=None),
    )
    assert collect_sorted_rows(ledger_df, "amount") == [(9,)]


@pytest.mark.parametrize("column", STG_TRANSACTIONS.names)
def test_column_pruning_does_not_change_staged_values(spark, awkward_tables, column):
    pruned_df = queries.read_silver_ledger(spark, awkward_tables, "_raw_id", column)
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        queries.read_silver_ledger(spark, awkward_tables), "_raw_id", column
    )


def test_blank_ids_are_dropped_and_padded_ids_are_not_deduplicated(rates):
    ledger_df = create_silver_transactions(
        rates,
        make_log_row(None),
        make_log_row("  "),
        make_log_row("a"),
        make_log_row(" a"),
    )
    assert collect_sorted_rows(ledger_df, "transaction_id") == [("a",), ("a",)]


def test_subscription_detection_applies_amount_tolerance_and_min_months(rates):
    ledger_df = create_silver_transactions(
        rates,
        *make_monthly_charges("twice", "10", "10"),
        *make_monthly_charges("two prices", "10", "10", "20", "20"),
        *make_monthly_charges("on the edges", "98", "100", "102"),
        *make_monthly_charges("past an edge", "97.99", "100", "102"),
        *(
            make_log_row(f"same month {day}", merchant="daily", date=f"2026-1-{day}")
            for day in (1, 2, 3)
        ),
    )
    assert collect_sorted_rows(subscriptions(ledger_df), "merchant") == [
        ("on the edges",)
    ]
    lenient_df = subscriptions(
        ledger_df, rule=RecurrenceRule(Decimal("0.03"), min_months=2)
    )
    assert collect_sorted_rows(lenient_df, "merchant") == [
        ("on the edges",),
        ("past an edge",),
        ("twice",),
    ]


def test_subscription_cost_is_double_precision_median(rates):
    ledger_df = create_silver_transactions(
        rates, *make_monthly_charges("m", "10.00", "10.00", "10.01", "10.01")
    )
    assert (10.00 + 10.01) / 2 < 10.005
    assert collect_sorted_strings(
        subscriptions(ledger_df), "estimated_monthly_cost_eur"
    ) == ["10.00"]


def test_valid_rows_pass_all_quality_checks(spark, rates):
    ledger_df = create_silver_transactions(
        rates, make_log_row("a", merchant="", category=None)
    )
    summary = verdict(
        check_silver(
            ledger_df, stage_budgets(create_bronze_budgets(spark, ("Food", "1")))
        )
    )
    assert (summary.passed, summary.checks) == (True, 19)


def test_each_check_type_detects_violations_and_nulls_fail_only_not_null(spark, rates):
    ledger_df = create_silver_transactions(
        rates,
        make_log_row("a", currency="GBP"),
        make_log_row(" a", type=None),
        make_log_row("a "),
    )
    budgets_df = stage_budgets(
        create_bronze_budgets(spark, ("Food", ""), ("Pets", "0"))
    )
    assert list(verdict(check_silver(ledger_df, budgets_df)).failed) == [
        ("stg_budgets", "monthly_budget_eur", "not_null", 1),
        ("stg_budgets", "monthly_budget_eur", "positive", 1),
        ("stg_transactions", "amount_eur", "not_null", 1),
        ("stg_transactions", "currency", "accepted_values", 1),
        ("stg_transactions", "transaction_id", "unique", 1),
        ("stg_transactions", "type", "not_null", 1),
    ]


def test_default_rates_cover_default_currencies(rates):
    assert collect_sorted_rows(listed_currencies(rates)) == [
        ("EUR",),
        ("INR",),
        ("USD",),
    ]


def test_currency_validation_and_checks_support_large_rates_table(spark):
    rates_df = spark.range(5000).selectExpr(
        "'C' || id AS currency", "1.0 AS rate_to_eur"
    )
    currencies_df = listed_currencies(rates_df)
    rows = [
        make_log_row(str(currency), currency=currency)
        for currency in ("c4999", "C5000", None)
    ]
    assert collect_sorted_rows(
        validate(create_bronze_transactions(spark, *rows), currencies_df),
        "transaction_id",
        "reason",
    ) == [
        ("C5000", "invalid_currency"),
        ("None", "invalid_currency"),
        ("c4999", None),
    ]
    failures_df = transaction_suite(currencies_df).failures(
        create_silver_transactions(rates_df, *rows), "transaction_id"
    )
    assert collect_sorted_rows(
        failures_df.filter("column_name = 'currency'"), "row_key", "check_name"
    ) == [
        ("C5000", "accepted_values"),
        ("None", "not_null"),
    ]


@pytest.mark.parametrize(
    "line, complaint",
    [
        (",1.1", "no currency"),
        ("EUR,1.1", "more than once"),
        ("USD,0", "not above 0"),
        ("USD,", "missing"),
        ("USD,about one", "missing"),
    ],
)
def test_rejects_invalid_rates_file(spark, tmp_path, line, complaint):
    path = tmp_path / "rates.csv"
    path.write_text(f"currency,rate_to_eur\nEUR,1\n{line}\n")
    with pytest.raises(InvalidRatesError, match=complaint):
        read_rates(spark, str(path))
