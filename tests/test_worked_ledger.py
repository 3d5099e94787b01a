"""End-to-end tests of a ten-row ledger from Bronze to the dashboard, using hand-calculated results."""

from datetime import date

import pytest

from ledgerlake.models import marts
from ledgerlake.models.staging import stage_budgets
from ledgerlake.models.subscriptions import subscriptions
from ledgerlake.reports import panels
from ledgerlake.schemas import LEDGER_FIELDS, MONTHLY_BURN
from tests.support import (
    create_bronze_budgets,
    collect_rows,
    create_silver_transactions,
    collect_sorted_rows,
    make_log_row,
    collect_sorted_strings,
)

TRANSACTIONS_CSV = """\
t1,2025-01-01,Work,1000,EUR,income,Salary
t2,2025-01-05,Flix,10.00,EUR,expense,Media
t3,2025-12-09,Shop,50,USD,expense,Food
t4,2026-01-01,Work,1200,EUR,income,Salary
t5,2026-01-05,Flix,10.00,EUR,expense,Media
t6,2026-03-05,Flix,10.10,EUR,expense,Media
t7,2026-03-07,Stall,1000,INR,expense,
t8,2026-04-05,Flix,30.00,EUR,expense,Media
t9,2026-04-06,Vet,40,EUR,expense,Pets"""
CORRECTION = make_log_row(
    "t3", loaded="2026-06-02", date="2026-01-09", amount="100", currency="USD"
)
TODAY = date(2026, 5, 15)


@pytest.fixture(scope="module")
def ledger(rates):
    rows = [
        make_log_row(**dict(zip(LEDGER_FIELDS, line.split(","))))
        for line in TRANSACTIONS_CSV.splitlines()
    ]
    return create_silver_transactions(rates, CORRECTION, *rows)


@pytest.fixture(scope="module")
def variance(spark, ledger):
    budgets_df = create_bronze_budgets(
        spark, ("Media", "10"), ("Food", "80"), ("Travel", "200")
    )
    return marts.budget_variance(marts.monthly_burn(ledger), stage_budgets(budgets_df))


def test_applies_correction_and_converts_amounts_to_eur(ledger):
    assert collect_sorted_strings(
        ledger.filter("currency <> 'EUR'"), "transaction_id", "date", "amount_eur"
    ) == [
        "t3 | 2026-01-09 | 92.6000",
        "t7 | 2026-03-07 | 11.0000",
    ]


def test_ytd_totals_reset_in_january(ledger):
    assert collect_sorted_strings(marts.monthly_burn(ledger), *MONTHLY_BURN.names) == [
        "2025-01 | Media | expense | 10.00 | 10.00",
        "2025-01 | Salary | income | 1000.00 | 1000.00",
        "2026-01 | Food | expense | 92.60 | 92.60",
        "2026-01 | Media | expense | 10.00 | 10.00",
        "2026-01 | Salary | income | 1200.00 | 1200.00",
        "2026-03 | Media | expense | 10.10 | 20.10",
        "2026-04 | Media | expense | 30.00 | 50.10",
        "2026-04 | Pets | expense | 40.00 | 40.00",
    ]


def test_cashflow_includes_uncategorised_rows_and_rolling_average_skips_missing_months(
    ledger,
):
    assert collect_sorted_strings(marts.income_vs_expense(ledger)) == [
        "2025-01 | 1000.00 | 10.00 | 990.00 | 990.00",
        "2026-01 | 1200.00 | 102.60 | 1097.40 | 1043.70",
        "2026-03 | 0.00 | 21.10 | -21.10 | 688.77",
        "2026-04 | 0.00 | 70.00 | -70.00 | 335.43",
    ]


def test_variance_omits_unused_budgets_and_is_null_without_budget(variance):
    assert collect_sorted_strings(variance) == [
        "2025-01 | Media | 10.00 | 10.00 | 0.00 | 0.00 | False",
        "2026-01 | Food | 92.60 | 80.00 | 12.60 | 15.75 | True",
        "2026-01 | Media | 10.00 | 10.00 | 0.00 | 0.00 | False",
        "2026-03 | Media | 10.10 | 10.00 | 0.10 | 1.00 | True",
        "2026-04 | Media | 30.00 | 10.00 | 20.00 | 200.00 | True",
        "2026-04 | Pets | 40.00 | None | None | None | None",
    ]


def test_subscription_report_includes_only_recurring_charges(ledger):
    report_df = panels.with_headings(panels.subscription_report(subscriptions(ledger)))
    assert report_df.columns[:3] == ["Merchant", "Monthly Cost (EUR)", "Months Seen"]
    assert collect_sorted_strings(report_df) == [
        "Flix | 10.05 | 3 | 2025-01-05 | 2026-03-05"
    ]


def test_ytd_summary_compares_same_months_of_prior_year(ledger):
    assert collect_sorted_strings(
        panels.ytd_summary(marts.income_vs_expense(ledger), TODAY)
    ) == [
        "1200.00 | 193.70 | 1006.30 | 990.00 | 16.30 | €1,200.00 | €193.70 | €1,006.30"
        " | +16.30 EUR vs same period last year"
    ]


@pytest.mark.parametrize("year, net", [(2025, "990.00"), (2027, "0.00")])
def test_ytd_delta_is_null_without_comparable_months(ledger, year, net):
    summary_df = panels.ytd_summary(marts.income_vs_expense(ledger), date(year, 2, 1))
    assert collect_sorted_strings(summary_df, "ytd_net", "prev_net", "delta_label") == [
        f"{net} | None | None"
    ]


def test_budget_report_falls_back_to_latest_month(variance):
    assert collect_rows(panels.budget_report(variance, TODAY)) == [
        ("2026-04", "Media", "Over budget", "Actual", 30),
        ("2026-04", "Pets", "Within budget", "Actual", 40),
        ("2026-04", "Media", "Over budget", "Budget", 10),
        ("2026-04", "Pets", "Within budget", "Budget", None),
    ]


def test_budget_report_filters_by_selected_month(variance):
    report_df = panels.budget_report(variance, TODAY, month="2025-01")
    assert (
        collect_sorted_rows(report_df, "year_month", "category")
        == [("2025-01", "Media")] * 2
    )


def test_budget_months_defaults_to_current_month_if_it_has_spending(variance):
    assert collect_rows(panels.budget_months(variance, date(2026, 1, 20))) == [
        ("2026-04", 1, False, "Media"),
        ("2026-03", 2, False, "Media"),
        ("2026-01", 3, True, "Food"),
        ("2025-01", 4, False, None),
    ]


def test_series_are_sorted_by_month(ledger):
    months = ["2025-01", "2026-01", "2026-03", "2026-04"]
    cashflow_df = panels.cashflow_series(marts.income_vs_expense(ledger))
    assert collect_rows(cashflow_df, "metric", "year_month") == [
        (metric, month) for metric in ("Income", "Expense", "Net") for month in months
    ]
    expenses_df = panels.expense_series(marts.monthly_burn(ledger))
    assert collect_rows(expenses_df) == collect_sorted_rows(expenses_df)
