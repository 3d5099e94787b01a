"""Tests for ledger analytics queries, using hand-calculated results for boundary cases."""

from itertools import count

from ledgerlake.analytics import queries as analytics
from ledgerlake.models import queries as models
from tests.support import collect_sorted_rows, make_log_row, collect_sorted_strings, utc

IDS = map(str, count())


def spent(day: str | None, amount: str, **fields: str | None) -> dict:
    return make_log_row(next(IDS), date=day, amount=amount, **fields)


def make_income(day: str | None, amount: str, **fields: str | None) -> dict:
    return spent(day, amount, type="income", **fields)


def make_transfer_legs(
    source: str, target: str, amount: str, received: str = "2026-01-30"
) -> list[dict]:
    return [
        spent(
            "2026-01-30", amount, account=source, category="Transfer Out", notes="ref"
        ),
        make_income(
            received, amount, account=target, category="Transfer In", notes="ref"
        ),
    ]


def test_subscription_charges(run_on):
    in_band_rows = [
        spent(f"2026-{month}-1", amount)
        for month, amount in enumerate(["98", "100", "102"], 1)
    ]
    out_of_band_rows = (
        spent(None, "97.99"),
        spent("2026-4-1", "102.01"),
        spent("2026-5-1", "tbd"),
    )
    other_merchant_rows = [
        spent(f"2026-{month}-1", "5", merchant="shop") for month in (1, 2, 2)
    ]
    charges_df = run_on(
        models.subscription_charges,
        *in_band_rows,
        *out_of_band_rows,
        *other_merchant_rows,
    )
    assert collect_sorted_strings(
        charges_df, "amount_eur", "merchant", "median_eur", "in_band"
    ) == [
        "97.9900 | Shop | 100.0 | False",
        "98.0000 | Shop | 100.0 | True",
        "100.0000 | Shop | 100.0 | True",
        "102.0000 | Shop | 100.0 | True",
        "102.0100 | Shop | 100.0 | False",
    ]


def test_currency_totals(run_on):
    totals_df = run_on(
        analytics.currency_totals,
        *(
            spent("2026-1-5", "0.01", currency=currency)
            for currency in ("USD", " usd", "Usd")
        ),
        spent("2026-1-5", "tbd", currency="USD"),
        spent(None, "5", currency="GBP"),
    )
    assert collect_sorted_strings(totals_df) == [
        "None | GBP | expense | 1 | 1 | None | 5.00 | None",
        "2026-01 | USD | expense | 4 | 1 | 0.500000 | 0.03 | 0.02",
    ]


def test_fx_restatement(run_on):
    restated_df = run_on(
        analytics.fx_restatement,
        spent("2026-1-5", "100", currency="USD"),
        make_income("2026-1-5", "1005", currency="INR"),
        spent("2026-1-5", "5", currency="GBP"),
        spent(None, "5"),
    )
    assert collect_sorted_strings(restated_df) == [
        "2026-01 | INR | income | 1 | 0.00 | 11.06 | 11.06",
        "2026-01 | USD | expense | 1 | 50.00 | 92.60 | 42.60",
    ]


def test_budget_history_variance(run_on):
    february = utc("2026-02-01")
    march = utc("2026-03-31T23:59:59")
    budget_rows = [
        (2, february, "Food", "99"),
        (3, february, "\tFood ", "10"),
        (4, february, "Food", "0"),
        (2, march, "food", "50"),
    ]
    expenses = [spent(f"2026-{month}-5", "10") for month in (1, 2, 3)]
    assert collect_sorted_rows(
        run_on(analytics.budget_history_variance, *expenses, sheet_budgets=budget_rows)
    ) == [
        ("2026-01", "Food", 10, None, None, None, None),
        ("2026-02", "Food", 10, february, 10, 0, False),
        ("2026-03", "Food", 10, march, None, None, None),
    ]


def test_budget_breach_day(run_on):
    breaches_df = run_on(
        analytics.budget_breach_day,
        spent("2026-1-3", "20"),
        spent("2026-1-9", "0.01", currency="USD"),
        spent("2026-1-31", "5"),
        spent("2026-2-1", "20"),
        spent("2026-2-2", "99", category="food"),
        bronze_budgets=[("Food", amount, utc("2026-06-01")) for amount in ("1", "20")],
    )
    assert collect_sorted_strings(breaches_df) == [
        "2026-01 | Food | 20.00 | 2026-01-09 | 20.01 | 25.01"
    ]


def test_category_year_over_year(run_on):
    amounts = {
        "2023-3-1": "0",
        "2024-3-31": "200",
        "2025-2-28": "7",
        "2025-3-1": "199.99",
    }
    yoy_df = run_on(
        analytics.category_year_over_year, *map(spent, amounts, amounts.values())
    )
    assert collect_sorted_strings(
        yoy_df, "year_month", "prior_eur", "change_eur", "change_pct"
    ) == [
        "2023-03 | None | None | None",
        "2024-03 | 0.00 | 200.00 | None",
        "2025-02 | None | None | None",
        "2025-03 | 200.00 | -0.01 | -0.01",
    ]


def test_spend_rollup(run_on):
    rollup_df = run_on(
        analytics.spend_rollup,
        spent("2025-3-31", "0.01", currency="USD"),
        spent("2025-4-1", "0.01", currency="USD", category=""),
        spent("2025-4-1", "0", merchant="Other"),
    )
    assert collect_sorted_strings(rollup_df.filter("period NOT LIKE '2025-0_'")) == [
        "2025 | False | None | 1 | 1 | 0.01",
        "2025 | False | Food | 1 | 1 | 0.01",
        "2025 | True | None | 2 | 1 | 0.01",
        "2025-Q1 | False | Food | 1 | 1 | 0.01",
        "2025-Q1 | True | None | 1 | 1 | 0.01",
        "2025-Q2 | False | None | 1 | 1 | 0.01",
        "2025-Q2 | True | None | 1 | 1 | 0.01",
        "all | False | None | 1 | 1 | 0.01",
        "all | False | Food | 1 | 1 | 0.01",
        "all | True | None | 2 | 1 | 0.01",
    ]
    monthly_df = rollup_df.filter("period LIKE '2025-0_'")
    assert collect_sorted_strings(monthly_df, "period") == [
        "2025-03",
        "2025-03",
        "2025-04",
        "2025-04",
    ]


def test_spend_rollup_counts_distinct_merchants_per_group(run_on):
    rollup_df = run_on(
        analytics.spend_rollup,
        spent("2024-2-1", "1", merchant="A"),
        spent("2025-1-1", "2", merchant="A"),
        spent("2025-3-1", "3", merchant="A"),
        spent("2025-3-2", "4", merchant="A", category=""),
        spent("2025-3-3", "5", merchant=""),
        spent("2025-3-4", "6", merchant=None, category="Pets"),
    )
    groups_df = rollup_df.filter("period IN ('2025-03', '2025-Q1', 'all')")
    assert collect_sorted_strings(
        groups_df, "period", "all_categories", "category", "charges", "merchants"
    ) == [
        "2025-03 | False | None | 1 | 1",
        "2025-03 | False | Food | 2 | 2",
        "2025-03 | False | Pets | 1 | 0",
        "2025-03 | True | None | 4 | 2",
        "2025-Q1 | False | None | 1 | 1",
        "2025-Q1 | False | Food | 3 | 2",
        "2025-Q1 | False | Pets | 1 | 0",
        "2025-Q1 | True | None | 5 | 2",
        "all | False | None | 1 | 1",
        "all | False | Food | 4 | 2",
        "all | False | Pets | 1 | 0",
        "all | True | None | 6 | 2",
    ]


def test_top_merchants(run_on):
    tied_rows = [
        spent("2026-1-5", "5", merchant=name) for name in ["", *"abcdefghZ", "é"]
    ]
    ranked_df = run_on(
        analytics.top_merchants, *tied_rows, spent("2026-12-31", "45", merchant="z")
    )
    assert collect_sorted_rows(ranked_df, "position", "merchant", "share") == [
        (1, "z", 0.45),
        *((rank, name, 0.05) for rank, name in enumerate(["", *"Zabcdefg"], 2)),
    ]


def test_account_cashflow(run_on):
    cashflow_df = run_on(
        analytics.account_cashflow,
        make_income("2025-11-1", "100"),
        spent("2025-12-1", "100.01"),
        spent("2026-3-1", "9", type="gift"),
        make_income("2026-4-1", "10"),
        spent("2026-4-1", "1", account="main"),
        spent("2026-4-1", "1", account=" "),
    )
    assert collect_sorted_strings(cashflow_df) == [
        "Main | 2025-11 | 100.00 | 0.00 | 100.00 | 100.00",
        "Main | 2025-12 | 0.00 | 100.01 | -100.01 | -0.01",
        "Main | 2026-03 | 0.00 | 0.00 | 0.00 | 0.00",
        "Main | 2026-04 | 10.00 | 0.00 | 10.00 | -30.00",
        "main | 2026-04 | 0.00 | 1.00 | -1.00 | -1.00",
    ]


def test_account_daily_balance(run_on):
    transactions = (
        spent("2026-1-1", "7"),
        spent("2026-1-30", "2"),
        make_income("2026-1-30", "10"),
    )
    balances_df = run_on(
        analytics.account_daily_balance, *transactions, make_income("2026-1-31", "1")
    )
    assert collect_sorted_strings(balances_df) == [
        "Main | 2026-01-01 | -7.0000 | -7.0000 | 7.0000",
        "Main | 2026-01-30 | 8.0000 | 1.0000 | 9.0000",
        "Main | 2026-01-31 | 1.0000 | 2.0000 | 2.0000",
    ]


def test_account_ytd_summary(run_on):
    summary_df = run_on(
        analytics.account_ytd_summary,
        make_income("2026-1-1", "100"),
        spent("2026-12-31", "30"),
        make_income("2025-12-31", "20"),
        make_income("2025-2-1", "999"),
        spent("2026-2-1", "5", account="New"),
        spent("2025-1-1", "5", account="Old"),
    )
    assert collect_sorted_rows(summary_df) == [
        ("Main", 100, 30, 70, 20, 50),
        ("New", 0, 5, -5, None, None),
        ("Old", 0, 0, 0, None, None),
    ]


def test_account_subscriptions(run_on):
    subscriptions_df = run_on(
        analytics.account_subscriptions,
        *map(
            spent,
            ["2025-1-31", "2025-2-1", "2026-1-1", "2026-2-1"],
            ["49", "50", "50", "51.01"],
        ),
        *(
            spent(day, "9", account="Twice")
            for day in ("2026-1-1", "2026-1-31", "2026-2-1", None)
        ),
    )
    assert collect_sorted_strings(subscriptions_df) == [
        "Main | Shop | 50.00 | 2025-01-31 | 2026-01-01 | 3"
    ]


def test_cashflow_without_transfers(run_on):
    cashflow_df = run_on(
        analytics.cashflow_without_transfers,
        spent("2026-1-5", "1"),
        *make_transfer_legs("A", "B", "100", received="2026-02-02"),
        *make_transfer_legs("A", "B", "20", received="2026-02-03"),
        *make_transfer_legs("A", "A", "300"),
    )
    assert collect_sorted_strings(cashflow_df) == [
        "2026-01 | 300.00 | 321.00 | -21.00 | -21.00",
        "2026-02 | 20.00 | 0.00 | 20.00 | -0.50",
    ]


def test_linked_account_groups(run_on):
    groups_df = run_on(
        analytics.linked_account_groups,
        *make_transfer_legs("a", "b", "1"),
        *make_transfer_legs("Z", "b", "2", received="2026-02-02"),
        *make_transfer_legs("Z", "late", "4", received="2026-02-03"),
        spent(None, "0.01", account="a", currency="USD"),
        spent("2026-1-5", "tbd", account="idle"),
    )
    assert collect_sorted_strings(groups_df) == [
        "Z | Z | 3 | -4.0050",
        "a | Z | 3 | -4.0050",
        "b | Z | 3 | -4.0050",
        "idle | idle | 1 | 0.0000",
        "late | late | 1 | 4.0000",
    ]


def test_refund_matching(run_on):
    purchases = {
        "old": "2020-1-1",
        "p1": "2026-1-5",
        "p2": "2026-1-5",
        "after": "2026-1-8",
    }
    refunds = {"early": "2019-12-31", "a": "2026-1-5", "b": "2026-1-6", "c": "2026-1-7"}
    refunds |= {"d": "2026-1-7", "e": "2026-1-9"}
    matches_df = run_on(
        analytics.refund_matching,
        *(make_log_row(txn_id, date=day) for txn_id, day in purchases.items()),
        *(
            make_log_row(txn_id, date=day, type="income", category="Money Back")
            for txn_id, day in refunds.items()
        ),
        make_log_row("unlike", date="2026-1-7", amount="10.01"),
    )
    assert collect_sorted_rows(matches_df, "refund_id", "purchase_id") == [
        ("a", "p2"),
        ("b", "p1"),
        ("c", "old"),
        ("d", None),
        ("e", "after"),
        ("early", None),
    ]
