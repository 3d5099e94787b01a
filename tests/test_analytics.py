"""Hand-computed test cases for the analyses whose implementation differs most from their definition."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerlake.analytics import budgets, charges, currency, recurring
from ledgerlake.models.marts import monthly_burn
from ledgerlake.models.staging import stage_budgets
from ledgerlake.schemas import FX_QUOTES
from tests.support import (
    create_bronze_budgets,
    create_df,
    create_silver_transactions,
    collect_sorted_rows,
    make_log_row,
    collect_sorted_strings,
    utc,
)


def parse_charge_schedule(schedule: str) -> list[dict]:
    """Parse space-separated ``month:amount`` entries into Bronze rows dated in 2026."""
    entries = (entry.split(":") for entry in schedule.split())
    return [
        make_log_row(f"t{i}", date=f"2026-{month}-1", amount=amount)
        for i, (month, amount) in enumerate(entries)
    ]


@pytest.mark.parametrize(
    "schedule, changes",
    [
        ("1:10 2:10 3:10 4:12 5:12", [(4, 10, 12)]),
        ("1:10 2:10 3:12 4:10 5:10", []),
        ("1:8 1:8 2:10 3:10 4:10", [(2, 8, 10)]),
        ("1:10 2:10 3:10 3:12 3:12", [(3, 10, 12)]),
        ("1:10 2:10 3:20 4:20", []),
    ],
)
def test_price_change_requires_subscription_and_two_charges_before_and_after(
    rates, schedule, changes
):
    result = recurring.price_changes(
        create_silver_transactions(rates, *parse_charge_schedule(schedule))
    )
    rows = collect_sorted_rows(result, "changed_on", "old_amount", "new_amount")
    assert [(day.month, old, new) for day, old, new in rows] == changes


@pytest.mark.parametrize("today, status", [(6, "active"), (7, "lapsed")])
def test_month_outside_amount_tolerance_breaks_streak(rates, today, status):
    ledger = create_silver_transactions(
        rates, *parse_charge_schedule("1:10 2:10 2:10 3:30 4:10 5:10")
    )
    assert collect_sorted_strings(
        recurring.find_payment_streaks(ledger, date(2026, today, 1)).drop(
            "account", "merchant"
        )
    ) == [
        "2026-01 | 2026-02 | 2 | 30.00 | resumed",
        f"2026-04 | 2026-05 | 2 | 20.00 | {status}",
    ]


def test_unspent_budget_rolls_over_but_shortfall_does_not(spark, rates):
    burn_df = monthly_burn(
        create_silver_transactions(rates, *parse_charge_schedule("1:60 2:170 3:10"))
    )
    rollover_df = budgets.compute_budget_rollover(
        burn_df, stage_budgets(create_bronze_budgets(spark, ("Food", "100")))
    )
    rows = collect_sorted_rows(
        rollover_df, "year_month", "carried_in_eur", "carried_out_eur", "shortfall_eur"
    )
    assert rows[:3] == [
        ("2026-01", 0, 40, 0),
        ("2026-02", 40, 0, 30),
        ("2026-03", 0, 90, 0),
    ]
    assert rows[11:] == [("2026-12", 890, 990, 0)]


def test_unusual_charge_must_strictly_exceed_both_thresholds(rates):
    ledger = create_silver_transactions(
        rates, *parse_charge_schedule("1:10 " * 8 + "2:15 3:15.01")
    )
    assert collect_sorted_strings(
        charges.unusual_charges(ledger), "amount_eur", "median_eur", "spread_eur"
    ) == ["15.0100 | 10.000000 | 0.000000"]
    assert charges.unusual_charges(ledger, min_charges=11).isEmpty()


def test_conversion_uses_latest_valid_quote_as_of_transaction_date(spark, rates):
    raw_quotes = [
        (2, "0.8", "2026-02-01"),
        (2, "0.7", "2026-02-09"),
        (3, "0", "2026-03-01"),
    ]
    quotes = [
        ("USD", date(2026, month, 1), Decimal(rate), utc(timestamp))
        for month, rate, timestamp in raw_quotes
    ]
    ledger = create_silver_transactions(
        rates,
        *(
            row | {"currency": "USD"}
            for row in parse_charge_schedule("1:10 2:10 12:10")
        ),
    )
    converted_df = currency.convert_at_dated_rates(
        ledger, create_df(spark, quotes, FX_QUOTES)
    )
    assert collect_sorted_strings(converted_df, "date", "rate_date", "dated_eur") == [
        "2026-01-01 | None | None",
        "2026-02-01 | 2026-02-01 | 7.0000",
        "2026-12-01 | 2026-02-01 | 7.0000",
    ]
