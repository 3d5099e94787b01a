"""Test the ML models using holdout accuracy and model invariants."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest

from ledgerlake.learning import categorizer, queries
from ledgerlake.learning.forecast import backtest, forecast_spending
from ledgerlake.learning.schedules import billing_schedules, compare_with_subscriptions
from ledgerlake.learning.segments import segment_accounts
from ledgerlake.models.marts import monthly_burn
from ledgerlake.models.queries import read_silver_ledger
from ledgerlake.schemas import CATEGORY_TAXONOMY
from ledgerlake.sources.dataset import read_input
from tests.support import (
    create_df,
    create_silver_transactions,
    collect_sorted_rows,
    make_log_row,
    collect_sorted_strings,
)


def test_holdout_accuracy_meets_per_merchant_majority_baseline(spark, tables):
    rows = collect_sorted_rows(
        read_silver_ledger(spark, tables),
        "transaction_id",
        "date",
        "merchant",
        "category",
    )
    train_counts = defaultdict(Counter)
    holdout_rows = []
    for row in rows:
        _, txn_date, merchant, category = row
        if category and txn_date and txn_date.year < 2026:
            for key in {merchant, None}:
                train_counts[key][category] += 1
        else:
            holdout_rows.append(row)
    majority_category = {
        key: min(counts, key=lambda c: (-counts[c], c))
        for key, counts in train_counts.items()
    }

    predictions = collect_sorted_rows(queries.category_prediction(spark, tables))
    assert [row[:4] for row in predictions] == holdout_rows
    assert {row[4] for row in predictions} <= set(train_counts[None])
    baseline_correct = sum(
        row[3] == majority_category.get(row[2], majority_category[None])
        for row in predictions
    )
    assert sum(row[3] == row[4] for row in predictions) >= baseline_correct


def test_unseen_merchants_are_classified_by_tokens(rates):
    train_rows = [
        make_log_row(f"a{n}", merchant=f"Shop{'x' * n} Bakery", category="Bread")
        for n in range(5)
    ]
    train_rows += [
        make_log_row(f"b{n}", merchant="Depot", notes="diesel", category="Fuel")
        for n in range(6)
    ]
    rules = categorizer.train(create_silver_transactions(rates, *train_rows))
    holdout_df = create_silver_transactions(
        rates,
        make_log_row("by name", merchant="New BAKERY", category="Bread"),
        make_log_row("by note", merchant="Station", notes="Diesel!", category="Bread"),
        make_log_row("no clue", merchant=None, notes=None, type=None, category=None),
    )
    predictions_df = categorizer.predict(holdout_df, rules)
    assert collect_sorted_strings(
        predictions_df, "transaction_id", "predicted_category"
    ) == [
        "by name | Bread",
        "by note | Fuel",
        "no clue | Fuel",
    ]
    assert categorizer.accuracy(predictions_df).share == 0.5
    assert collect_sorted_rows(categorizer.accuracy_by_category(predictions_df)) == [
        ("Bread", 2, 1, 1, 1.0, 0.5),
        ("Fuel", 0, 1, 0, 0.0, None),
    ]


def test_prediction_is_null_without_labeled_training_data(rates):
    unlabeled_df = create_silver_transactions(rates, make_log_row("a", category=None))
    predictions_df = categorizer.predict(unlabeled_df, categorizer.train(unlabeled_df))
    assert collect_sorted_rows(predictions_df, "predicted_category") == [(None,)]


@pytest.mark.parametrize("years", [2, 3, 4])
def test_forecast_matches_least_squares_fit(rates, years):
    rng = random.Random(years)
    monthly_spend = [
        rng.choice([0, rng.randrange(900 - 15 * t)]) for t in range(12 * years)
    ]
    rows = [
        make_log_row(
            f"t{t}", date=f"{2026 - years + t // 12}-{t % 12 + 1}-9", amount=str(amount)
        )
        for t, amount in enumerate(monthly_spend)
        if amount
    ]
    time_steps = np.arange(12 * years + 12)
    design_matrix = np.column_stack([np.eye(12)[time_steps % 12], time_steps])
    coefficients = np.linalg.lstsq(design_matrix[:-12], monthly_spend)[0]

    burn_df = monthly_burn(
        create_silver_transactions(
            rates, *rows, make_log_row("after the history", date="2026-01-01")
        )
    )
    _, months, forecasts, trends = zip(
        *collect_sorted_rows(forecast_spending(burn_df, date(2025, 12, 31), years))
    )
    assert months == tuple(f"2026-{month:02}" for month in range(1, 13))
    assert forecasts == pytest.approx(
        np.maximum(design_matrix[-12:] @ coefficients, 0), abs=1e-6
    )
    assert trends == pytest.approx([coefficients[-1]] * 12, abs=1e-6)


def test_backtest_evaluates_on_holdout_year(rates):
    dates = [
        f"{year}-{month}-9" for year in (2023, 2024, 2025) for month in range(1, 13)
    ]
    increasing_rows = [
        make_log_row(day, date=day, amount=str(amount))
        for amount, day in enumerate(dates, start=1)
    ]
    discontinued_rows = [
        make_log_row(day, date=day, amount="24", category="Fair")
        for day in ("2023-3-1", "2024-3-1")
    ]
    burn_df = monthly_burn(
        create_silver_transactions(
            rates,
            *increasing_rows,
            *discontinued_rows,
            make_log_row("undated", date=None),
        )
    )
    fair_metrics, food_metrics = collect_sorted_rows(
        backtest(burn_df, date(2025, 12, 31), months=12, history_years=2)
    )
    assert fair_metrics == ("Fair", 0, 24, 2, 2)
    assert food_metrics == ("Food", sum(range(25, 37)), sum(range(25, 37)), 0, 12)


def test_backtest_totals_match_published_forecast(spark, sample_tables):
    forecast_df = queries.category_spend_forecast(
        spark, sample_tables, date(2025, 12, 31)
    )
    totals_df = (
        forecast_df.filter("year_month <= '2026-06'")
        .groupBy("category")
        .sum("forecast_eur")
    )
    backtest_rows = collect_sorted_rows(
        queries.forecast_backtest(spark, sample_tables), "category", "forecast_eur"
    )
    assert backtest_rows and dict(backtest_rows) == pytest.approx(
        dict(collect_sorted_rows(totals_df))
    )


def test_accounts_are_assigned_to_nearest_centroid(spark, tables):
    taxonomy = collect_sorted_rows(read_input(spark, tables, "category_taxonomy"))
    expense_categories = [
        category for category, category_type in taxonomy if category_type == "expense"
    ]
    spend_by_account = defaultdict(lambda: np.zeros(len(expense_categories)))
    charges_df = read_silver_ledger(spark, tables).filter(
        "type = 'expense' AND amount_eur > 0"
    )
    for account, category, amount in collect_sorted_rows(
        charges_df, "account", "category", "amount_eur"
    ):
        if account and category in expense_categories:
            spend_by_account[account][expense_categories.index(category)] += float(
                amount
            )

    accounts, totals, segments, distances = zip(
        *collect_sorted_rows(queries.account_segments(spark, tables))
    )
    assert list(accounts) == sorted(spend_by_account) and set(segments) == set(range(5))
    amounts, segments = np.array(
        [spend_by_account[account] for account in accounts]
    ), np.array(segments)
    assert list(map(float, totals)) == pytest.approx(amounts.sum(axis=1))
    profiles = amounts / amounts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[range(len(accounts)), segments], abs=1e-9
    )
    assert np.mean(distances <= squared_distances.min(axis=1) + 1e-6) >= 0.99


@pytest.mark.parametrize("rare_profiles, segments", [(0, 1), (2, 3), (4, 5), (7, 5)])
def test_segment_count_matches_distinct_profiles_up_to_limit(
    spark, rates, rare_profiles, segments
):
    spend_vectors = [(scale, 2 * scale) for scale in range(1, 200)]
    spend_vectors += [(100_000, 200_001 + offset) for offset in range(rare_profiles)]
    rows = [
        make_log_row(
            f"{category}{i}", account=f"{i:03}", category=category, amount=str(amount)
        )
        for i, spend_vector in enumerate(spend_vectors)
        for category, amount in zip(("Food", "Pets"), spend_vector)
    ]
    taxonomy_df = create_df(
        spark, [("Food", "expense"), ("Pets", "expense")], CATEGORY_TAXONOMY
    )
    assignments = collect_sorted_rows(
        segment_accounts(create_silver_transactions(rates, *rows), taxonomy_df),
        "account",
        "segment",
    )
    assert len({segment for _, segment in assignments[:199]}) == 1
    assert {segment for _, segment in assignments} == set(range(segments))


def test_segmentation_handles_sparse_high_dimensional_profiles(spark, rates):
    taxonomy_df = spark.range(12_000).selectExpr(
        "'c' || id AS category", "'expense' AS type"
    )
    rows = [
        make_log_row(str(n), account=str(n), category=f"c{n % 5 * 2999}")
        for n in range(10)
    ]
    assignments = collect_sorted_rows(
        segment_accounts(create_silver_transactions(rates, *rows), taxonomy_df),
        "segment",
        "distance",
    )
    assert assignments == [(segment, 0) for segment in range(5) for _ in range(2)]


def test_cadence_distinguishes_recurring_bills_from_irregular_purchases(rates):
    def make_charges(merchant, start_date, interval_days, amounts):
        dates = [
            str(start_date + timedelta(offset))
            for offset in accumulate(interval_days, initial=0)
        ]
        return [
            make_log_row(
                merchant + day, merchant=merchant, date=day, amount=str(amount)
            )
            for day, amount in zip(dates, amounts)
        ]

    transactions_df = create_silver_transactions(
        rates,
        *make_charges("Gym", date(2025, 9, 9), [30] * 9, [20] * 10),
        *make_charges("Insurer", date(2024, 3, 2), [365, 366], [600, 600, 600]),
        *make_charges(
            "Market", date(2025, 1, 1), [3, 30, 11, 47, 90, 5, 29, 17], range(5, 50, 5)
        ),
        *make_charges(
            "Power",
            date(2025, 10, 14),
            [31, 30, 61, 29, 31, 30, 31],
            range(50, 130, 10),
        ),
        *make_charges("Water", date(2024, 1, 10), [91, 92, 90], [45] * 4),
        make_log_row("undated", merchant="Power", date=None),
    )
    schedules_df = billing_schedules(transactions_df, date(2026, 6, 30))
    columns = (
        "merchant",
        "cadence",
        "pricing",
        "next_charge_on",
        "next_charge_eur",
        "status",
    )
    assert collect_sorted_strings(schedules_df, *columns, "monthly_cost_eur") == [
        "Gym | monthly | fixed | 2026-07-07 | 20.00 | active | 20.00",
        "Insurer | yearly | fixed | 2027-03-02 | 600.00 | active | 50.00",
        "Power | monthly | variable | 2026-07-14 | 110.00 | active | 110.00",
        "Water | quarterly | fixed | 2025-01-10 | 45.00 | lapsed | 15.00",
    ]
    comparison_df = compare_with_subscriptions(
        schedules_df, transactions_df, date(2026, 6, 30)
    )
    assert collect_sorted_strings(
        comparison_df.filter("NOT is_subscription"), "merchant"
    ) == ["Power"]


def test_monthly_bill_with_doubled_price_is_detected_but_not_a_subscription(run_on):
    monthly_amounts = enumerate(["10", "10", "10", "20", "20", "20"], start=1)
    charges = (
        make_log_row(f"m{month}", date=f"2026-{month}-5", amount=amount)
        for month, amount in monthly_amounts
    )
    schedules_df = run_on(queries.billing_schedule_discovery, *charges)
    assert collect_sorted_strings(
        schedules_df, "cadence", "pricing", "next_charge_eur", "is_subscription"
    ) == ["monthly | fixed | 20.00 | False"]


def test_predicted_charge_dates_are_accurate_on_holdout_year(spark, sample_tables):
    cutoff = date(2025, 6, 20)
    holdout_df = read_silver_ledger(spark, sample_tables).filter(
        f"type = 'expense' AND date > '{cutoff}'"
    )
    actual_next_dates = {}
    for account, merchant, day in collect_sorted_rows(
        holdout_df, "account", "merchant", "date"
    ):
        actual_next_dates.setdefault((account, merchant), day)

    schedules_df = queries.billing_schedule_discovery(spark, sample_tables, cutoff)
    predictions = collect_sorted_rows(
        schedules_df.filter("status = 'active'"),
        "account",
        "merchant",
        "next_charge_on",
    )
    within_tolerance = [
        abs(actual_next_dates.get((a, m), date.max) - day).days <= 5
        for a, m, day in predictions
    ]
    assert len(within_tolerance) >= 20 and np.mean(within_tolerance) >= 0.75
