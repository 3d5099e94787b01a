"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerlake.analytics import queries
from ledgerlake.models.queries import read_silver_ledger
from ledgerlake.sources.dataset import read_input
from tests.support import collect_sorted_rows


def collect_eur_expenses(spark, data_dir, *columns):
    expenses = read_silver_ledger(spark, data_dir).filter(
        "type = 'expense' AND amount_eur IS NOT NULL"
    )
    return [
        (float(eur), *rest)
        for eur, *rest in collect_sorted_rows(expenses, "amount_eur", *columns)
    ]


def is_within_ranks(
    estimate: float, sorted_values: list[float], low: float, high: float
) -> bool:
    size = len(sorted_values)
    min_rank = max(math.floor(low * size), 1)
    max_rank = min(math.ceil(high * size), size)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_subscriptions_are_exact_given_approximate_median(spark, tables):
    charges_by_merchant = defaultdict(list)
    for eur, merchant, day in collect_eur_expenses(spark, tables, "merchant", "date"):
        if merchant is not None:
            charges_by_merchant[merchant].append((eur, day))

    result = collect_sorted_rows(queries.approx_subscriptions(spark, tables))
    assert [row[0] for row in result] == sorted(charges_by_merchant)
    for merchant, count, median, *actual in result:
        amounts = [eur for eur, _ in charges_by_merchant[merchant]]
        assert count == len(amounts) and is_within_ranks(median, amounts, 0.49, 0.51)
        days = [
            d
            for eur, d in charges_by_merchant[merchant]
            if d and median * 0.98 <= eur <= median * 1.02
        ]
        month_count = len({day.replace(day=1) for day in days})
        assert actual == [
            month_count,
            min(days, default=None),
            max(days, default=None),
            month_count >= 3,
        ]


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    amounts_by_group = defaultdict(list)
    for eur, category, day in collect_eur_expenses(spark, tables, "category", "date"):
        if day and eur > 0:
            amounts_by_group[day.year, category].append(eur)

    result = collect_sorted_rows(queries.approx_spend_quantiles(spark, tables))
    assert len(result) == len(amounts_by_group)
    for year, category, count, *estimates in result:
        amounts = amounts_by_group[year, category]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert is_within_ranks(
                estimate, amounts, quantile - 0.005, quantile + 0.005
            )


def test_distinct_counts_are_within_five_percent(spark, tables):
    bronze_df = read_input(spark, tables, "bronze_transactions")
    rows_by_period = defaultdict(list)
    for ingested_at, *values in collect_sorted_rows(
        bronze_df, "_ingested_at", "transaction_id", "merchant", "account"
    ):
        for period in (f"{ingested_at:%Y-%m}", f"{ingested_at:%Y}", "all"):
            rows_by_period[period].append(
                [(value or "").strip(" ") for value in values]
            )

    result = collect_sorted_rows(queries.approx_distinct_counts(spark, tables))
    assert [row[0] for row in result] == sorted(rows_by_period)
    for period, total, *estimates in result:
        exact_counts = [
            len(set(values) - {""}) for values in zip(*rows_by_period[period])
        ]
        assert total == len(rows_by_period[period])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_merchants_includes_all_heavy_hitters_and_excludes_rare_merchants(
    spark, tables
):
    bronze_df = read_input(spark, tables, "bronze_transactions")
    exact_counts = Counter(
        (merchant or "").strip(" ")
        for (merchant,) in collect_sorted_rows(bronze_df, "merchant")
    )
    del exact_counts[""]
    total = exact_counts.total()

    estimates = dict(collect_sorted_rows(queries.frequent_merchants(spark, tables)))
    assert {
        merchant for merchant, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for merchant, estimate in estimates.items():
        assert exact_counts[merchant] >= 0.004 * total
        assert abs(estimate - exact_counts[merchant]) <= 0.001 * total
