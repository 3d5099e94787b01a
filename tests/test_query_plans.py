"""Tests for the physical plan properties that determine job cost at scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake.analytics import categories, charges
from ledgerlake.analytics import queries as analytics
from ledgerlake.history import queries as history
from ledgerlake.ingestion import queries as ingestion
from ledgerlake.models import queries as models
from ledgerlake.models.subscriptions import subscriptions
from ledgerlake.plans.incremental import merge_new_loads
from ledgerlake.quality import queries as quality
from ledgerlake.storage import tables
from ledgerlake.streaming.feeds import read_parquet_stream
from ledgerlake.streaming.upkeep import maintain_silver
from tests.support import (
    create_silver_transactions,
    create_bronze_transactions,
    collect_sorted_rows,
    make_log_row,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def test_uploads_are_parsed_once_in_jvm_without_shuffle(spark, sample_tables, plan_of):
    plan = plan_of(ingestion.csv_read_records(spark, sample_tables))
    assert (count_shuffles(plan), plan.count(r"\G"), "Python" in plan) == (0, 1, False)


def test_staging_shuffles_once_after_partial_window_group_limit(
    spark, sample_tables, plan_of
):
    plan = plan_of(models.read_silver_ledger(spark, sample_tables))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange hash.*\n.*WindowGroupLimit.*Partial", plan)


def test_monthly_burn_prunes_account_and_notes_columns(spark, sample_tables, plan_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        plan_of(models.build_monthly_burn(spark, sample_tables)),
    )
    assert scans and not re.search("account|notes", " ".join(scans))


@pytest.mark.parametrize("analysis", [subscriptions, charges.unusual_charges])
def test_exact_medians_use_one_shuffle_for_non_skewed_merchants(
    spark, sample_tables, plan_of, analysis
):
    plan = plan_of(analysis(models.materialize_ledger(spark, sample_tables)))
    assert (count_shuffles(plan), "Join" in plan) == (1, False)


@pytest.mark.parametrize(
    "query", [history.transaction_history, history.dedup_tie_conflicts]
)
def test_history_queries_use_one_shuffle_for_non_skewed_ids(
    spark, sample_tables, plan_of, query
):
    assert count_shuffles(plan_of(query(spark, sample_tables))) == 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.approx_spend_quantiles,
        history.source_reconciliation,
        history.month_close_restatement,
    ],
)
def test_notes_column_is_pruned_when_not_needed(spark, sample_tables, plan_of, query):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(query(spark, sample_tables))
    )
    assert scans and "notes" not in " ".join(scans)


def test_rollup_does_not_group_by_both_merchant_and_period(rates, plan_of):
    plan = plan_of(
        categories.spend_rollup(create_silver_transactions(rates, make_log_row("a")))
    )
    period_groupings = [
        keys for keys in re.findall(r"keys=\[(.*?)\]", plan) if "period" in keys
    ]
    assert period_groupings and "merchant" not in " ".join(period_groupings)
    assert count_shuffles(plan) == 3


def test_gold_checks_read_stored_marts_instead_of_transactions(
    spark, sample_tables, plan_of
):
    assert "amount_eur" not in plan_of(quality.gold_checks(spark, sample_tables))


def test_upsert_prunes_buckets_and_does_not_shuffle_ledger(
    spark, warehouse, rates, as_if_huge, plan_of, monkeypatch, request
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    for rows in (
        [make_log_row(f"t{n}") for n in range(99)],
        [make_log_row("t7", "2026-06-02", amount="7")],
    ):
        warehouse.bronze_transactions.append(create_bronze_transactions(spark, *rows))
        merge_new_loads(warehouse, rates)
    silver = warehouse.stg_transactions

    lookup_df = silver.changes_since(1).withdrawn
    assert count_shuffles(plan_of(lookup_df)) == 0

    monkeypatch.setattr(tables, "LOOKUP_KEYS", 0)
    joined_df = silver.changes_since(1).withdrawn
    for plan in map(plan_of, [joined_df, silver.read()]):
        assert "Bucketed: true" in plan and count_shuffles(plan) == 1
        assert re.search(
            r"Exchange.*(\n.*Filter.*)?\n.*FileScan parquet \[_raw_id#\d+\]", plan
        )
    assert collect_sorted_rows(joined_df, "_raw_id", "amount") == [("t7", 10)]
    assert collect_sorted_rows(silver.read().groupBy("amount").count()) == [
        (7, 1),
        (10, 98),
    ]

    # Corrupt the other buckets so that the lookup fails if it opens any of them.
    bucket_files = Path(silver.location.path).glob("*-full/*.parquet")
    other_files = [
        file
        for file in bucket_files
        if "t7" not in pq.read_table(file)["_raw_id"].to_pylist()
    ]
    for file in other_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert len(other_files) == 3 and collect_sorted_rows(
        lookup_df, "_raw_id", "amount"
    ) == [("t7", 10)]


def test_large_micro_batches_are_not_rewritten_or_reshuffled(
    spark, warehouse, rates, as_if_huge, plan_of
):
    log = warehouse.bronze_transactions
    live_table = warehouse.live_transactions
    live_table.least_fold_bytes = 0
    for day, ids in [(2, range(30)), (3, range(20, 40)), (1, range(45))]:
        log.append(
            create_bronze_transactions(
                spark,
                *(
                    make_log_row(f"t{n}", f"2026-06-0{day}", amount=str(day))
                    for n in ids
                ),
            )
        )
        maintain_silver(
            read_parquet_stream(log.location, log.schema), warehouse, rates
        ).awaitTermination()
    assert collect_sorted_rows(live_table.read().groupBy("amount").count()) == [
        (1, 5),
        (2, 20),
        (3, 20),
    ]
    assert (live_table.version(), live_table.unused_folders()) == (3, [])
    assert count_shuffles(plan_of(live_table.read())) == 0
