"""Tests for micro-batch processing, out-of-order data and restarts from checkpoints."""

import itertools

import pyarrow.parquet as pq
import pytest

from ledgerlake.models.staging import stage_budgets
from ledgerlake.plans.refresh import CONTROL_COLUMNS, GoldBlockedError, refresh
from ledgerlake.schemas import SHEET_TRANSACTIONS
from ledgerlake.storage.location import Location
from ledgerlake.streaming import intake, monitors, upkeep
from ledgerlake.streaming.feeds import backfill, read_parquet_stream
from tests.support import (
    arrow_table,
    create_bronze_budgets,
    create_bronze_transactions,
    collect_sorted_rows,
    make_log_row,
    inject_failure,
    collect_sorted_strings,
    utc,
)


@pytest.fixture
def arrive(spark, warehouse):
    """Provide a function that appends rows to the Bronze log and returns the log as a stream."""
    log = warehouse.bronze_transactions

    def append(*rows):
        if rows:
            log.append(create_bronze_transactions(spark, *rows))
        return read_parquet_stream(log.location, log.schema)

    return append


def test_late_arriving_older_version_does_not_overwrite_latest(
    arrive, warehouse, rates
):
    batches = [
        [make_log_row("a", "2026-06-02", amount="2"), make_log_row("b", amount="5")],
        [
            make_log_row("a", "2020-01-01", amount="9"),
            make_log_row("b", amount="4"),
            make_log_row(" "),
        ],
    ]
    for rows in batches:
        upkeep.maintain_silver(arrive(*rows), warehouse, rates).awaitTermination()
    silver_df = warehouse.live_transactions.read()
    assert collect_sorted_rows(silver_df, "transaction_id", "amount") == [
        ("a", 2),
        ("b", 5),
    ]


def test_stream_does_not_bypass_quality_gate_or_overwrite_batch_tables(
    spark, tmp_path, arrive, warehouse, rates
):
    def collect_batch_tables() -> list:
        return [
            collect_sorted_rows(warehouse.tables()[name].read())
            for name in CONTROL_COLUMNS
        ]

    arrive(make_log_row("a", "2026-06-10", amount="20"))
    refresh(warehouse, rates)
    arrive(make_log_row("faulty", amount="-500"))
    with pytest.raises(GoldBlockedError):
        refresh(warehouse, rates)
    tables_before = collect_batch_tables()

    source_df = create_bronze_transactions(
        spark, make_log_row("a", "2026-06-01"), make_log_row("faulty", amount="-500")
    )
    source_df.write.parquet(str(tmp_path / "feed"))
    stream_df = read_parquet_stream(
        Location(spark, tmp_path / "feed"), source_df.schema
    )
    budgets_df = stage_budgets(create_bronze_budgets(spark, ("Food", "15")))
    upkeep.maintain_budget_alerts(
        stream_df, warehouse, rates, budgets_df
    ).awaitTermination()
    assert collect_batch_tables() == tables_before
    assert collect_sorted_rows(warehouse.live_monthly_burn.read(), "total_eur") == [
        (-490,)
    ]


def test_batch_replayed_after_failure_is_not_double_counted(arrive, warehouse, rates):
    def run_stream(*rows):
        upkeep.maintain_monthly_burn(arrive(*rows), warehouse, rates).awaitTermination()

    run_stream(make_log_row("a"), make_log_row("b", date="2026-02-01"))
    with inject_failure(warehouse.live_monthly_burn, "upsert"):
        run_stream(make_log_row("a", "2026-06-02", date="2026-03-01", amount="4"))
    run_stream()
    assert collect_sorted_strings(warehouse.live_monthly_burn.read()) == [
        "2026-02 | Food | expense | 10.00 | 10.00",
        "2026-03 | Food | expense | 4.00 | 14.00",
    ]


def test_alerts_are_raised_revised_and_withdrawn(spark, arrive, warehouse, rates):
    budgets_df = stage_budgets(create_bronze_budgets(spark, ("Food", "15")))
    active_alerts_per_batch = []
    for day, amount in enumerate(["20", "25", "15"], start=1):
        stream_df = arrive(make_log_row("a", f"2026-06-0{day}", amount=amount))
        upkeep.maintain_budget_alerts(
            stream_df, warehouse, rates, budgets_df
        ).awaitTermination()
        alerts_df = upkeep.get_active_alerts(warehouse.budget_alerts.read())
        active_alerts_per_batch.append(collect_sorted_rows(alerts_df, "excess_eur"))
    assert active_alerts_per_batch == [[(5,)], [(10,)], []]
    assert collect_sorted_rows(warehouse.budget_alerts.read(), "sequence", "event") == [
        (1, "raised"),
        (2, "revised"),
        (3, "withdrawn"),
    ]


def test_duplicates_are_dropped_when_job_fails_after_write(
    arrive, warehouse, monkeypatch
):
    table = warehouse.first_sendings
    original_append = table.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patcher, pytest.raises(Exception, match="on purpose"):
        patcher.setattr(table, "append", append_then_fail)
        intake.deduplicate_log_stream(
            arrive(make_log_row("a", notes=None)), warehouse
        ).awaitTermination()
    next_batch = make_log_row("a", "2030-01-01", notes=None), make_log_row(
        "a", notes=""
    )
    intake.deduplicate_log_stream(arrive(*next_batch), warehouse).awaitTermination()
    assert collect_sorted_rows(table.read(), "transaction_id", "notes") == [
        ("a", None),
        ("a", ""),
    ]


def test_late_row_merges_two_sessions_at_exact_gap_boundary(arrive, warehouse):
    def load_and_get_session_sizes(*load_times):
        stream_df = arrive(*(make_log_row("a", loaded_at) for loaded_at in load_times))
        monitors.watch_feed_activity(stream_df, warehouse).awaitTermination()
        sessions_df = monitors.feed_sessions(warehouse.feed_activity.read())
        return [
            row_count
            for _, row_count in collect_sorted_rows(
                sessions_df, "first_load", "total_rows"
            )
        ]

    assert load_and_get_session_sizes(
        "2026-03-01", "2026-04-30", "2026-05-30T00:00:00.000001"
    ) == [1, 1, 1]
    assert load_and_get_session_sizes("2026-03-31") == [3, 1]


def test_load_windows_count_late_rows_once_across_restart(arrive, warehouse, rates):
    def run_stream(*rows):
        monitors.watch_load_windows(arrive(*rows), warehouse, rates).awaitTermination()

    with inject_failure(warehouse.load_windows, "upsert"):
        run_stream(make_log_row("a", "2026-06-11"))
    run_stream(
        make_log_row("", "2026-06-10T23:59"),
        make_log_row("b", "2026-06-10", amount="0"),
    )
    columns = "window_start", "total_rows", "blank_id_rows", "faulty_rows"
    assert collect_sorted_rows(warehouse.load_windows.read(), *columns) == [
        (utc("2026-06-08"), 2, 1, 1),
        (utc("2026-06-09"), 3, 1, 1),
        (utc("2026-06-10"), 3, 1, 1),
        (utc("2026-06-11"), 1, 0, 0),
    ]


def test_sheet_rows_are_written_to_one_sink_exactly_once_across_restart(
    spark, tmp_path, warehouse
):
    amounts = itertools.cycle(["1", "2", "tbd"])
    rows = [
        make_log_row("a", amount=amount)
        | {"sheet_row": row_number, "fetched_at": utc("2026-07-01")}
        for row_number, amount in zip(range(2, 11), amounts)
    ]
    pq.write_table(arrow_table(rows, SHEET_TRANSACTIONS), tmp_path / "tab.parquet")
    stream_df = backfill(Location(spark, tmp_path / "tab.parquet"), SHEET_TRANSACTIONS)

    with inject_failure(warehouse.rejected_rows, "append"):
        intake.validate_sheet_rows(stream_df, warehouse).awaitTermination()
    intake.validate_sheet_rows(stream_df, warehouse).awaitTermination()

    sinks = warehouse.bronze_transactions, warehouse.rejected_rows
    stored_row_numbers = [
        collect_sorted_rows(table.read(bookkeeping=True), "_row_number")
        for table in sinks
    ]
    assert stored_row_numbers == [
        [(2,), (3,), (5,), (6,), (8,), (9,)],
        [(4,), (7,), (10,)],
    ]
    assert warehouse.bronze_transactions.version() == 3


def test_backfill_streams_multi_file_table_in_place(spark, tmp_path, warehouse):
    location = Location(spark, tmp_path / "log")
    log_df = create_bronze_transactions(
        spark, *(make_log_row(f"t{n}") for n in range(30))
    )
    log_df.write.option("maxRecordsPerFile", 1).parquet(location.path)

    query = intake.deduplicate_log_stream(backfill(location, log_df.schema), warehouse)
    query.awaitTermination()
    assert location.path in query.lastProgress["sources"][0]["description"]
    assert (
        warehouse.first_sendings.version(),
        warehouse.first_sendings.read().count(),
    ) == (3, 30)


def test_backfill_batch_count_scales_with_table_size(spark, tmp_path, warehouse):
    location = Location(spark, tmp_path / "log")
    log_df = create_bronze_transactions(
        spark, *(make_log_row(f"t{n}") for n in range(15))
    )
    log_df.write.option("maxRecordsPerFile", 1).parquet(location.path)
    stream_df = backfill(
        location, log_df.schema, batch_bytes=location.size_bytes() // 5 + 1
    )
    intake.deduplicate_log_stream(stream_df, warehouse).awaitTermination()
    assert warehouse.first_sendings.version() == 5


def test_starting_stream_leaves_session_conf_unchanged(spark, arrive, warehouse):
    original_conf = spark.conf.getAll
    intake.deduplicate_log_stream(
        arrive(make_log_row("a")), warehouse
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
