"""Exactly-once ingestion of complete drop folder files into Bronze. All test files are synthetic."""

import os
from pathlib import Path

import pytest

from ledgerlake.ingestion.uploads import UploadRules
from ledgerlake.plans.compaction import compact_warehouse
from ledgerlake.plans.inbox import files_needing_attention, load_drop_folder
from ledgerlake.plans.runs import run_upload_pipeline
from ledgerlake.sources import drop_folder
from ledgerlake.storage.scratch import materialize
from ledgerlake.storage.warehouse import Warehouse
from ledgerlake.streaming.intake import watch_drop_folder
from tests.support import (
    HEADER,
    create_bronze_budgets,
    csv_line,
    collect_sorted_rows,
    inject_failure,
    collect_sorted_strings,
    utc,
)

MONDAY, TUESDAY, WEDNESDAY = (utc(f"2026-07-0{day}") for day in (6, 7, 8))


@pytest.fixture
def folder(tmp_path) -> Path:
    path = tmp_path / "drop"
    path.mkdir()
    return path


def drop(folder: Path, name: str, *lines: str, header: str = HEADER) -> None:
    (folder / name).write_text("\n".join([header, *lines]))


def run_drop_folder_stream(folder: Path, warehouse: Warehouse) -> None:
    watch_drop_folder(str(folder), warehouse).awaitTermination()


def get_loaded_ids(warehouse: Warehouse) -> list[str]:
    return collect_sorted_strings(
        warehouse.bronze_transactions.read(), "transaction_id"
    )


def list_archived_files(folder: Path) -> list[str]:
    return sorted(file.name for file in folder.glob("processed/*/*"))


def test_file_modified_after_listing_is_deferred_then_fully_loaded(
    spark, folder, warehouse, monkeypatch
):
    header = "transaction_id,date,merchant,currency,type,category,account,notes,amount"
    line = "a,2026-01-05,Shop,EUR,expense,,,,12"
    drop(folder, "a.csv", line, header=header)
    stale_listing_df = materialize(drop_folder.list_files(spark, str(folder)))
    drop(folder, "a.csv", f"{line}34.50", line.replace("a,", "b,"), header=header)

    with monkeypatch.context() as patch:
        patch.setattr(drop_folder, "list_files", lambda *_: stale_listing_df)
        assert load_drop_folder(str(folder), warehouse, MONDAY) == (0, 0, 0, 0)
    drop_folder.archive_files(stale_listing_df, str(folder))
    load_drop_folder(str(folder), warehouse, TUESDAY)
    assert collect_sorted_strings(warehouse.bronze_transactions.read(), "amount") == [
        "12",
        "1234.50",
    ]


@pytest.mark.parametrize(
    "step", ["bronze_transactions", "rejected_rows", "file_audit", "archive"]
)
def test_retry_after_failure_at_any_step_completes_without_duplicates(
    folder, warehouse, step
):
    drop(folder, "a.csv", csv_line("a"), csv_line("bad", amount="tbd"))
    table = warehouse.tables().get(step)
    with (
        inject_failure(table, "append")
        if table
        else inject_failure(drop_folder, "archive_files")
    ):
        load_drop_folder(str(folder), warehouse, MONDAY)
    assert list_archived_files(folder) == []

    drop(folder, "b.csv", csv_line("b"))
    load_drop_folder(str(folder), warehouse, TUESDAY)
    assert (get_loaded_ids(warehouse), list_archived_files(folder)) == (
        ["a", "b"],
        ["a.csv", "b.csv"],
    )
    assert collect_sorted_strings(warehouse.rejected_rows.read(), "transaction_id") == [
        "bad"
    ]
    assert collect_sorted_strings(warehouse.file_audit.read(), "file_path") == [
        "a.csv",
        "b.csv",
    ]


def test_retry_with_more_accepted_currencies_loses_no_rows(folder, warehouse):
    drop(folder, "a.csv", csv_line("euro"), csv_line("pound", currency="GBP"))
    with inject_failure(warehouse.rejected_rows, "append"):
        load_drop_folder(str(folder), warehouse, MONDAY)
    load_drop_folder(
        str(folder), warehouse, MONDAY, UploadRules(currencies=("EUR", "GBP"))
    )
    assert get_loaded_ids(warehouse) == ["euro", "pound"]


def test_file_is_loaded_once_when_archiving_fails(folder, warehouse, caplog):
    drop(folder, "a.csv", csv_line("a"))
    (folder / "processed").write_text("a file in the archive's way")
    for run_time in (MONDAY, TUESDAY):
        load_drop_folder(str(folder), warehouse, run_time)
    assert get_loaded_ids(warehouse) == ["a"] and "1 consumed files stay" in caplog.text


def test_stream_after_batch_handles_edge_case_and_reuploaded_files_and_skips_processed(
    folder, warehouse
):
    drop(folder, "a.csv", csv_line("first"))
    drop(folder, "done.csv", csv_line("done"))
    load_drop_folder(str(folder), warehouse, MONDAY)
    drop(folder, "a.csv", csv_line("second"))
    drop(folder, "_b.csv", csv_line("underscored"))
    (folder / "empty.csv").touch()
    run_drop_folder_stream(folder, warehouse)

    assert get_loaded_ids(warehouse) == ["done", "first", "second", "underscored"]
    assert list_archived_files(folder) == ["_b.csv", "a.csv", "a.csv", "done.csv"]
    rejected_df = warehouse.file_audit.read().filter("status <> 'accepted'")
    assert collect_sorted_rows(rejected_df, "file_path", "status") == [
        ("empty.csv", "unreadable")
    ]


def test_stream_loads_files_exactly_once_across_restarts(folder, warehouse):
    drop(folder, "a.csv", csv_line("a"))
    (folder / "bad 5%.csv").write_text("not a ledger")
    with inject_failure(warehouse.file_audit, "append"):
        run_drop_folder_stream(folder, warehouse)
    drop(folder, "b.csv", csv_line("b"))
    os.utime(folder / "b.csv", (0, utc("2020-01-01").timestamp()))
    run_drop_folder_stream(folder, warehouse)

    assert get_loaded_ids(warehouse) == ["a", "b"]
    assert collect_sorted_rows(warehouse.file_audit.read(), "file_path", "status") == [
        ("a.csv", "accepted"),
        ("b.csv", "accepted"),
        ("bad 5%.csv", "missing_columns"),
    ]
    drop(folder, "c.csv", csv_line("c"))
    run_drop_folder_stream(folder, warehouse)
    assert get_loaded_ids(warehouse) == ["a", "b", "c"]


def test_compaction_preserves_corrections_budgets_and_processed_file_state(
    spark, folder, warehouse, rates
):
    source_warehouse = Warehouse.temporary(spark)
    source_warehouse.bronze_budgets.replace(
        create_bronze_budgets(spark, ("Food", "50"))
    )
    drop(
        folder, "charge.csv", csv_line("a", amount="90"), csv_line("bad", amount="tbd")
    )
    for run_time in (MONDAY, TUESDAY):
        with inject_failure(drop_folder, "archive_files"):
            load_drop_folder(str(folder), source_warehouse, run_time)
        drop(folder, "correction.csv", csv_line("a", amount="10"))

    with inject_failure(warehouse.bronze_transactions, "append"):
        compact_warehouse(source_warehouse, warehouse)
    compact_warehouse(source_warehouse, warehouse)
    run_upload_pipeline(str(folder), warehouse, rates, WEDNESDAY)
    assert collect_sorted_rows(
        warehouse.budget_variance.read(), "actual_eur", "budget_eur"
    ) == [(10, 50)]
    assert collect_sorted_strings(warehouse.open_rejections(), "transaction_id") == [
        "bad"
    ]


def test_invalid_files_are_logged_and_stay_pending_until_fixed(
    folder, warehouse, caplog
):
    def get_flagged_files() -> list[str]:
        files_df = files_needing_attention(str(folder), warehouse)
        return collect_sorted_strings(
            files_df, "file_path", "state", "status", "failed_runs"
        )

    drop(folder, "narrow.csv", header=HEADER.replace("amount", "Amount"))
    drop(folder, "wide.csv", csv_line("a"), header=f"{HEADER},memo")
    drop(folder, "broken.csv", '"open')
    load_drop_folder(str(folder), warehouse, MONDAY)
    assert sorted(
        record.message for record in caplog.records if record.levelname == "WARNING"
    ) == [
        "broken.csv is rejected: it is not well-formed CSV in UTF-8",
        "narrow.csv is rejected: it lacks the columns amount; extra columns are ignored: Amount",
        "wide.csv was loaded; extra columns are ignored: memo",
    ]

    drop(folder, "narrow.csv")
    assert get_flagged_files() == [
        "broken.csv | pending | unreadable | 1",
        "narrow.csv | pending | untried | 1",
        "wide.csv | warned | accepted | 0",
    ]
    load_drop_folder(str(folder), warehouse, TUESDAY)
    assert get_flagged_files() == [
        "broken.csv | pending | unreadable | 2",
        "wide.csv | warned | accepted | 0",
    ]
    drop(folder, "narrow.csv")
    assert "narrow.csv | pending | untried | 0" in get_flagged_files()
