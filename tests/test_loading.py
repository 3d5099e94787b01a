"""Test loading on-disk folders and sheet exports into Bronze. All test files are synthetic."""

import uuid
from pathlib import Path

import pytest

from ledgerlake.ingestion.sheets import MissingColumns
from ledgerlake.ingestion.uploads import UploadRules
from ledgerlake.plans.inbox import load_drop_folder
from ledgerlake.plans.loading import load_sheet, load_sheet_changes
from ledgerlake.sources.sheet_export import MalformedExportError, read_tab
from tests.support import (
    HEADER,
    csv_line,
    create_bronze_transactions,
    collect_sorted_rows,
    make_log_row,
    inject_failure,
    utc,
)

MONDAY = utc("2026-07-06")
TUESDAY = utc("2026-07-07")


def make_csv(*lines: str) -> str:
    return "\n".join([HEADER, *lines])


@pytest.fixture
def folder(tmp_path) -> Path:
    path = tmp_path / "drop [100%] März"
    path.mkdir()
    return path


@pytest.fixture
def tab(spark, tmp_path):
    def write_and_read(text: str, fetched_at=MONDAY):
        path = tmp_path / f"tab{len(list(tmp_path.iterdir()))}.csv"
        path.write_text(text)
        return read_tab(spark, str(path), fetched_at)

    return write_and_read


def get_loaded_ids(warehouse) -> list[str]:
    return [
        txn_id
        for (txn_id,) in collect_sorted_rows(
            warehouse.bronze_transactions.read(), "transaction_id"
        )
    ]


def test_loads_valid_files_and_audits_invalid_files(folder, warehouse):
    (folder / "old.csv").mkdir()
    files = {
        "a.csv": make_csv(csv_line("a"), csv_line("bad", currency="GBP")),
        "_b.CSV": make_csv(csv_line("b")),
        ".c ä, 5%.csv": make_csv(csv_line("c")),
        "template.csv": make_csv(csv_line("template")),
        "notes.txt": make_csv(csv_line("text")),
        "old.csv/d.csv": make_csv(csv_line("nested")),
        "empty.csv": "",
        "narrow.csv": "transaction_id,date\nnarrow,2026-01-01",
        "broken.csv": make_csv(csv_line("broken"), '"open'),
        "large.csv": make_csv(*[csv_line("large")] * 50),
    }
    for name, text in files.items():
        (folder / name).write_text(text)

    counts = load_drop_folder(
        str(folder), warehouse, MONDAY, UploadRules(max_bytes=1000)
    )

    assert counts == (3, 4, 3, 1)
    bronze_df = warehouse.bronze_transactions.read()
    assert collect_sorted_rows(
        bronze_df, "transaction_id", "_source", "_ingested_at"
    ) == [(txn_id, "csv_upload", MONDAY) for txn_id in "abc"]
    audit_df = warehouse.file_audit.read()
    assert collect_sorted_rows(
        audit_df.filter("status <> 'accepted'"), "file_path", "status"
    ) == [
        ("broken.csv", "unreadable"),
        ("empty.csv", "unreadable"),
        ("large.csv", "too_large"),
        ("narrow.csv", "missing_columns"),
    ]
    rejected_rows = collect_sorted_rows(
        warehouse.rejected_rows.read(), "_file_path", "_row_number", "reason"
    )
    assert rejected_rows == [("a.csv", 3, "invalid_currency")]
    (archive_dir,) = (folder / "processed").iterdir()
    for i, (name, text) in enumerate(files.items()):
        assert ((archive_dir if i < 3 else folder) / name).read_text() == text


def test_empty_folder_initializes_bronze_table_without_writing_rows(folder, warehouse):
    assert load_drop_folder(str(folder), warehouse, MONDAY) == (0, 0, 0, 0)
    assert warehouse.bronze_transactions.location.exists()
    assert (
        warehouse.bronze_transactions.version() == warehouse.file_audit.version() == 0
    )


def test_skips_processed_files_and_loads_fixed_or_reuploaded_files(folder, warehouse):
    (folder / "kept.csv").write_text(make_csv(csv_line("kept")))
    (folder / "again.csv").write_text(make_csv(csv_line("again")))
    (folder / "repaired.csv").write_text("not a ledger")
    load_drop_folder(str(folder), warehouse, MONDAY)
    assert load_drop_folder(str(folder), warehouse, MONDAY) == (0, 1, 0, 0)

    (folder / "again.csv").write_text(make_csv(csv_line("again")))
    (folder / "repaired.csv").write_text(make_csv(csv_line("repaired")))
    load_drop_folder(str(folder), warehouse, TUESDAY)
    assert get_loaded_ids(warehouse) == ["again", "again", "kept", "repaired"]


@pytest.mark.parametrize("table", ["bronze_transactions", "file_audit"])
def test_retry_after_failed_load_loses_no_rows(folder, warehouse, table):
    (folder / "a.csv").write_text(make_csv(csv_line("a")))
    with inject_failure(getattr(warehouse, table), "append"):
        load_drop_folder(str(folder), warehouse, MONDAY)
    assert load_drop_folder(str(folder), warehouse, MONDAY).accepted_files == 1
    assert set(get_loaded_ids(warehouse)) == {"a"}


def test_sheet_load_appends_transactions_and_overwrites_budgets(tab, warehouse):
    transactions_csv = make_csv(
        csv_line("a", notes='"two\nlines"'), csv_line("b", date="soon")
    )
    budgets_header = "category,monthly_budget_eur\n"
    assert load_sheet(
        tab(transactions_csv), tab(f"{budgets_header}Old,1"), warehouse
    ) == (2, 1, 1)
    load_sheet(
        tab(transactions_csv, TUESDAY),
        tab(f"{budgets_header} Food ,tbd\n,", TUESDAY),
        warehouse,
    )

    assert collect_sorted_rows(
        warehouse.bronze_transactions.read(), "notes", "_source", "_ingested_at"
    ) == [("twolines", "google_sheets", fetched_at) for fetched_at in (MONDAY, TUESDAY)]
    rejected_df = warehouse.rejected_rows.read()
    assert (
        collect_sorted_rows(rejected_df, "_row_number", "reason")
        == [(3, "invalid_date")] * 2
    )
    assert collect_sorted_rows(warehouse.bronze_budgets.read()) == [
        ("", "", TUESDAY),
        ("Food", "tbd", TUESDAY),
    ]

    load_sheet(tab(make_csv()), tab(budgets_header), warehouse)
    assert (
        get_loaded_ids(warehouse),
        collect_sorted_rows(warehouse.bronze_budgets.read()),
    ) == (["a", "a"], [])


def test_ignores_extra_columns_and_byte_order_mark(tab, warehouse):
    transactions_tab = tab(
        f"\N{BYTE ORDER MARK}{HEADER},no.,`odd`\n{csv_line('a')},1,2"
    )
    assert load_sheet(transactions_tab, tab("category\nFood"), warehouse) == (1, 1, 0)
    assert collect_sorted_rows(warehouse.bronze_budgets.read()) == [
        ("Food", "", MONDAY)
    ]


def test_missing_column_raises_before_any_write(tab, warehouse):
    transactions_tab = tab(make_csv(csv_line("a")).replace("amount", "Amount"))
    with pytest.raises(MissingColumns, match="amount"):
        load_sheet(
            transactions_tab, tab("category,monthly_budget_eur\nFood,1"), warehouse
        )
    assert not warehouse.root.exists()


@pytest.mark.parametrize(
    "notes, complaint",
    [
        (['"open', "", ""], "a quote in row 3 is not closed"),
        (['"open', "", '"closed"'], "a quote in row 3 is not closed"),
        (["", "one,too many"], "row 4 has more cells than the header"),
    ],
)
def test_rejects_malformed_export(tab, notes, complaint):
    with pytest.raises(MalformedExportError, match=complaint):
        tab(make_csv(*(csv_line("a", notes=text) for text in ["", *notes])))


def test_rejects_non_utf8_export(spark, tmp_path):
    lines = [csv_line("a")] * 1000 + [csv_line("b", merchant="Café")]
    (tmp_path / "tab.csv").write_text(make_csv(*lines), encoding="latin-1")
    with pytest.raises(MalformedExportError, match="UTF-8"):
        read_tab(spark, str(tmp_path / "tab.csv"))


def test_large_export_is_parsed_once_and_loaded_in_parallel(
    spark, tab, tmp_path, warehouse
):
    path = tmp_path / "large.csv"
    notes = (uuid.uuid5(uuid.NAMESPACE_OID, str(i)).hex for i in range(120_000))
    path.write_text(
        make_csv(*(csv_line(f'5" {text}', notes=text[::-1]) for text in notes))
    )
    transactions_tab = read_tab(spark, str(path))
    path.write_text("no longer needed")

    assert load_sheet(transactions_tab, tab("category"), warehouse) == (
        120_000,
        120_000,
        0,
    )
    bronze_df = warehouse.bronze_transactions.read(bookkeeping=True)
    assert len(bronze_df.inputFiles()) > 1
    assert collect_sorted_rows(bronze_df, "_row_number") == [
        (row_number,) for row_number in range(2, 120_002)
    ]


def test_incremental_load_appends_only_changes_and_keeps_existing_rows(
    spark, tab, warehouse
):
    existing_rows = (
        make_log_row("same", notes=None),
        make_log_row("edited"),
        make_log_row("gone"),
    )
    warehouse.bronze_transactions.append(
        create_bronze_transactions(spark, *existing_rows)
    )
    snapshot = tab(
        make_csv(csv_line("same"), csv_line("edited", amount="11"), csv_line("new"))
    )

    appended_df = load_sheet_changes(snapshot, warehouse)
    assert collect_sorted_rows(appended_df, "transaction_id", "action") == [
        ("edited", "changed"),
        ("new", "new"),
    ]
    assert load_sheet_changes(snapshot, warehouse).isEmpty()
    assert get_loaded_ids(warehouse) == ["edited", "edited", "gone", "new", "same"]
