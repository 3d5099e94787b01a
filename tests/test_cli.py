"""End-to-end CLI tests, from input files to printed report panels. All files are synthetic."""

import re

import pytest

from ledgerlake.cli import PANELS, main
from ledgerlake.streaming.upkeep import get_active_alerts
from tests.support import HEADER, csv_line, collect_sorted_rows


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def write(tmp_path):
    def write_lines(name: str, *lines: str):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines))
        return path

    return write_lines


@pytest.fixture
def tabs(write):
    charge_lines = (
        csv_line(f"m{month}", date=f"2026-{month}-1") for month in (1, 2, 3)
    )
    budgets_csv = write("budgets.csv", "category,monthly_budget_eur", "Food,15")
    return write("transactions.csv", HEADER, *charge_lines), budgets_csv


def test_loads_spreadsheet_and_renders_all_panels(tabs, warehouse, capsys):
    assert run("sheet", *tabs, warehouse.root) == 0
    assert run("check", "gold", warehouse.root) == 0
    for panel in PANELS:
        assert run("report", panel, warehouse.root, "--as-of", "2026-02-10") == 0
    stdout = capsys.readouterr().out
    for text in (
        "24 of 24 checks passed",
        "€-30.00",
        "Within budget",
        "Monthly Cost (EUR)",
    ):
        assert text in stdout


def test_run_blocked_by_checks_can_be_published_in_quarantine_mode(
    tabs, write, warehouse
):
    invalid_budgets_csv = write(
        "unreadable.csv", "category,monthly_budget_eur", "Food,tbd"
    )
    assert run("sheet", tabs[0], invalid_budgets_csv, warehouse.root) == 1
    assert (
        run("check", "silver", warehouse.root),
        warehouse.monthly_burn.version(),
    ) == (1, 0)
    assert run("refresh", warehouse.root, "--mode", "quarantine") == 0
    assert warehouse.monthly_burn.read().count() == 3


def test_rejects_malformed_sheet_without_writing(tabs, write, warehouse):
    unclosed_quote_csv = write(
        "unclosed.csv", HEADER, csv_line("a", notes='"open'), csv_line("b")
    )
    extra_field_csv = write("overlong.csv", "category,monthly_budget_eur", "Food,1,500")
    assert run("sheet", unclosed_quote_csv, tabs[1], warehouse.root) == 1
    assert run("sheet", tabs[0], extra_field_csv, warehouse.root) == 1
    assert not warehouse.root.exists()


def test_replays_skipped_currency_and_rolls_back_load(write, warehouse):
    upload_dir = write("drop/a.csv", HEADER, csv_line("a", currency="GBP")).parent
    rates_csv = write("rates.csv", "currency,rate_to_eur", "GBP,1.2")
    assert (
        run(
            "uploads", upload_dir, warehouse.root, "--load-only", "--time", "2026-07-01"
        )
        == 0
    )
    assert run("replay", warehouse.root, "--rates", rates_csv) == 0
    assert collect_sorted_rows(warehouse.monthly_burn.read(), "total_eur") == [(12,)]
    time_range = "2026-07-01", "2026-07-02"
    assert (
        run("rollback", "csv_upload", *time_range, warehouse.root, "--rates", rates_csv)
        == 0
    )
    assert warehouse.monthly_burn.read().isEmpty()


def test_missing_path_fails_instead_of_being_treated_as_empty(warehouse, tmp_path):
    assert run("check", "silver", warehouse.root) == run("refresh", warehouse.root) == 1
    assert run("uploads", tmp_path / "nowhere", warehouse.root) == 1
    assert not warehouse.root.exists()


def test_accepts_new_currency_when_rate_is_provided(write, warehouse, capsys):
    upload_dir = write("drop/a.csv", HEADER, csv_line("a", currency="gbp")).parent
    assert run("dry-run", upload_dir) == run("dry-run", upload_dir, "--per-file") == 0
    assert "Row 2: invalid currency 'gbp'" in capsys.readouterr().out

    rates_csv = write("rates.csv", "currency,rate_to_eur", "GBP,1.2")
    assert run("uploads", upload_dir, warehouse.root, "--rates", rates_csv) == 0
    assert collect_sorted_rows(warehouse.monthly_burn.read(), "total_eur") == [(12,)]


def test_lists_rejected_files_and_rows_with_reasons(write, warehouse, capsys):
    write("drop/narrow.csv", HEADER.removesuffix(",notes"))
    upload_dir = write("drop/dirty.csv", HEADER, csv_line("a", amount="tbd")).parent
    assert run("uploads", upload_dir, warehouse.root, "--load-only") == 0
    for kind, pattern in [
        ("files", "narrow.csv.*notes"),
        ("rows", "dirty.csv.*invalid_amount.*tbd"),
    ]:
        assert run("rejected", kind, warehouse.root) == 0
        assert re.search(pattern, capsys.readouterr().out)
    assert run("pending", upload_dir, warehouse.root) == 0
    assert re.findall(r"\|(\w+\.csv) *\|", capsys.readouterr().out) == ["narrow.csv"]


def test_streamed_upload_triggers_budget_alert(tabs, write, warehouse):
    upload_dir = write("drop/a.csv", HEADER, csv_line("a")).parent
    assert run("sheet", *tabs, warehouse.root, "--load-only") == 0
    assert (
        run("watch-uploads", upload_dir, warehouse.root)
        == run("watch-budgets", warehouse.root)
        == 0
    )
    alerts = get_active_alerts(warehouse.budget_alerts.read())
    assert collect_sorted_rows(alerts) == [("2026-01", "Food", 20, 15, 5)]


def test_compacted_log_can_be_refreshed_and_queried(tabs, warehouse, tmp_path, capsys):
    assert run("sheet", *tabs, tmp_path / "old", "--load-only") == 0
    assert run("compact", tmp_path / "old", warehouse.root) == 0
    assert run("refresh", warehouse.root, "--mode", "incremental") == 0
    assert (
        run("sql", "SELECT max(ytd_total_eur) FROM monthly_burn", warehouse.root) == 0
    )
    assert "30.00" in capsys.readouterr().out


def test_only_overwritten_tables_leave_unused_directories(tabs, warehouse, capsys):
    for _ in range(2):
        assert run("sheet", *tabs, warehouse.root, "--load-only") == 0
    assert run("unused", warehouse.root) == 0
    assert (
        capsys.readouterr().out
        == f"{warehouse.bronze_budgets.location}/0000000001-full\n"
    )


def test_predefined_query_writes_full_result(spark, sample_tables, tmp_path):
    assert (
        run("query", "silver_checks", sample_tables, "--out", tmp_path / "report") == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 19


def test_predefined_query_can_read_from_warehouse(spark, tabs, warehouse, tmp_path):
    assert run("sheet", *tabs, warehouse.root) == 0
    assert (
        run("query", "merchant_medians", warehouse.root, "--out", tmp_path / "medians")
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "medians"))) == [
        ("Shop", 3, 10.0)
    ]
    assert run("query", "load_run_stats", warehouse.root) == 0
    assert run("query", "taxonomy_violations", warehouse.root) == 1
