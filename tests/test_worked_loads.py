"""Tests for ingestion, data quality and history queries, using hand-calculated results for boundary cases."""

from datetime import date
from decimal import Decimal

from ledgerlake.history import queries as history
from ledgerlake.ingestion import queries as ingestion
from ledgerlake.plans import queries as plans
from ledgerlake.quality import queries as quality
from tests.support import (
    HEADER,
    csv_line,
    collect_sorted_rows,
    make_log_row,
    collect_sorted_strings,
    utc,
)

SHEET_SOURCE = "google_sheets"
JULY_TIMESTAMPS = {day: utc(f"2026-07-{day:02}") for day in range(1, 20)}


def make_sheet_row(
    day: int, row_number: int, transaction_id: str | None, **fields: str | None
) -> dict:
    return make_log_row(transaction_id, **fields) | {
        "sheet_row": row_number,
        "fetched_at": JULY_TIMESTAMPS[day],
    }


def test_sheet_snapshot_diff(run_on):
    sheet_rows = [
        make_sheet_row(1, 2, "moved", notes=None),
        make_sheet_row(1, 3, "edited"),
        make_sheet_row(1, 4, "back"),
        make_sheet_row(2, 9, "\tmoved "),
        make_sheet_row(2, 2, "edited"),
        make_sheet_row(2, 3, "edited", date="2026-1-5", notes=" "),
        make_sheet_row(3, 2, "back"),
        make_sheet_row(4, 2, " "),
    ]
    assert collect_sorted_rows(
        run_on(ingestion.sheet_snapshot_diff, sheet_transactions=sheet_rows)
    ) == [
        (JULY_TIMESTAMPS[2], "back", "removed", None),
        (JULY_TIMESTAMPS[2], "edited", "edited", "date, notes"),
        (JULY_TIMESTAMPS[3], "back", "added", None),
        (JULY_TIMESTAMPS[3], "edited", "removed", None),
        (JULY_TIMESTAMPS[3], "moved", "removed", None),
        (JULY_TIMESTAMPS[4], "back", "removed", None),
    ]


def test_text_cleaning(run_on):
    raw_fields = dict(
        merchant="\x00 Shop", amount=" 1 ", category="Fo\tod", account=None
    )
    sheet_rows = [
        make_sheet_row(
            1, 2, "\N{NO-BREAK SPACE}a\x1f", notes="\N{ZERO WIDTH SPACE}", **raw_fields
        )
    ]
    changes_df = run_on(ingestion.text_cleaning, sheet_transactions=sheet_rows)
    assert collect_sorted_rows(changes_df, "column_name", "clean_value") == [
        ("category", "Food"),
        ("merchant", " Shop"),
        ("transaction_id", "a"),
    ]


def test_ingest_counts(run_on):
    sheet_rows = [
        make_sheet_row(1, 2, "a", amount="0.005"),
        make_sheet_row(1, 3, "a", amount="0.004", date="soon"),
        make_sheet_row(1, 4, None, currency="GBP"),
        make_sheet_row(2, 2, "a", date="2026-02-29"),
        make_sheet_row(2, 3, "a", currency="GBP", type="gift"),
        make_sheet_row(2, 4, "a", type="gift"),
    ]
    assert collect_sorted_rows(
        run_on(ingestion.ingest_counts, sheet_transactions=sheet_rows)
    ) == [
        (JULY_TIMESTAMPS[1], 3, 1, 2, 1, 0, 0, 1, 0),
        (JULY_TIMESTAMPS[2], 3, 0, 3, 0, 1, 1, 0, 1),
    ]


def test_combine_sources(run_on):
    csv_bytes = "\n".join(
        [HEADER, csv_line("a", amount="3"), csv_line("b", amount="3")]
    ).encode()
    sheet_rows = [
        make_sheet_row(9, 2, "a", amount="2"),
        make_sheet_row(11, 2, "b", amount="2"),
    ]
    combined_df = run_on(
        plans.combine_sources,
        make_log_row("a", amount="1"),
        sheet_transactions=[*sheet_rows, make_sheet_row(11, 3, "a", amount="tbd")],
        upload_files=[(1, "new.csv", JULY_TIMESTAMPS[19], csv_bytes)],
    )
    assert collect_sorted_rows(
        combined_df, "transaction_id", "amount", "_ingested_at", "sendings", "sources"
    ) == [
        ("a", 3, JULY_TIMESTAMPS[10], 3, 2),
        ("b", 2, JULY_TIMESTAMPS[11], 2, 2),
    ]


def test_silver_check_failures(run_on):
    failures_df = run_on(
        quality.silver_check_failures,
        make_log_row("corrected", "2026-05-01", amount="tbd"),
        make_log_row("corrected"),
        make_log_row("twin"),
        make_log_row(" twin"),
        make_log_row("zero", amount="0.004"),
        make_log_row("untyped", type=None),
        bronze_budgets=[
            ("Food", "0.01", JULY_TIMESTAMPS[1]),
            ("Pets", "", JULY_TIMESTAMPS[1]),
        ],
    )
    assert collect_sorted_strings(
        failures_df, "row_key", "column_name", "check_name"
    ) == [
        "Pets | monthly_budget_eur | not_null",
        "twin | transaction_id | unique",
        "twin | transaction_id | unique",
        "untyped | type | not_null",
        "zero | amount | positive",
        "zero | amount_eur | positive",
    ]


def test_key_checks(run_on):
    report_df = run_on(
        quality.key_checks,
        make_log_row("a"),
        make_log_row("undated", date=None),
        fx_rates=[
            ("EUR", Decimal(1)),
            ("USD", Decimal(0)),
            ("INR", Decimal("0.000001")),
        ],
        bronze_budgets=[
            ("Food", "5", JULY_TIMESTAMPS[1]),
            (" Food", "6", JULY_TIMESTAMPS[1]),
        ],
    )
    assert collect_sorted_strings(report_df) == [
        "budget_variance | year_month, category | unique | 1 | False",
        "fx_rates | currency | not_null | 0 | True",
        "fx_rates | currency | unique | 0 | True",
        "fx_rates | rate_to_eur | not_null | 0 | True",
        "fx_rates | rate_to_eur | positive | 1 | False",
        "monthly_burn | year_month, category, type | unique | 0 | True",
    ]


def test_gate_history(run_on):
    daily_results_df = run_on(
        quality.gate_history,
        make_log_row("a", "2026-06-01T08:00", amount="-1"),
        make_log_row("a", "2026-06-01T23:59:59.999999"),
        make_log_row("a", "2026-06-02", amount="tbd", currency="GBP"),
        make_log_row(" ", "2026-06-03"),
        make_log_row("a", "2026-06-05"),
        make_log_row("a ", "2026-06-06"),
        make_log_row(" a", "2026-06-06"),
    )
    assert collect_sorted_rows(daily_results_df) == [
        (date(2026, 6, 1), 1, 0, 0, False),
        (date(2026, 6, 2), 1, 1, 0, True),
        (date(2026, 6, 3), 1, 1, 0, True),
        (date(2026, 6, 5), 1, 0, 0, False),
        (date(2026, 6, 6), 3, 0, 1, True),
    ]


def test_bronze_column_profile(run_on):
    rows = [
        make_log_row("a", notes=notes)
        for notes in (None, "", "  ", " 😀", "\tb", "B", "B")
    ]
    profile_df = run_on(
        quality.bronze_column_profile,
        *rows,
        make_log_row("a", notes=None, _source=SHEET_SOURCE),
    )
    assert profile_df.count() == 18
    assert collect_sorted_rows(profile_df.filter("column_name = 'notes'")) == [
        ("csv_upload", "notes", 7, 1, 2, 1, 5, 2),
        (SHEET_SOURCE, "notes", 1, 1, 0, 0, 0, None),
    ]


def test_mart_reconciliation(run_on):
    half_cent_rows = [
        make_log_row(name, amount="0.01", currency="USD", category=name)
        for name in "AB"
    ]
    uncategorised_row = make_log_row(
        "unfiled", amount="2.01", currency="USD", category=" "
    )
    assert collect_sorted_strings(
        run_on(quality.mart_reconciliation, *half_cent_rows, uncategorised_row)
    ) == [
        "2026-01 | expense | 1.02 | 0.02 | 1 | 1.01 | -0.01",
        "2026-01 | income | 0.00 | 0.00 | 0 | 0.00 | 0.00",
    ]


def test_transaction_history(run_on):
    versions_df = run_on(
        history.transaction_history,
        make_log_row("a", "2026-07-01"),
        make_log_row("a", "2026-07-01", amount="1"),
        make_log_row("a", "2026-07-02", _source=SHEET_SOURCE),
        make_log_row("a", "2026-07-03", notes=None),
        make_log_row("a", "2026-07-04"),
        make_log_row(" ", "2026-07-04"),
    )
    assert collect_sorted_rows(
        versions_df, "version", "amount", "notes", "valid_from", "valid_to", "loads"
    ) == [
        (1, "10", "", JULY_TIMESTAMPS[1], JULY_TIMESTAMPS[3], 2),
        (2, "10", None, JULY_TIMESTAMPS[3], JULY_TIMESTAMPS[4], 1),
        (3, "10", "", JULY_TIMESTAMPS[4], None, 1),
    ]


def test_dedup_tie_conflicts(run_on):
    conflicts_df = run_on(
        history.dedup_tie_conflicts,
        *[make_log_row("tied", "2026-07-02")] * 2,
        make_log_row("tied", "2026-07-02", notes=None, _source=SHEET_SOURCE),
        *(make_log_row("settled", "2026-07-01", amount=amount) for amount in "12"),
        *[make_log_row("settled", "2026-07-01T00:00:00.000001")] * 2,
    )
    assert collect_sorted_rows(conflicts_df) == [
        ("tied", JULY_TIMESTAMPS[2], 3, 2, "notes, _source")
    ]


def test_source_reconciliation(run_on):
    reconciliation_df = run_on(
        history.source_reconciliation,
        make_log_row("same", amount="12.5", category="", notes="one"),
        make_log_row(
            "same", amount="12.50", category=None, notes="other", _source=SHEET_SOURCE
        ),
        make_log_row("different"),
        make_log_row("different", "2026-05-01", _source=SHEET_SOURCE),
        make_log_row("different", merchant="shop", _source=SHEET_SOURCE),
        make_log_row(" same", _source=SHEET_SOURCE),
        make_log_row("upload"),
        make_log_row("upload", _source="fax"),
    )
    assert collect_sorted_rows(
        reconciliation_df, "transaction_id", "status", "sheet_eur", "upload_eur"
    ) == [
        (" same", "sheet_only", 10, None),
        ("different", "different", 10, 10),
        ("same", "same", 12.5, 12.5),
        ("upload", "upload_only", None, 10),
    ]


def test_arrival_lateness(run_on):
    lateness_df = run_on(
        history.arrival_lateness,
        make_log_row("post-dated", "2026-01-04T23:59"),
        make_log_row("corrected", "2026-01-06", date="2025-12-01"),
        make_log_row("corrected", "2026-06-01"),
        make_log_row("just in time", "2026-01-31T23:59"),
        make_log_row("late", "2026-02-01"),
        make_log_row("undated", date="soon"),
    )
    assert collect_sorted_rows(lateness_df) == [("2026-01", 4, 1, 27, 27, 1)]


def test_month_close_restatement(run_on):
    restated_df = run_on(
        history.month_close_restatement,
        make_log_row("wage", "2026-01-31T23:59:59", amount="100", type="income"),
        make_log_row("late", "2026-02-01", amount="30"),
        make_log_row("moved", "2026-01-10", amount="7"),
        make_log_row("moved", "2026-03-01", amount="8", date="2026-02-10"),
    )
    assert collect_sorted_rows(restated_df) == [
        ("2026-01", 2, 2, 93, 70, -23),
        ("2026-02", 0, 1, 0, -8, -8),
    ]
