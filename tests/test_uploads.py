"""Tests for parsing and validating CSV uploads. The malformed files and rows are synthetic."""

import csv
import io
import random

import pytest

from ledgerlake.ingestion import uploads, validation
from ledgerlake.ingestion.uploads import UploadRules
from ledgerlake.schemas import LEDGER_FIELDS
from tests.support import (
    HEADER,
    csv_line,
    create_df,
    collect_rows,
    create_bronze_transactions,
    collect_sorted_rows,
    make_log_row,
)

VALID_CSV = f"{HEADER}\n{csv_line('a')}\n"


def scan_uploads(spark, *contents: str | bytes, path="upload.csv", rules=UploadRules()):
    rows = [
        (file_id, path, content.encode() if isinstance(content, str) else content)
        for file_id, content in enumerate(contents)
    ]
    files_df = create_df(spark, rows, "file_id long, file_path string, content binary")
    return uploads.scan_files(files_df, rules)


def parse_csv_reference(text: str) -> list[list[str]] | None:
    """Parse CSV text into records one character at a time. Return None if a quote is unclosed."""
    records = []
    record = []
    value = ""
    line = ""
    state = "start"
    for char in text + "\n":
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state in ("start", "closed"):
            state, value = "quoted", value + char * (state == "closed")
        elif char == ",":
            record = [*record, value]
            value = ""
            state = "start"
        elif char in "\r\n":
            if line.strip(" \t"):
                records.append([*record, value])
            record, value, line, state = [], "", "", "start"
            continue
        else:
            state, value = "plain", value + char
        line += char
    return None if state == "quoted" else records


def test_parser_matches_reference_parser_on_random_input(spark):
    rng = random.Random(3)
    bodies = [
        "".join(rng.choices('"",,,\n\r \tab\\é\x85\x00', k=rng.randrange(30)))
        for _ in range(3000)
    ]
    reference_records = {
        file_id: parse_csv_reference(body) for file_id, body in enumerate(bodies)
    }
    readable_files = {
        file_id: records
        for file_id, records in reference_records.items()
        if records is not None and all(len(record) <= 9 for record in records)
    }
    scanned_df = scan_uploads(spark, *(f"{HEADER}\n{body}" for body in bodies))

    assert 0 < len(readable_files) < len(bodies)
    assert collect_sorted_rows(
        uploads.audit_files(scanned_df), "file_id", "status"
    ) == [
        (file_id, "accepted" if file_id in readable_files else "unreadable")
        for file_id in reference_records
    ]
    assert collect_sorted_rows(
        uploads.records(scanned_df), "file_id", "record_number", *LEDGER_FIELDS
    ) == [
        (file_id, record_number, *record, *[""] * (9 - len(record)))
        for file_id, records in readable_files.items()
        for record_number, record in enumerate(records, start=2)
    ]


def test_csv_writer_output_round_trips_regardless_of_column_order(spark):
    rng = random.Random(4)
    rows = [
        {name: "".join(rng.choices('",\r\n NA\\', k=4)) for name in LEDGER_FIELDS}
        for _ in range(200)
    ]
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, ["extra", *reversed(LEDGER_FIELDS)])
    writer.writeheader()
    writer.writerows(rows)
    records_df = uploads.records(
        scan_uploads(spark, buffer.getvalue().encode("utf-8-sig"))
    )
    assert collect_rows(records_df, *LEDGER_FIELDS) == [
        tuple(row.values()) for row in rows
    ]


def test_only_well_formed_utf8_is_readable(spark):
    suffixes = [
        b"\xc3\xa9",
        b"\xf0\x9f\x98\x80",
        b"\xe9",
        b"\xc0\x80",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
    ]
    audit_df = uploads.audit_files(
        scan_uploads(spark, *(VALID_CSV.encode() + suffix for suffix in suffixes))
    )
    statuses = [
        status for _, status in collect_sorted_rows(audit_df, "file_id", "status")
    ]
    assert statuses == ["accepted"] * 2 + ["unreadable"] * 4


def test_large_fields_and_long_whitespace_runs_are_parsed_without_truncation(spark):
    notes = 'a "long", long\nnote ' * 100_000
    quoted = '"' + notes.replace('"', '""') + '"'
    content = (
        f"{HEADER}\n{csv_line('a', notes=quoted)}" + "\n" * 1_000_000 + " " * 1_000_000
    )
    assert collect_sorted_rows(
        uploads.records(scan_uploads(spark, content)), "notes"
    ) == [(notes,)]


@pytest.mark.parametrize(
    "path, status",
    [
        ("template.csv", "ignored"),
        ("old/a.csv", "ignored"),
        ("a.csv.bak", "ignored"),
        ("a.csv\n", "ignored"),
        ("Template.csv", "accepted"),
        ("_A.CSV", "accepted"),
    ],
)
def test_uploads_are_filtered_by_path(spark, path, status):
    assert collect_sorted_rows(
        uploads.audit_files(scan_uploads(spark, VALID_CSV, path=path)), "status"
    ) == [(status,)]


def test_size_limit_is_inclusive(spark):
    scanned_df = scan_uploads(
        spark, VALID_CSV, VALID_CSV + "\n", rules=UploadRules(max_bytes=len(VALID_CSV))
    )
    assert collect_sorted_rows(
        uploads.audit_files(scanned_df), "file_id", "status"
    ) == [
        (0, "accepted"),
        (1, "too_large"),
    ]


def test_audit_reports_header_mismatches_and_record_counts(spark):
    scanned_df = scan_uploads(
        spark,
        HEADER.replace("amount", "Amount").replace("date", " date"),
        f"{HEADER},z,b,z",
        f"{VALID_CSV}{csv_line('a')}\n{csv_line('')}",
        "",
    )
    assert collect_sorted_rows(
        uploads.audit_files(scanned_df).drop("file_path", "size_bytes")
    ) == [
        (0, "missing_columns", "amount, date", " date, Amount", None, None, None),
        (1, "accepted", "", "b, z", 0, 0, 0),
        (2, "accepted", "", "", 3, 2, 1),
        (3, "unreadable", None, None, None, None, None),
    ]


def test_duplicate_header_resolves_to_first_column(spark):
    scanned_df = scan_uploads(spark, f"{HEADER},merchant\n{csv_line('a')},Other")
    assert collect_sorted_rows(uploads.records(scanned_df), "merchant") == [("Shop",)]


def test_dry_run_shows_all_errors_and_first_ten_valid_records(spark):
    lines = [
        csv_line("", currency="GBP"),
        *[csv_line("a")] * 12,
        csv_line("b", amount=" 12d"),
    ]
    preview_df = uploads.dry_run(scan_uploads(spark, "\n".join([HEADER, *lines])))
    assert collect_sorted_rows(
        preview_df, "record_number", "message", "valid_rows", "skipped_rows"
    ) == [
        (2, "Row 2: empty transaction_id", 12, 2),
        *((record_number, None, 12, 2) for record_number in range(3, 13)),
        (15, "Row 15: invalid amount ' 12d'", 12, 2),
    ]


def test_only_first_failed_rule_is_reported(spark):
    invalid_fields = {
        "currency": None,
        "type": "refund",
        "amount": "0.004",
        "date": " 2026-01-05",
    }
    rows = [make_log_row("\t", **invalid_fields)]
    rows += [
        make_log_row("a", **dict(list(invalid_fields.items())[num_fixed:]))
        for num_fixed in range(5)
    ]
    reasons = collect_rows(
        validation.validate(create_bronze_transactions(spark, *rows)), "reason"
    )
    assert [reason for (reason,) in reasons] == [*validation.REASON_FIELDS, None]


def test_valid_rows_are_normalized_but_keep_raw_amount(spark):
    row = make_log_row(
        " a\n",
        date="2026-1-5",
        amount=" 1e3",
        currency=" usd ",
        type="EXPENSE",
        notes=None,
    )
    accepted_df = validation.accepted(
        validation.validate(create_bronze_transactions(spark, row))
    )
    assert collect_sorted_rows(accepted_df, *LEDGER_FIELDS) == [
        ("a", "2026-1-5", "Shop", " 1e3", "USD", "expense", "Food", "Main", "")
    ]
