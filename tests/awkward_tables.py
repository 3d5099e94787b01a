"""A small synthetic ledger in which nearly every row is an edge case.

All values, including the deliberately corrupted ones, are made up for the tests. They are sampled
from short lists so that ties, duplicates and collisions are common. The data is also skewed: one
id, one merchant and one account each cover a large share of the rows.
"""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from ledgerlake.schemas import LEDGER_FIELDS
from tests.support import HEADER, csv_line, utc, write_input_tables

DAYS = [
    str(date(year, month, 1) + timedelta(days=offset))
    for year, month in [
        (2024, 3),
        (2025, 1),
        (2025, 5),
        (2025, 6),
        (2026, 1),
        (2026, 5),
        (2026, 7),
    ]
    for offset in (-2, -1, 0, 1, 4)
]
VALID_VALUES = {
    "date": DAYS,
    "merchant": ["Big Shop"] * 6 + ["Flix", "flix", "Café", "", "～", "\U0001f600"],
    "amount": ["10"] * 4
    + ["10.00", "10.01", "10.2", "9.80", "12.345", "1.2e+01", "400"],
    "currency": ["EUR"] * 6 + ["USD", "INR"],
    "type": ["expense"] * 3 + ["income"],
    "category": ["Food", "Food", "Media", "Cafés", "Wages", ""],
    "account": ["Main"] * 3 + ["Card", "Joint", "main", "Cash"],
    "notes": ["", "", "rice", 'said "hi", left', "two\nlines"],
}
EDGE_CASE_VALUES = {
    "date": [
        "2025-3-7",
        " 2025-06-01",
        "2025-06-01\n",
        "2025-02-30",
        "2026",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "05/01/2026",
        "２０２５-01-01",
    ],
    "merchant": [" Big Shop ", "  ", "\tFlix", "\x01 Flix\u00a0", "Fl\x7fix"],
    "amount": [
        "0",
        "-5",
        "-0.005",
        "0.004",
        "nan",
        "1_000",
        "17,80",
        "1d",
        " 5\t",
        "+.5",
        "5.",
        "١٢",
        "9999999999999999999",
        "999999999999999",
        "1e400",
    ],
    "currency": [" usd ", "eur", "GBP", "\tEUR", "E\x00UR"],
    "type": ["EXPENSE", " Income", "refund"],
    "category": ["food", "CAFÉS", " Food", "Pets", "  "],
    "account": [" Main", "  "],
    "notes": ["  ", "x" * 5_000, "\\"],
}
LOAD_TIMES = [
    utc(text)
    for text in (
        "2025-01-31T23:59:59.999999",
        "2025-02-01",
        "2025-03-03",
        "2025-04-02T00:00:00.000001",
        "2025-06-15T13:00",
        "2025-06-15T14:00",
        "2026-05-31T23:59:59",
        "2026-06-01",
        "2026-06-20",
        "2026-07-10",
    )
]
FETCH_TIMES = [utc("2025-05-31T23:00"), utc("2025-07-01"), utc("2026-06-20")]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_input_tables(
        output_dir,
        bronze_transactions=_random_log(rng),
        sheet_transactions=[
            _random_transaction(rng, ids=150)
            | {"fetched_at": fetched_at, "sheet_row": 2 * row}
            for fetched_at in FETCH_TIMES
            for row in range(1, 200)
        ],
        upload_files=_random_uploads(rng),
        bronze_budgets=[(*_random_budget(rng), LOAD_TIMES[0]) for _ in range(14)],
        sheet_budgets=[
            (row, fetched_at, *_random_budget(rng))
            for fetched_at in FETCH_TIMES
            for row in range(2, 12)
        ],
        fx_rates=[
            ("EUR", Decimal(1)),
            ("USD", Decimal("0.903755")),
            ("INR", Decimal("0.000004")),
        ],
        fx_quotes=[
            (
                rng.choice(["USD", "INR", "GBP", "EUR"]),
                date.fromisoformat(rng.choice(DAYS[6:20])),
                rng.choice([None, Decimal(0), Decimal("0.9"), Decimal("1.234567")]),
                rng.choice(LOAD_TIMES[:2]),
            )
            for _ in range(60)
        ],
        category_taxonomy=[
            *(
                (name, "expense")
                for name in ("Food", "FOOD", "Media", "Cafés", "Transfer Out")
            ),
            *((name, "income") for name in ("Wages", "Transfer In")),
        ],
    )


def _random_transaction(rng: random.Random, ids: int) -> dict:
    row = {
        name: rng.choice(
            [*EDGE_CASE_VALUES[name], "", None]
            if rng.random() < 0.08
            else VALID_VALUES[name]
        )
        for name in VALID_VALUES
    }
    valid_id = f"t{rng.randrange(ids)}"
    edge_case_ids = [
        None,
        "",
        " ",
        "\t",
        f" {valid_id}",
        f"{valid_id} ",
        "runaway",
        "runaway",
    ]
    return row | {
        "transaction_id": rng.choice(edge_case_ids) if rng.random() < 0.2 else valid_id
    }


def _random_log(rng: random.Random) -> list[dict]:
    def add_ingestion_metadata(row: dict) -> dict:
        source = rng.choice(["google_sheets", "csv_upload"] * 10 + ["by_hand"])
        return row | {"_source": source, "_ingested_at": rng.choice(LOAD_TIMES)}

    rows = [_random_transaction(rng, ids=1_200) for _ in range(1_800)]
    for i, row in enumerate(rows[:360]):
        transaction_type, category = rng.choice(
            [("expense", "Transfer Out"), ("income", "Transfer In")]
        )
        # Half the transfer legs share one memo; the rest have few enough candidates to be matched.
        memo = "move" if i % 2 else f"move {rng.randrange(50)}"
        row.update(
            type=transaction_type,
            category=category,
            amount="50",
            currency="EUR",
            notes=memo,
        )
        row.update(date=rng.choice(DAYS[:5]), account=f"Pot {rng.randrange(25)}")
    log_rows = [add_ingestion_metadata(row) for row in rows + rng.choices(rows, k=400)]
    hot_key_rows = [
        rng.choice(log_rows[-2:])
        | {"transaction_id": "runaway", "_ingested_at": LOAD_TIMES[4] + delay}
        for delay in (timedelta(hours=hours) for hours in range(300))
    ]
    return log_rows + hot_key_rows + rng.choices(log_rows, k=100)


def _random_budget(rng: random.Random) -> tuple:
    category = rng.choice(
        ["Food", "Food", "Media ", "Cafés", "\tCafés", "Boat", "", None]
    )
    return category, rng.choice(
        ["30", "100.005", " 2e1 ", "0.01", "0", "-4", "tbd", "", None]
    )


def _random_uploads(rng: random.Random) -> list[tuple]:
    def generate_csv() -> bytes:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample([*LEDGER_FIELDS, "extra"], k=10),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writeheader()
        writer.writerows(
            _random_transaction(rng, ids=150) for _ in range(rng.randrange(40))
        )
        return buffer.getvalue().encode()

    valid_csv = f"{HEADER}\n{csv_line('u1', merchant='Café')}\n"
    contents = [generate_csv() for _ in range(12)] + [
        b"",
        b" \n\t\n",
        HEADER.encode(),
        valid_csv.encode("utf-8-sig"),
        valid_csv.encode("latin-1"),
        valid_csv.encode("utf-16"),
        valid_csv.replace(",", ";").encode(),
        valid_csv.replace("amount", "Amount").encode(),
        valid_csv.replace("notes", "notes,notes,,z").encode(),
        f'{valid_csv}"never closed'.encode(),
        f"{valid_csv}{csv_line('u2')},too many\n".encode(),
        f'\r\n{valid_csv}\r  \rshort,2026-01-01\r"a""b"c"d,x"y\r""'.encode(),
    ]
    file_names = [
        "template.csv",
        "Template.csv",
        "A.CSV",
        "a.csv.bak",
        "old/a.csv",
        "_a.csv",
        ".csv",
        "März [1, 100%].csv",
        "same.csv",
        "same.csv",
    ]
    files = [(f"{i}.csv", content) for i, content in enumerate(contents)]
    files += [(name, valid_csv.encode()) for name in file_names]
    return [
        (i, name, utc("2026-07-05") + timedelta(days=rng.randrange(-2, 2)), content)
        for i, (name, content) in enumerate(files)
    ]
