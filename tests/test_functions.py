"""Tests comparing column expressions with plain Python. The malformed strings are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import dates, money
from ledgerlake.functions.text import clean_text
from tests.support import create_df, collect_rows, utc


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def generate_random_strings(alphabet, count: int, max_length: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_clean_text_strips_whitespace_then_removes_control_characters(spark):
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()]
    texts = generate_random_strings(
        [*whitespace, *"\x00\x01\x7f", chr(0x200B), chr(0xFEFF), *"aé  " * 4], 3000, 7
    )
    expected = [
        "".join(c for c in text.strip() if c >= " " and c != "\x7f") for text in texts
    ]
    assert apply_column_function(spark, clean_text, [None, *texts]) == ["", *expected]


def test_clean_text_preserves_space_after_leading_control_character(spark):
    assert apply_column_function(spark, clean_text, [" \x01 a\tb "]) == [" ab"]


def test_parse_amount_matches_python_decimal(spark):
    def parse_with_decimal(text):
        if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", text):
            return None
        if Decimal(text).copy_abs() >= 10**16:
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    texts = generate_random_strings("00145599..e+- \t_d", 6000, 8)
    assert apply_column_function(spark, money.parse_amount, texts) == [
        parse_with_decimal(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text, amount",
    [
        ("1.005", "1.01"),
        ("-1.005", "-1.01"),
        ("9999999999999999.994", "9999999999999999.99"),
        ("9999999999999999.995", None),
        ("0" * 60 + "12.5", "12.50"),
        ("0e400", "0.00"),
        ("1e-999999999", "0.00"),
        ("1e2147483647", None),
        ("١٢", None),
        ("\x005", None),
        ("nan", None),
        ("1,500.00", None),
    ],
)
def test_parse_amount_edge_cases(spark, text, amount):
    assert apply_column_function(spark, money.parse_amount, [text]) == [
        amount and Decimal(amount)
    ]


def test_parse_date_accepts_only_valid_year_month_day(spark):
    invalid_dates = [
        "2026-02-30",
        "2026",
        "2026-01",
        "05/01/2026",
        "2026-01-05 x",
        "0000-01-01",
        "+2026-1-5",
    ]
    parsed = apply_column_function(
        spark,
        dates.parse_date,
        ["2026-1-5", "\t2024-02-29 ", "0001-01-01", *invalid_dates],
    )
    assert parsed == [
        date(2026, 1, 5),
        date(2024, 2, 29),
        date.min,
        *[None] * len(invalid_dates),
    ]


def test_parse_date_rejects_whitespace_when_padding_is_disabled(spark):
    texts = [" 2026-01-05", "2026-01-05\n"]
    assert (
        apply_column_function(
            spark, lambda text: dates.parse_date(text, padded=False), texts
        )
        == [None] * 2
    )


def test_month_labels_round_trip(spark):
    def round_trip_label(day):
        return dates.month_label(
            dates.label_index(dates.month_label(dates.month_index(day)))
        )

    days = [date.min, date(2025, 12, 31), date(2026, 1, 1), date.max]
    assert apply_column_function(spark, round_trip_label, days, "date") == [
        "0001-01",
        "2025-12",
        "2026-01",
        "9999-12",
    ]


def test_utc_day_returns_date_in_utc(spark):
    timestamps = [
        utc("2026-05-31T23:59:59.999999"),
        utc("2026-06-01"),
        utc("1969-12-31T23:59:59.5"),
    ]
    assert apply_column_function(spark, dates.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_amount_formatting_preserves_precision(spark):
    values = [Decimal("-1234.50"), Decimal(0), Decimal("9999999999999999.99")]
    data_type = "decimal(18,2)"
    assert apply_column_function(spark, money.format_eur, values, data_type) == [
        f"€{v:,.2f}" for v in values
    ]
    assert apply_column_function(spark, money.format_signed, values, data_type) == [
        f"{v:+,.2f}" for v in values
    ]
