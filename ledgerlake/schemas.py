"""Ledger constants and explicit schemas for every table. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LEDGER_FIELDS = (
    "transaction_id",
    "date",
    "merchant",
    "amount",
    "currency",
    "type",
    "category",
    "account",
    "notes",
)
DETAIL_FIELDS = LEDGER_FIELDS[1:]
BUDGET_FIELDS = ("category", "monthly_budget_eur")

# Accepted values for a valid transaction.
CURRENCIES = ("EUR", "USD", "INR")
BASE_CURRENCY = "EUR"
INCOME, EXPENSE = TYPES = ("income", "expense")
SHEET_SOURCE, UPLOAD_SOURCE = SOURCES = ("google_sheets", "csv_upload")

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
CONVERTED_MONEY = DecimalType(18, 4)
EXACT_TOTAL = DecimalType(28, 4)
RATE = DecimalType(10, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_LEDGER = dict.fromkeys(LEDGER_FIELDS, STRING)
RAW_BUDGET = dict.fromkeys(BUDGET_FIELDS, STRING)

# Inputs
UPLOAD_FILES = build_schema(
    file_id=LONG, file_path=STRING, arrived_at=TIMESTAMP, content=BinaryType()
)
SHEET_TRANSACTIONS = build_schema(sheet_row=LONG, fetched_at=TIMESTAMP, **RAW_LEDGER)
SHEET_BUDGETS = build_schema(sheet_row=LONG, fetched_at=TIMESTAMP, **RAW_BUDGET)
FX_RATES = build_schema(currency=STRING, rate_to_eur=RATE)
FX_QUOTES = build_schema(
    currency=STRING, rate_date=DATE, rate_to_eur=RATE, _ingested_at=TIMESTAMP
)
CATEGORY_TAXONOMY = build_schema(category=STRING, type=STRING)

# Bronze: raw ingested data, stored as strings
BRONZE_TRANSACTIONS = build_schema(**RAW_LEDGER, _source=STRING, _ingested_at=TIMESTAMP)
BRONZE_BUDGETS = build_schema(**RAW_BUDGET, _ingested_at=TIMESTAMP)
WITHDRAWALS = build_schema(source=STRING, since=TIMESTAMP, until=TIMESTAMP)
FIRST_SEEN_TRANSACTIONS = build_schema(**RAW_LEDGER)
REJECTED_ROWS = build_schema(
    _ingested_at=TIMESTAMP,
    _source=STRING,
    _file_path=STRING,
    _row_number=LONG,
    reason=STRING,
    **RAW_LEDGER
)
FILE_AUDIT = build_schema(
    file_id=LONG,
    file_path=STRING,
    size_bytes=LONG,
    status=STRING,
    missing_columns=STRING,
    extra_columns=STRING,
    total_rows=LONG,
    valid_rows=LONG,
    skipped_rows=LONG,
    _ingested_at=TIMESTAMP,
)

# Silver: current ledger state with typed columns
STG_TRANSACTIONS = build_schema(
    transaction_id=STRING,
    date=DATE,
    merchant=STRING,
    amount=MONEY,
    currency=STRING,
    amount_eur=CONVERTED_MONEY,
    type=STRING,
    category=STRING,
    account=STRING,
    notes=STRING,
    _source=STRING,
    _ingested_at=TIMESTAMP,
)
STG_BUDGETS = build_schema(category=STRING, monthly_budget_eur=MONEY)
CHECK_REPORT = build_schema(
    table_name=STRING,
    column_name=STRING,
    check_name=STRING,
    failures=LONG,
    passed=BooleanType(),
)

# Gold: data marts
BURN_KEY = ("year_month", "category", "type")
MONTHLY_BURN = build_schema(
    year_month=STRING,
    category=STRING,
    type=STRING,
    total_eur=MONEY,
    ytd_total_eur=MONEY,
)
INCOME_VS_EXPENSE = build_schema(
    year_month=STRING,
    total_income_eur=MONEY,
    total_expense_eur=MONEY,
    net_eur=MONEY,
    rolling_3m_avg_net_eur=MONEY,
)
BUDGET_VARIANCE = build_schema(
    year_month=STRING,
    category=STRING,
    actual_eur=MONEY,
    budget_eur=MONEY,
    variance_eur=MONEY,
    variance_pct=DecimalType(8, 2),
    over_budget=BooleanType(),
)
SUBSCRIPTION_TRACKER = build_schema(
    merchant=STRING,
    estimated_monthly_cost_eur=MONEY,
    first_seen=DATE,
    last_seen=DATE,
    occurrence_count=INT,
)

# Quarantined staging rows, with their failed checks
_FAILED_CHECKS = build_schema(failed_checks=ArrayType(STRING))
QUARANTINED_TRANSACTIONS = StructType([*STG_TRANSACTIONS, *_FAILED_CHECKS])
QUARANTINED_BUDGETS = StructType([*STG_BUDGETS, *_FAILED_CHECKS])

# Streaming monitor tables
BUDGET_ALERTS = build_schema(
    sequence=LONG,
    event=STRING,
    year_month=STRING,
    category=STRING,
    actual_eur=MONEY,
    budget_eur=MONEY,
    excess_eur=MONEY,
)
LOAD_WINDOWS = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    _source=STRING,
    total_rows=LONG,
    blank_id_rows=LONG,
    faulty_rows=LONG,
)
FEED_ACTIVITY = build_schema(
    account=STRING,
    period=LONG,
    first_load=TIMESTAMP,
    last_load=TIMESTAMP,
    total_rows=LONG,
)

# Internal columns stored alongside the public ones: Bronze row lineage, the untrimmed id used as
# the Silver upsert key, and the additive sums used to update monthly totals incrementally.
ROW_LINEAGE = build_schema(_file_id=LONG, _row_number=LONG)
FILE_ID = build_schema(_file_id=LONG)
RAW_ID = build_schema(_raw_id=STRING)
BURN_SUMS = build_schema(_rows=LONG, _priced_rows=LONG, _exact_eur=EXACT_TOTAL)
CASHFLOW_SUMS = build_schema(
    _rows=LONG, _income_eur=EXACT_TOTAL, _expense_eur=EXACT_TOTAL
)
