"""Silver staging models: deduplicated, typed transactions in EUR, and typed budgets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_date
from ledgerlake.functions.money import convert_currency, parse_amount
from ledgerlake.functions.text import is_not_blank, trim_to_null
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.latest import latest_by_key
from ledgerlake.schemas import DETAIL_FIELDS, EXPENSE, STG_TRANSACTIONS

# The latest load takes precedence. Rows in a load share a timestamp, so the raw fields break ties,
# which makes deduplication independent of file order and partitioning.
VERSION_ORDER = ("_ingested_at", *DETAIL_FIELDS, "_source")


def filter_rows_with_id(log: DataFrame) -> DataFrame:
    """Return the log rows with a non-blank transaction id."""
    return log.filter(is_not_blank("transaction_id"))


def get_latest_versions(log: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest raw row for each combination of transaction id and any ``extra_keys``.

    Ids are compared untrimmed. The latest row fully replaces older versions, even if it is invalid.
    """
    return latest_by_key(
        filter_rows_with_id(log), ["transaction_id", *extra_keys], VERSION_ORDER
    )


def normalize_transactions(raw: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Trim and cast each log row and convert its amount to EUR. Unparseable values become null.

    The output has the Silver columns, then the original id in ``_raw_id``, then any extra columns.
    """
    parsed = raw.withColumns(
        {
            "_raw_id": F.col("transaction_id"),
            "transaction_id": F.trim("transaction_id"),
            "date": parse_date(F.col("date")),
            "merchant": F.trim("merchant"),
            "amount": parse_amount(F.col("amount")),
            "currency": F.upper(F.trim("currency")),
            "type": F.lower(F.trim("type")),
            **{name: trim_to_null(name) for name in ("category", "account", "notes")},
        }
    )
    extra_columns = [name for name in raw.columns if name not in STG_TRANSACTIONS.names]
    return (
        lookup_join(parsed, fx_rates, ["currency"])
        .withColumn(
            "amount_eur", convert_currency(F.col("amount"), F.col("rate_to_eur"))
        )
        .select(*STG_TRANSACTIONS.names, "_raw_id", *extra_columns)
    )


def nullify_unused_fields(log: DataFrame, *columns: str) -> DataFrame:
    """Set log fields to null if they cannot affect the requested Silver columns.

    Every field is a tiebreaker, so Spark cannot prune any of them. However, fields that come after
    all the requested ones in the sort order cannot affect the result. Nulling them keeps those
    fields, including long notes, out of the scan and the shuffle.
    """
    fields = ["currency" if name == "amount_eur" else name for name in columns]
    last_used_index = max(
        (VERSION_ORDER.index(name) for name in fields if name in VERSION_ORDER),
        default=0,
    )
    return log.withColumns(
        dict.fromkeys(VERSION_ORDER[last_used_index + 1 :], F.lit(None).cast("string"))
    )


def stage_transactions(log: DataFrame, fx_rates: DataFrame, *columns: str) -> DataFrame:
    """Build the Silver ledger, deduplicated on ``_raw_id``, in a single shuffle.

    Pass ``columns`` to compute only those columns at a lower cost.
    """
    if not columns:
        return normalize_transactions(get_latest_versions(log), fx_rates)
    return normalize_transactions(
        get_latest_versions(nullify_unused_fields(log, *columns)), fx_rates
    ).select(*columns)


def stage_budgets(budgets: DataFrame) -> DataFrame:
    """Build the Silver budgets, keeping duplicates and unparseable amounts for quality checks."""
    return budgets.filter(
        is_not_blank("category") & F.isnotnull("monthly_budget_eur")
    ).select(
        F.trim("category").alias("category"),
        parse_amount(F.col("monthly_budget_eur")).alias("monthly_budget_eur"),
    )


def expenses(df: DataFrame, *required_columns: str) -> DataFrame:
    """Return rows of type 'expense' with no nulls in ``required_columns``."""
    expense_rows = df.filter(F.col("type") == EXPENSE)
    for name in required_columns:
        expense_rows = expense_rows.filter(F.isnotnull(name))
    return expense_rows


def filter_positive_expenses(
    transactions: DataFrame, *required_columns: str
) -> DataFrame:
    """Return expenses with a positive EUR amount and no nulls in ``required_columns``."""
    return expenses(transactions, *required_columns).filter(F.col("amount_eur") > 0)
