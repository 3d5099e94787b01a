"""Ingest spreadsheet snapshots: full tabs of raw cells, with ``sheet_row`` and ``fetched_at``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_text, join_matching_names, null_to_empty
from ledgerlake.ingestion.validation import accepted, validate
from ledgerlake.models.staging import get_latest_versions
from ledgerlake.operators.joins import AllowedValues, lookup_join
from ledgerlake.operators.latest import latest_by_key, compute_timestamp_literal
from ledgerlake.schemas import (
    BRONZE_TRANSACTIONS,
    BUDGET_FIELDS,
    CURRENCIES,
    DETAIL_FIELDS,
    LEDGER_FIELDS,
    SHEET_SOURCE,
)
from ledgerlake.storage.scratch import materialize


class MissingColumns(ValueError):
    """Raised when the transactions tab is missing required columns."""


def validate_tab(
    tab_df: DataFrame, currencies: AllowedValues = CURRENCIES
) -> DataFrame:
    """Validate the transactions tab, adding ``reason`` and the Bronze ingestion metadata.

    Raises :class:`MissingColumns` if any ledger field is missing from the header (case-sensitive).
    """
    missing = sorted(set(LEDGER_FIELDS) - set(tab_df.columns))
    if missing:
        raise MissingColumns(
            f"the transactions tab lacks the columns {', '.join(missing)}"
        )
    with_metadata = tab_df.select(
        *LEDGER_FIELDS,
        F.lit(SHEET_SOURCE).alias("_source"),
        F.col("fetched_at").alias("_ingested_at"),
        F.lit(None).cast("string").alias("_file_path"),
        F.col("sheet_row").alias("_row_number"),
    )
    return validate(with_metadata, currencies)


def get_latest_fetch(tab_df: DataFrame) -> DataFrame:
    """Return the rows of the most recent fetch."""
    return tab_df.filter(
        F.col("fetched_at") == compute_timestamp_literal(tab_df, F.max("fetched_at"))
    )


def budget_rows(tab_df: DataFrame) -> DataFrame:
    """Convert the latest fetch of the budget tab to Bronze rows. Validation happens in Silver."""
    category, amount = (
        name if name in tab_df.columns else F.lit("") for name in BUDGET_FIELDS
    )
    return get_latest_fetch(tab_df).select(
        clean_text(category).alias("category"),
        null_to_empty(amount).alias("monthly_budget_eur"),
        F.col("fetched_at").alias("_ingested_at"),
    )


def diff_fetches(tab_df: DataFrame) -> DataFrame:
    """Return the transactions added, edited or removed in each fetch, including invalid ones.

    Deletions are visible only here, since the transaction log does not record them. Fetches are
    compared with a join on transaction ID and fetch time, a key that is unique on both sides.
    """
    next_fetch = F.lead("fetched_at").over(Window.orderBy("fetched_at"))
    fetches = materialize(
        tab_df.select("fetched_at").distinct().withColumn("next_fetch", next_fetch)
    )
    rows_with_id = tab_df.select(
        "fetched_at",
        "sheet_row",
        clean_text("transaction_id").alias("transaction_id"),
        F.struct(*(null_to_empty(name).alias(name) for name in DETAIL_FIELDS)).alias(
            "cells"
        ),
    ).filter(F.col("transaction_id") != "")

    def build_diff_side(fetch_col: str, output_col: str) -> DataFrame:
        """Return the rows of either the earlier or the later fetch in each consecutive pair."""
        fetch_pairs = fetches.dropna().select(
            F.col(fetch_col).alias("fetched_at"), "next_fetch"
        )
        joined = lookup_join(rows_with_id, fetch_pairs, ["fetched_at"], "inner")
        deduplicated = latest_by_key(
            joined, ["next_fetch", "transaction_id"], ["sheet_row"]
        )
        return deduplicated.select(
            "next_fetch", "transaction_id", F.col("cells").alias(output_col)
        )

    before, after = F.col("before"), F.col("after")
    compared = build_diff_side("fetched_at", "before").join(
        build_diff_side("next_fetch", "after"), ["next_fetch", "transaction_id"], "full"
    )
    changed_columns = join_matching_names(
        {name: before[name] != after[name] for name in DETAIL_FIELDS}
    )
    return compared.filter(~before.eqNullSafe(after)).select(
        F.col("next_fetch").alias("fetched_at"),
        "transaction_id",
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("edited")
        .alias("change"),
        F.when(before != after, changed_columns).alias("changed_columns"),
    )


def get_new_or_changed_rows(tab_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the latest fetch's valid rows that differ from the log, with ``action`` new or changed."""
    incoming = get_latest_versions(accepted(validate_tab(get_latest_fetch(tab_df))))
    details = F.struct(*(null_to_empty(name).alias(name) for name in DETAIL_FIELDS))
    existing = get_latest_versions(log_df).select(
        "transaction_id", details.alias("known")
    )
    action = F.when(F.isnull("known"), "new").when(F.col("known") != details, "changed")
    return (
        incoming.join(existing, "transaction_id", "left")
        .select(*BRONZE_TRANSACTIONS.names, "_row_number", action.alias("action"))
        .filter(F.isnotnull("action"))
    )
