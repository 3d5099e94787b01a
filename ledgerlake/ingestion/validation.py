"""Validation rules for raw transactions entering Bronze, shared by all sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_date
from ledgerlake.functions.money import parse_amount
from ledgerlake.functions.text import clean_text, null_to_empty
from ledgerlake.operators.joins import AllowedValues, with_membership
from ledgerlake.schemas import CURRENCIES, LEDGER_FIELDS, TYPES

# Maps each rejection reason to the field it checks, in evaluation order.
REASON_FIELDS = {
    "empty_id": "transaction_id",
    "invalid_currency": "currency",
    "invalid_type": "type",
    "invalid_amount": "amount",
    "invalid_date": "date",
}
CLEANED_FIELDS = tuple(name for name in LEDGER_FIELDS if name != "amount")


def normalized_fields() -> dict[str, Column]:
    """Return non-null expressions that normalise the text fields for Bronze.

    The amount keeps its raw value, and a valid date needs no cleaning.
    """
    fields = {name: clean_text(name) for name in CLEANED_FIELDS if name != "date"}
    return fields | {
        "currency": F.upper(fields["currency"]),
        "type": F.lower(fields["type"]),
    }


def validate(raw_df: DataFrame, currencies: AllowedValues = CURRENCIES) -> DataFrame:
    """Add ``reason``: the first validation rule the row fails, or null if it is valid."""
    fields = normalized_fields()
    flagged = with_membership(raw_df, "_known_currency", fields["currency"], currencies)
    is_valid = {
        "transaction_id": fields["transaction_id"] != "",
        "currency": F.col("_known_currency"),
        "type": fields["type"].isin(*TYPES),
        "amount": (parse_amount(F.col("amount")) > 0).eqNullSafe(True),
        "date": parse_date(F.col("date"), padded=False).isNotNull(),
    }
    failures = (
        F.when(~is_valid[field], reason) for reason, field in REASON_FIELDS.items()
    )
    return flagged.withColumn("reason", F.coalesce(*failures)).drop("_known_currency")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid rows, normalised for Bronze."""
    return validated.filter(F.isnull("reason")).withColumns(normalized_fields())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values."""
    return validated.filter(F.isnotnull("reason"))


def bad_value() -> Column:
    """Return the raw value of the field that failed validation."""
    values = (
        F.when(F.col("reason") == reason, F.col(name))
        for reason, name in REASON_FIELDS.items()
    )
    return F.coalesce(*values)


def issue_message(row_number: Column) -> Column:
    """A row's fault in words, like ``Row 7: invalid amount '12d'``; null if it has none."""
    field = F.substring_index("reason", "_", -1)
    error = F.when(F.col("reason") == "empty_id", "empty transaction_id").otherwise(
        F.concat(
            F.lit("invalid "),
            field,
            F.lit(" '"),
            null_to_empty(bad_value()),
            F.lit("'"),
        )
    )
    return F.concat(F.lit("Row "), row_number.cast("string"), F.lit(": "), error)


def count_outcomes(validated: DataFrame, *keys: str) -> DataFrame:
    """Count total, valid and skipped rows per key, with a breakdown by rejection reason."""
    reason_counts = validated.groupBy(*keys, "reason").count()
    conditions = {
        "total_rows": F.lit(True),
        "valid_rows": F.isnull("reason"),
        "skipped_rows": F.isnotnull("reason"),
        **{reason: F.col("reason") == reason for reason in REASON_FIELDS},
    }
    return reason_counts.groupBy(*keys).agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def cleaning_changes(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Return the row keys, raw value and cleaned value of every cell that cleaning changes."""
    cells = raw_df.unpivot(list(keys), list(CLEANED_FIELDS), "column_name", "raw_value")
    cleaned = cells.withColumn("clean_value", clean_text("raw_value"))
    return cleaned.filter(F.col("raw_value") != F.col("clean_value"))
