"""Parse, convert, round and format monetary amounts.

All arithmetic is decimal, with ties rounded away from zero. A value that overflows its type
becomes null, so a data quality check reports it instead of an exception failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.schemas import MONEY, CONVERTED_MONEY, EXPENSE, INCOME

_MANTISSA = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = _MANTISSA + r"\s*+\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE][+-]?\d++\s*+\z"


def parse_amount(text: Column) -> Column:
    """Parse an ASCII number (sign and exponent allowed) to two decimal places, or null if invalid.

    Spark's cast also accepts non-ASCII digits and fully expands exponents such as
    ``1e-999999999``. The format is therefore validated first, and scientific notation is
    range-checked as a double before the exact cast.
    """
    magnitude = F.abs(text.try_cast("double"))
    in_range = F.when(magnitude < 1e-3, "0").when(magnitude < 1e17, text)
    number = F.when(text.rlike(_PLAIN_NUMBER), text).when(
        text.rlike(_SCIENTIFIC_NUMBER), in_range
    )
    return number.try_cast(MONEY)


def to_cents(value: Column) -> Column:
    """Round the value to two decimal places."""
    return value.try_cast(MONEY)


def convert_currency(amount: Column, rate: Column) -> Column:
    """Convert the amount at the given exchange rate, rounded to four decimal places."""
    return (amount * rate).try_cast(CONVERTED_MONEY)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def amount_for_type(transaction_type: str) -> Column:
    """Return the EUR amount for transactions of the given type, otherwise null."""
    return F.when(F.col("type") == transaction_type, F.col("amount_eur"))


def signed_amount() -> Column:
    """Return the signed EUR amount: positive for income, negative for expense, otherwise null."""
    return F.coalesce(amount_for_type(INCOME), -amount_for_type(EXPENSE))


def percent_of(part: Column, total: Column, digits: int = 24) -> Column:
    """Return 100 * part / total to two decimal places, or null on a zero total or overflow."""
    return F.try_divide(part * 100, total).try_cast(DecimalType(digits, 2))


def format_eur(value: Column) -> Column:
    """Format as euros, e.g. ``€1,234.50`` or ``€-1,234.50``."""
    return F.concat(F.lit("€"), F.format_number(value, 2))


def format_signed(value: Column) -> Column:
    """Format with an explicit sign, e.g. ``+1,234.50`` or ``-1,234.50``. Zero gets a plus sign."""
    return F.concat(F.when(value >= 0, "+").otherwise(""), F.format_number(value, 2))
