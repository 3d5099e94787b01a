"""Date, month and UTC timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_YEAR_MONTH_DAY = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"


def parse_date(text: Column, *, padded: bool = True) -> Column:
    """Parse a year-month-day date, returning null if it is invalid.

    ``padded`` allows leading and trailing ASCII whitespace. The format is validated first
    because Spark's cast also accepts ``2026`` and ``2026-01-05 x``.
    """
    padding = r"\s*+" if padded else ""
    return F.when(
        text.rlike(rf"\A{padding}{_YEAR_MONTH_DAY}{padding}\z"), text.try_cast("date")
    )


def month_index(date_col: Column | str) -> Column:
    """Return months since the start of year 0, a cheap grouping key that supports arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(index: Column) -> Column:
    """Format a month index as 'YYYY-MM'."""
    year = F.lpad(F.floor(index / 12).cast("string"), 4, "0")
    return F.concat(year, F.lit("-"), F.lpad((index % 12 + 1).cast("string"), 2, "0"))


def label_year(year_month: Column | str) -> Column:
    """Extract the year from a 'YYYY-MM' label."""
    return F.substring(year_month, 1, 4).cast("int")


def label_month(year_month: Column | str) -> Column:
    """Extract the month number (1 to 12) from a 'YYYY-MM' label."""
    return F.substring(year_month, 6, 2).cast("int")


def label_index(year_month: Column | str) -> Column:
    """Convert a 'YYYY-MM' label to a month index."""
    return label_year(year_month) * 12 + label_month(year_month) - 1


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(moment: Column | str, length_micros: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    elapsed = F.unix_micros(moment)
    length = F.lit(length_micros)
    return F.call_function("div", elapsed - F.pmod(elapsed, length), length)


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(moment, MICROS_PER_DAY).cast("int"))


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    tz_aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(micros(tz_aware - EPOCH)))
