"""Clean and compare manually entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters and the four information separators U+001C to U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
CONTROL_CHARACTER = r"[\x00-\x1f\x7f]"
# The lookbehind anchors each attempt to the start of a whitespace run, keeping matching linear.
_OUTER_SPACE = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
_PRINTABLE_ASCII = r"\A[ -~]*+\z"

LIST_SEPARATOR = ", "


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim surrounding whitespace, then remove all control characters. Null becomes ''.

    Nearly every cell is printable ASCII, for which a plain trim gives the same result at a
    quarter of the cost.
    """
    cleaned = F.regexp_replace(text, f"{_OUTER_SPACE}|{CONTROL_CHARACTER}", "")
    is_printable = F.rlike(text, F.lit(_PRINTABLE_ASCII))
    return null_to_empty(F.when(is_printable, F.trim(text)).otherwise(cleaned))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Null input returns false."""
    return F.isnotnull(text) & (F.trim(text) != "")


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names whose condition is true into a comma-separated string, preserving order."""
    return F.concat_ws(
        LIST_SEPARATOR, *(F.when(cond, name) for name, cond in conditions.items())
    )


def join_sorted(items: Column) -> Column:
    """Sort an array of strings by code point and join it into a comma-separated string."""
    return F.array_join(F.sort_array(items), LIST_SEPARATOR)
