"""Split CSV text into records and fields.

Spark's CSV reader binds columns by position across all files, has no record numbers and
silently repairs malformed quoting. Uploads need per-file headers, record numbers and quote
validation, so they are parsed with regular expressions instead. Every quantifier is possessive,
so matching takes linear time and long fields cannot overflow the stack.

A quote opens a quoted section only at the start of a field; elsewhere it is a literal
character. LF, CRLF and CR all end a record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = r"(?:\A\ufeff)?+"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"[^,\r\n]*+"
# On an unclosed quote, _FIELD consumes the rest of the text and _CLOSED_FIELD does not match.
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'


def split_records(text: Column) -> Column:
    """Split text into records, dropping line endings, blank lines and a leading byte order mark."""
    record_pattern = rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)"
    return F.regexp_extract_all(text, F.lit(record_pattern), 1)


def quotes_are_closed(record: Column) -> Column:
    """Check that the record has no unclosed quotes. Only a file's last record can fail."""
    return record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*+)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    value = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), value).otherwise(field)
