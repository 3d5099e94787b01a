"""PII detection for direct identifiers: email addresses, IP addresses, card and phone numbers.

The patterns use possessive quantifiers and match only from the start of a character run. They find
the same matches as the plain patterns, without backtracking or recursion over very long runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.spans import Detector, sort_spans, let, empty_spans

_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(f"^{_OCTET}$"))


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_right: Column) -> Column:
            weighted = F.substring(digits, -pos_from_right, 1).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), passes_luhn)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


IDENTIFIERS = (
    Detector("email", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?+[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
IDENTIFIER_KINDS = tuple(detector.kind for detector in IDENTIFIERS)


def identifier_spans(text: Column) -> Column:
    """Return all identifier spans, sorted by position. Spans of different kinds may overlap."""
    spans = F.concat(*(detector.spans(text) for detector in IDENTIFIERS))
    may_contain_pii = text.rlike("[0-9@]")
    return F.when(may_contain_pii, sort_spans(spans, IDENTIFIER_KINDS)).otherwise(
        empty_spans()
    )


def canonical_entity(kind: Column, value: Column) -> Column:
    """Normalize an identifier to a ``kind:value`` key that is independent of its formatting."""
    normalized = F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        F.lower(value)
    )
    return F.concat_ws(":", kind, normalized)
