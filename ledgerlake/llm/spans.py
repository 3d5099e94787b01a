"""Find and replace text spans using built-in Spark functions.

A span is a struct of ``kind``, ``start``, ``end`` and ``replacement``. Offsets are zero-based code
point positions and the end is exclusive. No expression is quadratic in text length or span count.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of span: leftmost, non-overlapping regex matches that satisfy a predicate.

    The pattern uses Java regex syntax and must not match the empty string. A match rejected by
    ``accepts`` is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull

    def spans(self, text: Column) -> Column:
        """Return the detected spans in text order, or an empty array for null text."""

        def to_span(match: Column) -> Column:
            return span(
                self.kind, match.start, match.end, F.lit(f"[{self.kind.upper()}]")
            )

        def build_accepted_spans(values: Column) -> Column:
            matches = _attach_offsets(text, self.pattern, values)
            spans = F.transform(
                F.filter(matches, lambda match: self.accepts(match.value)), to_span
            )
            return F.when(F.exists(values, self.accepts), spans).otherwise(
                empty_spans()
            )

        return let(all_matches(text, self.pattern), build_accepted_spans)


def span(kind: str, start: Column, end: Column, replacement: Column) -> Column:
    """Build a span struct."""
    fields = {
        "kind": F.lit(kind),
        "start": start,
        "end": end,
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(_SPANS_SCHEMA)


def all_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of the pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the results of :func:`all_matches` as structs of ``value``, ``start`` and ``end``."""
    return let(
        all_matches(text, pattern),
        lambda values: _attach_offsets(text, pattern, values),
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in ``kinds``."""

    def sort_key(s: Column) -> Column:
        return s.start.cast("long") * len(kinds) + F.array_position(
            F.lit(list(kinds)), s.kind
        )

    return F.array_sort(
        spans, lambda a, b: F.signum(sort_key(a) - sort_key(b)).cast("int")
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: _slice_utf32(utf32, s.start, s.end)),
    )


def gaps_between(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each of the sorted spans and after the last one."""

    def extract_gaps(utf32: Column) -> Column:
        gap_ends = F.array_append(spans["start"], F.length(text))
        return F.zip_with(
            _covered_end_offsets(spans),
            gap_ends,
            lambda start, end: _slice_utf32(utf32, start, end),
        )

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), extract_gaps)
    ).otherwise(F.array(text))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted spans, skipping any already fully covered. Null text stays null."""
    return _rewrite_spans(
        text, spans, lambda s, newly_covered: F.when(newly_covered > 0, s.replacement)
    )


def blank_spans(text: Column, spans: Column) -> Column:
    """Replace every character covered by the sorted spans with a space."""
    return _rewrite_spans(
        text, spans, lambda _, newly_covered: F.repeat(F.lit(" "), newly_covered)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes with a doubling stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)

        def combine_with_previous(current: Column, index: Column) -> Column:
            previous = F.get(acc, index - stride)
            return F.when(index < stride, current).otherwise(combine(previous, current))

        return F.transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        max_exponent = F.log2(F.size(array) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def _covered_end_offsets(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _rewrite_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement_fn(span, n)``; ``n`` counts its newly covered characters."""

    def build_replacement(s: Column, covered_end: Column) -> Column:
        return replacement_fn(s, s.end - F.greatest(s.start, covered_end))

    replacements = F.zip_with(spans, _covered_end_offsets(spans), build_replacement)
    segments = F.zip_with(
        gaps_between(text, spans), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


def _attach_offsets(text: Column, pattern: str, values: Column) -> Column:
    """Derive match offsets from cumulative gap and match lengths, as Spark does not return them."""
    gaps = F.slice(F.split(text, pattern), 1, F.size(values))
    segment_lengths = F.zip_with(
        gaps, values, lambda gap, value: F.length(gap) + F.length(value)
    )
    return F.zip_with(
        values,
        prefix_scan(segment_lengths, operator.add),
        lambda value, end: F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        ),
    )


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, which unlike UTF-8 allow random access."""
    slice_bytes = F.substring(
        utf32, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4
    )
    # Prepend a byte order mark so the decoder does not strip one at the start of the slice itself.
    return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), slice_bytes), "UTF-32")
