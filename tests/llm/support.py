"""Helpers for small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
import re
from collections.abc import Iterable

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows

# Generate the same examples on every run, regardless of machine load.
DETERMINISTIC_SETTINGS = settings(
    derandomize=True, deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names of the operators' temporary columns, plus some that are tricky to reference.
COLLIDING_COLUMN_NAMES = """
    key label count size rate weight term entity node known tile cell bucket shard block original
    content metadata fingerprint row_key sketch text_key position row at bytes impacts payload
    _key_0 _spans_0 _terms_0 _salt_0 _best_0 _rate_0 _source_0 _overlap_0 _row_key_0 _keys a.b
""".split()


def make_documents(
    spark: SparkSession, rows: Iterable[str | None | tuple]
) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or (doc_id, text[, source])."""

    def build_row(
        doc_id: int | None, text: str | None, source: str | None = "web"
    ) -> tuple:
        return (
            doc_id,
            text,
            source and "en",
            source,
            None if text is None else len(text),
        )

    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    return create_df(
        spark, [build_row(*row) for row in rows_with_ids], DOCUMENTS_SCHEMA
    )


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "ghijklmnop")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("tags")
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert set(collect_sorted_rows(df, *COLLIDING_COLUMN_NAMES)) == {
        ("mine",) * len(COLLIDING_COLUMN_NAMES)
    }


def spans_by_id(df: DataFrame) -> list[tuple[int | None, list[tuple[str, int, int]]]]:
    span_strings = F.transform(
        "spans", lambda span: F.concat_ws(" ", span.kind, span.start, span.end)
    )
    return [
        (
            doc_id,
            [
                (kind, int(start), int(end))
                for kind, start, end in map(str.split, spans)
            ],
        )
        for doc_id, spans in collect_sorted_rows(
            df.select("doc_id", span_strings.alias("spans"))
        )
    ]


def matching_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    """Find matching spans by brute force, given rules as ``kind: (pattern, match validator)``."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def uses_python(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow", plan))
