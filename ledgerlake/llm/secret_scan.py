"""Detect keys, tokens and passwords in text using only built-in Spark functions.

Each rule's regex is converted to a trigram query and evaluated only on the candidate texts returned
by the index. A rule with no required trigrams is evaluated on every text. Candidates are applied to
the corpus as a bounded-size Bloom filter to avoid shuffling the texts; false positives cost time
but do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.llm.bloom import build_filter
from ledgerlake.llm.spans import Detector, sort_spans, let, empty_spans, replace_spans
from ledgerlake.llm.trigrams import (
    TrigramQuery,
    build_index,
    find_candidates,
    regex_to_query,
    text_key,
)
from ledgerlake.storage.scratch import materialize

CANDIDATE_ERROR_RATE = 0.001
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT, 2)) >= 6


GENERIC_RULES = (
    Detector("assign", _ASSIGNMENT, _has_long_value),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Documented formats of some widely used credentials.
FORMAT_RULES = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,40}-----",
    ),
    Detector("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Detector("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    Detector("url_password", r"://[^\s/:@]++:[^\s/:@]++@"),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)


def with_secret_spans(
    documents: DataFrame,
    rules: Sequence[Detector] = RULES,
    index: DataFrame | None = None,
    name: str = "spans",
) -> DataFrame:
    """Add a column of the secret spans in each ``text``, sorted by start and then by rule order.

    ``index`` is a precomputed :func:`~ledgerlake.llm.trigrams.build_index` result for these
    documents. If omitted, all texts are indexed on the trigrams that the rules require.

    Returns one row per input row, including duplicates. Null or empty texts get no spans, texts are
    never truncated, and empty input gives empty output. Other columns, including their nulls, pass
    through unchanged, except that an existing column called ``name`` is overwritten.
    """
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := regex_to_query(rule.pattern))
    }

    def apply_rules(excluded_ids: Column) -> Column:
        spans_per_rule = (
            F.when(F.array_contains(excluded_ids, i), empty_spans()).otherwise(
                rule.spans(F.col("text"))
            )
            for i, rule in enumerate(rules)
        )
        return sort_spans(F.concat(*spans_per_rule), [rule.kind for rule in rules])

    return documents.withColumn(
        name, let(_excluded_query_ids(documents, queries, index), apply_rules)
    )


def mask_secrets(documents: DataFrame, rules: Sequence[Detector] = RULES) -> DataFrame:
    """Replace each secret with its kind, e.g. ``[ACCESS]``, preserving all rows and columns."""
    spans_col = unique_column_name("spans", documents)
    annotated_df = with_secret_spans(documents, rules, name=spans_col)
    return annotated_df.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


def _excluded_query_ids(
    documents: DataFrame, queries: dict[int, TrigramQuery], index: DataFrame | None
) -> Column:
    """Return the IDs of the queries for which a row's text is not a candidate."""
    query_ids = F.lit(list(queries)).cast("array<int>")
    if not queries:
        return query_ids
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    candidates_df = find_candidates(
        build_index(documents, query_trigrams) if index is None else index, queries
    )
    keys_df = materialize(
        candidates_df.select(F.xxhash64("query", "text_key").alias("key"))
    )
    is_candidate = build_filter(keys_df, CANDIDATE_ERROR_RATE).might_contain
    return let(
        text_key("text"),
        lambda key: F.filter(query_ids, lambda i: ~is_candidate(F.xxhash64(i, key))),
    )
