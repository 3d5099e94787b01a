"""Tests comparing trigram queries and secret spans with brute force. All credentials are fake."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    mask_secrets,
    with_secret_spans,
)
from ledgerlake.llm.trigrams import (
    TrigramQuery,
    build_index,
    find_candidates,
    regex_to_query,
    text_key,
)
from ledgerlake.storage.scratch import materialize
from tests.llm.support import (
    DETERMINISTIC_SETTINGS,
    assert_colliding_columns_preserved,
    make_documents,
    matching_spans,
    capture_query_plan,
    random_text,
    spans_by_id,
    uses_python,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é", r"\d"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{2,4}"]),
        ),
    ),
    max_leaves=8,
)


def matches_query(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return not query or (all if query.needs_all else any)(
        matches_query(p, text) for p in query.parts
    )


@settings(DETERMINISTIC_SETTINGS, max_examples=200)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        regex_to_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_query_filters_on_required_trigrams():
    query = regex_to_query(r"(?i)\bapi_?key\s*=|Pass(word|wd)")
    texts = ["API_KEY", "apikey", "passwd", "api key", "pass word"]
    assert [matches_query(query, text) for text in texts] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert [rule.kind for rule in RULES if not regex_to_query(rule.pattern)] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["abc|x", "(abc)*", r"\p{L}abc", "[a[bcd]efg]", r"ab\vcd", "(?iu)secret"]
)
def test_pattern_without_required_trigrams_yields_empty_query(pattern):
    assert not regex_to_query(pattern)


def test_index_lookup_returns_unverified_candidates(spark):
    documents = make_documents(
        spark, ["my TOKEN", "ken oke tok", "toke", "é", "", None]
    )
    candidates = find_candidates(build_index(documents), {7: regex_to_query("token=?")})
    joined_df = documents.join(candidates, text_key("text") == candidates["text_key"])
    assert collect_sorted_rows(joined_df, "doc_id", "query") == [(0, 7), (1, 7)]


@pytest.mark.parametrize("stored_index", [False, True])
def test_spans_match_full_scan(spark, stored_index):
    keywords = [
        "token",
        "Api_Key",
        "PASSWD",
        "secret",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "akia",
    ]
    fragments = [*keywords, *"=:\"' é😀\n", " = ", "abc", "0123456789ab", "ABCDEFGH"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    texts += [
        "token:token:abcdefg",
        "AKIA" + "X" * 15,
        "AKIA" + "X" * 16,
        "a" * 23,
        "a" * 24,
    ]

    documents = make_documents(spark, texts)
    index = materialize(build_index(documents)) if stored_index else None
    expected = [matching_spans(text, REFERENCE_RULES) for text in texts]
    spans_df = with_secret_spans(documents, GENERIC_RULES, index)
    assert spans_by_id(spans_df) == list(enumerate(expected))
    assert sum(map(bool, expected)) > 200


def test_masks_well_known_secret_formats(spark):
    label = "MADE UP PRIVATE KEY-----"
    cases = {
        f"-----BEGIN {label}\nZm9v\nYmFy\n-----END {label}": "[PRIVATE_KEY]",
        f"Bearer eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": "Bearer [WEB_TOKEN]",
        f"use ghp_{'X' * 36}.": "use [GITHUB].",
        f"(sk_live_{'X' * 24})": "([STRIPE])",
        "db://me:made-up@host": "db[URL_PASSWORD]host",
        "http://host:80/ghp_short": "http://host:80/ghp_short",
    }
    masked_df = mask_secrets(make_documents(spark, cases))
    assert collect_sorted_rows(masked_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_handles_edge_case_rows_and_long_texts(spark, capsys):
    long_text = f"{random_text(1, 100_000)} token{' ' * 100_000}! {'f' * 100_000} secret=made-up"
    rows = [(1, long_text), (2, None), (3, ""), *[(None, "token=made-up")] * 2]
    documents = with_colliding_columns(materialize(make_documents(spark, rows)))
    spans_df = with_secret_spans(documents)
    sorted_rows = rows[3:] + rows[:3]
    assert spans_by_id(spans_df) == [
        (doc_id, matching_spans(text, REFERENCE_RULES)) for doc_id, text in sorted_rows
    ]
    assert_colliding_columns_preserved(spans_df)
    plan = capture_query_plan(spans_df, capsys)
    assert not uses_python(plan) and "Exchange" not in plan


def test_rules_without_required_trigrams_need_no_index(spark):
    spans_df = with_secret_spans(make_documents(spark, ["a" * 24]), GENERIC_RULES[2:])
    assert spans_by_id(spans_df) == [(0, [("hex", 0, 24)])]


def test_handles_empty_input(spark):
    assert with_secret_spans(make_documents(spark, [])).isEmpty()
