"""Tests for masking PII and revealing terms. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from ledgerlake.llm.sanitisation import (
    DisclosurePolicy,
    find_disclosures,
    sanitise,
    with_sensitive_spans,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    matching_spans,
    capture_query_plan,
    spans_by_id,
    uses_python,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

CARD = "4111 1111 1111 1111"


def digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    luhn_terms = (
        d * (1 + position % 2) for position, d in enumerate(reversed(digits(match)))
    )
    return (
        14 <= len(digits(match)) <= 19
        and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


@pytest.fixture(scope="module")
def letters() -> list[str]:
    """Return three texts about one person, plus 60 that share their common words and one stem."""
    pii_texts = [
        "write to Ingeborg Zwiebel ib@example.org today",
        "the Zwiebel family, INGEBORG: IB@example.org",
        "😀 Zwiebel " + "to the " * 10 + "ib@example.org Ingeborg Zwiebel",
    ]
    background_texts = [
        f"write to the family today, ingots {'x' * n}" for n in range(60)
    ]
    return pii_texts + background_texts


def test_identifier_spans_match_reference_regexes(spark):
    fragments = [
        *"0127.-+@ ()a_é😀\n",
        "255.",
        "256",
        "007.",
        "1.2.3.4",
        "x@y.z",
        "+49 30",
        CARD,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"+{CARD[:-1]}",
        "1.1.1.1@x.yz",
    ]
    identifiers_only_policy = DisclosurePolicy(threshold=2)
    expected = [matching_spans(text, REFERENCE_RULES) for text in texts]
    spans_df = with_sensitive_spans(
        make_documents(spark, texts), identifiers_only_policy
    )
    assert spans_by_id(spans_df) == list(enumerate(expected))
    assert {kind for spans in expected for kind, _, _ in spans} == set(REFERENCE_RULES)


def test_revealing_terms_are_generalised_or_removed_at_any_position(spark, letters):
    sanitised = collect_sorted_rows(
        sanitise(make_documents(spark, letters)), "doc_id", "text"
    )
    assert [text for _, text in sanitised] == [
        "write to Ing* [REMOVED] [EMAIL] today",
        "the [REMOVED] family, ING*: [EMAIL]",
        "😀 [REMOVED] " + "to the " * 10 + "[EMAIL] Ing* [REMOVED]",
        *letters[3:],
    ]


def test_masks_name_whose_only_occurrence_is_with_an_email(spark, letters):
    (_, text), *_ = collect_sorted_rows(
        sanitise(make_documents(spark, letters[::3])), "doc_id", "text"
    )
    assert text == "write to Ing* [REMOVED] [EMAIL] today"


def test_does_not_leak_stems_of_masked_identifiers(spark, letters):
    texts = [
        f"{letters[0]} ingeborg@example.org +49 30 1234 1.2.3.4 Ingeborg",
        *letters[1:],
    ]
    documents = make_documents(spark, texts)
    (_, spans), *_ = spans_by_id(with_sensitive_spans(documents))
    assert [texts[0][start:end] for kind, start, end in spans if kind == "term"] == [
        "Ingeborg",
        "Zwiebel",
        "Ingeborg",
    ]


def test_disclosure_is_mutual_information_over_information_content(
    spark, letters, as_if_huge
):
    texts = [*letters, letters[0], "Ingeborg alone"]
    disclosures = find_disclosures(
        make_documents(spark, texts), DisclosurePolicy(threshold=0.5, min_texts=3)
    )
    information_content = -math.log(4 / 65)
    assert collect_sorted_rows(disclosures) == [
        (
            "ingeborg",
            "email:ib@example.org",
            pytest.approx(math.log(65 / 5) / information_content),
        ),
        ("zwi*", "email:ib@example.org", 1),
        ("zwiebel", "email:ib@example.org", 1),
    ]


def test_counts_duplicate_texts_once_and_preserves_edge_case_rows(
    spark, letters, capsys
):
    rows = [(1, letters[0])] * 3 + [
        (None, f"\ufeff{CARD}\ufeff 1.2.3.4@x.yz"),
        (2, None),
        (3, ""),
    ]
    documents = with_colliding_columns(make_documents(spark, rows))
    result = sanitise(documents, DisclosurePolicy(min_texts=2))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, "\ufeff[CARD]\ufeff [EMAIL]"),
        *[(1, "write to Ingeborg Zwiebel [EMAIL] today")] * 3,
        (2, None),
        (3, ""),
    ]
    assert result.columns == documents.columns and not uses_python(
        capture_query_plan(result, capsys)
    )
    assert_colliding_columns_preserved(result)


def test_entity_in_every_document_has_no_disclosures(spark, letters):
    assert find_disclosures(make_documents(spark, letters[:3])).isEmpty()


def test_handles_long_tokens_and_many_identifiers(spark):
    long_tokens = f"{'a' * 300_000} x {'7' * 300_000} x {'1-' * 100_000} x me@a{'.b' * 100_000} end"
    many_emails = " ".join(f"é user{i}@example.org" for i in range(20_000))
    documents = make_documents(spark, [long_tokens, many_emails])
    assert collect_sorted_rows(
        sanitise(documents, DisclosurePolicy(min_texts=2)), "doc_id", "text"
    ) == [
        (0, long_tokens[: long_tokens.index("me@")] + "[EMAIL] end"),
        (1, " ".join(["é [EMAIL]"] * 20_000)),
    ]
    (_, text), *_ = collect_sorted_rows(
        sanitise(documents).filter("doc_id = 1"), "doc_id", "text"
    )
    assert text == " ".join(["[REMOVED] [EMAIL]"] * 20_000)


def test_handles_empty_input(spark):
    assert sanitise(make_documents(spark, [])).isEmpty()
