"""Test suffix arrays and benchmark matching against brute-force implementations."""

import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm.decontamination import drop_contaminated, with_benchmark_matches
from ledgerlake.llm.suffix_array import SuffixArray
from ledgerlake.llm.words import WHITESPACE_TRANSLATION, tokenize_texts
from tests.llm.support import (
    DETERMINISTIC_SETTINGS,
    assert_colliding_columns_preserved,
    make_documents,
    capture_query_plan,
    random_text,
    with_colliding_columns,
)
from tests.support import create_df, collect_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("n_words", "matches", "n_hit", "longest_match", "item_ids")


def brute_force_matches(words: list[str], items: list[list[str]], window: int) -> tuple:
    matches, matched_item_ids = set(), set()
    for item_id, item in enumerate(items):
        for offset in range(len(item)):
            for start in range(len(words)):
                length = len(commonprefix([words[start:], item[offset:]]))
                if length >= min(window, len(item)):
                    matches.add((start, start + length))
                    matched_item_ids.add(str(item_id))
    maximal_matches = [
        {"start": start, "end": end}
        for start, end in sorted(matches)
        if sum(a <= start and end <= b for a, b in matches) == 1
    ]
    matched_positions = {pos for start, end in matches for pos in range(start, end)}
    longest_match = max((end - start for start, end in matches), default=0)
    return (
        len(words),
        maximal_matches,
        len(matched_positions),
        longest_match,
        sorted(matched_item_ids),
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=20), max_size=5))
def test_suffixes_are_sorted(texts):
    suffix_array = SuffixArray(
        tokenize_texts(
            pa.array(map(" ".join, texts), pa.string()), WHITESPACE_TRANSLATION
        )
    )
    tokens = suffix_array.tokens.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@pytest.mark.parametrize("bytes_per_pass", [10**6, 150])
def test_matches_against_brute_force(spark, bytes_per_pass):
    rng = random.Random(7)
    items = [rng.choices("abc", k=rng.randrange(3, 25)) for _ in range(12)] + [
        ["a"] * 12
    ]
    texts = [rng.choices("abcd", k=rng.randrange(30)) for _ in range(150)]
    texts += [
        rng.choice(items)[rng.randrange(4) :] + rng.choice(items) for _ in range(40)
    ]
    texts += [["a"] * 30, ["a"] * 9]

    documents = make_documents(spark, map(" ".join, texts))
    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    result_df = with_benchmark_matches(documents, benchmark, 6, bytes_per_pass).orderBy(
        "doc_id"
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        brute_force_matches(words, items, 6) for words in texts
    ]


def test_edge_case_rows_in_documents_and_benchmark(spark, capsys):
    item = "one two three four five six seven eight nine ten Élan"
    benchmark = create_df(
        spark,
        [(1, item), (1, item), (2, None), (3, "?!"), (None, "no id")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, "ONE, two_three\nfour-five six seven eight nine TEN"),
        (2, "two three four five six seven eight nine ten élan"),
        (3, "one two three four five"),
        (4, "six seven eight nine ten"),
        (4, "six seven eight nine ten"),
        (5, None),
        (6, ""),
        (None, "has no id"),
    ]
    documents = with_colliding_columns(make_documents(spark, rows)).coalesce(1)
    result_df = with_benchmark_matches(documents, with_colliding_columns(benchmark))
    assert collect_sorted_rows(
        result_df.filter("n_hit > 0"), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (None, 3, 2, []),
        (1, 10, 10, ["1"]),
    ]
    assert_colliding_columns_preserved(result_df)
    clean_df = drop_contaminated(documents, benchmark)
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (2,),
        (3,),
        (4,),
        (4,),
        (5,),
        (6,),
    ]
    assert (
        clean_df.columns == documents.columns
        and "Exchange" not in capture_query_plan(clean_df, capsys)
    )


def test_matches_long_item_at_end_of_very_long_text(spark):
    item = random_text(1, 5000)
    documents = make_documents(spark, [f"{random_text(2, 500_000)} {item}"])
    result_df = with_benchmark_matches(
        documents, create_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert collect_rows(result_df, "matches") == [
        ([{"start": 500_000, "end": 505_000}],)
    ]


def test_empty_inputs(spark):
    documents = make_documents(spark, ["some text"])
    benchmark = create_df(spark, [(1, "text")], ITEMS_SCHEMA)
    unmatched_df = with_benchmark_matches(documents, benchmark.limit(0))
    assert collect_rows(unmatched_df, *RESULT_COLUMNS) == [(2, [], 0, 0, [])]
    assert with_benchmark_matches(documents.limit(0), benchmark).isEmpty()
