"""Tests comparing the shared tokenization and shingling helpers with plain Python."""

import re
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm.words import (
    WHITESPACE_TRANSLATION,
    ALPHANUMERIC_TRANSLATION,
    block_udf,
    shingle_sets,
    tokenize_texts,
)
from tests.llm.support import DETERMINISTIC_SETTINGS, make_documents
from tests.support import collect_sorted_rows

TEXTS = st.lists(
    st.none() | st.text("aAb1 \t\n\x00\x1c._Éé😀\N{NO-BREAK SPACE}", max_size=30)
)


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_tokens_match_reference_regexes(texts):
    patterns = {
        WHITESPACE_TRANSLATION: rb"\S+",
        ALPHANUMERIC_TRANSLATION: rb"[a-z0-9\x80-\xff]+",
    }
    for translation, pattern in patterns.items():
        tokenized = tokenize_texts(
            pa.array(["cut off", *texts], pa.string())[1:], translation
        )
        tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
        assert [tokens[start:end] for start, end in pairwise(tokenized.bounds)] == [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=9), max_size=6),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_intersections_match_python_sets(texts, width):
    tokenized = tokenize_texts(
        pa.array(map(" ".join, texts), pa.string()), WHITESPACE_TRANSLATION
    )
    actual = [shingles.tolist() for shingles in shingle_sets(tokenized, width)]
    expected = [
        {
            tuple(text[start : start + width])
            for start in range(max(1, len(text) - width + 1))
        }
        - {()}
        for text in texts
    ]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_block_udf_limits_block_size_without_splitting_texts(spark):
    def compute_block_size(texts):
        return pa.array(
            [pc.sum(pc.binary_length(texts)).as_py() or 0] * len(texts), pa.int64()
        )

    documents = make_documents(
        spark, ["x" * 3000] * 20 + [None, "y" * 50_000]
    ).coalesce(1)
    sizes = collect_sorted_rows(
        documents.select(
            "doc_id", block_udf(compute_block_size, "long", 10_000)("text")
        )
    )
    assert max(size for _, size in sizes[:18]) <= 13_000 and sizes[-1][1] >= 50_000
