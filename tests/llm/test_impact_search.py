"""Test top-k search against a brute-force implementation."""

import math

import numpy as np
import pytest

from ledgerlake.llm.impact_search import Shard, build_index, quantise, search
from tests.llm.support import with_colliding_columns
from tests.support import create_df, collect_sorted_rows


def make_vectors(spark, rows):
    embeddings = create_df(spark, rows, "vec_id long, embedding array<float>")
    return quantise(with_colliding_columns(embeddings))


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    def score(a: int, b: int) -> int:
        pairs = zip(vectors[a], vectors[b])
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in pairs)

    results = []
    for query_id in query_ids:
        top_k = sorted(
            (-score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("kind", ["dense", "ties", "a third alike"])
def test_top_k_is_exact_across_shards_and_query_blocks(spark, kind):
    rng = np.random.default_rng(4)
    matrix = rng.normal(0, 0.3, (900, 12)).astype(np.float32)
    if kind == "ties":
        matrix = np.rint(matrix)
    if kind == "a third alike":
        matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -450))
    vectors_df = make_vectors(spark, vectors.items())
    index = build_index(vectors_df, postings_per_shard=3000)
    result_df = search(
        index,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        skip_own_id=True,
        queries_per_block=16,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 5
    )


def test_score_bound_terminates_search_early_with_few_candidates_to_rescore(
    spark, monkeypatch
):
    matrix = np.random.default_rng(5).normal(0, 0.2, (3000, 16)).astype(np.float32)
    shard = Shard(
        build_index(make_vectors(spark, enumerate(matrix.tolist()))).toArrow()
    )
    original_accumulate = shard._accumulate
    postings_read = []

    def accumulate_spy(totals, segments, gains):
        postings_read.append(shard.sizes[segments].sum())
        original_accumulate(totals, segments, gains)

    monkeypatch.setattr(shard, "_accumulate", accumulate_spy)
    candidates = shard.possible_members(shard.vectors[0], 5)
    assert set(np.argsort(shard.vectors @ shard.vectors[0])[-5:]) <= set(candidates)
    assert len(candidates) < 200 and sum(postings_read) < 0.7 * matrix.size


def test_edge_case_vectors(spark):
    valid_vectors = dict(
        enumerate([[1, -0.001], [0, 0], [], [-1], [0.5, 0.5, 9], [1e6, 2], [1] * 3000])
    )
    invalid_vectors = [
        None,
        [1, None],
        [math.nan, 0],
        [0, math.inf],
        [-math.inf],
        [1e30],
    ]
    duplicate_or_null_id_rows = [(0, [1, -0.001]), (3, [-2]), (None, [1, 1])]
    vectors_df = make_vectors(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            *duplicate_or_null_id_rows,
        ],
    )
    result_df = search(build_index(vectors_df), vectors_df, 10, skip_own_id=True)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        valid_vectors, list(valid_vectors), 10
    )


def test_returns_self_match_unless_skipped_and_no_rows_for_empty_inputs(spark):
    vectors_df = make_vectors(spark, [(7, [1.0])])
    index = build_index(vectors_df)
    empty_df = vectors_df.limit(0)
    assert collect_sorted_rows(search(index, vectors_df, 5)) == [(7, 1, 7, 256 * 256)]
    assert search(index, vectors_df, 5, skip_own_id=True).isEmpty()
    assert (
        search(index, empty_df, 5).isEmpty()
        and search(build_index(empty_df), vectors_df, 5).isEmpty()
    )
