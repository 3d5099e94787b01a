"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from ledgerlake.llm import near_duplicates
from ledgerlake.llm.likeness import ShingleSimilarity
from ledgerlake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ledgerlake.llm.queries import NEAR_DUPLICATE_SIMILARITY
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(
    texts: list[str], similarity: ShingleSimilarity
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        for words in map(str.split, texts)
    ]
    cluster_ids = list(range(len(texts)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        is_similar = 100 * len(first & second) >= similarity.min_percent * len(
            first | second
        )
        if is_similar and cluster_ids[a] != cluster_ids[b]:
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (n, len(shingle_sets[n]), cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def spy_on_tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the tile sizes at each comparison step."""
    original_compare = near_duplicates._ComponentFinder._doubts
    tile_sizes = []

    def compare_spy(finder, tiles):
        tile_sizes.append(
            [
                size
                for (size,) in collect_sorted_rows(
                    tiles.groupBy("tile").count(), "count"
                )
            ]
        )
        return original_compare(finder, tiles)

    monkeypatch.setattr(near_duplicates._ComponentFinder, "_doubts", compare_spy)
    return tile_sizes


def test_transitive_clusters_much_larger_than_tile_size_match_brute_force(
    spark, monkeypatch
):
    rng = random.Random(11)
    texts = [random_text(seed, 30 + 10 * seed) for seed in range(6)]
    for _ in range(250):
        texts.append(edited(rng.choice(texts), rng.randrange(4), rng))
    rng.shuffle(texts)
    tile_sizes = spy_on_tile_sizes(monkeypatch)
    result_df = group_near_duplicates(
        make_documents(spark, texts), NEAR_DUPLICATE_SIMILARITY, tile_nodes=3
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        texts, NEAR_DUPLICATE_SIMILARITY
    )
    assert len(tile_sizes) == 2


def test_large_cluster_and_shared_boilerplate_take_linear_work_in_small_tiles(
    spark, monkeypatch, as_if_huge
):
    rng = random.Random(12)
    texts = [
        edited(random_text(1, 150), rng.choice([1, 1, 1, 6]), rng) for _ in range(300)
    ]
    texts += [
        f"{random_text(2, 64)} {random_text(seed, 9)}" for seed in range(100, 400)
    ]
    tile_sizes = spy_on_tile_sizes(monkeypatch)
    result_df = group_near_duplicates(make_documents(spark, texts), tile_nodes=16)
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        texts, ShingleSimilarity()
    )
    assert max(map(max, tile_sizes)) < 50 and sum(map(sum, tile_sizes)) < 10 * len(
        texts
    )


def test_similarity_threshold_short_texts_and_edge_case_rows(spark):
    words = random_text(3, 22).split()
    long_text = random_text(4, 200_000)
    rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:19])),
        (12, " ".join(words[4:])),
        (20, "Two\tWORDS"),
        (21, " two words\n"),
        (22, "two"),
        (23, "É"),
        (24, "é"),
        (30, None),
        (31, " "),
        (32, " "),
        (None, "two"),
        (40, long_text),
        (41, f"{long_text} more"),
        (41, f"{long_text} more"),
        (41, "another text under the same id"),
    ]
    documents = with_colliding_columns(make_documents(spark, rows))
    assert collect_sorted_rows(
        group_near_duplicates(documents, NEAR_DUPLICATE_SIMILARITY)
    ) == [
        (None, 1, None, True),
        (10, 20, 10, True),
        (11, 17, 10, False),
        (12, 16, 12, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(n, 1, n, True) for n in (22, 23, 24)],
        *[(n, 0, n, True) for n in (30, 31, 32)],
        (40, 199_998, 40, True),
        (41, 4, 41, True),
        *[(41, 199_999, 40, False)] * 2,
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(5, 100)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} x"),
        (4, "alone"),
        (5, ""),
        (6, ""),
        (None, text),
    ]
    documents = with_colliding_columns(make_documents(spark, rows)).withColumn(
        "kept", F.lit("no")
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]
    assert deduplicated_df.columns == documents.columns
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
