"""Exact top-k search by inner product over an impact-ordered index.

Components are quantised to integer impacts. The index is partitioned into shards of bounded size,
and within a shard each dimension's postings are grouped into segments of equal impact. Queries are
evaluated score-at-a-time, largest contribution first (Anh and Moffat, "Pruned query evaluation
using pre-computed impacts", 2006). Evaluation stops early once an upper bound on the remaining
segments rules out all but a few candidates, which are then rescored exactly.

Queries are partitioned into blocks, and each task searches one shard with one block, so neither
the index nor the query set has to fit in memory.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import sizes_to_offsets, run_starts
from ledgerlake.storage.scratch import materialize

POSTINGS_PER_SHARD = 1_000_000
QUERIES_PER_BLOCK = 512
# Early-stop checks per query and shard, and the largest share of vectors (beyond k) left to rescore.
MAX_EARLY_STOP_CHECKS = 8
RESCORED_SHARE = 1 / 16
# Below this squared norm, no inner product or partial sum overflows 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62


def quantise(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``impacts``: ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    so large that scores could overflow 64 bits. Vectors may have any number of components,
    including 0. Other columns are ignored, whatever their names.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    impacts = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(F.col("vec_id").cast("long"), impacts.alias("impacts"))


def build_index(
    vectors: DataFrame, postings_per_shard: int = POSTINGS_PER_SHARD
) -> DataFrame:
    """Build and materialize an index of quantised vectors.

    Each row is a segment with ``shard``, ``dimension``, ``impact`` and ``vec_ids``. Duplicate ids
    are resolved by keeping the lexicographically greatest vector.
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size("impacts"))).first()
    num_shards = max(1, math.ceil(count * (width or 1) / postings_per_shard))
    segments = (
        _deduplicate_and_partition(vectors, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(
            _build_segments,
            "shard long, dimension long, impact long, vec_ids array<long>",
        )
    )
    return materialize(segments)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each quantised query's top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the integer inner product, with the shorter vector zero-padded. Ties go to the
    smaller ``vec_id``. A query returns all vectors if there are fewer than ``k``, so an empty index
    yields no rows. Duplicate query ids are resolved by keeping the lexicographically greatest
    vector.
    """
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    replicated_queries = _deduplicate_and_partition(
        queries, "block", num_blocks
    ).withColumn("shard", _explode_range(num_shards))
    replicated_index = index.withColumn("block", _explode_range(num_blocks))
    top_k_per_shard = (
        replicated_index.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(
            _make_shard_searcher(k, skip_own_id),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = top_k_per_shard.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


class Shard:
    """The segments of one shard, loaded into memory for searching."""

    def __init__(self, segments: pa.Table):
        segments = segments.sort_by("dimension")
        self.dimensions = segments["dimension"].to_numpy()
        self.impacts = segments["impact"].to_numpy()
        self.sizes = (
            pc.list_value_length(segments["vec_ids"]).to_numpy().astype(np.int64)
        )
        self.starts = sizes_to_offsets(self.sizes)
        self.list_starts = np.flatnonzero(run_starts(self.dimensions))
        flat_ids = pc.list_flatten(segments["vec_ids"]).to_numpy()
        self.vec_ids, self.postings = np.unique(flat_ids, return_inverse=True)
        self.vectors = np.zeros((len(self.vec_ids), self.dimensions[-1] + 1), np.int64)
        expand = partial(np.repeat, repeats=self.sizes)
        self.vectors[self.postings, expand(self.dimensions)] = expand(self.impacts)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors."""
        candidates = self.possible_members(query, k)
        scores = self.vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.vec_ids[candidates[top_k]], scores[top_k]

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the vectors that could still be in the top ``k`` after pruning."""
        k = min(k, len(self.vec_ids))
        gains = query[self.dimensions] * self.impacts
        order = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        offsets = sizes_to_offsets(self.sizes[order])
        splits = offsets.searchsorted(
            offsets[-1] * np.arange(1, MAX_EARLY_STOP_CHECKS) / MAX_EARLY_STOP_CHECKS
        )

        partial_scores = np.zeros(len(self.vec_ids), np.int64)
        remaining_gains = np.maximum(gains, 0)
        for segments in np.split(order, splits):
            self._accumulate(partial_scores, segments, gains[segments])
            remaining_gains[segments] = 0
            # A vector has one posting per dimension, so it gains at most each posting list's maximum.
            max_gain = sum(
                np.maximum.reduceat(remaining_gains, self.list_starts).tolist()
            )
            top_k = np.argpartition(partial_scores, -k)[-k:]
            threshold = int((self.vectors[top_k] @ query).min())
            is_candidate = partial_scores >= threshold - max_gain
            if np.count_nonzero(is_candidate) <= k + RESCORED_SHARE * len(
                partial_scores
            ):
                break
        return np.flatnonzero(is_candidate)

    def _accumulate(
        self, scores: np.ndarray, segments: np.ndarray, gains: np.ndarray
    ) -> None:
        sizes = self.sizes[segments]
        offsets = sizes_to_offsets(sizes)
        indices = np.repeat(self.starts[segments] - offsets[:-1], sizes)
        indices += np.arange(offsets[-1])
        np.add.at(scores, self.postings.take(indices), np.repeat(gains, sizes))


def _deduplicate_and_partition(
    vectors: DataFrame, column: str, num_partitions: int
) -> DataFrame:
    """Keep the greatest vector per id and assign it to a partition by hashing the id."""
    keyed_df = vectors.withColumn(
        column, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
    )
    return keyed_df.groupBy(column, "vec_id").agg(F.max("impacts").alias("impacts"))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _build_segments(vectors: pa.Table) -> pa.Table:
    width = max(1, pc.max(pc.list_value_length(vectors["impacts"])).as_py())
    impacts_by_dimension = _to_matrix(vectors["impacts"], width).T
    order = np.argsort(-impacts_by_dimension, axis=1)
    impacts = np.take_along_axis(impacts_by_dimension, order, axis=1).ravel()
    dimensions = np.repeat(np.arange(width), vectors.num_rows)
    starts = np.flatnonzero(run_starts(impacts) | run_starts(dimensions))
    postings = vectors["vec_id"].to_numpy()[order.ravel()]
    return pa.table(
        {
            "shard": pa.repeat(vectors["shard"][0], len(starts)),
            "dimension": dimensions[starts],
            "impact": impacts[starts],
            "vec_ids": pa.ListArray.from_arrays(
                np.append(starts, len(postings)), postings
            ),
        }
    )


def _make_shard_searcher(k: int, skip_own_id: bool):
    def search_shard(segments: pa.Table, queries: pa.Table) -> pa.Table:
        hits = []
        if segments.num_rows and queries.num_rows:
            shard = Shard(segments)
            vectors = _to_matrix(queries["impacts"], shard.vectors.shape[1])
            for query_id, query in zip(queries["vec_id"].to_pylist(), vectors):
                top_k = zip(*shard.top(query, k + skip_own_id))
                hits += [
                    (query_id, *hit)
                    for hit in top_k
                    if not skip_own_id or hit[0] != query_id
                ]
        columns = np.array(hits, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    return search_shard


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
