"""Detect and remove training documents that overlap with a benchmark.

Each corpus partition is split into shards of bounded size, and a word-level suffix array is built
per shard (Lee et al., "Deduplicating training data makes language models better", 2022). Every
suffix of every benchmark item is binary-searched in every shard to find the longest verbatim
matches and their offsets. Words are compared exactly, not by hash, and the corpus is not shuffled.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.llm.spans import let, prefix_scan
from ledgerlake.llm.suffix_array import NO_WORD, MatchRanges, SuffixArray
from ledgerlake.llm.words import (
    BLOCK_BYTES,
    ALPHANUMERIC_TRANSLATION,
    block_udf,
    offsets_to_group_ids,
    run_starts,
    tokenize_texts,
)
from ledgerlake.storage.scratch import materialize

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 * 1024 * 1024
_OVERLAP_SCHEMA = "n_words long, matches array<struct<start: long, end: long>>, item_ids array<string>"


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add columns describing how each document's ``text`` overlaps the benchmark items' ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is a run of at least ``window`` consecutive words of an item, or the whole of a shorter item.

    Added columns:

    - ``n_words``: the document's word count.
    - ``matches``: the 0-based ``start`` and exclusive ``end`` word offsets of each match that is
      not contained in another.
    - ``n_hit``: the number of words covered by any match.
    - ``longest_match``: the length of the longest match in words, or 0.
    - ``item_ids``: the ids of the matching items, as sorted strings.

    Null and empty texts have no words and match nothing, on either side. A duplicate ``item_id`` is
    listed once, and an item with a null id matches but is not listed. Each document is checked
    independently and in full, so duplicate rows are kept. Either table may be empty. Other columns
    pass through, unless replaced by an added column of the same name. The benchmark is sent to the
    tasks in chunks of about ``bytes_per_pass``, with one pass over the corpus per chunk; the chunk
    size does not affect the result.
    """
    name = unique_column_name("overlap", documents)
    overlap = F.col(name)
    lengths = F.transform(overlap.matches, lambda match: match.end - match.start)
    new_columns = {
        "n_words": overlap.n_words,
        "matches": overlap.matches,
        "n_hit": _count_covered_words(overlap.matches),
        "longest_match": F.coalesce(F.array_max(lengths), F.lit(0)),
        "item_ids": overlap.item_ids,
    }
    overlap_df = _with_overlap(documents, name, benchmark, window, bytes_per_pass)
    return overlap_df.withColumns(new_columns).drop(name)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Drop rows in which :func:`with_benchmark_matches` finds a match, keeping the input schema."""
    name = unique_column_name("overlap", documents)
    overlap_df = _with_overlap(documents, name, benchmark, window, bytes_per_pass)
    return overlap_df.filter(F.size(F.col(name).matches) == 0).drop(name)


class _BenchmarkChunk:
    """A chunk of benchmark items joined into one search pattern, with a separator after each."""

    def __init__(self, items: pa.Table, window: int):
        self.window = window
        self.item_ids = items["item_id"].to_pylist()
        self.words = tokenize_texts(
            items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION
        )
        offsets = self.words.bounds + np.arange(items.num_rows + 1)
        self.owners = offsets_to_group_ids(offsets).astype(np.int32)
        self.words_needed = np.full(offsets[-1], window, np.int32)
        self.words_needed[offsets[:-1]] = np.minimum(np.diff(self.words.bounds), window)

    def pattern(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the items as word ids from a shard's vocabulary."""
        word_ids = (
            pc.index_in(self.words.vocabulary, vocabulary).fill_null(NO_WORD).to_numpy()
        )
        return np.insert(word_ids[self.words.ids], self.words.bounds[1:], NO_WORD)

    def completed(self, ranges: MatchRanges) -> dict[tuple[int, int], set[str | None]]:
        """Map each range that has just reached the minimum match length to its item ids."""
        mask = self.words_needed[ranges.starts] == ranges.length
        ids_by_range = defaultdict(set)
        for start, low, high in zip(
            ranges.starts[mask], ranges.low[mask], ranges.high[mask]
        ):
            ids_by_range[low, high].add(self.item_ids[self.owners[start]])
        return ids_by_range


def _with_overlap(
    documents: DataFrame,
    name: str,
    benchmark: DataFrame,
    window: int,
    bytes_per_pass: int,
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", *items.columns)))).first()[0]
        or 1
    )
    num_passes = math.ceil(total_bytes / bytes_per_pass)
    # Keep shards at least as large as the pattern, or searching would cost far more than indexing.
    shard_bytes = max(BLOCK_BYTES, total_bytes // num_passes)
    for pass_index in range(num_passes):
        chunk = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_passes)) == pass_index
        )
        search = partial(
            _search_shard, _BenchmarkChunk(chunk.distinct().toArrow(), window)
        )
        overlap = block_udf(search, _OVERLAP_SCHEMA, shard_bytes)("text")
        if pass_index:
            combined_df = materialize(documents).withColumn(
                name, F.array(name, overlap)
            )
            documents = combined_df.withColumn(name, _merge_overlaps(F.col(name)))
        else:
            documents = documents.withColumn(name, overlap)
    return documents


def _search_shard(items: _BenchmarkChunk, texts: pa.Array) -> pa.Array:
    words = tokenize_texts(texts, ALPHANUMERIC_TRANSLATION)
    shard = SuffixArray(words)
    completed_lengths = np.zeros(len(shard.order), np.int64)
    depth_deltas = np.zeros(len(shard.order) + 1, np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for ranges in shard.search(items.pattern(words.vocabulary), items.window):
        # Ranges for one match length are equal or disjoint, and NumPy updates a repeated index once.
        depth_deltas[ranges.low] += 1
        depth_deltas[ranges.high] -= 1
        for (low, high), matched_ids in items.completed(ranges).items():
            completed_lengths[low:high] = ranges.length
            for text_index in set(shard.texts_at(shard.order[low:high]).tolist()):
                item_ids[text_index] |= matched_ids

    # The number of ranges containing a suffix is the length of its longest prefix in the benchmark.
    prefix_lengths = np.cumsum(depth_deltas[:-1])
    lengths = np.where(
        prefix_lengths >= items.window, prefix_lengths, completed_lengths
    )
    hits = np.flatnonzero(lengths)
    hits = hits[np.argsort(shard.order[hits])]
    fields = {
        "n_words": np.diff(words.bounds),
        "matches": _matches_by_text(shard, shard.order[hits], lengths[hits]),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _matches_by_text(
    shard: SuffixArray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    is_maximal = run_starts(np.maximum.accumulate(starts + lengths))
    starts = starts[is_maximal]
    lengths = lengths[is_maximal]
    text_indices = shard.texts_at(starts)
    starts = starts - shard.text_starts[text_indices]
    matches = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    offsets = text_indices.searchsorted(np.arange(len(shard.text_starts) + 1))
    return pa.ListArray.from_arrays(offsets, matches)


def _merge_overlaps(overlaps: Column) -> Column:
    """Merge an array of overlap structs from different benchmark chunks into one."""

    def drop_nested_matches(matches: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(matches["end"], F.greatest), 0)
        return F.array_compact(
            F.zip_with(matches, max_ends, lambda m, end: F.when(m.end > end, m))
        )

    def compare_matches(a: Column, b: Column) -> Column:
        return (
            F.when(a.start == b.start, b.end - a.end)
            .otherwise(a.start - b.start)
            .cast("int")
        )

    matches = F.array_sort(F.flatten(overlaps["matches"]), compare_matches)
    return F.struct(
        overlaps[0].n_words.alias("n_words"),
        let(matches, drop_nested_matches).alias("matches"),
        F.array_sort(F.array_distinct(F.flatten(overlaps["item_ids"]))).alias(
            "item_ids"
        ),
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by any match. Starts and ends must both be ascending."""
    previous_ends = F.array_prepend(matches["end"], 0)
    increments = F.zip_with(
        matches, previous_ends, lambda m, end: m.end - F.greatest(m.start, end)
    )
    return F.aggregate(
        F.array_compact(increments), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
