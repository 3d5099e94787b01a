"""Bloom filters and filter cascades, built and queried with Spark built-in functions.

A filter is embedded as a literal in a column expression, so lookups need no join. Key sets are
single-column DataFrames.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.storage.scratch import materialize

FILTER_BYTES = 16 * 1024 * 1024
_WORDS_PER_PAGE = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives but no false negatives."""

    bits: bytes
    probes: int
    seed: int

    def might_contain(self, key: Column) -> Column:
        """Test membership. False means the key is definitely not in the set."""

        def is_bit_set(position: Column) -> Column:
            byte = F.substring(
                F.lit(self.bits), F.shiftright(position, 3).cast("int") + 1, 1
            )
            value = F.conv(F.hex(byte), 16, 10).cast("int")
            return F.bit_get(value, (7 - position % 8).cast("int")) == 1

        return F.forall(
            _bit_positions(key, len(self.bits) * 8, self.probes, self.seed), is_bit_set
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """A set with exact membership over a known key universe (Larisch et al., "CRLite", 2017).

    The first level holds the member keys, the second holds the first's false positives, the third
    holds the members that are false positives of the second, and so on until none remain.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test membership of a key in the universe. The first level to reject it sets the result."""
        level_results = (
            F.when(~level.might_contain(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        )
        return F.coalesce(*level_results, F.lit(len(self.levels) % 2 == 1))


def build_filter(
    keys: DataFrame, error_rate: float, seed: int = 0, max_bytes: int = FILTER_BYTES
) -> BloomFilter:
    """Build a filter from materialised keys. Hitting ``max_bytes`` raises the false positive rate."""
    num_keys = max(keys.count(), 1)
    bits_per_key = -math.log2(error_rate) / math.log(2)
    num_words = min(math.ceil(num_keys * bits_per_key / 64), max_bytes // 8)
    num_probes = max(
        1, round(min(bits_per_key, num_words * 64 / num_keys) * math.log(2))
    )

    positions = keys.select(
        F.explode(_bit_positions(keys[0], num_words * 64, num_probes, seed)).alias("at")
    )
    mask = F.expr("shiftleft(1L, int(63 - at % 64))")
    set_bits = positions.select(F.shiftright("at", 6).alias("word"), mask.alias("mask"))
    zero_words = keys.sparkSession.range(num_words).select("id", F.lit(0))
    hex_digits = F.lpad(F.hex(F.bit_or("mask")), 16, "0").alias("digits")
    sorted_hex_words = F.array_sort(F.collect_list(F.struct("word", "digits")))[
        "digits"
    ]
    pages = (
        set_bits.union(zero_words)
        .groupBy("word")
        .agg(hex_digits)
        .groupBy(F.floor(F.col("word") / _WORDS_PER_PAGE))
        .agg(F.unhex(F.array_join(sorted_hex_words, "")))
    )
    return BloomFilter(
        b"".join(page for _, page in sorted(pages.collect())), num_probes, seed
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, error_rate: float = 1 / 32
) -> BloomFilterCascade:
    """Build a cascade of ``members`` that is exact over ``universe``, which may have duplicates.

    The first level is sized to yield no more false positives than it has keys. The cascade
    therefore takes a few bytes per member, growing only logarithmically with the universe size,
    and the universe is scanned twice and never shuffled.
    """
    included = materialize(members.toDF("key").distinct())
    excluded = universe.toDF("key")
    if included.isEmpty():
        return BloomFilterCascade(())
    universe_size = excluded.agg(F.approx_count_distinct("key")).first()[0]
    level_error_rate = min(error_rate, included.count() / max(universe_size, 1))

    levels = []
    while not included.isEmpty():
        level = build_filter(included, level_error_rate, seed=len(levels))
        levels.append(level)
        matches = excluded.filter(level.might_contain(F.col("key"))).distinct()
        false_positives = materialize(matches.join(included, "key", "left_anti"))
        included, excluded, level_error_rate = false_positives, included, error_rate
    return BloomFilterCascade(tuple(levels))


def _bit_positions(key: Column, num_bits: int, num_probes: int, seed: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_probes)),
        lambda probe: F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(num_bits)),
    )
