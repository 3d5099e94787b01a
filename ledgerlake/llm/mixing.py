"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are aggregated per source and the budget is allocated across those totals, so each
document needs only its source's sampling rate. Only built-in Spark functions are used, and no step
collects a source's documents, or all the sources, on a single node.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.operators.groups import get_global_operations, with_row_number
from ledgerlake.operators.joins import lookup_join, null_safe_lookup_join
from ledgerlake.storage.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much is sampled from each source.

    ``weights``: a mapping by source name, where unlisted sources get weight 0; or a sequence that
    is assigned round-robin to the sources in code point order, nulls last.
    ``budget``: the word count of the mix as a multiple of the word count of the corpus.
    ``max_rate``: the cap on any source's sampling rate. The excess is redistributed among the other
    sources by weight, and is left unallocated once all are capped.
    ``seeds``: a seed determines which documents get the extra copy. Each source uses the seed that
    brings it closest to its target, which a source with few documents could otherwise miss widely.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seeds: Sequence[int] = range(16)

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not (weights and self.seeds)
            or min(*weights, self.budget, self.max_rate) < 0
        ):
            raise ValueError(
                "a recipe needs weights and seeds, and no amount can be negative"
            )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Resample each row at its source's rate, with ``copy`` numbering its copies from 1.

    A document appears ``floor(rate)`` times, and once more if a hash of its source's seed and
    its ``doc_id`` falls below the fractional part of the rate, so the result is deterministic.

    Null is treated as a regular source. A null or empty text has size 0 and is sampled at its
    source's rate, and long texts are counted in full. Duplicate rows are counted separately, and
    rows of a source with the same id, including null, get the same number of copies. Empty input
    gives empty output. Other columns pass through, but an existing ``copy`` column is replaced.
    """
    return _replicate_rows(
        documents, _compute_rates_with_seeds(_compute_document_sizes(documents), config)
    )


def mix_report(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Report each row's ``copies`` and words ``taken`` by running the mix on document sizes only.

    The output also has ``doc_id``, ``source``, the document's ``size`` in words, the ``seed`` and
    the columns of :func:`source_rates`. A row that :func:`mix_sources` drops has 0 copies.
    """
    doc_sizes = _compute_document_sizes(documents)
    rates = _compute_rates_with_seeds(doc_sizes, config)
    aggregations = F.count("*").alias("copies"), F.sum("size").alias("taken")
    counts = _replicate_rows(doc_sizes, rates).groupBy("row").agg(*aggregations)
    report = (
        doc_sizes.join(counts, "row", "left").fillna(0, ["copies", "taken"]).drop("row")
    )
    return null_safe_lookup_join(report, rates, ["source"], "inner")


def source_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``rate`` from ``source`` and ``size``.

    A source with no words still takes a position in a weight sequence, and has target and rate 0.
    """
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    limit = F.col("source_size") * float(config.max_rate)
    sources = materialize(
        _with_weights(totals, config.weights).withColumn("limit", limit)
    )
    target = F.least(
        "limit", F.col("weight") * _words_per_weight(sources, config.budget)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("row")
    size = word_count("text").alias("size")
    return materialize(documents.select(row_id, "doc_id", "source", size))


def _compute_rates_with_seeds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    def evaluate_seed(seed: Column) -> Column:
        sampled_words = F.sum(F.col("size") * _copy_count(F.col("rate"), seed))
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"), seed.alias("seed")
        )

    rates = source_rates(doc_sizes, config)
    best = F.array_min(F.array(*(evaluate_seed(F.lit(seed)) for seed in config.seeds)))
    joined_df = null_safe_lookup_join(doc_sizes, rates, ["source"], "inner")
    return materialize(joined_df.groupBy(rates.columns).agg(best.seed.alias("seed")))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered_df = with_row_number(sources, [F.col("source").asc_nulls_last()])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", F.get(F.lit([*map(float, weights)]), weight_index)
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words per unit of weight that fill the budget, subject to per-source limits.

    This is water-filling: sources reach their limits in order of limit / weight. Assuming that
    exactly the sources before a given one are capped yields a lower bound on the level. The bound
    is exact at the true split, so the maximum is the solution.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_words or not total_weight:
        return 0.0
    running_sums = get_global_operations(sources).with_running_sums(
        sources.filter(F.col("weight") > 0),
        [F.col("limit") / F.col("weight"), "source"],
        limits=F.col("limit"),
        weights=F.col("weight"),
    )
    remaining_words = budget * total_words - (F.col("limits") - F.col("limit"))
    remaining_weight = F.greatest(
        total_weight - (F.col("weights") - F.col("weight")), "weight"
    )
    return running_sums.agg(F.max(remaining_words / remaining_weight)).first()[0]


def _replicate_rows(documents: DataFrame, rates: DataFrame) -> DataFrame:
    key = unique_column_name("source", documents)
    params_column = unique_column_name("rate", documents)
    lookup_df = rates.select(F.struct("source"), F.struct("rate", "seed")).toDF(
        key, params_column
    )
    joined_df = lookup_join(
        documents.withColumn(key, F.struct("source")), lookup_df, [key], "inner"
    )
    copies = _copy_count(F.col(params_column).rate, F.col(params_column).seed)
    copy_numbers = F.when(copies > 0, F.sequence(F.lit(1), copies))
    return joined_df.withColumn("copy", F.explode(copy_numbers)).drop(
        key, params_column
    )


def _copy_count(rate: Column, seed: Column) -> Column:
    uniform_hash = F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 11) / float(2**53)
    return F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")
