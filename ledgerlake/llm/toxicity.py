"""Score texts for toxicity with FTRL-proximal logistic regression.

Features are presence indicators for hashed unigrams, bigrams and skip-grams, so an insult carries
the same weight regardless of text length. Each feature is scaled by its log-count ratio between the
classes (Wang and Manning, "Baselines and bigrams", 2012), which prevents noise from common words
from outweighing a rare insult.

Examples are partitioned into shards of bounded size. In each epoch, every shard trains from the
shared state in its own task, and Spark averages the updates per feature (McDonald, Hall and Mann,
"Distributed training strategies for the structured perceptron", 2010). L1 regularisation yields
sparse weights, which are serialised with the scoring UDF.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labels import training_labels
from ledgerlake.llm.logistic import Ftrl, sigmoid
from ledgerlake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    HASH_MULTIPLIER,
    ROW_BYTES,
    block_udf,
    run_starts,
    tokenize_texts,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.storage.scratch import materialize

# Hashes are wide enough that a collision with a weighted feature is unlikely even in very long texts.
FEATURE_BITS = 40
MAX_SKIP = 2
# Long words also emit a prefix feature, so learned weights generalise to their inflections.
STEM_LENGTH = 5
_BIAS = 0
# Deltas are summed as fixed-point integers so the model does not depend on summation order.
_FIXED_POINT_SCALE = 2**24
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and resource limits.

    ``max_examples``: maximum number of labelled documents to train on.
    ``max_features``: maximum number of features in the shared state, and therefore of weights. The
    features closest to getting a non-zero weight are kept.
    ``shard_bytes``: approximate bytes of text that one task processes per epoch.
    ``min_documents``: minimum document frequency a feature must reach in at least one shard.
    ``smoothing``: number of pseudo-documents at the class prior added when computing a feature's value.
    """

    optimiser: Ftrl = Ftrl()
    epochs: int = 4
    max_examples: int = 20_000
    max_features: int = 2**17
    shard_bytes: int = 6 * 1024 * 1024
    min_documents: int = 2
    smoothing: float = 10.0


class ToxicityModel(NamedTuple):
    """Sparse linear model: features in ascending order and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        The score is deterministic and depends only on the text. Null or empty texts are scored on
        the bias alone. A model without weights returns 0.5.
        """
        features, weights = self

        def score_batch(texts: pa.Array) -> pa.Array:
            text_ids, text_features = _text_feature_pairs(
                texts, _build_prefilter(features)
            )
            indices, in_model = _search_sorted(features, text_features)
            margins = np.bincount(
                text_ids[in_model], weights[indices[in_model]], len(texts)
            )
            return pa.array(sigmoid(margins))

        return block_udf(score_batch, "double")(F.make_valid_utf8(text))


class _TrainingState(NamedTuple):
    """Features in ascending order (bias first), with their values and FTRL accumulators."""

    feature: np.ndarray
    value: np.ndarray
    z: np.ndarray
    n: np.ndarray


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict the ``toxic`` column of ``labels`` from ``text``, joined on ``doc_id``.

    Null labels, conflicting labels and labels without a matching document are ignored. Null text is
    treated as empty and duplicate rows count as one example. With no examples, the model has no
    weights. Training is deterministic regardless of row order or partitioning. Either input may be
    empty, texts are never truncated, and other columns are ignored.
    """
    labels_df = training_labels(labels, "toxic", config.max_examples)
    texts_df = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    examples_df = lookup_join(texts_df, labels_df, ["doc_id"], "inner")
    shards_df = _build_shards(materialize(examples_df.distinct()), config.shard_bytes)
    agg_exprs = (
        F.count("*"),
        F.sum(F.size("label")),
        F.sum(F.size(F.array_remove("label", 0.0))),
    )
    num_shards, num_examples, num_toxic = shards_df.agg(*agg_exprs).first()
    if not num_shards:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0))

    state = _initialise_state(
        shards_df, num_shards, (num_toxic + 1) / (num_examples + 2), config
    )
    for _ in range(config.epochs):
        deltas_df = _sum_by_feature(
            shards_df, partial(_compute_state_deltas, state, config.optimiser), "z", "n"
        )
        delta_z, delta_n = _align_to_features(deltas_df, state.feature) / (
            _FIXED_POINT_SCALE * num_shards
        )
        state = state._replace(z=state.z + delta_z, n=state.n + delta_n)
    weights = config.optimiser.weights(state.z, state.n) * state.value
    return ToxicityModel(state.feature[weights != 0], weights[weights != 0])


def _build_shards(examples_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Materialize one row per shard, with its examples in a deterministic pseudo-random order."""
    total_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    num_shards = max(
        1, math.ceil((examples_df.agg(total_bytes).first()[0] or 0) / shard_bytes)
    )
    doc_hash = F.xxhash64(F.lit("turn"), "doc_id")
    sorted_examples = F.array_sort(
        F.collect_list(F.struct(doc_hash, "label", "text"))
    ).alias("examples")
    shards_df = examples_df.groupBy(F.pmod(doc_hash, F.lit(num_shards))).agg(
        sorted_examples
    )
    return materialize(shards_df.select("examples.label", "examples.text"))


def _initialise_state(
    shards_df: DataFrame, num_shards: int, toxic_prior: float, config: TrainingConfig
) -> _TrainingState:
    """Select candidate features from the shards, then compute their values from global counts."""
    candidates_df = _sum_by_feature(
        shards_df,
        partial(_count_frequent_features, config.min_documents),
        "holders",
        "toxic",
    )
    abs_gradient = F.abs(F.col("toxic") - toxic_prior * F.col("holders"))
    top_features_df = candidates_df.orderBy(abs_gradient.desc(), "feature").limit(
        config.max_features - 1
    )
    features = np.union1d(top_features_df.toArrow()["feature"], [_BIAS])

    counts_df = _sum_by_feature(
        shards_df, partial(_count_features, features), "holders", "toxic"
    )
    doc_counts, toxic_counts = _align_to_features(counts_df, features)
    toxic_rate = (toxic_counts + config.smoothing * toxic_prior) / (
        doc_counts + config.smoothing
    )
    values = np.abs(
        np.log(toxic_rate / (1 - toxic_rate) * (1 - toxic_prior) / toxic_prior)
    )
    # Keep only features whose initial gradient, accumulated over all epochs, exceeds the L1 threshold.
    epoch_gradient = (
        np.abs(toxic_counts - toxic_prior * doc_counts) * values / num_shards
    )
    selected = epoch_gradient * config.epochs > config.optimiser.l1
    values[0], selected[0] = 1, True
    return _TrainingState(
        features[selected], values[selected], *np.zeros((2, selected.sum()))
    )


def _sum_by_feature(
    shards_df: DataFrame,
    shard_fn: Callable[[pa.Array, np.ndarray], list[np.ndarray]],
    *value_cols: str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard's texts and labels, and sum its integer outputs by ``feature``."""

    def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labels, texts in zip(batch["label"], batch["text"]):
                columns = shard_fn(
                    texts.values, labels.values.to_numpy().astype(np.int64)
                )
                yield pa.record_batch(columns, names=["feature", *value_cols])

    partial_sums_df = shards_df.mapInArrow(
        map_shards, ", ".join(f"{name} long" for name in ("feature", *value_cols))
    )
    return partial_sums_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _align_to_features(sums_df: DataFrame, features: np.ndarray) -> np.ndarray:
    """Collect sums for a subset of ``features`` into a zero-filled matrix with a column per feature."""
    present_features, *columns = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    matrix = np.zeros((len(columns), len(features)))
    matrix[:, features.searchsorted(present_features)] = columns
    return matrix


def _count_frequent_features(
    min_documents: int, texts: pa.Array, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the features in at least ``min_documents`` texts, with total and toxic document counts."""
    text_ids, text_features = _text_feature_pairs(texts)
    packed = np.sort(text_features << 1 | labels[text_ids])
    starts = np.flatnonzero(run_starts(packed >> 1))
    doc_counts = np.diff(starts, append=len(packed))
    toxic_counts = np.add.reduceat(packed & 1, starts)
    is_frequent = doc_counts >= min_documents
    return [
        packed[starts[is_frequent]] >> 1,
        doc_counts[is_frequent],
        toxic_counts[is_frequent],
    ]


def _count_features(
    features: np.ndarray, texts: pa.Array, labels: np.ndarray
) -> list[np.ndarray]:
    """Return ``features`` with their total and toxic document counts, with no frequency cutoff."""
    text_ids, indices = _feature_indices(features, texts)
    count_by_feature = partial(np.bincount, minlength=len(features))
    return [
        features,
        count_by_feature(indices),
        count_by_feature(indices[labels[text_ids] == 1]),
    ]


def _compute_state_deltas(
    state: _TrainingState, optimiser: Ftrl, texts: pa.Array, labels: np.ndarray
) -> list[np.ndarray]:
    """Train for one pass over a shard and return the updated features with their fixed-point deltas."""
    text_ids, indices = _feature_indices(state.feature, texts)
    examples = zip(
        np.split(indices, text_ids.searchsorted(np.arange(1, len(texts)))), labels
    )
    accumulators = np.array([state.z, state.n])
    optimiser.learn(*accumulators, examples, state.value)
    deltas = np.rint((accumulators - [state.z, state.n]) * _FIXED_POINT_SCALE).astype(
        np.int64
    )
    changed = deltas.any(axis=0)
    return [state.feature[changed], *deltas[:, changed]]


def _feature_indices(
    features: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, feature index) pairs for the ``features`` present in each text."""
    text_ids, text_features = _text_feature_pairs(texts, _build_prefilter(features))
    indices = pc.index_in(text_features, pa.array(features)).fill_null(-1).to_numpy()
    return text_ids[indices >= 0], indices[indices >= 0]


def _text_feature_pairs(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs, applying ``prefilter`` if given."""
    pairs = [np.arange(len(texts)) << FEATURE_BITS | _BIAS]
    for text_ids, hashes in _hash_ngrams(texts):
        features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        selected = (
            slice(None)
            if prefilter is None
            else prefilter[features & (len(prefilter) - 1)]
        )
        pairs.append(text_ids[selected] << FEATURE_BITS | features[selected])
    pairs = np.concatenate(pairs)
    pairs.sort()
    pairs = pairs[run_starts(pairs)]
    return pairs >> FEATURE_BITS, pairs & (2**FEATURE_BITS - 1)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for unigrams, stems, bigrams and skip-grams."""
    words = tokenize_texts(pc.utf8_lower(texts), ALPHANUMERIC_TRANSLATION)
    text_ids, hashes = words.owners(), words.hashes()
    yield text_ids, hashes
    stems = pc.utf8_slice_codeunits(
        words.vocabulary.cast(pa.large_string()), 0, STEM_LENGTH
    )
    yield text_ids, words._replace(vocabulary=stems).hashes()
    for distance in range(1, MAX_SKIP + 2):
        pair_hashes = (
            hashes[:-distance] + min(distance, 2)
        ) * HASH_MULTIPLIER + hashes[distance:]
        in_same_text = text_ids[:-distance] == text_ids[distance:]
        yield text_ids[distance:][in_same_text], pair_hashes[in_same_text]


def _build_prefilter(features: np.ndarray) -> np.ndarray:
    """Build a lookup table on the features' low bits that cheaply rejects most other features."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[features & (len(prefilter) - 1)] = True
    return prefilter


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion index in a sorted array and whether the target is present."""
    indices = sorted_values.searchsorted(targets)
    return indices, np.append(sorted_values, -1)[indices] == targets
