"""Semi-supervised document quality scoring with co-training.

One classifier uses only content features and the other only metadata features (Blum and Mitchell,
"Combining labeled and unlabeled data with co-training", 1998). In each round, both score every
unlabelled document, and each passes its most confident predictions to the other as pseudo-labels.
Both are calibrated on the true labels, which also determine their weights in the final score.

Feature extraction and pseudo-label selection run on the cluster. Only the training rows, whose
count is bounded by the config, are collected to the driver.
"""

import json
import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labels import training_labels
from ledgerlake.llm.logistic import (
    LogisticModel,
    fit,
    fit_calibrated,
    prior_log_odds,
    smooth_labels,
)
from ledgerlake.llm.quality_views import content_view, metadata_view
from ledgerlake.operators.joins import lookup_join
from ledgerlake.storage.scratch import materialize, temporarily_materialize

MIN_QUALITY_SCORE = 0.5
_STUDENT_VIEW = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training the two classifiers.

    ``max_examples``: the maximum number of labelled documents to train on.
    ``exchanges``: the number of co-training rounds.
    ``lessons``: the maximum number of pseudo-labels per classifier per round, as a fraction of the
    labelled documents. Per-class limits follow the class distribution of the true labels.
    ``confidence``: the minimum calibrated probability for a pseudo-label.
    ``ridge``: the L2 penalty on the weights.
    """

    max_examples: int = 10_000
    exchanges: int = 3
    lessons: float = 0.25
    confidence: float = 0.95
    ridge: float = 0.01


class QualityModel(NamedTuple):
    """The calibrated per-view classifiers, if any, and the model that combines their log odds."""

    views: dict[str, LogisticModel]
    combination: LogisticModel

    def scores(self) -> dict[str, Column]:
        """Return probabilities of good quality: ``content_score``, ``metadata_score``, ``score``."""
        features = {"content": content_view(), "metadata": metadata_view()}
        view_logits = {
            view: _log_odds(model, features[view]) for view, model in self.views.items()
        }
        weights = self.combination.weights.tolist()
        bias = F.lit(float(self.combination.bias))
        output_logits = {
            f"{view}_score": view_logits.get(view, bias) for view in features
        }
        output_logits["score"] = sum(
            map(operator.mul, view_logits.values(), weights), bias
        )
        return {
            name: F.when(_has_words(), 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
            for name, log_odds in output_logits.items()
        }


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, the combined ``score`` and a ``kept`` flag.

    Each row is scored independently from its full ``text``, ``source`` and ``lang``; a null source
    or language is treated as a regular category. Null, empty or blank text scores 0. The 0.5
    threshold is inclusive. Duplicate rows are preserved and empty input yields empty output. Other
    columns pass through, but any named like the four output columns are overwritten.
    """
    return documents.withColumns(model.scores()).withColumn(
        "kept", F.col("score") >= MIN_QUALITY_SCORE
    )


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`with_quality` keeps, preserving the input schema."""
    return documents.filter(model.scores()["score"] >= MIN_QUALITY_SCORE)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on labelled and unlabelled documents to predict the ``quality`` column of ``labels``.

    Null and conflicting labels are ignored, as are documents with a null id or no words. Training
    examples are deduplicated by id. If fewer than two classes remain, the model predicts the
    smoothed fraction of positive labels, or 0.5 if there are no labels.
    """
    valid_docs = documents.filter(F.isnotnull("doc_id") & _has_words())
    views = [content_view().alias("content"), metadata_view().alias("metadata")]
    train_labels = training_labels(labels, "quality", config.max_examples)

    with temporarily_materialize(valid_docs.select("doc_id", *views)) as features:
        seed_examples = _collect_examples(features, train_labels)
        true_labels = seed_examples["label"].to_numpy()
        if len(set(true_labels)) < 2:
            return QualityModel(
                {}, LogisticModel(np.empty(0), prior_log_odds(true_labels))
            )

        examples = dict.fromkeys(_STUDENT_VIEW, seed_examples)
        model = _fit(examples, true_labels, config.ridge)
        for _ in range(config.exchanges):
            unlabelled = lookup_join(features, train_labels, ["doc_id"], "left_anti")
            pseudo_labels = _select_pseudo_labels(
                unlabelled, model, true_labels, config
            )
            if pseudo_labels.isEmpty():
                break
            for view in examples:
                view_labels = pseudo_labels.filter(F.col("pupil") == view).drop("pupil")
                examples[view] = pa.concat_tables(
                    [examples[view], _collect_examples(features, view_labels)]
                )
            train_labels = train_labels.unionByName(pseudo_labels.drop("pupil"))
            model = _fit(examples, true_labels, config.ridge)
    return model


def _collect_examples(features: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect both views for a bounded set of labelled ids, in a deterministic shuffled order."""
    deduped = (
        lookup_join(features, labels, ["doc_id"], "inner")
        .groupBy("doc_id")
        .agg(F.max(F.struct("label", *_STUDENT_VIEW)).alias("example"))
    )
    sort_key = F.xxhash64(F.lit("turn"), "doc_id").alias("turn")
    return deduped.select(sort_key, "example.*").toArrow().sort_by("turn")


def _fit(
    examples: dict[str, pa.Table], true_labels: np.ndarray, ridge: float
) -> QualityModel:
    """Fit the quality model. Each view's examples must start with the rows for ``true_labels``."""
    models, held_out_logits = {}, {}
    for view, table in examples.items():
        features = np.stack(table[view].to_numpy())
        labels = table["label"].to_numpy()
        models[view], held_out_logits[view] = fit_calibrated(
            features, labels, len(true_labels), ridge
        )
    return QualityModel(
        models,
        fit(
            np.column_stack([*held_out_logits.values()]),
            smooth_labels(true_labels),
            ridge,
        ),
    )


def _select_pseudo_labels(
    features: DataFrame,
    model: QualityModel,
    true_labels: np.ndarray,
    config: CoTrainingConfig,
) -> DataFrame:
    """Return each view's most confident predictions: ``doc_id``, ``label``, ``pupil`` (student view)."""
    view_logits = [
        _log_odds(classifier, F.col(view)).alias(view)
        for view, classifier in model.views.items()
    ]
    min_logit = math.log(config.confidence / (1 - config.confidence))

    def select_most_confident(scored: DataFrame, view: str, label: float) -> DataFrame:
        label_logit = F.col(view) if label else -F.col(view)
        return (
            scored.filter(label_logit >= min_logit)
            .orderBy(label_logit.desc(), "doc_id")
            .limit(math.ceil(config.lessons * np.count_nonzero(true_labels == label)))
            .select(
                "doc_id",
                F.lit(label).alias("label"),
                F.lit(_STUDENT_VIEW[view]).alias("pupil"),
            )
        )

    with temporarily_materialize(features.select("doc_id", *view_logits)) as scored:
        selections = [
            select_most_confident(scored, view, label)
            for view in model.views
            for label in (0.0, 1.0)
        ]
        return materialize(reduce(DataFrame.union, selections))


def _has_words() -> Column:
    return F.col("text").rlike(r"\S")


def _log_odds(model: LogisticModel, features: Column) -> Column:
    weights = F.from_json(F.lit(json.dumps(model.weights.tolist())), "array<double>")
    terms = F.zip_with(features, weights, lambda feature, weight: feature * weight)
    return F.aggregate(terms, F.lit(float(model.bias)), lambda acc, term: acc + term)
