"""Tests for the toxicity classifier, evaluated on held-out data. The insults are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import queries
from ledgerlake.llm.labels import training_labels
from ledgerlake.llm.toxicity import TrainingConfig, train_toxicity
from tests.llm.support import make_documents, random_text, with_colliding_columns
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
SHARDED_TRAINING = TrainingConfig(shard_bytes=400_000)


def example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair in which toxicity depends on a unigram, bigram or skip-gram.

    The individual words of the bigram and skip-gram are non-toxic.
    """
    gap_word = random_text(-number, 1)
    toxic = ["Blockhead!", "get lost", f"you {gap_word} turnip"]
    non_toxic = ["", "lost get", f"turnip {gap_word} you"]
    phrase = (toxic + non_toxic)[number % 6]
    return f"{random_text(number, 15)} {phrase} {random_text(number + 10**6, 15)}", int(
        number % 6 < 3
    )


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = zip(*map(example, range(900)))
    edge_case_rows = [(0, texts[0]), (900, None), (901, ""), (None, "no id")]
    edge_case_labels = [(900, 0), (901, None), (None, 1), (5000, 1)]
    documents = with_colliding_columns(make_documents(spark, [*texts, *edge_case_rows]))
    return documents, with_colliding_columns(
        create_df(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity(*corpus, SHARDED_TRAINING)


def scores(spark, model, texts) -> list[float]:
    scored_df = make_documents(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    texts, labels = zip(*map(example, range(1000, 1300)))
    assert [int(score >= 0.5) for score in scores(spark, model, texts)] == list(labels)
    assert len(model.weights) < 50


def test_model_is_independent_of_partitioning(corpus, model, as_if_huge):
    retrained_model = train_toxicity(
        *(df.repartition(5) for df in corpus), SHARDED_TRAINING
    )
    assert all(map(np.array_equal, model, retrained_model))


def test_scores_edge_case_and_long_texts(spark, model):
    long_text = random_text(1, 300_000)
    texts = [None, "", "?!", long_text, f"{long_text} BLOCKHEAD", "get", "lost"]
    (
        null_score,
        empty_score,
        punctuation_score,
        clean_score,
        toxic_score,
        *unigram_scores,
    ) = scores(spark, model, texts)
    assert 0 < null_score == empty_score == punctuation_score < 0.3
    assert max(clean_score, *unigram_scores) < 0.3 < toxic_score


def test_text_with_invalid_utf8_is_scored_on_remaining_words(spark, model):
    invalid_utf8 = F.lit(b"\xff\xfe blockhead").cast("string")
    assert spark.range(1).select(model.score(invalid_utf8)).first()[0] > 0.5


def test_empty_training_set_yields_neutral_scores(spark, corpus):
    documents, labels = corpus
    for inputs in [(documents.limit(0), labels), (documents, labels.limit(0))]:
        untrained_model = train_toxicity(*inputs)
        assert scores(spark, untrained_model, ["blockhead", None]) == [0.5, 0.5]
    assert scores(spark, untrained_model, []) == []


@pytest.mark.parametrize("label", [0, 1])
def test_training_on_single_null_text_yields_neutral_scores(spark, label):
    trained_model = train_toxicity(
        make_documents(spark, [None]), create_df(spark, [(0, label)], LABELS_SCHEMA)
    )
    assert scores(spark, trained_model, ["blockhead", None]) == [0.5, 0.5]


def test_training_labels_drops_conflicting_or_invalid_labels_and_applies_limit(spark):
    labels = create_df(
        spark,
        [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, 7), (4, 0)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(training_labels(labels, "toxic", 10)) == [(1, 1), (4, 0)]
    assert training_labels(labels, "toxic", 1).count() == 1


def test_held_out_accuracy_on_realistic_corpus(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_sorted_rows(labelled_df.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
