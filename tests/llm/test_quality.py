"""Test co-training using held-out accuracy. Low-quality texts are deliberately corrupted."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import queries
from ledgerlake.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    train_quality,
    with_quality,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"
LABELLED_COUNT = 120


def make_page(number: int) -> tuple[int, str, str]:
    """Build a page. Odd pages are content-farm junk; only unlabelled junk is ever numeric."""
    text = random_text(number, 40 + number % 50)
    if number % 2 == 0:
        return number, text, "library"
    is_numeric = number >= LABELLED_COUNT and number % 4 == 1
    corrupted_text = (
        text.translate(str.maketrans("ghijklmnop", "0123456789"))
        if is_numeric
        else text.upper()
    )
    return number, corrupted_text, "farm"


@pytest.fixture(scope="module")
def corpus(spark):
    edge_case_rows = [
        make_page(0),
        (None, random_text(1, 50)),
        (-1, None, None),
        (-2, ""),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(LABELLED_COUNT)] + [
        (-1, 1),
        (300, None),
    ]
    documents = make_documents(spark, [*map(make_page, range(400)), *edge_case_rows])
    return with_colliding_columns(documents), with_colliding_columns(
        create_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality(*corpus, CoTrainingConfig(exchanges=2, lessons=1))


def test_content_view_learns_new_junk_pattern_from_metadata_pseudo_labels(
    spark, corpus, model
):
    held_out_df = make_documents(spark, map(make_page, range(1001, 1200, 4)))

    def mean_content_score(quality_model) -> float:
        return (
            with_quality(held_out_df, quality_model)
            .agg(F.avg("content_score"))
            .first()[0]
        )

    baseline_model = train_quality(*corpus, CoTrainingConfig(exchanges=0))
    assert mean_content_score(model) < 0.1 and mean_content_score(baseline_model) > 0.5


def test_drops_only_low_quality_and_blank_rows(spark, model):
    good_rows = [
        make_page(1000),
        make_page(1000),
        (None, random_text(2, 60), None),
        (1, random_text(3, 200_000), "library"),
    ]
    bad_rows = [make_page(1001), make_page(1003), (2, None, None), (3, ""), (4, " \n")]
    documents = with_colliding_columns(make_documents(spark, good_rows + bad_rows))
    filtered_df = drop_low_quality(documents, model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (1000,),
        (1000,),
    ]
    assert filtered_df.columns == documents.columns
    scored_df = with_quality(documents, model)
    assert (
        collect_sorted_rows(scored_df.filter("doc_id IN (2, 3, 4)"), "score", "kept")
        == [(0, False)] * 3
    )
    assert_colliding_columns_preserved(scored_df)


def test_score_falls_back_to_class_prior_when_a_class_is_missing(spark, corpus):
    documents = make_documents(spark, map(make_page, range(5)))
    labels = corpus[1]
    for training_labels, prior in [
        (labels.limit(0), 0.5),
        (labels.filter("quality = 1"), 0.8),
    ]:
        scored_df = with_quality(documents, train_quality(documents, training_labels))
        assert (
            collect_sorted_rows(scored_df, "score", "kept")
            == [(pytest.approx(prior), True)] * 5
        )


def test_empty_input(spark, corpus, model):
    empty_df = make_documents(spark, [])
    for quality_model in (model, train_quality(empty_df, corpus[1])):
        assert with_quality(empty_df, quality_model).isEmpty()


def test_held_out_accuracy_on_realistic_corpus(spark, sample_tables):
    scored_df = queries.quality_scores(spark, sample_tables).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, sample_tables, "labels"), "doc_id"
    )
    retention_rates = dict(
        collect_sorted_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1
