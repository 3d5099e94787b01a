"""Predefined corpus queries that run each operator over a full table with production settings.

The data directory holds ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding).
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import impact_search
from ledgerlake.llm.decontamination import with_benchmark_matches
from ledgerlake.llm.labels import is_held_out
from ledgerlake.llm.likeness import ShingleSimilarity
from ledgerlake.llm.mixing import MixConfig, mix_report
from ledgerlake.llm.near_duplicates import group_near_duplicates
from ledgerlake.llm.personal_data import IDENTIFIER_KINDS
from ledgerlake.llm.quality import train_quality, with_quality
from ledgerlake.llm.revisits import (
    deduplicate,
    build_response_records,
    resolve_revisits,
)
from ledgerlake.llm.sanitisation import with_sensitive_spans
from ledgerlake.llm.secret_scan import GENERIC_RULES, with_secret_spans
from ledgerlake.llm.toxicity import train_toxicity
from ledgerlake.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from ledgerlake.llm.warc import read_archives, write_archives
from ledgerlake.sources.dataset import input_location
from ledgerlake.storage.scratch import materialize, scratch_folder

__all__ = [
    "personal_data_spans",
    "url_verdicts",
    "source_mix",
    "nearest_vectors",
    "toxicity_scores",
    "quality_scores",
    "benchmark_overlap",
    "secret_spans",
    "archived_pages",
    "near_duplicate_groups",
]

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_rate=2)
NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(shingle_words=3, min_percent=85)
NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
TOXICITY_THRESHOLD = 0.3
# WARC records require a capture timestamp, which the pages table does not have.
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(input_location(spark, data_dir, name).pattern)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of direct identifiers and of the terms that reveal them."""
    annotated = with_sensitive_spans(read_table(spark, data_dir, "documents"))
    return _span_report(annotated, IDENTIFIER_KINDS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and verdict. Unmatched URLs are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    report = mix_report(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th id, excluding self-matches."""
    vectors = materialize(
        impact_search.quantise(read_table(spark, data_dir, "embeddings"))
    )
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = impact_search.build_index(vectors)
    return impact_search.search(index, query_vectors, NEIGHBOURS, skip_own_id=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = with_quality(documents, model).withColumn("held_out", is_held_out())
    return scored.select(
        "doc_id", "held_out", "content_score", "metadata_score", "score", "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching the benchmark and a hash of the item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return with_benchmark_matches(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of keys, tokens and passwords in each document."""
    annotated = with_secret_spans(read_table(spark, data_dir, "documents"))
    return _span_report(annotated, [rule.kind for rule in GENERIC_RULES])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and return each page's record as read back."""
    records = deduplicate(
        build_response_records(read_table(spark, data_dir, "pages"), CAPTURED_AT)
    )
    archive_dir = scratch_folder(spark, "archives").path
    write_archives(records, archive_dir)
    headers = materialize(read_archives(spark, archive_dir, payloads=False))
    return resolve_revisits(headers).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def _span_report(annotated: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return a count per base kind, a hash of the base spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return annotated.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
