"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes the session, the previous stage's output and the directory of corpus tables. It
preserves the input columns, including any extra ones; only the last stage adds a column. Every
stage processes texts without truncation and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_duplicates import drop_near_duplicates
from ledgerlake.llm.quality import drop_low_quality, train_quality
from ledgerlake.llm.queries import MIX_CONFIG, read_table
from ledgerlake.llm.sanitisation import sanitise
from ledgerlake.llm.words import SMALL_BATCH_SETTINGS
from ledgerlake.session import open_session
from ledgerlake.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained on ``docs`` and ``labels``.

    Null and blank texts are dropped. Without usable labels, all other documents are kept. Duplicate
    rows and rows missing an id, source or language are classified like any other row.
    """
    _limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, train_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by 80% five-word shingle overlap.

    Duplicate rows are kept once. Rows with no id or no words are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a shorter item in full.

    Only the text is checked. Null and empty texts are kept.
    """
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them, adjusting ``n_chars`` by the length change.

    No rows are dropped. Rows without identifiers are unchanged, and a null ``n_chars`` stays null.
    """
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked = sanitise(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return masked.withColumn("n_chars", F.col("n_chars") + text_length)


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target; ``copy`` indexes a document's copies.

    Null is treated as its own source. Null and empty texts are sampled at their source's rate.
    """
    return mix_sources(docs, MIX_CONFIG)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set Arrow batch limits unless already configured. They stay set because stages are lazy."""
    for name, value in SMALL_BATCH_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("personal_data", mask_personal_data),
    ("mixing", resample_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into a training mix.")
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(open_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
