"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.storage.scratch import materialize


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout set used for evaluation."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def training_labels(
    labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``max_examples`` documents, sampled by id hash.

    Rows with a null id or a label other than 0 or 1 are ignored. A document with several labels
    is deduplicated if they agree and dropped if they conflict.
    """
    raw_df = labels.select("doc_id", F.col(label_column).cast("double").alias("label"))
    valid_df = raw_df.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    mean_labels = valid_df.groupBy("doc_id").agg(F.avg("label").alias("label"))
    consistent_df = mean_labels.filter(F.col("label").isin(0, 1))
    return materialize(
        consistent_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
