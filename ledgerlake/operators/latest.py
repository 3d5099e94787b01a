"""Top-N and latest-row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_by_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every input partition before the shuffle, so each partition
    shuffles at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_by_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``order_by`` columns descending, nulls last."""
    descending = [F.desc_nulls_last(name) for name in order_by]
    return top_n_by_key(df, keys, descending, 1, "_rank").drop("_rank")


def compute_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Evaluate a timestamp aggregate and return it as a literal usable for file skipping."""
    micros = df.agg(F.unix_micros(aggregate)).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))
