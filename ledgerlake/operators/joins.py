"""Joins between large DataFrames and lookup tables."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.names import quoted_col, unique_column_name
from ledgerlake.operators.broadcasts import fits_in_broadcast
from ledgerlake.operators.skew import find_hot_keys
from ledgerlake.storage.scratch import materialize

STREAM_SALT_BUCKETS = 16
_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# Either a short list of allowed values or a single-column DataFrame of distinct values.
AllowedValues = Sequence[str] | DataFrame


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` without shuffling all rows of a hot key to one task.

    Broadcasts ``lookup_df`` if its measured size is small enough, and otherwise falls back to
    :func:`salted_join`. ``lookup_df`` is read more than once, so it should be materialized or
    cheap to compute.
    """
    if how in _SUPPORTED_JOIN_TYPES and fits_in_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys and replicating their lookup rows to each salt bucket.

    Streaming keys cannot be counted in advance, so all of them get a fixed number of buckets.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(f"a {how} join would repeat the rows of the table")
    salt_col = unique_column_name("salt", rows, lookup_df)
    if rows.isStreaming:
        left, right = (
            df.withColumn(salt_col, F.lit(STREAM_SALT_BUCKETS))
            for df in (rows, lookup_df)
        )
    elif hot_keys := find_hot_keys(rows, keys):
        left, right = (hot_keys.with_pieces(df, salt_col) for df in (rows, lookup_df))
    else:
        return rows.join(lookup_df, list(keys), how)
    salted = left.withColumn(salt_col, F.pmod(_content_hash(rows), F.col(salt_col)))
    replicated = right.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def with_membership(
    rows: DataFrame, name: str, value: Column, allowed: AllowedValues
) -> DataFrame:
    """Add a boolean column for whether ``value`` is in ``allowed``. A null value yields null."""
    if not isinstance(allowed, DataFrame):
        return rows.withColumn(name, value.isin(*allowed))
    join_key = unique_column_name("value", rows)
    allowed_df = allowed.toDF(join_key).withColumn(name, F.lit(True))
    joined = lookup_join(rows.withColumn(join_key, value), allowed_df, [join_key])
    return joined.withColumn(
        name, F.when(F.isnotnull(join_key), F.isnotnull(name))
    ).drop(join_key)


def null_safe_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join` that treats null keys as equal, as ``groupBy`` does."""
    return _unpack_keys(
        lookup_join(_pack_keys(rows, keys), _pack_keys(lookup_df, keys), ["_keys"], how)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join that treats null keys as equal, as ``groupBy`` does."""
    return _unpack_keys(
        _pack_keys(left, keys).join(_pack_keys(right, keys), "_keys", how)
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to its key's latest ``history`` entry with ``valid_from_col <= as_of_col``.

    The history columns are null if there is no match. ``history`` must be unique per key and
    ``valid_from_col``. Both time columns hold calendar units (days or months). Only the distinct
    as-of times are unioned into each key's history, so the window partition size is bounded by
    the calendar, and the input rows then need only a lookup join.
    """
    value_cols = [name for name in history.columns if name not in keys]
    entries = history.select(
        *keys,
        F.col(valid_from_col).alias(as_of_col),
        F.struct(*value_cols).alias("_entry"),
    )
    lookup_keys = rows.select(*keys, as_of_col).dropna().distinct()
    window = Window.partitionBy(*keys).orderBy(as_of_col, "_asked")
    lookup_df = (
        entries.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_asked", F.isnull("_entry"))
        .withColumn("_entry", F.last("_entry", ignorenulls=True).over(window))
        .filter("_asked")
        .select(*keys, as_of_col, "_entry.*")
    )
    return lookup_join(rows, materialize(lookup_df), [*keys, as_of_col])


def _content_hash(rows: DataFrame) -> Column:
    """Hash all hashable columns of a row. The result is deterministic across task retries."""
    hashable_cols = (
        name for name, dtype in rows.dtypes if not re.search(r"\b(map<|variant)", dtype)
    )
    return F.xxhash64(*map(quoted_col, hashable_cols))


def _pack_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("_keys", F.struct(*keys)).drop(*keys)


def _unpack_keys(rows: DataFrame) -> DataFrame:
    return rows.select("_keys.*", "*").drop("_keys")
