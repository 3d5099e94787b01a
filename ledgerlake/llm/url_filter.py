"""Classify URLs against an allowlist/blocklist without joining the corpus to the rules.

A rule consists of a host and a path prefix, concatenated to form a key such as
``example.org/es/``. Each URL generates a few candidate keys. Because the full set of candidates is
known, one Bloom filter cascade can test exactly which keys are rules, and a second which rules
block. Classification is then a single per-row expression using only built-in Spark functions.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.llm.bloom import build_cascade
from ledgerlake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Limits the Bloom filter cascades to about 10 MB.
RULES_PER_PASS = 1_500_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules for :func:`classify_urls` from a short list of (verdict, host, path)."""
    entries = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_entries))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. Rules without a path match any path;
    rules without a host or verdict are ignored. The longest key takes precedence, with ties broken
    by the longer host, and a key that is both allowed and blocked is blocked. If no rule matches,
    ``rule`` is null and the verdict is ``default_verdict``.

    Rows are classified independently, with no limit on URL length, so duplicates are preserved and
    empty input gives empty output. Existing columns with the four output names are overwritten;
    all others pass through. More than ``rules_per_pass`` rules are processed in multiple passes,
    which does not affect the result.
    """
    rules = materialize(_normalise_rules(rules))
    url = F.coalesce("url", F.lit(""))
    best_match_col = unique_column_name("best", pages)
    classified = pages.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
            best_match_col: F.lit(None),
        }
    )
    num_passes = max(1, math.ceil(rules.count() / rules_per_pass))
    for pass_index in range(num_passes):
        classified = materialize(classified) if pass_index else classified
        rule_batch = rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        classified = classified.withColumn(
            best_match_col,
            F.greatest(best_match_col, _best_matching_rule(classified, rule_batch)),
        )

    verdict = F.coalesce(F.col(best_match_col).verdict, F.lit(default_verdict))
    return classified.withColumns(
        {"rule": F.col(best_match_col).key, "verdict": verdict}
    ).drop(best_match_col)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & path.rlike(r"^(/|\z)")
    )
    error_message = F.concat_ws(
        " ", F.lit("not a verdict, host and path:"), "verdict", "host", "path"
    )
    return rules.filter((F.length("host") > 0) & F.isnotnull("verdict")).select(
        F.when(is_valid, F.concat(host, path))
        .otherwise(F.raise_error(error_message))
        .alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _best_matching_rule(pages: DataFrame, rules: DataFrame) -> Column:
    """Return the best matching rule's ``key`` and ``verdict`` in a struct ordered by precedence."""
    candidate_keys = _candidate_rule_keys(rules)
    rule_cascade = build_cascade(
        rules.select("key"), pages.select(F.explode(candidate_keys))
    )
    block_rules = rules.filter(F.col("verdict") == BLOCK)
    block_cascade = build_cascade(block_rules.select("key"), rules.select("key"))

    def build_match_struct(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            F.when(block_cascade.contains(key), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict"),
        )

    return F.array_max(
        F.transform(F.filter(candidate_keys, rule_cascade.contains), build_match_struct)
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build candidate keys by truncating host and path to each rule's label count and path length."""
    length_pairs = sorted(rules.select("labels", "path_length").distinct().collect())
    length_pairs_json = F.lit(str([list(lengths) for lengths in length_pairs]))

    def build_key(lengths: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -lengths[0]
        )
        return F.concat(domain, F.substring("path", 1, lengths[1]))

    return F.array_distinct(
        F.transform(F.from_json(length_pairs_json, "array<array<int>>"), build_key)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
