"""Tests for Bloom filter cascades and the URL rules stored in them. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.bloom import build_cascade, build_filter
from ledgerlake.llm.queries import URL_RULES
from ledgerlake.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from tests.llm.support import (
    assert_colliding_columns_preserved,
    capture_query_plan,
    uses_python,
    with_colliding_columns,
)
from tests.support import create_df, collect_sorted_rows

RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def make_pages(spark, urls):
    return create_df(spark, enumerate(urls), "page_id long, url string")


def collect_results(classified_df) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(classified_df, "page_id", *RESULT_COLUMNS)
    ]


@pytest.mark.parametrize("max_bytes, errors", [(10**6, range(300, 700)), (8, [50_000])])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, max_bytes, errors
):
    bloom = build_filter(spark.range(50_000), 0.01, max_bytes=max_bytes)
    candidates = spark.range(100_000).filter(bloom.might_contain(F.col("id")))
    true_positives, false_positives = candidates.agg(
        F.count_if(F.col("id") < 50_000), F.count("*") - 50_000
    ).first()
    assert (
        true_positives == 50_000
        and false_positives in errors
        and len(bloom.bits) <= max_bytes
    )


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe = spark.range(3000)
    is_member = F.col("id") % 7 == 0
    cascade = build_cascade(
        universe.filter(is_member), universe.union(universe), error_rate=0.2
    )
    assert universe.filter(cascade.contains(F.col("id")) != is_member).isEmpty()
    assert not universe.filter(
        cascade.levels[0].might_contain(F.col("id")) != is_member
    ).isEmpty()
    assert (
        len(cascade.levels) > 3
        and sum(len(level.bits) for level in cascade.levels) < 1000
    )


def test_parses_and_classifies_example_urls(spark, capsys):
    long_path = "/de/" + "x" * 200_000
    cases = {
        "https://WWW.Example.ORG/es/1?q": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "x\n://É.com/fr/\n://b.com/de/": (
            "É.com",
            "/fr/\n://b.com/de/",
            "com/fr/",
            ALLOW,
        ),
        f"://com{long_path}": ("com", long_path, "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_colliding_columns(make_pages(spark, cases)).withColumn(
        "host", F.lit(1)
    )
    classified_df = classify_urls(
        pages.union(pages), build_rule_table(spark, URL_RULES)
    )
    assert collect_results(classified_df) == [
        expected for expected in cases.values() for _ in range(2)
    ]
    assert_colliding_columns_preserved(classified_df)
    plan = capture_query_plan(classified_df, capsys)
    assert not uses_python(plan) and "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("rules_per_pass", [1000, 50])
def test_classification_matches_brute_force_on_random_rules(spark, rules_per_pass):
    rng = random.Random(2)

    def random_host_and_path(max_labels: int, max_path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy", k=9)))[: rng.randint(0, max_path_length)],
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), *random_host_and_path(4, 5)) for _ in range(100)
    ]
    url_parts = [random_host_and_path(5, 6) for _ in range(500)]

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return host, path, *max(matching_rules, default=(None, BLOCK))[-2:]

    pages = make_pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    classified_df = classify_urls(
        pages, build_rule_table(spark, rules), BLOCK, rules_per_pass
    )
    assert collect_results(classified_df) == [
        classify_brute_force(*parts) for parts in url_parts
    ]


def test_handles_null_rule_fields_and_empty_inputs(spark):
    pages = make_pages(spark, ["http://a.net/x"])
    rules = build_rule_table(
        spark, [(BLOCK, "NET", None), (None, "a.net", "/"), (ALLOW, None, "/x")]
    )
    assert collect_results(classify_urls(pages, rules)) == [
        ("a.net", "/x", "net", BLOCK)
    ]
    assert collect_results(classify_urls(pages, build_rule_table(spark, []))) == [
        ("a.net", "/x", None, ALLOW)
    ]
    assert classify_urls(pages.limit(0), rules).isEmpty()


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(Exception, match="not a verdict, host and path: deny net /"):
        classify_urls(
            make_pages(spark, []), build_rule_table(spark, [("deny", "net", "/")])
        )
