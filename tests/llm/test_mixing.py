"""Test source targets against iterative redistribution, and copy counts against the targets."""

import math
import random
from collections import Counter

import pytest

from ledgerlake.llm.mixing import MixConfig, mix_sources, mix_report, source_rates
from ledgerlake.llm.queries import MIX_CONFIG
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    capture_query_plan,
    uses_python,
    with_colliding_columns,
)
from tests.support import create_df, collect_sorted_rows


def reference_mix_targets(sizes: list[int], config: MixConfig) -> list[float]:
    weights = [config.weights[i % len(config.weights)] for i in range(len(sizes))]
    targets, capped = [config.max_rate * size for size in sizes], set()
    while uncapped := set(range(len(sizes))) - capped:
        remaining_budget = config.budget * sum(sizes) - sum(targets[i] for i in capped)
        allocations = {
            i: remaining_budget * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        if not (over_cap := {i for i in uncapped if allocations[i] > targets[i]}):
            return [allocations.get(i, target) for i, target in enumerate(targets)]
        capped |= over_cap
    return targets


@pytest.mark.parametrize(
    "recipe", [MIX_CONFIG, MixConfig((1, 5), 0.5, 1.25), MixConfig((1,), 3, 2)]
)
def test_targets_match_iterative_capped_redistribution(spark, as_if_huge, recipe):
    rng = random.Random(3)
    names = [
        *sorted(["B", "a", "é", "\uffff", "😀", "", *(f"s{n}" for n in range(30))]),
        None,
    ]
    sizes = [0, *(int(rng.paretovariate(0.8)) for _ in names[1:])]
    sizes_df = create_df(spark, zip(names, sizes), "source string, size long")
    targets = dict(
        collect_sorted_rows(source_rates(sizes_df, recipe), "source", "target")
    )
    assert [targets[name] for name in names] == pytest.approx(
        reference_mix_targets(sizes, recipe)
    )


def test_copy_counts_follow_sampling_rates_and_approximate_targets(
    spark, as_if_huge, capsys
):
    sources = ["a"] * 500 + ["hot"] * 4000 + [None] * 2500
    documents = make_documents(
        spark, [(n, "w " * (1 + n % 5), s) for n, s in enumerate(sources)]
    )
    report_rows = collect_sorted_rows(
        mix_report(documents, MIX_CONFIG), "doc_id", "source", "rate", "copies", "taken"
    )

    assert all(
        copies in (math.floor(rate), math.ceil(rate))
        for _, _, rate, copies, _ in report_rows
    )
    sampled_words = Counter()
    for _, source, _, _, num_words in report_rows:
        sampled_words[source] += num_words
    assert sampled_words == {
        "a": 3000,
        "hot": pytest.approx(13_500, rel=0.02),
        None: 15_000,
    }

    mixed_df = mix_sources(documents.repartition(7), MIX_CONFIG)
    assert collect_sorted_rows(mixed_df, "doc_id", "copy") == [
        (doc_id, copy + 1)
        for doc_id, _, _, copies, _ in report_rows
        for copy in range(copies)
    ]
    assert not uses_python(capture_query_plan(mixed_df, capsys))


def test_named_weights_downsample_by_seed_and_exclude_unlisted_sources(spark):
    documents = make_documents(spark, [(n, "word", "ab"[n % 2]) for n in range(2000)])
    first, second = (
        collect_sorted_rows(
            mix_sources(documents, MixConfig({"a": 1}, 0.25, seeds=[seed])),
            "source",
            "doc_id",
        )
        for seed in (0, 1)
    )
    assert {source for source, _ in first} == {"a"} and first != second
    assert len(first) == pytest.approx(500, abs=50)


def test_seed_search_reduces_sampling_error_for_small_sources(spark):
    documents = make_documents(
        spark, [(n, "w " * (1 + n % 29), str(n % 40)) for n in range(800)]
    )

    def total_absolute_error(config: MixConfig) -> float:
        totals_df = (
            mix_report(documents, config).groupBy("source", "target").sum("taken")
        )
        return sum(
            abs(num_words - target)
            for _, target, num_words in collect_sorted_rows(totals_df)
        )

    assert (
        total_absolute_error(MixConfig((1,), 1.5))
        < total_absolute_error(MixConfig((1,), 1.5, seeds=[0])) / 5
    )


def test_edge_case_rows_and_colliding_columns(spark):
    long_text = "a\tb\x0bc\N{NO-BREAK SPACE}d " * 100_000
    rows = [(1, None), (2, " \n"), (3, long_text), (4, "x y"), (4, "x y"), (None, "z")]
    rows += [(5, "", "wordless")]
    documents = with_colliding_columns(make_documents(spark, rows))
    upsample_config = MixConfig((1,), budget=2, max_rate=2)
    assert collect_sorted_rows(
        mix_report(documents, upsample_config),
        "doc_id",
        "size",
        "source_size",
        "copies",
    ) == [
        (None, 1, 300_005, 2),
        (1, 0, 300_005, 2),
        (2, 0, 300_005, 2),
        (3, 300_000, 300_005, 2),
        (4, 2, 300_005, 2),
        (4, 2, 300_005, 2),
        (5, 0, 0, 0),
    ]
    assert_colliding_columns_preserved(mix_sources(documents, upsample_config))


def test_empty_input(spark):
    documents = make_documents(spark, [])
    assert (
        mix_report(documents, MIX_CONFIG).isEmpty()
        and mix_sources(documents, MIX_CONFIG).isEmpty()
    )


@pytest.mark.parametrize("weights", [(), {"a": -1}])
def test_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
