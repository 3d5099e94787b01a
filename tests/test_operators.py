"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import skew
from ledgerlake.operators.broadcasts import fits_in_broadcast
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.groups import (
    SlicedGroupOperations,
    WindowedGroupOperations,
    apply_per_group,
    with_row_number,
)
from ledgerlake.operators.joins import as_of_join, null_safe_join, lookup_join
from ledgerlake.operators.latest import latest_by_key
from ledgerlake.operators.skew import find_hot_keys
from tests.support import create_df, collect_sorted_rows

GROUP_SIZES = {"hot": 301, "even": 40, "pair": 2, "single": 1, None: 30}
parametrize_group_strategies = pytest.mark.parametrize(
    "groups", [WindowedGroupOperations(["key"]), SlicedGroupOperations(["key"])]
)


@pytest.fixture(scope="module")
def values() -> dict[str | None, list[int]]:
    rng = random.Random(5)
    return {
        key: rng.choices(range(-9, 20), k=size) for key, size in GROUP_SIZES.items()
    }


@pytest.fixture(scope="module")
def rows(spark, values):
    records = [
        (key, *entry) for key, group in values.items() for entry in enumerate(group)
    ]
    random.Random(6).shuffle(records)
    return create_df(spark, records, "key string, place int, value long")


@pytest.fixture(autouse=True)
def many_small_partitions(spark):
    """Prevent Spark from coalescing the small test data into one partition, which would mask bugs."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def collect_by_key(df, *columns) -> dict:
    rows_by_key = defaultdict(list)
    for key, _, *column_values in collect_sorted_rows(df, "key", "place", *columns):
        rows_by_key[key].append(tuple(column_values))
    return rows_by_key


def get_max_partition_size(df) -> int:
    sizes_df = df.groupBy(F.spark_partition_id()).count()
    return max(size for (size,) in collect_sorted_rows(sizes_df, "count"))


def test_latest_by_key_keeps_latest_row_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        [("a", 1, "z"), ("a", 2, None), ("a", 2, "b")],
        "k string, t int, v string",
    )
    assert collect_sorted_rows(latest_by_key(df, ["k"], ["t", "v"])) == [("a", 2, "b")]


@parametrize_group_strategies
def test_totals(rows, values, groups):
    result_df = groups.with_totals(rows, total=F.sum("value"))
    assert collect_by_key(result_df, "total") == {
        k: [(sum(v),)] * len(v) for k, v in values.items()
    }


@parametrize_group_strategies
def test_running_sums(rows, values, groups):
    result_df = groups.with_running_sums(
        rows, ["place"], n=F.lit(1), total=F.col("value")
    )
    expected = {
        key: list(enumerate(accumulate(group), 1)) for key, group in values.items()
    }
    assert collect_by_key(result_df, "n", "total") == expected


@parametrize_group_strategies
@pytest.mark.parametrize("partitions", [3, 150])
def test_lag_and_lead_handle_offsets_larger_than_slice_size(
    spark, rows, values, groups, partitions
):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    offsets = {"far": -3, "before": -1, "after": 1}
    positive_value = F.when(F.col("value") > 0, F.col("value"))
    offset_specs = {name: (positive_value, offset) for name, offset in offsets.items()}

    def compute_expected(group):
        positive_by_index = {i: value for i, value in enumerate(group) if value > 0}
        return [
            tuple(positive_by_index.get(i + offset) for offset in offsets.values())
            for i in range(len(group))
        ]

    result_df = groups.with_neighbours(rows, ["place"], **offset_specs)
    assert collect_by_key(result_df, *offsets) == {
        key: compute_expected(group) for key, group in values.items()
    }


@parametrize_group_strategies
def test_lower_and_upper_medians(rows, values, groups):
    def compute_expected(group):
        size, sorted_values = len(group), sorted(group)
        return [(size, sorted_values[(size - 1) // 2], sorted_values[size // 2])] * size

    actual = collect_by_key(
        groups.with_middle(rows, "value"), "group_size", "lower_middle", "upper_middle"
    )
    assert actual == {key: compute_expected(group) for key, group in values.items()}


def test_only_keys_above_threshold_are_hot(rows, as_if_huge):
    non_hot_df, hot_df = find_hot_keys(rows, ["key"]).split(rows)
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [
        (None,),
        ("even",),
        ("hot",),
    ]
    assert collect_sorted_rows(non_hot_df.select("key").distinct()) == [
        ("pair",),
        ("single",),
    ]
    assert find_hot_keys(rows, ["key", "place"]) is None


def test_hot_key_threshold_is_average_rows_per_partition(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 1)
    spark.conf.set("spark.sql.shuffle.partitions", 10)
    _, hot_df = find_hot_keys(rows, ["key"]).split(rows)
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [("even",), ("hot",)]


def test_hot_key_count_is_not_capped(spark, as_if_huge):
    df = spark.range(12_000 * 26).select((F.col("id") % 12_000).alias("key"))
    non_hot_df, _ = find_hot_keys(df, ["key"]).split(df)
    assert non_hot_df.isEmpty()


def test_oversized_hot_group_aggregates_are_not_broadcast(rows, as_if_huge, capsys):
    groups = SlicedGroupOperations(["key"])
    totals_df = groups.with_totals(rows, total=F.sum("value"))
    groups.only(totals_df, rows.select("key").distinct()).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_hot_group_is_distributed_across_partitions(rows, as_if_huge):
    def with_previous(df, groups):
        return groups.with_neighbours(df, ["place"], previous=("value", -1))

    result_df = apply_per_group(rows, ["key"], with_previous).filter(
        F.isnotnull("previous")
    )
    assert get_max_partition_size(result_df) < GROUP_SIZES["hot"] / 3


@pytest.mark.parametrize("is_huge", [False, True])
def test_row_numbers_are_consecutive_across_slices(rows, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    sort_columns = ["value", "key", "place"]
    numbered_rows = collect_sorted_rows(
        with_row_number(rows, sort_columns), *sort_columns, "position"
    )
    assert [row[-1] for row in numbered_rows] == list(range(1, len(numbered_rows) + 1))


def test_broadcast_requires_row_count_and_byte_size_within_limits(spark):
    assert fits_in_broadcast(spark.range(1000))
    assert not fits_in_broadcast(spark.range(10**12))
    assert not fits_in_broadcast(spark.range(40).select(F.repeat(F.lit("x"), 10**6)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, as_if_huge, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("pair", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(spark, lookup_rows, "key string, detail int")
    assert collect_sorted_rows(
        lookup_join(rows, lookup_df, ["key"], how)
    ) == collect_sorted_rows(rows.join(lookup_df, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(spark, rows, as_if_huge):
    joined_df = lookup_join(
        rows, create_df(spark, [("hot", 1)], "key string, detail int"), ["key"], "inner"
    )
    assert get_max_partition_size(joined_df) < GROUP_SIZES["hot"] / 3


def test_salted_lookup_supports_arbitrary_column_names_and_types(
    spark, rows, as_if_huge
):
    extra_columns = {
        "_salt_0": F.lit("mine"),
        "a.b": F.lit(1),
        "tags": F.create_map("place", "value"),
    }
    lookup_df = create_df(spark, [("hot", 1)], "key string, detail int")
    joined_df = lookup_join(
        rows.withColumns(extra_columns), lookup_df, ["key"], "inner"
    )
    assert (
        collect_sorted_rows(joined_df, "_salt_0", "a.b")
        == [("mine", 1)] * GROUP_SIZES["hot"]
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(
        spark, [(None, 1, "l"), (1, None, "l")], "a int, b int, l string"
    )
    right_df = create_df(
        spark, [(None, 1, "r"), (None, None, "r")], "a int, b int, r string"
    )
    assert collect_sorted_rows(
        null_safe_join(left_df, right_df, ["a", "b"], "full")
    ) == [
        (None, None, None, "r"),
        (None, 1, "l", "r"),
        (1, None, "l", None),
    ]


def test_as_of_join_matches_latest_record_at_or_before_row_time(spark, rows):
    start_times = {"hot": [-3, 0, 11], "even": [25], "single": [-20]}
    lookup_rows = [
        (key, start) for key, times in start_times.items() for start in times
    ]
    joined_df = as_of_join(
        rows, create_df(spark, lookup_rows, "key string, t long"), ["key"], "value", "t"
    )
    assert collect_sorted_rows(joined_df, "key", "value", "t") == [
        (
            key,
            value,
            max((t for t in start_times.get(key, []) if t <= value), default=None),
        )
        for key, value in collect_sorted_rows(rows, "key", "value")
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    rng = random.Random(8)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, node) for node in range(1001, 1200)] * 2
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = frozenset({a, b, *expected.get(a, ()), *expected.get(b, ())})
        expected.update(dict.fromkeys(merged, merged))

    edges_df = create_df(
        spark, [*edges, (5000, 5000), (5001, None)], "source int, target int"
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, links_per_block=40)
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
