"""Test grouping and matching that avoid all-pairs comparison against brute-force references.

The misspelt names are synthetic test data.
"""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from ledgerlake.analytics.aliases import group_merchant_aliases
from ledgerlake.analytics.charges import duplicate_charges
from ledgerlake.analytics.queries import merchant_alias_groups
from ledgerlake.analytics.transfers import match_transfers
from ledgerlake.models.queries import read_silver_ledger
from tests.support import create_silver_transactions, collect_sorted_rows, make_log_row


def plain(name: str) -> str:
    normalized = re.sub(" +", " ", unicodedata.normalize("NFC", name).lower())
    return re.sub(r" #[0-9]+\Z", "", normalized)


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def compute_aliases_brute_force(merchants: list[str | None]) -> list[tuple]:
    counts = Counter(filter(None, merchants))
    normalized_names = {name: plain(name) for name in counts}
    groups = {name: {name} for name in counts}
    for (a, norm_a), (b, norm_b) in combinations(normalized_names.items(), 2):
        if norm_a == norm_b or (
            min(len(norm_a), len(norm_b)) >= 12 and is_one_edit_apart(norm_a, norm_b)
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            name,
            counts[name],
            min(group, key=lambda alias: (-counts[alias], alias)),
            len(group),
        )
        for name, group in groups.items()
    )


def test_alias_groups_match_brute_force_on_sample_ledger(spark, sample_tables):
    merchants = [
        name
        for (name,) in collect_sorted_rows(
            read_silver_ledger(spark, sample_tables), "merchant"
        )
    ]
    assert collect_sorted_rows(
        merchant_alias_groups(spark, sample_tables)
    ) == compute_aliases_brute_force(merchants)


def test_alias_grouping_is_transitive_across_long_typo_chains(rates, as_if_huge):
    rng = random.Random(9)
    names = [
        "Corner Café",
        unicodedata.normalize("NFD", "CORNER  CAFÉ #12"),
        "Corner Cafe",
    ]
    names += [
        "Corner Café #1 #2",
        "abcdefghijkl",
        "abcdefghijk",
        "bacdefghijkl",
        "",
        None,
    ]
    for name in ("abababababab", "x\U0001f600yzzzzzzzzzz", "q" * 2_000):
        for _ in range(40):
            position = rng.randrange(len(name))
            typo = rng.choice(["", "a", "z", "é" + name[position]])
            name = name[:position] + typo + name[position + 1 :]
            names += [name] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3])

    rows = [make_log_row(f"t{i}", merchant=name) for i, name in enumerate(names)]
    assert collect_sorted_rows(
        group_merchant_aliases(create_silver_transactions(rates, *rows))
    ) == compute_aliases_brute_force(names)


def make_transfer_leg(name: str) -> dict:
    """Build a transfer leg from a name like 'outA1': direction, account, day and optional suffix for uniqueness."""
    direction, account, day = re.match(r"(out|in)([A-Z])(\d)", name).groups()
    txn_type = {"out": "expense", "in": "income"}[direction]
    category = f"Transfer {direction.title()}"
    date = f"2026-1-{day}"
    return make_log_row(
        name,
        type=txn_type,
        category=category,
        account=account,
        date=date,
        notes="savings",
    )


@pytest.mark.parametrize(
    "legs, pairs",
    [
        ("outA1 inB4", [("outA1", "inB4")]),
        ("outA1 inB5 outC6", []),
        ("outA1 inB1 inB1copy", []),
        ("outA1 outC2 inB2", []),
        ("outA1 inA1 inA1copy inB2", [("outA1", "inB2")]),
        ("outA1 outB1 inA1 inB1", [("outA1", "inB1"), ("outB1", "inA1")]),
        ("outA1 inA1 inB1 inC1 inD1", []),
        ("outA1 outB1 outC1 outD1 inA1", []),
    ],
)
def test_transfer_legs_match_only_when_candidates_are_one_to_one(rates, legs, pairs):
    matched_df = match_transfers(
        create_silver_transactions(rates, *map(make_transfer_leg, legs.split()))
    )
    assert collect_sorted_rows(matched_df, "out_id", "in_id") == pairs


def test_each_duplicate_charge_references_previous_charge(rates, as_if_huge):
    ids = [f"t{i:03}" for i in range(300)]
    duplicates_df = duplicate_charges(
        create_silver_transactions(rates, *map(make_log_row, ids))
    )
    assert collect_sorted_rows(duplicates_df, "previous_id", "transaction_id") == list(
        zip(ids, ids[1:])
    )
