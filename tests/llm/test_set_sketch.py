"""Tests for the SetSketch properties that near-duplicate detection relies on."""

import numpy as np
import pytest

from ledgerlake.llm.likeness import ShingleSimilarity
from ledgerlake.llm.set_sketch import BASE, RATE, JointLikelihood, merge, sketch

REGISTERS = 192


def make_set_pairs(
    num_left_only: int, num_shared: int, num_right_only: int, count: int = 300
):
    shape = (count, num_left_only + num_shared + num_right_only)
    elements = np.random.default_rng(10).integers(2**64, size=shape, dtype=np.uint64)
    return list(elements[:, : num_left_only + num_shared]), list(
        elements[:, num_left_only:]
    )


@pytest.mark.parametrize("sizes", [(1, 0, 1), (0, 0, 5), (3, 40, 2000)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    left, right = make_set_pairs(*sizes, count=20)
    union_sketches = sketch(list(map(np.union1d, left, right)), REGISTERS)
    assert np.array_equal(
        merge(sketch(left, REGISTERS), sketch(right, REGISTERS)), union_sketches
    )


@pytest.mark.parametrize("size", [1, 30, 5000])
def test_registers_are_truncated_minima_of_exponential_values(size):
    registers = sketch(make_set_pairs(size, 0, 0, count=100)[0], REGISTERS)
    assert np.mean(BASE ** (1.0 - registers)) == pytest.approx(
        1 / (RATE * size), rel=0.03
    )


@pytest.mark.parametrize("sizes", [(1, 17, 2), (75, 850, 75)])
def test_band_collision_rate_matches_independent_registers(sizes):
    left, right = (sketch(sets, REGISTERS) for sets in make_set_pairs(*sizes))
    band_matches = (left == right).reshape(300, -1, 6).all(axis=2)
    assert (
        band_matches.mean() == pytest.approx(0.85**6, abs=0.02)
        and band_matches.any(axis=1).all()
    )


def test_joint_estimate_is_unbiased_with_lower_variance_than_register_match_rate():
    left, right = (sketch(sets, REGISTERS) for sets in make_set_pairs(10, 600, 390))
    estimates = JointLikelihood(
        left, right, np.full(300, 610), np.full(300, 990)
    ).estimate()
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.std() < (left == right).mean(axis=1).std() / 2


def test_band_width_is_largest_within_false_negative_limit():
    assert [
        ShingleSimilarity(min_percent=percent).band_width() for percent in (80, 85, 100)
    ] == [5, 6, 192]
    with pytest.raises(ValueError, match="too few"):
        ShingleSimilarity(registers=4).band_width()
