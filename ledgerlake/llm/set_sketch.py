"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element hashes to an exponentially distributed value per register. A register stores the
minimum of these values in two bytes, quantised to exponentially spaced levels. The fraction of
equal registers in two sketches approximates the Jaccard similarity of their sets, and the sketch of
a union is the element-wise maximum of the registers.
"""

import numpy as np

from ledgerlake.llm.words import HASH_MULTIPLIER, splitmix64_mix

# The paper's parameters for two-byte registers: the ratio between levels and the exponential rate.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")
_GRID = np.linspace(0, 1, 9)
_GRID_REFINEMENTS = 4


def sketch(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit elements. An empty set gives all zeros.

    Instead of sampling a value per register, each element generates ascending values for randomly
    chosen registers and stops once they can no longer lower any register of its set.
    """
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    min_values = np.full((len(sets), num_registers), np.inf)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
        )
        hashes = splitmix64_mix(elements + HASH_MULTIPLIER * draw_indices[:, None])
        increments = -np.log(((hashes >> 32) + 0.5) / 2**32) / (RATE * num_registers)
        values = last_values + np.cumsum(increments, axis=0)
        register_ids = ((hashes & 0xFFFFFFFF) * num_registers >> 32).view(np.int64)
        np.minimum.at(
            min_values.ravel(),
            (set_ids * num_registers + register_ids).ravel(),
            values.ravel(),
        )
        active = values[-1] < min_values.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        num_draws += len(draw_indices)
    levels = np.floor(1 - np.log(min_values) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches pairwise into sketches of the set unions."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketches.

    Unlike a count of equal registers, this also uses which of two registers is greater, and the
    known set cardinalities. All sets must be non-empty.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self._greater = np.count_nonzero(first > second, axis=1)
        self._less = np.count_nonzero(first < second, axis=1)
        self._equal = first.shape[1] - self._greater - self._less
        self._share = first_size / (first_size + second_size)
        self._ceiling = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return each pair's log-likelihood at the given similarity, up to a constant."""

        def exceedance_probability(
            share: np.ndarray, other_share: np.ndarray
        ) -> np.ndarray:
            exclusive_share = np.maximum(share - other_share * similarity, 1e-300)
            return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE)

        p_greater = exceedance_probability(self._share, 1 - self._share)
        p_less = exceedance_probability(1 - self._share, self._share)
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + self._equal * np.log(np.maximum(1 - p_greater - p_less, 1e-300))
        )

    def estimate(self) -> np.ndarray:
        """Estimate each pair's similarity by coarse-to-fine grid search on the unimodal likelihood."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        for _ in range(_GRID_REFINEMENTS):
            best_index = self.log_at(low + (high - low) * _GRID[:, None]).argmax(axis=0)
            best = low + (high - low) * _GRID[best_index]
            step = (high - low) * _GRID[1]
            low = np.maximum(best - step, low)
            high = np.minimum(best + step, high)
        return best
