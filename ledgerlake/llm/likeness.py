"""When two texts are near duplicates, and the steps of deciding it that run inside a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ledgerlake.llm.set_sketch import REGISTER, JointLikelihood, sketch
from ledgerlake.llm.words import (
    WHITESPACE_TRANSLATION,
    sizes_to_offsets,
    shingle_sets,
    tokenize_texts,
)

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, registers binary"
CANDIDATES_SCHEMA = "tile long, node long, known long, partners array<long>"
EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are linked if their shingle sets share at least ``min_percent`` of their union.

    Words lie between ASCII white space and have A-Z lowered. A shingle is ``shingle_words`` of them
    in a row, or all of a shorter text, and is compared by its 64-bit hash. ``registers`` is the
    size of a sketch, and ``miss_chance`` how likely a pair right at the threshold may be to share
    no band of registers; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    registers: int = 192
    miss_chance: float = 1e-6

    def band_width(self) -> int:
        """The most registers to a band at which links are still missed rarely enough."""
        for width in range(self.registers, 0, -1):
            agreeing = (self.min_percent / 100) ** width
            if (1 - agreeing) ** (self.registers // width) <= self.miss_chance:
                return width
        raise ValueError(
            f"{self.registers} registers are too few for {self.min_percent}%"
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's shingles, sorted."""
        return shingle_sets(
            tokenize_texts(texts, WHITESPACE_TRANSLATION), self.shingle_words
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """The same as a column of lists."""
        return pa.array(
            [one.view(np.int64) for one in self.sets(texts)], pa.list_(pa.int64())
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Each text's set size, a 128-bit fingerprint of the whole set, and its registers."""
        sets = self.sets(texts)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "registers": pa.array(
                map(bytes, sketch(sets, self.registers)), pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def plausible_partners(self, tile: pa.Table) -> pa.Table:
        """From a tile's sketches, the nodes that may have a link in it, with their later partners.

        Nodes ``known`` to be in one group are not compared. A pair is ruled out if its estimated
        similarity is below the threshold and is far likelier than the threshold is.
        """
        nodes, known, sizes = (
            tile[name].to_numpy() for name in ("node", "known", "n_shingles")
        )
        registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), REGISTER)
        registers = registers.reshape(tile.num_rows, -1)
        smaller = np.minimum.outer(sizes, sizes)
        larger = np.maximum.outer(sizes, sizes)
        worth_asking = (100 * smaller >= self.min_percent * larger) & (
            known[:, None] != known
        )
        a, b = np.nonzero(np.triu(worth_asking))

        likelihood = JointLikelihood(registers[a], registers[b], sizes[a], sizes[b])
        estimate = likelihood.estimate()
        threshold = self.min_percent / 100
        against = likelihood.log_at(estimate) - likelihood.log_at(threshold)
        plausible = (estimate >= threshold) | (
            against <= -math.log(self.miss_chance / 100)
        )
        a, b = a[plausible], b[plausible]

        bounds = sizes_to_offsets(np.bincount(a, minlength=len(nodes)))
        partners = pa.ListArray.from_arrays(bounds, nodes[b])
        listed = tile.select(["tile", "node", "known"]).append_column(
            "partners", partners
        )
        return listed.take(np.union1d(a, b))

    def verified_links(self, tile: pa.Table) -> pa.Table:
        """From a tile's texts and partners, links between ``known`` groups, checked on full sets.

        A pair is skipped once other links connect it, so a tile yields fewer links than nodes.
        """
        known = tile["known"].to_numpy()
        groups = known.copy()
        places = {node: place for place, node in enumerate(tile["node"].to_pylist())}
        sets = self.sets(tile["text"].combine_chunks())
        for a, partners in enumerate(tile["partners"].to_pylist()):
            for b in map(places.get, partners):
                if groups[a] != groups[b] and self._are_linked(sets[a], sets[b]):
                    low, high = sorted([groups[a], groups[b]])
                    groups[groups == high] = low
        return pa.table({"a": known, "b": groups}).filter(groups != known)

    def _are_linked(self, first: np.ndarray, second: np.ndarray) -> bool:
        shared = len(np.intersect1d(first, second, assume_unique=True))
        return 100 * shared >= self.min_percent * (len(first) + len(second) - shared)
