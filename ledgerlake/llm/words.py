"""Tokenize size-bounded blocks of texts into word arrays within a Spark task."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 * 1024 * 1024
# Per-row overhead added to the text size, so blocks of very short texts are also bounded.
ROW_BYTES = 1024
# Each batch is copied several times, outside the executor heap, during transfer to Python.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES)
}
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# The two tokenization modes. Both treat non-ASCII characters as word characters.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Flattened tokens of several texts, where text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return offsets_to_group_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per token. Unlike token ids, hashes are stable across blocks."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)[self.ids]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def tokenize_texts(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split texts into dictionary-encoded word tokens. Null texts produce no tokens."""
    encoded = encode_utf8(texts)
    joined = b" ".join([b"", *encoded, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = map(
        pa.py_buffer, [sizes_to_offsets(ends - starts), joined.translate(None, b" ")]
    )
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    dict_encoded = words.dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return TokenizedTexts(
        dict_encoded.indices.to_numpy(),
        starts.searchsorted(text_starts),
        dict_encoded.dictionary,
    )


def shingle_sets(tokens: TokenizedTexts, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` tokens as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text with no tokens produces none.
    """
    hashes = tokens.hashes()
    text_ids = tokens.owners()
    positions = np.arange(len(hashes))
    remaining_tokens = tokens.bounds[text_ids + 1] - positions
    shingles = hashes
    for shift in range(1, shingle_size):
        shingles = shingles * HASH_MULTIPLIER + np.roll(hashes, -shift) * (
            remaining_tokens > shift
        )
    is_shingle_start = (remaining_tokens >= shingle_size) | (
        positions == tokens.bounds[text_ids]
    )
    shingles, text_ids = (
        splitmix64_mix(shingles[is_shingle_start]),
        text_ids[is_shingle_start],
    )

    text_id_range = np.arange(len(tokens.bounds))
    for start, end in pairwise(text_ids.searchsorted(text_id_range)):
        shingles[start:end].sort()
    is_first = run_starts(shingles) | run_starts(text_ids)
    shingles, offsets = shingles[is_first], text_ids[is_first].searchsorted(
        text_id_range
    )
    return [shingles[start:end] for start, end in pairwise(offsets)]


def block_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on whole texts, about ``block_bytes`` at a time."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in _split_into_blocks(texts, block_bytes)]
        )

    return F.arrow_udf(apply_in_blocks, return_type)


def _split_into_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    starts = np.flatnonzero(run_starts(sizes_to_offsets(row_sizes)[:-1] // block_bytes))
    return (texts[start:end] for start, end in pairwise([0, *starts[1:], len(texts)]))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sizes of contiguous groups to their start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand offsets of contiguous groups into a group index for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
