"""Feature extraction for the two views used in document quality scoring.

The content view describes the text itself: word frequencies, character classes and repetition.
The metadata view holds what a crawl records about a page without parsing it: source, language,
length, line count and compressed size.
"""

import string
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.words import (
    WHITESPACE_TRANSLATION,
    block_udf,
    shingle_sets,
    tokenize_texts,
    encode_utf8,
)

WORD_BUCKETS = 64
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    string.punctuation,
    *string.punctuation,
)


def content_view() -> Column:
    """Return the content features of the ``text`` column as a float array."""
    return block_udf(_content_features, "array<float>")("text")


def metadata_view() -> Column:
    """Return features for ``source``, ``lang`` and the size of ``text`` as a float array."""
    size_features = block_udf(_size_features, "array<float>")("text")
    return F.concat(
        size_features,
        _one_hot("source", SOURCE_BUCKETS),
        _one_hot("lang", LANGUAGE_BUCKETS),
    )


def _content_features(texts: pa.Array) -> pa.Array:
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in encode_utf8(texts)
    ]
    byte_counts = np.reshape(byte_counts, (-1, 256))
    class_counts = np.stack(
        [
            byte_counts[:, list(chars.encode())].sum(axis=1)
            for chars in _CHARACTER_CLASSES
        ]
    )
    char_ratios = class_counts / np.maximum(byte_counts.sum(axis=1), 1)

    words = tokenize_texts(texts, WHITESPACE_TRANSLATION)
    doc_indices = words.owners()
    lengths = np.diff(words.bounds)
    buckets = doc_indices * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(
        np.int64
    )
    term_counts = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    is_adjacent_repeat = (words.ids[1:] == words.ids[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    repeat_counts = [
        np.bincount(doc_indices[1:][is_adjacent_repeat], minlength=len(texts))
    ]
    for width in (1, 3):
        distinct_counts = np.array(
            [len(shingles) for shingles in shingle_sets(words, width)], int
        )
        repeat_counts.append(np.maximum(lengths - (width - 1) - distinct_counts, 0))
    word_ratios = np.vstack([*repeat_counts, term_counts.T]) / np.maximum(lengths, 1)
    return _to_list_array(np.vstack([np.sqrt(char_ratios), word_ratios]).T)


def _size_features(texts: pa.Array) -> pa.Array:
    """Compute log-scaled length, line length and compression ratio, plus their pairwise products."""
    sizes = [
        (len(t), t.count(b"\n"), len(zlib.compress(t, 1))) for t in encode_utf8(texts)
    ]
    log_length, log_lines, log_compressed = np.log1p(np.reshape(sizes, (-1, 3))).T
    base_features = [
        log_length / 10,
        (log_length - log_lines) / 10,
        log_length - log_compressed,
    ]
    products = [a * b for a, b in combinations_with_replacement(base_features, 2)]
    return _to_list_array(np.column_stack([*base_features, *products]))


def _one_hot(column: str, num_buckets: int) -> Column:
    active_bucket = F.pmod(F.xxhash64(column), F.lit(num_buckets))
    return F.array(
        *((active_bucket == bucket).cast("float") for bucket in range(num_buckets))
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())
