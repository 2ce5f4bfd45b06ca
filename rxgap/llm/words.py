"""Vectorized word tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np

from rxgap.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    get_parent_indices,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """The byte offsets of each word (``starts``, ``ends``) and the word offsets of each text (``bounds``)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the word spans in the byte buffer ``data``, whose texts are delimited by ``offsets``."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_before = is_word_byte[:-1]
    word_after = is_word_byte[1:]
    continues_word = word_before & word_after
    continues_word[offsets] = False
    starts = np.flatnonzero(word_after & ~continues_word)
    return WordSpans(
        starts,
        np.flatnonzero(word_before & ~continues_word),
        np.searchsorted(starts, offsets),
    )


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
    lengths = words.ends - words.starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(
        words.starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining_bytes = (np.repeat(words.ends, chunk_counts) - positions).astype(
        np.uint64
    )
    chunks = sliding_uint64(data)[positions] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumulative_sum(
        mix64(mix64(chunks) + remaining_bytes * _HASH_MULTIPLIER), include_initial=True
    )
    return np.diff(prefix_sums[chunk_offsets])


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. A non-empty text shorter than ``n`` words yields one n-gram."""
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(word_counts)) * (n - 1)
    padded_length = len(hashes) + len(word_counts) * (n - 1)
    padded = np.zeros(padded_length + n, np.uint64)
    padded[np.arange(len(hashes)) + get_parent_indices(offsets) * (n - 1)] = hashes
    combined = padded[:padded_length]
    for shift in range(1, n):
        combined = combined * _HASH_MULTIPLIER + padded[shift : shift + padded_length]
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    return mix64(combined[concat_ranges(starts, ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )
