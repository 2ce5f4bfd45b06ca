"""Find repeated substrings of a minimum length using a suffix array and its Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed from the BWT alone, using the breadth-first interval expansion of
Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform" (2013). Values are found in increasing order, so the search can stop at the minimum length regardless of
how long the repeats are.

The text is treated as cyclic, so no end sentinel is needed and all 256 byte values are allowed.
"""

import numpy as np

from rxgap.llm.arrays import concat_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty text, sorted by at least their first ``depth`` bytes.

    Uses a variant of prefix doubling in which each round packs as many ranks as fit into a 64-bit key.
    """
    position_bits = max(8, (len(text) - 1).bit_length())
    positions = np.arange(len(text), dtype=np.uint64)
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        # Packing positions into the keys and sorting directly is several times faster than argsort.
        pack_positions = position_bits + 2 * rank_bits <= 64
        ranks_per_key = (64 - position_bits * pack_positions) // rank_bits
        keys = ranks
        for step in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -step * sorted_depth)
        if pack_positions:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_depth = sorted_depth * ranks_per_key
        rank_bits = position_bits
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumulative_sum(
            keys[1:] != keys[:-1], dtype=np.uint64, include_initial=True
        )


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP lengths of adjacent sorted suffixes, capped at ``max_lcp`` and padded with 0 at both ends.

    An interval contains the suffixes that share a prefix. Extending it backwards by each byte in its BWT range
    gives the intervals for prefixes one byte longer. The first interval to end at a boundary determines that
    boundary's LCP value, and only those intervals need to be extended further.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable").astype(np.int32)
    # Build the LF mapping and, for each row, the previous and next rows with the same byte.
    lf_map = np.empty(size, np.int32)
    prev_row = np.full(size, -1, np.int32)
    next_row = np.full(size, size, np.int32)
    lf_map[byte_order] = np.arange(size)
    same_byte = np.diff(bwt[byte_order]) == 0
    lower = byte_order[:-1][same_byte]
    upper = byte_order[1:][same_byte]
    prev_row[upper], next_row[lower] = lower, upper

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows[prev_row[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_row[rows] >= np.repeat(ends, sizes)]
        # The new intervals are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_map[first_rows])
        ends = np.sort(lf_map[last_rows]) + 1
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = length
        if not len(ends):
            break
    return lcp


def find_repeats(
    text: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position whose ``length``-byte window also occurs in a fragment with a smaller document id.

    ``text`` holds fragments delimited by ``offsets``, each with an id in ``doc_ids``. Matches never span fragments.
    """
    is_repeat = np.zeros(len(text), bool)
    if not len(text):
        return is_repeat
    order = build_suffix_array(text, length)
    group_offsets = np.flatnonzero(build_lcp_array(text[order - 1], length) < length)
    sizes = np.diff(offsets)
    within_fragment = np.arange(len(text)) + length <= np.repeat(offsets[1:], sizes)
    suffix_docs = np.where(
        within_fragment, np.repeat(doc_ids, sizes), np.iinfo(np.int64).max
    )[order]
    is_repeat[order] = suffix_docs > np.repeat(
        np.minimum.reduceat(suffix_docs, group_offsets[:-1]), np.diff(group_offsets)
    )
    return is_repeat & within_fragment
