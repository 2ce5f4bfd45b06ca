"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a hash select its bucket. A 16-bit register stores only the leading-zero count and the subsequent
mantissa bits of each bucket's minimum hash. A sketch is a row of ``BUCKETS`` registers.
"""

import math

import numpy as np

from rxgap.llm.arrays import get_parent_indices, find_run_offsets, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_MAX_ZEROS = 30
_DENSIFIED_FLAG = 1 << 15
# Fixed pseudorandom probe order for each bucket, used to find a donor register during densification.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
).astype(np.uint8)


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one sketch per set. Hashes must be sorted within each set, and empty sets produce all-zero sketches.

    Empty buckets are filled from another bucket and flagged as densified (Shrivastava, "Optimal Densification for Fast
    and Accurate Minwise Hashing", 2017). This makes LSH bands as selective for small sets as for large ones.
    """
    flat_indices = get_parent_indices(offsets) << BUCKET_BITS | (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = find_run_offsets(flat_indices)[:-1]
    # A float64 represents 53 bits exactly; frexp returns their normalized fraction and bit length.
    fraction, bit_length = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> 11).astype(np.float64)
    )
    mantissa = np.ldexp(fraction, MANTISSA_BITS + 1).astype(np.int64) % (
        1 << MANTISSA_BITS
    )
    sparse = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    sparse.ravel()[flat_indices[min_indices]] = (
        np.minimum(53 - bit_length, _MAX_ZEROS) + 1
    ) << MANTISSA_BITS | mantissa

    registers = sparse.copy()
    set_indices, buckets = np.nonzero((sparse == 0) & (np.diff(offsets) > 0)[:, None])
    for donor_buckets in _DENSIFICATION_ORDER.T:
        if not len(set_indices):
            break
        donor_values = sparse[set_indices, donor_buckets[buckets]]
        registers[set_indices, buckets] = donor_values | _DENSIFIED_FLAG
        set_indices = set_indices[donor_values == 0]
        buckets = buckets[donor_values == 0]
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and occupied bucket count for each pair of non-empty sketches.

    The estimate is the fraction of occupied buckets with matching registers, corrected for expected random collisions.
    """
    num_matching = _count_buckets((left == right) & (left < _DENSIFIED_FLAG))
    num_occupied = _count_buckets((left & right) < _DENSIFIED_FLAG)
    return (
        num_matching - expected_collisions(left_sizes, right_sizes)
    ) / num_occupied, num_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed, with rate equal to the set's hashes per bucket. Each
    register represents a range whose width is proportional to its value. The result is the integral of the product
    of both densities and that width.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    rate_sum = left_rate + right_rate
    relative_width = 2.0**-MANTISSA_BITS / (2 * math.log(2))
    return (
        BUCKETS
        * relative_width
        * left_rate
        * right_rate
        / rate_sum**2
        * (1 - (1 + rate_sum) * np.exp(-rate_sum))
    )


def _count_buckets(mask: np.ndarray) -> np.ndarray:
    return (
        np.bitwise_count(np.packbits(mask).view(np.uint64))
        .reshape(-1, BUCKETS // 64)
        .sum(axis=1)
    )
