"""Near-duplicate criteria and the task-local similarity checks that apply them."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rxgap.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_lengths,
    byte_view,
    get_parent_indices,
    find_run_offsets,
    slices_by_size,
)
from rxgap.llm.hyperminhash import BUCKETS, estimate_jaccard, build_sketches
from rxgap.llm.words import find_words, hash_ngrams, hash_words

# For a pair exactly at the threshold: the maximum probability of sharing no LSH band, and how many standard errors
# its Jaccard estimate may fall below the threshold. The false negative rate is far lower for more similar pairs.
MAX_MISS_RATE = 1e-5
ESTIMATE_MARGIN = 5

BLOCK_BYTES = 256 << 10

_PAIRS_PER_BATCH = 1024


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate rule: two texts match if their shingle sets have a Jaccard similarity of at least ``percent``%.

    A shingle is ``shingle_words`` consecutive words. Words are split on ASCII whitespace, with A to Z lower-cased.
    A text with fewer words is a single shingle, and one without words has none. Shingles are compared by 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 5 and 100"
            )

    @property
    def band_width(self) -> int:
        """The widest LSH band, in registers, that keeps the miss rate at the threshold within ``MAX_MISS_RATE``."""
        threshold = self.percent / 100
        return max(
            width
            for width in range(1, 33)
            if (1 - threshold**width) ** (BUCKETS // width) <= MAX_MISS_RATE
        )

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each full text."""
        for block_slice in slices_by_size(byte_lengths(texts), BLOCK_BYTES):
            data, offsets = byte_view(texts[block_slice])
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
            words = find_words(data, offsets)
            shingles, offsets = hash_ngrams(
                hash_words(data, words), words.bounds, self.shingle_words
            )
            for start, stop in zip(offsets, offsets[1:]):
                shingles[start:stop].sort()
            distinct_mask = np.zeros(len(shingles) + 1, bool)
            distinct_mask[find_run_offsets(shingles)] = distinct_mask[offsets] = True
            for start, stop in zip(offsets, offsets[1:]):
                yield shingles[start:stop][distinct_mask[start:stop]]

    def describe(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's ``n_shingles``, shingle set ``digest`` and sketch ``registers``."""
        shingle_sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        registers = build_sketches(
            np.concatenate(shingle_sets), lengths_to_offsets(sizes)
        )
        return {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
            ),
            "registers": binary_array(
                registers.ravel(), BUCKETS * np.arange(len(shingle_sets) + 1)
            ),
        }

    def may_link(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the sketch pairs that could match, based on set sizes and estimated Jaccard similarity."""
        threshold = self.percent / 100
        estimate, n_buckets = estimate_jaccard(left, right, left_sizes, right_sizes)
        within_margin = estimate >= threshold - ESTIMATE_MARGIN * np.sqrt(
            threshold * (1 - threshold) / n_buckets
        )
        return within_margin & self._is_enough(
            np.minimum(left_sizes, right_sizes), left_sizes + right_sizes
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full, non-empty shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]))
        return self._is_enough(np.count_nonzero(merged[1:] == merged[:-1]), len(merged))

    def hopeful_members(self, tile: pa.Table) -> pa.Table:
        """Return the ``pivot`` and ``node`` of tile members that have a candidate match in another component."""
        is_candidate = np.zeros(len(tile), bool)
        for pairs in self._candidates(tile, np.asarray(tile["n_shingles"])):
            is_candidate[pairs] = True
        return tile.select(["pivot", "node"]).filter(is_candidate)

    def joining_links(self, tile: pa.Table) -> pa.Table:
        """Return verified edges (``source``, ``target``) that form a spanning forest over a tile's components."""
        shingle_sets = list(self.shingle_sets(tile["text"]))
        components = np.asarray(tile["component"]).copy()
        edges = []
        for pairs in self._candidates(
            tile, _count_cross_component_shingles(shingle_sets, components)
        ):
            for left, right in pairs.tolist():
                left_component = components[left]
                right_component = components[right]
                if left_component != right_component and self.links(
                    shingle_sets[left], shingle_sets[right]
                ):
                    edges.append((left_component, right_component))
                    components[components == right_component] = left_component
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"source": sources, "target": targets})

    def _is_enough(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * total_size

    def _candidates(
        self, tile: pa.Table, max_overlap: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate row pairs from a tile's two blocks that could merge two components.

        ``max_overlap`` is an upper bound on the shingles each row shares with another. A row's ``bands`` are those in
        which it has the tile's pivot. A pair that shares several bands is handled only by the first such band's pivot.
        """
        low_block, high_block = (tile[name][0].as_py() for name in ("low", "high"))
        width = self.band_width
        n_bands = BUCKETS // width
        band_mask = _to_band_mask(tile["bands"], n_bands)
        sizes, blocks, components = (
            np.asarray(tile[name]) for name in ("n_shingles", "block", "component")
        )
        low_rows, high_rows = np.ix_(blocks == low_block, blocks == high_block)
        is_candidate = (components[low_rows] != components[high_rows]) & (
            (low_rows < high_rows) | (low_block != high_block)
        )
        is_candidate &= (
            band_mask[low_rows.ravel()].astype(np.float32)
            @ band_mask[high_rows.ravel()].astype(np.float32).T
            > 0
        )
        is_candidate &= self._is_enough(
            np.minimum(max_overlap[low_rows], max_overlap[high_rows]),
            sizes[low_rows] + sizes[high_rows],
        )
        all_pairs = np.column_stack(
            [
                side.ravel()[indices]
                for side, indices in zip(
                    (low_rows, high_rows), np.nonzero(is_candidate)
                )
            ]
        )

        registers = to_sketch_matrix(tile["registers"])
        for start in range(0, len(all_pairs), _PAIRS_PER_BATCH):
            pairs = all_pairs[start : start + _PAIRS_PER_BATCH]
            register_matches = np.equal(*registers[pairs.T, : n_bands * width]).reshape(
                len(pairs), n_bands, width
            )
            pairs = pairs[
                band_mask[pairs[:, 0], register_matches.all(axis=2).argmax(axis=1)]
            ]
            yield pairs[self.may_link(*registers[pairs.T], *sizes[pairs.T])]


def to_sketch_matrix(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of serialized sketches to a matrix with one row per sketch."""
    return byte_view(registers)[0].view(np.uint16).reshape(-1, BUCKETS)


def _to_band_mask(bands: pa.ChunkedArray, n_bands: int) -> np.ndarray:
    """Convert a column of band lists to a boolean membership matrix indexed by row and band."""
    band_lists = bands.combine_chunks()
    mask = np.zeros((len(band_lists), n_bands), bool)
    mask[
        np.asarray(band_lists.value_parent_indices()), np.asarray(band_lists.flatten())
    ] = True
    return mask


def _count_cross_component_shingles(
    shingle_sets: list[np.ndarray], components: np.ndarray
) -> np.ndarray:
    """Count the shingles in each set that also occur in another component."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_indices = get_parent_indices(
        lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])
    )[order]
    run_offsets = find_run_offsets(shingles[order])
    shingle_components = components[set_indices]
    is_shared = np.minimum.reduceat(
        shingle_components, run_offsets[:-1]
    ) < np.maximum.reduceat(shingle_components, run_offsets[:-1])
    return np.bincount(
        set_indices[np.repeat(is_shared, np.diff(run_offsets))],
        minlength=len(shingle_sets),
    )
