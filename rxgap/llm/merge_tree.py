"""Byte-pair encoding (BPE) merges backed by a segment tree.

The tree has one leaf per byte position of a piece. Each leaf stores the rank of the token pair starting at that
position, with the position packed into its low bits. Each internal node stores the minimum of its children, so the
root is always the leftmost lowest-rank pair. A merge updates three leaves: those of the two merged tokens and of the
preceding active token. A piece of ``n`` bytes therefore takes ``O(n log n)`` steps, versus ``O(n ** 2)`` for rescanning.
"""

from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd

from rxgap.llm.arrays import lengths_to_offsets

# Pieces up to this length are merged in vectorized batches, with one tree per matrix row.
MAX_SHORT_PIECE = 64

_NO_TOKEN = -1
_NO_PAIR = 1 << 31
_LEAVES_PER_BATCH = 1 << 16


class PairMerger:
    """Applies BPE merges to byte sequences. ``ranks`` must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_index = pd.Index(list(self._pairs), dtype=np.int64)
        self._pair_ranks = np.array([*self._pairs.values(), _NO_PAIR])

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each piece's offsets into them."""
        tokens = self._byte_ids[data]
        lengths = np.diff(offsets)
        for depth in range(1, MAX_SHORT_PIECE.bit_length()):
            width = 1 << depth
            piece_indices = np.flatnonzero((width // 2 < lengths) & (lengths <= width))
            for start in range(0, len(piece_indices), _LEAVES_PER_BATCH // width):
                batch = piece_indices[start : start + _LEAVES_PER_BATCH // width, None]
                valid_mask = np.arange(width + 1) < lengths[batch]
                positions = (offsets[batch] + np.arange(width + 1))[valid_mask]
                matrix = np.full(valid_mask.shape, _NO_TOKEN)
                matrix[valid_mask] = tokens[positions]
                tokens[positions] = self._merge_side_by_side(matrix, depth)[valid_mask]
        for piece_idx in np.flatnonzero(lengths > MAX_SHORT_PIECE):
            span = slice(offsets[piece_idx], offsets[piece_idx + 1])
            tokens[span] = self._merge_alone(tokens[span])
        active_mask = tokens != _NO_TOKEN
        return tokens[active_mask], lengths_to_offsets(active_mask)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pair_index.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _trees(self, tokens: np.ndarray, depth: int) -> np.ndarray:
        """Build a segment tree per row of ``2 ** depth + 1`` tokens. Node ``i`` has children ``2i`` and ``2i + 1``."""
        width = 1 << depth
        trees = np.zeros((len(tokens), 2 * width), np.int64)
        trees[:, width:] = self._rank(
            tokens[:, :-1], tokens[:, 1:]
        ) << depth | np.arange(width)
        while width := width // 2:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_side_by_side(self, tokens: np.ndarray, depth: int) -> np.ndarray:
        """Apply one merge per row per iteration until none remain. Each merge sets its right token to ``_NO_TOKEN``."""
        width = 1 << depth
        nodes = self._trees(tokens, depth).ravel()
        next_indices = np.tile(np.arange(1, width + 2), (len(tokens), 1))
        prev_indices = next_indices - 2

        def update_leaves(
            rows: np.ndarray, pos: np.ndarray, rank: np.ndarray | int
        ) -> None:
            tree_offset = rows * (2 * width)
            node = pos + width
            min_key = rank << depth | pos
            for _ in range(depth):
                nodes[tree_offset + node] = min_key
                min_key = np.minimum(min_key, nodes[tree_offset + (node ^ 1)])
                node >>= 1
            nodes[tree_offset + 1] = min_key

        roots = nodes[1 :: 2 * width]
        while len(rows := np.flatnonzero(roots < _NO_PAIR << depth)):
            rank, pos = roots[rows] >> depth, roots[rows] & (width - 1)
            prev_pos = prev_indices[rows, pos]
            right_pos = next_indices[rows, pos]
            next_pos = next_indices[rows, right_pos]
            tokens[rows, pos], tokens[rows, right_pos] = rank, _NO_TOKEN
            next_indices[rows, pos], prev_indices[rows, next_pos] = next_pos, pos
            update_leaves(rows, right_pos, _NO_PAIR)
            update_leaves(rows, pos, self._rank(rank, tokens[rows, next_pos]))
            rows, prev_pos, rank = rows[pos > 0], prev_pos[pos > 0], rank[pos > 0]
            update_leaves(rows, prev_pos, self._rank(tokens[rows, prev_pos], rank))
        return tokens

    def _merge_alone(self, piece: np.ndarray) -> array:
        """Merge one long piece with scalar operations, since a single row does not benefit from vectorization."""
        depth = (len(piece) - 1).bit_length()
        width = 1 << depth
        padded = np.pad(piece, (0, width + 1 - len(piece)), constant_values=_NO_TOKEN)
        nodes = array("q", self._trees(padded[None], depth).tobytes())
        tokens = array("q", padded.tobytes())
        next_indices = array("i", range(1, width + 2))
        prev_indices = array("i", range(-1, width))

        def update_leaf(pos: int, rank: int) -> None:
            node, min_key = pos + width, rank << depth | pos
            while node and nodes[node] != min_key:
                nodes[node] = min_key
                min_key = min(min_key, nodes[node ^ 1])
                node >>= 1

        while (rank := nodes[1] >> depth) != _NO_PAIR:
            pos = nodes[1] & (width - 1)
            prev_pos = prev_indices[pos]
            right_pos = next_indices[pos]
            next_pos = next_indices[right_pos]
            tokens[pos], tokens[right_pos] = rank, _NO_TOKEN
            next_indices[pos], prev_indices[next_pos] = next_pos, pos
            update_leaf(right_pos, _NO_PAIR)
            update_leaf(pos, self._pairs.get(rank << 32 | tokens[next_pos], _NO_PAIR))
            if pos:
                update_leaf(
                    prev_pos, self._pairs.get(tokens[prev_pos] << 32 | rank, _NO_PAIR)
                )
        return tokens[: len(piece)]
