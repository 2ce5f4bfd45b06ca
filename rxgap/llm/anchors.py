"""Partition a corpus by minimizer so that candidate duplicate spans end up in the same suffix array.

A *window* is any substring of the minimum match length, and its *anchor* is its minimizer: the shorter substring with
the smallest hash (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). Equal
windows have equal anchors, and adjacent windows usually share one. A window can therefore only be a duplicate if its
anchor occurs in at least two documents, and it only needs to be compared with windows that have the same anchor.

Each shared anchor is assigned a *route*, a shuffle key derived from the location of its first occurrence. Anchors
in a duplicated passage thus get the same route, and the passage is shuffled as a single fragment.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxgap.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    sliding_uint64,
    find_run_offsets,
    mix64,
)

# Anchors that first occur in the same zone of 2 ** ZONE_BITS bytes share a route.
ZONE_BITS = 10

# Cap the run length so that the run count approximates an anchor's load. Hashing uses slices aligned to run boundaries.
_MAX_RUN = 256
_SLICE_BYTES = 1 << 15
# When a route is split, runs in the same zone of 2 ** _SALT_ZONE_BITS bytes get the same salt.
_SALT_ZONE_BITS = 16
_SPLIT_BITS = 6


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: start offsets, window counts, text indices and anchor keys."""

    starts: np.ndarray
    counts: np.ndarray
    texts: np.ndarray
    keys: np.ndarray


def hash_windows(
    data: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``length``-byte window at each of ``starts``, or every full window if ``starts`` is omitted."""
    words = sliding_uint64(data)
    num_windows = max(0, len(data) - length + 1)
    hashes = np.uint64(length)
    for offset in [*range(0, length - 8, 8), max(0, length - 8)]:
        window_words = (
            words[offset : offset + num_windows]
            if starts is None
            else words[starts + offset]
        )
        hashes = mix64(hashes + (window_words << 8 * max(0, 8 - length)))
    return hashes


@dataclass(frozen=True)
class AnchorRouter:
    """Routes ``length``-byte windows by their ``anchor_length``-byte anchors, counted in ``buckets`` hash buckets.

    To limit skew, an anchor with more than ``max_runs`` runs is salted across several routes.
    """

    length: int
    anchor_length: int
    buckets: int
    max_runs: int

    def find_runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Group the windows within each text into runs. An anchor key packs the bucket above a 32-bit fingerprint."""
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[::_MAX_RUN] = is_boundary[offsets] = is_boundary[window_ends] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(data) - self.length + 1, _SLICE_BYTES):
            hashes = hash_windows(
                data[start : start + _SLICE_BYTES + self.length - 1], self.anchor_length
            )
            minimizers = _sliding_minimum(hashes, self.length - self.anchor_length + 1)
            boundary_view = is_boundary[start : start + len(minimizers)]
            boundary_view[1:] |= minimizers[1:] != minimizers[:-1]
            anchors.append(mix64(minimizers[boundary_view]))
        anchors = np.concatenate(anchors)
        run_offsets = np.flatnonzero(is_boundary)[: len(anchors) + 1]
        text_ids = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
        valid = run_offsets[:-1] < window_ends[text_ids]
        keys = (anchors >> 32) % self.buckets << 32 | anchors & 0xFFFFFFFF
        return AnchorRuns(
            run_offsets[:-1][valid],
            np.diff(run_offsets)[valid],
            text_ids[valid],
            keys[valid].view(np.int64),
        )

    def count_anchors(self, chunk_id: int, runs: AnchorRuns) -> pa.Table:
        """Aggregate a chunk's runs by anchor and pack the results into one row per bucket.

        Each anchor has a fingerprint, its first zone, and a tally encoding its run count and a multiple-texts flag.
        """
        order = np.argsort(runs.keys)
        group_offsets = find_run_offsets(runs.keys[order])
        group_starts = group_offsets[:-1]
        text_ids = runs.texts[order]
        keys = runs.keys[order[group_starts]]
        in_multiple_texts = np.minimum.reduceat(
            text_ids, group_starts
        ) < np.maximum.reduceat(text_ids, group_starts)
        row_offsets = find_run_offsets(keys >> 32)
        packed = {
            "fingerprints": keys.astype(np.uint32),
            "zones": (
                np.minimum.reduceat(runs.starts[order], group_starts) >> ZONE_BITS
            ).astype(np.uint16),
            "tallies": (
                np.minimum(np.diff(group_offsets), 0x7FFF) << 1 | in_multiple_texts
            ).astype(np.uint16),
        }
        key_columns = {
            "bucket": keys[row_offsets[:-1]] >> 32,
            "chunk": np.full(len(row_offsets) - 1, chunk_id),
        }
        return pa.table(
            key_columns
            | {
                name: binary_array(values, row_offsets)
                for name, values in packed.items()
            }
        )

    def assign_routes(self, counts: pa.Table) -> pa.Table:
        """Merge one bucket's counts and return the ``keys`` and ``routes`` of the shared anchors for each ``chunk``.

        A route's low bits hold the base-2 logarithm of its number of salt values.
        """
        buffer, byte_offsets = byte_view(counts["fingerprints"])
        fingerprints = buffer.view(np.uint32)
        offsets = byte_offsets // 4
        zones, tallies = (
            byte_view(counts[name])[0].view(np.uint16) for name in ("zones", "tallies")
        )

        # An anchor is shared if it occurs in multiple chunks, or in multiple texts within one chunk.
        order = np.argsort(fingerprints)
        group_sizes = np.diff(find_run_offsets(fingerprints[order]))
        order = order[
            np.repeat(group_sizes > 1, group_sizes) | (tallies[order] & 1 == 1)
        ]

        groups = find_run_offsets(fingerprints[order])
        locations = (
            np.repeat(np.asarray(counts["chunk"]), np.diff(offsets))[order] << 16
            | zones[order]
        )
        run_counts = np.add.reduceat(tallies[order] >> 1, groups[:-1], dtype=np.int64)
        salt_bits = np.ceil(np.log2(np.maximum(run_counts / self.max_runs, 1))).astype(
            np.int64
        )
        routes = np.full(len(fingerprints), -1)
        routes[order] = np.repeat(
            np.minimum.reduceat(locations, groups[:-1]) << _SPLIT_BITS | salt_bits,
            np.diff(groups),
        )

        is_shared = routes >= 0
        row_offsets = lengths_to_offsets(is_shared)[offsets]
        keys = counts["bucket"][0].as_py() << 32 | fingerprints[is_shared].astype(
            np.int64
        )
        packed = {
            "keys": binary_array(keys, row_offsets),
            "routes": binary_array(routes[is_shared], row_offsets),
        }
        return pa.table({"chunk": counts["chunk"], **packed}).filter(
            np.diff(row_offsets) > 0
        )

    def cut_fragments(
        self,
        chunk_id: int,
        data: np.ndarray,
        runs: AnchorRuns,
        doc_ids: np.ndarray,
        route_table: pa.Table,
    ) -> pa.Table:
        """Extract a chunk's fragments whose anchors have a route. Fragments on salted routes are ``provisional``."""
        keys, routes = (
            byte_view(route_table[name])[0].view(np.int64)
            for name in ("keys", "routes")
        )
        route_indices = pc.index_in(runs.keys, pa.array(keys))
        starts, counts, text_ids, _ = (
            values[np.asarray(route_indices.is_valid())] for values in runs
        )
        routes = routes[np.asarray(route_indices.drop_null())]
        salt_bits = routes % (1 << _SPLIT_BITS)
        salts = mix64(
            (chunk_id << 32 | starts >> _SALT_ZONE_BITS).view(np.uint64)
        ).view(np.int64) % (1 << salt_bits)
        routes = mix64(routes.view(np.uint64)).view(np.int64) ^ salts

        # Merge contiguous runs on the same route into one fragment.
        window_offsets = lengths_to_offsets(counts)
        fragment_offsets = find_run_offsets(
            routes, salt_bits, text_ids, starts - window_offsets[:-1]
        )
        first_runs = fragment_offsets[:-1]
        sizes = np.diff(window_offsets[fragment_offsets]) + self.length - 1
        content = [
            data[start : start + size].tobytes()
            for start, size in zip(starts[first_runs].tolist(), sizes.tolist())
        ]
        return pa.table(
            {
                "route": routes[first_runs],
                "chunk": np.full(len(first_runs), chunk_id),
                "start": starts[first_runs],
                "size": sizes,
                "document": doc_ids[text_ids[first_runs]],
                "provisional": salt_bits[first_runs] > 0,
                "content": pa.array(content, pa.binary()),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
