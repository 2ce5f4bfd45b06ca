"""A directed proximity graph with robust pruning, built over the vectors of one shard.

This is the Vamana graph of Subramanya et al., "DiskANN" (2019), built in batches of growing size as in Manohar et
al., "ParlayANN" (2024). All searches in a batch run in lockstep, so each step is one vectorized operation.
"""

from dataclasses import dataclass

import numpy as np

from rxgap.llm.arrays import get_parent_indices, find_run_offsets

# Use multiple entry points so that searches do not get stuck in one dense cluster.
_NUM_ENTRY_POINTS = 32
_MIN_BATCHES = 8
_ELEMENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters. Each node keeps at most ``degree`` edges, selected from a beam search of ``build_width``.

    A candidate edge is pruned if an already selected neighbour is ``alpha`` times closer to its target.
    """

    degree: int = 48
    build_width: int = 64
    alpha: float = 1.2


class ProximityGraph:
    """A graph of distinct ``points``, with adjacency lists (``edges``) and entry points (``entries``) that reach every node.

    Adjacency lists are padded with ``size``, the number of points, as a sentinel for "no node".
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self.size = len(points)
        self.edges = edges
        self.entries = entries
        self._centre = np.median(points, axis=0)
        self._points = np.vstack([points, self._centre]) - self._centre
        self._norms = np.append(np.square(self._points[:-1]).sum(axis=1), np.inf)

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> "ProximityGraph":
        """Build the graph deterministically by inserting the points in a seeded random order."""
        order = np.random.default_rng(0).permutation(len(points))
        graph = cls(
            points, np.full((len(points), settings.degree), len(points)), order[:1]
        )
        num_inserted = 1
        while num_inserted < graph.size:
            batch = order[
                num_inserted : num_inserted
                + min(num_inserted, graph.size // _MIN_BATCHES + 1)
            ]
            for nodes in _split_into_batches(batch, graph.queries_at_once):
                graph._prune(
                    nodes,
                    graph.search(points[nodes], settings.build_width)[1],
                    settings.alpha,
                )
            graph._link_back(batch, settings.alpha)
            num_inserted += len(batch)
            graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        graph.entries = np.union1d(graph.entries, graph._unreachable())
        return graph

    @property
    def queries_at_once(self) -> int:
        """Maximum query batch size that keeps ``search`` within its memory budget."""
        return max(
            1,
            min(
                512,
                _ELEMENTS_PER_BATCH // (self.edges.shape[1] * self._points.shape[1]),
            ),
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search and return, per query, the ``beam_width`` nearest nodes found and the nodes expanded.

        Each beam entry is packed into one sortable integer: the leading bits of the distance, the node id, and a
        low bit that is set once the node has been expanded.
        """
        queries, all_rows = queries - self._centre, np.arange(len(queries))
        payload_mask = (2 << self.size.bit_length()) - 1
        sentinel = np.float64(np.inf).view(np.int64) | self.size << 1 | 1
        beam = np.full((len(queries), beam_width), sentinel)
        visited = np.zeros((len(queries), self.size + 1), bool)
        visited[:, self.size] = True

        def visit(rows: np.ndarray, nodes: np.ndarray) -> None:
            beam_entries = (
                self._distances(queries[rows], nodes).view(np.int64) & ~payload_mask
                | nodes << 1
            )
            beam_entries[visited[rows[:, None], nodes]] = sentinel
            visited[rows[:, None], nodes] = True
            beam[rows] = np.sort(np.hstack([beam[rows], beam_entries]))[:, :beam_width]

        for entry_points in _split_into_batches(self.entries, self.edges.shape[1]):
            visit(all_rows, np.tile(entry_points, (len(queries), 1)))
        expanded_nodes = [np.full(len(queries), self.size)]
        while True:
            positions = np.argmin(beam & 1, axis=1)
            nearest = beam[all_rows, positions]
            active_rows = np.flatnonzero(nearest & 1 == 0)
            if not len(active_rows):
                return (beam & payload_mask) >> 1, np.column_stack(expanded_nodes)
            beam[all_rows, positions] |= 1
            expanded_nodes.append(
                np.where(nearest & 1, self.size, (nearest & payload_mask) >> 1)
            )
            visit(active_rows, self.edges[expanded_nodes[-1][active_rows]])

    def _distances(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distances from each vector to the corresponding row of ``nodes``."""
        dot_products = (self._points[nodes] @ vectors[:, :, None])[:, :, 0]
        return np.abs(
            self._norms[nodes]
            - 2 * dot_products
            + np.square(vectors).sum(axis=1, keepdims=True)
        )

    def _prune(
        self, all_nodes: np.ndarray, all_candidates: np.ndarray, alpha: float
    ) -> None:
        """Replace each node's edges with a diverse subset of its candidates, nearest first."""
        degree = self.edges.shape[1]
        batch_size = max(
            1,
            _ELEMENTS_PER_BATCH
            // (
                all_candidates.shape[1]
                * max(all_candidates.shape[1], self._points.shape[1])
            ),
        )
        for nodes, candidates in zip(
            _split_into_batches(all_nodes, batch_size),
            _split_into_batches(np.sort(all_candidates), batch_size),
        ):
            candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = self.size
            distances = self._distances(self._points[nodes], candidates)
            order = np.argsort(distances, kind="stable")[
                :, : (candidates < self.size).sum(axis=1).max()
            ]
            candidates = np.take_along_axis(candidates, order, 1)
            distances = np.take_along_axis(distances, order, 1)
            selected = self._choose_diverse(candidates, distances, alpha)
            edges = np.full((len(nodes), degree), self.size)
            edges[np.arange(degree) < selected.sum(axis=1, keepdims=True)] = candidates[
                selected
            ]
            self.edges[nodes] = edges

    def _choose_diverse(
        self, candidates: np.ndarray, distances: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Return a mask of the sorted candidates in each row to keep as edges.

        A strict pass selects candidates that are closer to the node than to any earlier selected candidate.
        A second pass, with that condition relaxed by ``alpha``, fills the remaining slots.
        """
        vectors = self._points[candidates]
        norms = self._norms[candidates]
        dot_products = vectors @ vectors.mT.copy()
        selected = np.zeros(candidates.shape, bool)
        dist_to_selected = np.full(candidates.shape, np.inf)
        free_slots = np.full(len(candidates), self.edges.shape[1])
        for relaxation in (1, alpha**2):
            for pos in range(candidates.shape[1]):
                is_diverse = relaxation * dist_to_selected[:, pos] > distances[:, pos]
                if len(
                    rows := np.flatnonzero(
                        is_diverse & (free_slots > 0) & ~selected[:, pos]
                    )
                ):
                    selected[rows, pos] = True
                    free_slots[rows] -= 1
                    pair_distances = (
                        norms[rows, pos:]
                        + norms[rows, pos, None]
                        - 2 * dot_products[rows, pos, pos:]
                    )
                    dist_to_selected[rows, pos:] = np.minimum(
                        dist_to_selected[rows, pos:], pair_distances
                    )
        return selected

    def _link_back(self, batch: np.ndarray, alpha: float) -> None:
        """Add reverse edges to the new nodes, considering the ``degree`` nearest per target, and re-prune the targets."""
        degree = self.edges.shape[1]
        edges = self.edges[batch]
        sub_batches = _split_into_batches(batch, self.queries_at_once)
        distances = [
            self._distances(self._points[nodes], self.edges[nodes])
            for nodes in sub_batches
        ]
        order = np.lexsort((np.vstack(distances).ravel(), edges.ravel()))[
            : np.count_nonzero(edges < self.size)
        ]
        sources = batch[order // degree]
        targets = edges.ravel()[order]
        group_offsets = find_run_offsets(targets)
        rows = get_parent_indices(group_offsets)
        ranks = np.arange(len(targets)) - group_offsets[rows]
        candidates = np.full((len(group_offsets) - 1, degree), self.size)
        candidates[rows[ranks < degree], ranks[ranks < degree]] = sources[
            ranks < degree
        ]
        nodes = targets[group_offsets[:-1]]
        self._prune(nodes, np.hstack([self.edges[nodes], candidates]), alpha)

    def _unreachable(self) -> np.ndarray:
        visited = np.arange(self.size + 1) == self.size
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            targets = self.edges[frontier]
            frontier = np.unique(targets[~visited[targets]])
        return np.flatnonzero(~visited)


def _split_into_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]
