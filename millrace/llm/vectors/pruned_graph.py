"""A flat proximity graph with range search over one block of unit vectors.

Based on Subramanya et al., "DiskANN" (2019). Pruning is vectorized across nodes and search is
vectorized across queries, so every step is a single array operation.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from millrace.llm.common.arrays import counts_to_offsets, ragged_range, slices_by_count

_ROWS_AT_ONCE = 512
_ROWS_IN_CACHE = 64
# A candidate is pruned if a selected neighbour is alpha times closer to it than the node is.
# The strictest alpha runs first so that a dense cluster cannot displace the long-range edges.
_ALPHAS = (1.0, 1.2)
# Sentinel for an empty beam slot: it sorts last and is never pending expansion.
_EMPTY_SLOT = np.int32(2**31 - 2)


def build_edges(points: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and target arrays for at most `degree` edges per node.

    Candidates are a node's nearest neighbours plus as many random nodes, for long-range edges.
    """
    num_nodes = len(points)
    k = min(degree, num_nodes - 1)
    mask = _label_mask(num_nodes)
    labels = np.arange(num_nodes, dtype=np.int32)
    points_t = points.T.copy()
    candidates = np.random.default_rng(0).integers(num_nodes, size=(num_nodes, 2 * k))
    sq_dists = np.empty(candidates.shape, np.float32)
    for batch in slices_by_count(num_nodes, _ROWS_IN_CACHE):
        cosines = points[batch] @ points_t
        np.fill_diagonal(cosines[:, batch], -np.inf)
        ranks = _ranks(cosines, labels, mask)
        ranks.partition(k, axis=1)
        candidates[batch, :k] = ranks[:, :k] & mask
        sq_dists[batch] = 2 - 2 * np.take_along_axis(cosines, candidates[batch], axis=1)
    order = sq_dists.argsort(axis=1)
    candidates, sq_dists = (
        np.take_along_axis(x, order, 1) for x in (candidates, sq_dists)
    )
    selected = robust_prune(points, candidates, sq_dists, degree)
    return np.arange(num_nodes).repeat(selected.sum(axis=1)), candidates[selected]


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, sq_dists: np.ndarray, degree: int
) -> np.ndarray:
    """Return a mask of each node's candidates, sorted nearest first, that survive pruning.

    `sq_dists` holds their squared distances from the node; infinity excludes a candidate.
    """
    num_nodes, width = candidates.shape
    # For each alpha and candidate, a bitset of the candidates that selecting it would prune.
    prune_masks = np.empty((len(_ALPHAS), num_nodes, width, -(-width // 8)), np.uint8)
    thresholds = 1 - sq_dists / (2 * np.float32(_ALPHAS)[:, None, None] ** 2)
    for batch in slices_by_count(num_nodes, _ROWS_IN_CACHE):
        vectors = points.take(candidates[batch], axis=0)
        cosines = vectors @ vectors.transpose(0, 2, 1)
        prune_masks[:, batch] = np.packbits(
            cosines >= thresholds[:, batch, None], axis=-1
        )

    # Put nodes on the last axis so that each step below operates on long contiguous rows.
    prune_masks = prune_masks.transpose(2, 0, 3, 1).copy()
    pruned = np.zeros(prune_masks.shape[1:], np.uint8)
    eligible = np.isfinite(sq_dists).T.copy()
    selected = np.zeros((width, num_nodes), bool)
    free_slots = np.full(num_nodes, degree)
    for alpha_idx in range(len(_ALPHAS)):
        for i in range(width):
            unpruned = pruned[alpha_idx, i // 8] & (128 >> i % 8) == 0
            accepted = unpruned & (free_slots > 0) & eligible[i] & ~selected[i]
            selected[i] |= accepted
            free_slots -= accepted
            pruned |= prune_masks[i] * accepted.view(np.uint8)
    return selected.T


class ProximityGraph:
    """A searchable graph index over unit vectors."""

    def __init__(self, points: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self._points = points
        self._medoid = (points @ points.mean(axis=0)).argmax()
        degrees, targets = _adjacency(sources, targets, len(points))

        # Pad each adjacency list with the node itself, which a search will already have visited.
        nodes = np.arange(len(points), dtype=np.int32)
        self._lists = nodes[:, None].repeat(degrees.max() + 1, axis=1)
        self._lists[np.arange(self._lists.shape[1]) < degrees[:, None]] = targets

    def range_search(
        self,
        queries: np.ndarray | None,
        least: float,
        beam: int,
        use_beam: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a query-by-node mask of the matches found with cosine similarity >= `least`.

        A greedy beam search runs from the medoid towards each query, then expands through any
        number of connected nodes within twice the search radius. If `queries` is None, the nodes
        are the queries and each also expands from its own position in the graph. Those with
        `use_beam` set to False skip the beam search and start only from their own position.
        """
        is_self_search = queries is None
        queries = self._points if is_self_search else queries
        points_t = self._points.T.copy()
        use_beam = np.ones(len(queries), bool) if use_beam is None else use_beam
        expand_threshold = max(1 - 4 * (1 - least), least - 0.15)
        matches = np.empty((len(queries), len(self._points)), bool)
        for run_beam, batch_size in (True, _ROWS_AT_ONCE), (False, _ROWS_IN_CACHE):
            query_indices = np.flatnonzero(use_beam == run_beam)
            for batch in slices_by_count(len(query_indices), batch_size):
                rows = query_indices[batch]
                # One matrix multiplication is cheaper than gathering the visited vectors.
                cosines = queries[rows] @ points_t
                visited = (
                    self._walk(cosines, beam)
                    if run_beam
                    else np.zeros(cosines.shape, bool)
                )
                if is_self_search:
                    visited[np.arange(len(rows))[:, None], self._lists[rows]] = True
                matches[rows] = self._widen(visited, cosines >= expand_threshold) & (
                    cosines >= least
                )
        return matches

    def _walk(self, cosines: np.ndarray, beam: int) -> np.ndarray:
        """Search until each query's top `beam` nodes are expanded, and return the visited mask.

        Beam entries are ranks labelled with twice the node index, plus one if not yet expanded.
        """
        mask = _label_mask(2 * len(self._points))
        visited = np.zeros(cosines.size, bool)
        offsets = np.arange(len(cosines))[:, None] * len(self._points)
        beams = np.empty((len(cosines), 0), np.int32)
        frontier = np.full(offsets.shape, self._medoid, np.int32)
        while len(offsets):
            flat_indices = offsets + frontier
            ranks = _ranks(cosines.take(flat_indices), 2 * frontier + 1, mask)
            ranks = np.maximum(ranks, visited.take(flat_indices) * _EMPTY_SLOT)
            visited[flat_indices] = True
            beams = np.sort(np.hstack([beams, ranks]), axis=1)[:, :beam]

            slots = (beams & 1).argmax(axis=1)
            best = beams[np.arange(len(beams)), slots]
            rows = np.flatnonzero(best & 1)
            beams[rows, slots[rows]] -= 1
            offsets = offsets[rows]
            beams = beams[rows]
            frontier = self._lists[(best[rows] & mask) >> 1]
        return visited.reshape(cosines.shape)

    def _widen(self, visited: np.ndarray, within: np.ndarray) -> np.ndarray:
        """Flood-fill the `within` mask from its visited nodes, treating edges as undirected.

        Each node stores one bit per query, so one edge traversal serves 64 queries at once.
        """
        reached = visited & within
        rows = np.flatnonzero((reached != within).any(axis=1))
        if not len(rows):
            return reached
        rows = np.resize(rows, -(-len(rows) // 64) * 64)
        within_bits, reached_bits = (
            np.packbits(x[rows].T.copy(), axis=1).view("u8") for x in (within, reached)
        )
        degrees, neighbours = self._both_ways
        offsets = counts_to_offsets(degrees)
        while len(nodes := np.flatnonzero((reached_bits != within_bits).any(axis=1))):
            neighbour_bits = reached_bits.take(
                neighbours[ragged_range(offsets[nodes], degrees[nodes])], axis=0
            )
            updated_bits = (
                np.bitwise_or.reduceat(
                    neighbour_bits, counts_to_offsets(degrees[nodes])[:-1]
                )
                & within_bits[nodes]
            )
            if np.array_equal(updated_bits, reached_bits[nodes]):
                break
            reached_bits[nodes] = updated_bits
        reached[rows] = np.unpackbits(reached_bits.view(np.uint8), axis=1).T
        return reached

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The `_adjacency` of the undirected graph, with a self-loop on every node."""
        num_nodes, width = self._lists.shape
        endpoints = np.arange(num_nodes).repeat(width), self._lists.ravel()
        return _adjacency(
            np.concatenate(endpoints), np.concatenate(endpoints[::-1]), num_nodes
        )


def _adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate the edges and return the out-degrees and flattened adjacency lists."""
    edges = np.sort(sources.astype(np.int64) << 32 | targets)
    edges = edges[np.diff(edges, prepend=-1) != 0]
    return np.bincount(edges >> 32, minlength=num_nodes), edges.astype(np.int32)


def _label_mask(num_labels: int) -> int:
    """Return a mask of the low bits of a rank, wide enough to encode `num_labels` labels."""
    return (1 << (num_labels - 1).bit_length()) - 1


def _ranks(cosines: np.ndarray, labels: np.ndarray, mask: int) -> np.ndarray:
    """Encode cosine distances as integer sort keys, with a label replacing the low bits.

    Sorting these keys is several times faster than sorting labels by distance.
    """
    ranks = np.subtract(1, cosines, dtype=np.float32).view(np.int32)
    ranks &= (2**31 - 1) ^ mask
    ranks |= labels
    return ranks
