"""Fit centroids on a bounded sample so that tasks can assign vectors to clusters."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from millrace.llm.common.arrays import slices_by_count

_KMEANS_ITERATIONS = 10
_MAX_BRANCHES = 256
_POINT_BATCH_SIZE = 1024


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    squared_norms = (points * points).sum(axis=-1, keepdims=True) + (
        centroids * centroids
    ).sum(axis=1)
    return squared_norms - 2 * points @ centroids.T


def nearest_centre(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = slices_by_count(len(points), _POINT_BATCH_SIZE)
    return np.concatenate(
        [
            squared_distances(points[batch], centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to `num_clusters` centroids with Lloyd's algorithm. Points must be in random order."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest_centre(points, centroids)
        order = np.argsort(labels, kind="stable")
        cluster_ids, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centroids


@dataclass(frozen=True)
class ResidualQuantizer:
    """Represents many clusters compactly: each centroid is the sum of one codeword per level.

    Each level's codebook is fitted by k-means on the residuals of the previous levels, so four
    levels of 256 codewords represent four billion clusters.
    """

    levels: list[np.ndarray]

    @staticmethod
    def fitted(sample: np.ndarray, num_clusters: int) -> ResidualQuantizer:
        depth = max(math.ceil(math.log(num_clusters, _MAX_BRANCHES)), 1)
        levels = []
        for _ in range(depth):
            levels.append(
                codebook := k_means(sample, math.ceil(num_clusters ** (1 / depth)))
            )
            sample = sample - codebook[nearest_centre(sample, codebook)]
        return ResidualQuantizer(levels)

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each point's `k` nearest clusters, or of all if there are fewer."""
        batches = slices_by_count(len(points), _POINT_BATCH_SIZE)
        return np.concatenate(
            [self._beam_search(points[batch], k) for batch in batches]
        )

    def _beam_search(self, points: np.ndarray, k: int) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        cluster_ids = np.zeros((len(points), 1), np.int64)
        residuals = points[:, None]
        for codebook in self.levels:
            distances = squared_distances(
                residuals.reshape(-1, points.shape[1]), codebook
            )
            beams, codes = np.divmod(
                _smallest_k_indices(distances.reshape(len(points), -1), k),
                len(codebook),
            )
            cluster_ids = cluster_ids[rows, beams] * len(codebook) + codes
            residuals = residuals[rows, beams] - codebook[codes]
        return cluster_ids


def _smallest_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` smallest distances, smallest first.

    The selected entries of `distances` are overwritten in place.
    """
    indices = np.empty((len(distances), min(k, distances.shape[1])), np.int64)
    for rank in range(indices.shape[1]):
        indices[:, rank] = distances.argmin(axis=1)
        distances[np.arange(len(distances)), indices[:, rank]] = np.inf
    return indices
