"""Balanced centroids and their neighbour graph: the part of the vector index that every task keeps in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ticketrail.llm.arrays import RaggedArray, run_offsets, slice_by_budget

_SPLIT_PASSES = 4
_REFINING_PASSES = 3
_GRAPH_NEIGHBOURS = 16
_NUM_ENTRY_POINTS = 32
_BEAM_WIDTH = 32
_DISTANCES_PER_BATCH = 2**20
_PAIRS_PER_BATCH = 2**12


@dataclass(frozen=True)
class CentroidGraph:
    """Undirected k-NN graph over centroids. Consecutive centroids are also linked to keep the graph connected."""

    centroids: np.ndarray
    neighbours: RaggedArray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> CentroidGraph:
        centroids = np.array(
            [
                cluster.mean(axis=0)
                for cluster in _build_balanced_clusters(sample, n_lists)
            ]
        )
        # K-means refines the hierarchical splits but can produce oversized lists, so split those again.
        for _ in range(_REFINING_PASSES):
            centroids = np.array(
                [
                    members.mean(axis=0)
                    for members in _build_inverted_lists(sample, centroids)
                ]
            )
        target_size = len(sample) / max(n_lists, 1)
        splits = (
            _build_balanced_clusters(members, round(len(members) / target_size))
            for members in _build_inverted_lists(sample, centroids)
        )
        centroids = np.unique(
            [cluster.mean(axis=0) for clusters in splits for cluster in clusters],
            axis=0,
        )
        n_lists = len(centroids)
        nearest, _ = nearest_centroids(centroids, centroids, _GRAPH_NEIGHBOURS + 1)
        targets = np.column_stack([nearest, np.roll(np.arange(n_lists), -1)])
        sources = np.arange(n_lists)[:, None]
        source, target = np.divmod(
            np.unique([sources * n_lists + targets, targets * n_lists + sources]),
            n_lists,
        )
        return cls(centroids, RaggedArray.of_lengths(target, np.bincount(source)))

    def assign(
        self, points: np.ndarray, replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of each point's nearest inverted lists and a mask of those it is assigned to.

        A point is always assigned to its nearest list. Boundary points are also replicated to lists within
        ``boundary_ratio`` times that distance.
        """
        list_ids, sq_dists = nearest_centroids(points, self.centroids, replicas)
        return list_ids, sq_dists <= sq_dists[:, :1] * boundary_ratio**2

    def select(
        self,
        queries: np.ndarray,
        list_sizes: np.ndarray,
        min_candidates: int,
        ratio: float,
    ) -> RaggedArray:
        """Return the inverted lists to probe for each query.

        To guarantee enough candidates, take the nearest lists until they contain ``min_candidates`` vectors,
        then probe every list within ``ratio`` times the distance to the farthest of them.
        """
        chunks = slice_by_budget(
            np.full(len(queries), len(self.centroids)), _DISTANCES_PER_BATCH
        )
        probes = [
            np.flatnonzero(row)
            for chunk in chunks
            for row in self._walk(queries[chunk], list_sizes, min_candidates, ratio)
        ]
        return RaggedArray.of_lengths(
            np.concatenate([np.empty(0, np.int64), *probes]), list(map(len, probes))
        )

    def _walk(
        self,
        queries: np.ndarray,
        list_sizes: np.ndarray,
        min_candidates: int,
        ratio: float,
    ) -> np.ndarray:
        """Run a batched beam search, expanding every centroid in the beam or within the search radius."""
        n_lists = len(self.centroids)
        sq_dists = np.full((len(queries), n_lists), np.inf)
        expanded = np.zeros_like(sq_dists, bool)
        frontier = np.zeros_like(sq_dists, bool)
        frontier[:, :: max(n_lists // _NUM_ENTRY_POINTS, 1)] = True
        query_indices = np.arange(len(queries))
        while frontier.any():
            query, centroid = np.nonzero(frontier)
            for chunk in slice_by_budget(np.ones(len(query)), _PAIRS_PER_BATCH):
                diffs = queries[query[chunk]] - self.centroids[centroid[chunk]]
                sq_dists[query[chunk], centroid[chunk]] = np.einsum(
                    "ij,ij->i", diffs, diffs
                )

            order = np.argsort(sq_dists, axis=1)
            cutoff_rank = np.minimum(
                (np.cumsum(list_sizes[order], axis=1) < min_candidates).sum(axis=1),
                n_lists - 1,
            )
            sq_radius = (
                sq_dists[query_indices, order[query_indices, cutoff_rank], None]
                * ratio**2
            )
            beam_bound = sq_dists[
                query_indices, order[:, min(_BEAM_WIDTH, n_lists) - 1], None
            ]
            query, centroid = np.nonzero(
                (sq_dists <= np.maximum(sq_radius, beam_bound))
                & np.isfinite(sq_dists)
                & ~expanded
            )
            expanded[query, centroid] = True
            neighbours = self.neighbours.take(centroid)
            frontier[np.repeat(query, neighbours.lengths), neighbours.values] = True
            frontier &= np.isinf(sq_dists)
        return sq_dists <= sq_radius


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    nearest = np.empty((len(points), k), np.int64)
    sq_dists = np.empty((len(points), k))
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    for chunk in slice_by_budget(
        np.full(len(points), len(centroids)), _DISTANCES_PER_BATCH
    ):
        scores = points[chunk] @ centroids.T
        scores -= half_sq_norms
        rows = np.arange(len(scores))
        for rank in range(k):
            nearest[chunk, rank] = best = scores.argmax(axis=1)
            sq_dists[chunk, rank] = ((points[chunk] - centroids[best]) ** 2).sum(axis=1)
            scores[rows, best] = -np.inf
    return nearest, sq_dists


def _build_balanced_clusters(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Cluster points with hierarchical 2-means, sizing each side of a split in proportion to its cluster count."""
    if k <= 1 or (points == points[0]).all():
        return [points]
    split = max(len(points) * (k // 2) // k, 1)
    axis = points[-1] - points[0]
    for _ in range(_SPLIT_PASSES):
        points = points[np.argsort(points @ axis, kind="stable")]
        axis = points[split:].mean(axis=0) - points[:split].mean(axis=0)
    return _build_balanced_clusters(points[:split], k // 2) + _build_balanced_clusters(
        points[split:], k - k // 2
    )


def _build_inverted_lists(
    sample: np.ndarray, centroids: np.ndarray
) -> list[np.ndarray]:
    """Group points by nearest centroid, omitting empty clusters."""
    labels = nearest_centroids(sample, centroids, 1)[0][:, 0]
    return np.split(
        sample[np.argsort(labels, kind="stable")], run_offsets(np.sort(labels))[1:-1]
    )
