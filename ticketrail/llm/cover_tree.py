"""Cover trees over a bounded set of unit vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ticketrail.llm.arrays import concat_ranges, run_offsets, slice_by_budget

# Distances derived from inner products lose half their significant digits near zero, so all bounds use a tolerance.
DISTANCE_TOLERANCE = 1e-6
_LEAF_SIZE = 32
_NODES_PER_BATCH = 256
_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as parallel arrays, root first. A node covers ``order[start:start + size]`` within ``radius``.

    Child centres are chosen from the parent's points and include the parent's centre. They are separated by more
    than the current scale and cover the parent's points within that scale, which at least halves at each level.
    A leaf is stored as its own only child.
    """

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_points: int = _LEAF_SIZE) -> CoverTree:
        order = np.arange(len(points))
        nodes = [(0, 0, len(points), pairwise_distances(points[:1], points).max())]
        children = []
        for node_id, (_, start, size, radius) in enumerate(nodes):
            if size <= leaf_points or radius <= DISTANCE_TOLERANCE:
                children.append((node_id, 1))
                continue
            point_ids = order[start : start + size]
            assignments, distances = _build_greedy_net(
                points[point_ids],
                scale=2 ** (np.ceil(np.log2(radius * (1 - DISTANCE_TOLERANCE))) - 1),
            )
            child_order = np.lexsort((assignments != np.arange(size), assignments))
            point_ids[:] = point_ids[child_order]
            offsets = run_offsets(assignments[child_order])
            child_starts = offsets[:-1]
            children.append((len(nodes), len(child_starts)))
            radii = np.maximum.reduceat(distances[child_order], child_starts)
            nodes += zip(
                point_ids[child_starts], start + child_starts, np.diff(offsets), radii
            )
        return cls(
            points, order, *map(np.array, zip(*nodes)), *map(np.array, zip(*children))
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.first_child[nodes] == nodes


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def find_candidate_pairs(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique point index pairs, pruning those the covering radii place beyond ``max_distance``.

    For a self-join (``left is right``), self-pairs are excluded and each unordered pair is yielded once.
    """
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        all_left_nodes, right_nodes = stack.pop()
        for left_nodes in np.array_split(
            all_left_nodes, -(-len(all_left_nodes) // _NODES_PER_BATCH)
        ):
            centre_distances = pairwise_distances(
                left.points[left.centre[left_nodes]],
                right.points[right.centre[right_nodes]],
            )
            lower_bounds = (
                centre_distances
                - left.radius[left_nodes, None]
                - right.radius[right_nodes]
            )
            rows, columns = np.nonzero(
                lower_bounds <= max_distance + DISTANCE_TOLERANCE
            )
            left_ids = left_nodes[rows]
            right_ids = right_nodes[columns]
            if left is right:
                in_order = (
                    left.start[left_ids] < left.start[right_ids] + left.size[right_ids]
                )
                left_ids = left_ids[in_order]
                right_ids = right_ids[in_order]

            is_leaf_pair = left.is_leaf(left_ids) & right.is_leaf(right_ids)
            yield from _expand_leaf_pairs(
                left, left_ids[is_leaf_pair], right, right_ids[is_leaf_pair]
            )
            left_ids = left_ids[~is_leaf_pair]
            right_ids = right_ids[~is_leaf_pair]
            offsets = run_offsets(left_ids)
            for start, end in zip(offsets, offsets[1:]):
                stack.append(
                    (
                        left.children(left_ids[start : start + 1]),
                        right.children(right_ids[start:end]),
                    )
                )


def _expand_leaf_pairs(
    left: CoverTree, left_leaves: np.ndarray, right: CoverTree, right_leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in slice_by_budget(
        left.size[left_leaves] * right.size[right_leaves], _PAIRS_PER_BATCH
    ):
        left_chunk = left_leaves[chunk]
        right_repeated = np.repeat(right_leaves[chunk], left.size[left_chunk])
        left_positions = np.repeat(
            concat_ranges(left.start[left_chunk], left.size[left_chunk]),
            right.size[right_repeated],
        )
        right_positions = concat_ranges(
            right.start[right_repeated], right.size[right_repeated]
        )
        mask = (left_positions < right_positions) | (left is not right)
        yield left.order[left_positions[mask]], right.order[right_positions[mask]]


def _build_greedy_net(
    points: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select centres more than ``scale`` apart. Return each point's assigned centre and distance to it."""
    assignments = np.arange(len(points))
    distances = np.zeros(len(points))
    uncovered = assignments.copy()
    while len(uncovered):
        candidates = uncovered[:_NODES_PER_BATCH]
        is_centre = np.ones(len(candidates), bool)
        for index, is_separated in enumerate(
            pairwise_distances(points[candidates], points[candidates]) > scale
        ):
            if is_centre[index]:
                is_centre[index + 1 :] &= is_separated[index + 1 :]
        centres = candidates[is_centre]
        remaining = np.delete(uncovered, np.flatnonzero(is_centre))
        centre_distances = pairwise_distances(points[remaining], points[centres])
        is_covered = centre_distances.min(axis=1) <= scale
        assignments[remaining[is_covered]] = centres[
            centre_distances.argmin(axis=1)[is_covered]
        ]
        distances[remaining[is_covered]] = centre_distances.min(axis=1)[is_covered]
        uncovered = remaining[~is_covered]
    return assignments, distances
