"""Tests for cover trees and the cosine join, checked against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import expected_groups, make_df_with_extra_columns
from tests.support import collect_sorted_rows
from ticketrail.llm.cover_tree import (
    CoverTree,
    pairwise_distances,
    find_candidate_pairs,
)
from ticketrail.llm.embedding_dedup import cosine_join
from ticketrail.llm.tables import EMBEDDINGS
from ticketrail.llm.vectors import l2_normalize

GROUP_COLUMNS = ("id", "n_links", "group_id", "kept")


def make_clustered_vectors(count: int, dim: int, seed: int = 0) -> np.ndarray:
    """Generate unit vectors around a few centroids, spread so that many pairs lie near the similarity threshold."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(dim).normal(size=(12, dim))
    return l2_normalize(
        centroids[rng.integers(12, size=count)] + rng.normal(size=(count, dim)) * 0.16
    )


@pytest.mark.parametrize("width", [2, 8, 64])
@pytest.mark.parametrize("leaf_points", [1, 32])
def test_traversal_yields_each_close_pair_once_and_prunes_most_others(
    width, leaf_points
):
    left, right = (
        CoverTree.of(make_clustered_vectors(count, width, count), leaf_points)
        for count in (700, 300)
    )
    for other in (left, right):
        candidates = [
            pair
            for indices in find_candidate_pairs(left, other, 0.2)
            for pair in zip(*indices)
        ]
        close_pairs = set(
            zip(*np.nonzero(pairwise_distances(left.points, other.points) <= 0.2))
        )
        if other is left:
            candidates, close_pairs = [tuple(sorted(pair)) for pair in candidates], {
                (i, j) for i, j in close_pairs if i < j
            }
        assert close_pairs and close_pairs <= set(candidates)
        assert (
            len(set(candidates))
            == len(candidates)
            < len(left.points) * len(other.points) / 3
        )


def test_cover_tree_satisfies_nesting_covering_and_scale_invariants():
    tree = CoverTree.of(make_clustered_vectors(500, 8), leaf_points=1)
    level, scale = np.array([0]), 2.0
    while len(level):
        assert tree.radius[level].max() <= scale * (1 + 1e-6)
        for node in level:
            covered = tree.order[tree.start[node] : tree.start[node] + tree.size[node]]
            assert (
                pairwise_distances(
                    tree.points[[tree.centre[node]]], tree.points[covered]
                ).max()
                <= tree.radius[node] + 1e-6
            )
            assert tree.centre[node] in tree.centre[tree.children(np.array([node]))]
        level = tree.children(level[~tree.is_leaf(level)])
        scale = scale / 2


def test_pairs_and_groups_match_brute_force_when_label_spans_many_cells(spark):
    vectors = (make_clustered_vectors(420, 6) * np.arange(1, 421)[:, None]).astype(
        np.float32
    )
    vectors[400:] = vectors[3]
    labels = (np.arange(420) % 7 == 0).astype(int)
    unit_vectors = l2_normalize(vectors.astype(float))
    pairs = list(
        zip(
            *np.nonzero(
                np.triu(
                    (unit_vectors @ unit_vectors.T >= 0.98)
                    & (labels[:, None] == labels),
                    1,
                )
            )
        )
    )
    rows = list(zip(range(420), vectors.tolist(), labels.tolist()))

    join = cosine_join(
        make_df_with_extra_columns(spark, rows, EMBEDDINGS.schema), cell_rows=40
    )

    assert collect_sorted_rows(join.groups(), *GROUP_COLUMNS) == expected_groups(
        420, pairs
    )
    canonical_ids = dict(collect_sorted_rows(join.copies()))
    canonical_pairs = {
        tuple(sorted((canonical_ids[i], canonical_ids[j])))
        for i, j in pairs
        if canonical_ids[i] != canonical_ids[j]
    }
    assert collect_sorted_rows(join.pairs(), "left_id", "right_id") == sorted(
        canonical_pairs
    )
    tile_sizes = [
        size for _, size in collect_sorted_rows(join.tiles.groupBy("tile").count())
    ]
    assert max(tile_sizes) <= 80


def test_counts_links_between_parallel_vectors_that_no_pivot_separates(spark):
    rows = [(vec_id, [2.0**vec_id, 0.0]) for vec_id in range(30)]
    join = cosine_join(
        make_df_with_extra_columns(spark, rows, "vec_id LONG, embedding ARRAY<DOUBLE>"),
        cell_rows=8,
        label_col=None,
    )
    assert collect_sorted_rows(join.groups(), *GROUP_COLUMNS) == [
        (vec_id, 29, 0, vec_id == 0) for vec_id in range(30)
    ]


def test_handles_duplicate_rows_null_ids_and_mismatched_dimensions(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (None, [5.0], 0),
        (1, [0.0, 1.0], 0),
        (None, [-1.0], 0),
    ]
    groups_df = cosine_join(
        make_df_with_extra_columns(spark, rows, EMBEDDINGS.schema)
    ).groups()
    expected = [
        (1, 0, 1, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (None, 0, None, True),
        (None, 2, 1, False),
    ]
    assert collect_sorted_rows(groups_df, *GROUP_COLUMNS) == expected


def test_empty_input(spark):
    assert (
        cosine_join(make_df_with_extra_columns(spark, [], EMBEDDINGS.schema))
        .groups()
        .isEmpty()
    )
