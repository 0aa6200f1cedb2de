"""Tests for the vector index, using brute-force search as the reference."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_df_with_extra_columns
from tests.support import collect_sorted_rows
from ticketrail.llm.centroid_graph import CentroidGraph, nearest_centroids
from ticketrail.llm.nearest_neighbours import IndexSettings, _search_tiles, build_index

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with an exactly matching score."""
    without_rank = [
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    ]
    return len(without_rank[0] & without_rank[1]) / len(expected)


def make_tile_batch(postings: list[tuple], queries: list[tuple]) -> pa.RecordBatch:
    ids, vectors = zip(*postings, *queries)
    is_query = [False] * len(postings) + [True] * len(queries)
    return pa.record_batch(
        {"tile": [0] * len(ids), "is_query": is_query, "id": ids, "vector": vectors}
    )


def test_sharded_index_meets_recall_target_with_varying_norms_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
        + rng.normal(size=(3000, 16)) / 2
    )
    vectors = (vectors * rng.lognormal(sigma=0.5, size=(3000, 1))).astype(np.float32)
    vectors[::3] = vectors[0] * 4
    vectors_df = make_df_with_extra_columns(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")

    index = build_index(vectors_df, IndexSettings(sample_rows=1000, shard_rows=128))
    actual = collect_sorted_rows(
        index.search(queries_df, 10, index.ratio_for_recall(queries_df, 10))
    )

    expected = brute_force_knn(vectors, range(0, 3000, 5), 10)
    assert index.residents.sum() == 3000 < index.list_sizes.sum()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert actual[:10] == expected[:10]


def test_posting_lists_are_balanced_and_graph_selects_centroids_within_distance_ratio():
    rng = np.random.default_rng(4)
    points = np.vstack([rng.normal(size=(3000, 6)) / 20, rng.normal(size=(3000, 6))])
    graph = CentroidGraph.fit(points, 200)
    cluster_sizes = np.bincount(graph.assign(points, 1, 1.0)[0].ravel())
    assert cluster_sizes.max() < 2 * cluster_sizes.mean()

    queries = points[::50]
    list_ids, sq_distances = nearest_centroids(queries, graph.centroids, 200)
    expected = [
        sorted(ids[mask])
        for ids, mask in zip(list_ids, sq_distances <= sq_distances[:, :1] * 1.3**2)
    ]
    assert (
        graph.select(queries, cluster_sizes, 1, 1.3).to_lists().to_pylist() == expected
    )


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (4, [-2.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [None, 1.0]),
        (9, [math.nan, math.inf]),
    ]
    vectors_df = make_df_with_extra_columns(spark, rows, VECTORS_SCHEMA)
    result_df = build_index(vectors_df, IndexSettings(list_rows=1)).search(
        vectors_df.filter("vec_id NOT IN (3, 4)"), 20, 1.0
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -2.0)],
        *[(2, 1, 3, 1.0), (2, 2, 1, 0.0), (2, 3, 4, 0.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    index = build_index(make_df_with_extra_columns(spark, rows, VECTORS_SCHEMA))
    queries_df = make_df_with_extra_columns(
        spark, [(0, [1.0, 2.0, 3.0])], VECTORS_SCHEMA
    )
    assert (
        index.search(queries_df, 5, index.ratio_for_recall(queries_df, 5)).collect()
        == []
    )
    assert (
        index.search(
            queries_df.limit(0), 5, index.ratio_for_recall(queries_df.limit(0), 5)
        ).collect()
        == []
    )


def test_tile_search_computes_exact_scores_without_copying_vectors_per_pair():
    vectors = np.random.default_rng(5).normal(size=(200, 512))
    tile = make_tile_batch(list(enumerate(vectors)), list(enumerate(vectors)))
    (result,) = _search_tiles(tile, 20)
    expected = [row[2:] for row in brute_force_knn(vectors, range(200), 20)]
    assert (
        list(
            zip(
                result["ids"].flatten().to_pylist(),
                result["scores"].flatten().to_pylist(),
            )
        )
        == expected
    )

    tracemalloc.start()
    list(_search_tiles(tile, 20))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * tile.nbytes


def test_tile_search_breaks_ties_by_smallest_id_and_keeps_max_score_per_id():
    postings = [(vec_id, [1.0]) for vec_id in range(50, 0, -1)] + [
        (40, [3.0]),
        (2, [-1.0]),
        (3, [1.0]),
    ]
    (result,) = _search_tiles(make_tile_batch(postings, [(1, [1.0]), (1, [1.0])]), 4)
    assert result.to_pylist() == [
        {"query_id": 1, "ids": [40, 2, 3, 4], "scores": [3.0, 1.0, 1.0, 1.0]}
    ]
