"""Approximate maximum inner product search over balanced posting lists.

Vectors near a boundary are replicated into several lists. A query finds close centroids through an in-memory
graph and probes the lists within a ratio of the nearest one's distance. This follows SPANN (Chen et al., 2021).
An extra coordinate gives all vectors the same norm, which reduces inner product search to nearest neighbour search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.arrays import RaggedArray, run_offsets, slice_by_budget
from ticketrail.llm.centroid_graph import CentroidGraph
from ticketrail.llm.frames import (
    explode_range,
    group_offsets,
    map_groups,
    checkpoint_and_release,
)
from ticketrail.llm.vectors import l2_normalize, is_valid_vector, norms, to_matrix

log = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = "query_id LONG, ids ARRAY<LONG>, scores ARRAY<DOUBLE>"
_SCORES_PER_BATCH = 2**20
# The ratio search tries 1 + 2**exponent, bisecting the exponent between these bounds.
_LEAST_EXPONENT = -30.0
_GREATEST_EXPONENT = 30.0
_BISECTIONS = 11


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Centroids are fitted on at most ``sample_rows`` vectors, and every vector is indexed.

    There is one posting list per ``list_rows`` vectors, up to ``most_lists``. Splitting the largest lists can at most
    double that number, which bounds task memory. A list with more than ``shard_rows`` postings or queries
    is split into shards, all of which are searched.
    """

    sample_rows: int = 65_536
    list_rows: int = 64
    most_lists: int = 8192
    replicas: int = 8
    boundary_ratio: float = 1.2
    shard_rows: int = 2048


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index. ``entries`` stores each ``id`` and ``vector`` once, with its posting ``lists``, nearest first."""

    entries: DataFrame
    graph: CentroidGraph
    residents: np.ndarray
    list_sizes: np.ndarray
    shard_rows: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the inner product of the original vectors, summed in order in double precision. Ties go to
        the smaller id, and a query's own id is excluded. Fewer than ``k`` are returned only if the index has no more.
        Invalid and short queries are handled as in ``build_index``. Results for queries that share an id are merged.
        """
        graph, primary_counts = self.graph, self.residents

        def select_probe_lists(vectors: pa.Array) -> pa.Array:
            list_ids = graph.select(
                _augment_queries(vectors, graph), primary_counts, k + 1, ratio
            )
            return list_ids.holding(list_ids.values.astype(np.int32)).to_lists()

        queries = _select_valid_vectors(queries, id_col, vector_col)
        probes = _explode_lists(
            checkpoint_and_release(
                queries.withColumn(
                    "lists", F.arrow_udf(select_probe_lists, "array<int>")("vector")
                )
            )
        )
        num_shards = _shard_count(self.list_sizes, self.shard_rows)
        num_blocks = _shard_count(
            _count_rows_per_list(probes, len(primary_counts)), self.shard_rows
        )

        is_searched = (num_shards > 0) & (num_blocks > 0)
        postings = _explode_lists(self.entries).filter(is_searched)
        probes = probes.filter(is_searched)
        postings = postings.select(
            "*",
            _shard_id(num_shards).alias("shard"),
            explode_range(num_blocks).alias("block"),
        )
        probes = probes.select(
            "*",
            explode_range(num_shards).alias("shard"),
            _shard_id(num_blocks).alias("block"),
        )
        tile = (
            (F.col("block") * num_shards + F.col("shard")) * len(primary_counts)
            + F.col("list")
        ).alias("tile")
        tiles = postings.select(tile, F.lit(False).alias("is_query"), "id", "vector")
        tiles = tiles.union(probes.select(tile, F.lit(True), "id", "vector"))
        return _rank_neighbours(
            map_groups(
                tiles,
                "tile",
                ["is_query"],
                lambda batch: _search_tiles(batch, k),
                _CANDIDATES_SCHEMA,
            ),
            k,
        )

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact top ``k`` for a few queries (``id``, ``vector``), using one full scan of the index."""
        query_ids = queries["id"].to_numpy()
        query_vectors = queries["vector"].combine_chunks()
        dim = max(self.graph.centroids.shape[1], to_matrix(query_vectors).shape[1])
        query_matrix = to_matrix(query_vectors, dim)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _select_top_k([], k)
            for batch in filter(len, batches):
                candidates = batch["id"].to_numpy(), to_matrix(batch["vector"], dim)
                top_k = _merged(
                    [
                        top_k,
                        _select_top_k(
                            list(
                                _find_candidates(
                                    query_ids, query_matrix, *candidates, k
                                )
                            ),
                            k,
                        ),
                    ],
                    k,
                )
            yield top_k

        return _rank_neighbours(
            self.entries.select("id", "vector").mapInArrow(
                scan_partition, _CANDIDATES_SCHEMA
            ),
            k,
        )

    def ratio_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        sample_queries: int = 200,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> float:
        """Find the smallest ratio at which a sample of the queries reaches ``recall``, measured against brute force."""
        queries = _select_valid_vectors(queries, id_col, vector_col)
        sample = _sample_vectors(queries, sample_queries, queries.count())
        ground_truth = self.exact_search(sample, k).select(
            "query_id", F.col("vec_id").alias("id")
        )
        # Safe to broadcast: the ground truth has at most k rows per sampled query.
        postings = _explode_lists(self.entries.join(F.broadcast(ground_truth), "id"))
        true_neighbours = (
            postings.groupBy("query_id", "id")
            .agg(F.collect_set("list").alias("lists"))
            .toArrow()
        )
        if not len(true_neighbours):
            return 1.0
        list_ids = RaggedArray.of_lists(true_neighbours["lists"].combine_chunks())
        query_ids, query_indices = np.unique(sample["id"], return_inverse=True)
        posting_query_indices = np.searchsorted(query_ids, true_neighbours["query_id"])[
            list_ids.owners()
        ]
        augmented_queries = _augment_queries(
            sample["vector"].combine_chunks(), self.graph
        )

        def recall_at(ratio: float) -> float:
            selected = self.graph.select(
                augmented_queries, self.residents, k + 1, ratio
            )
            is_probed = np.zeros((len(query_ids), len(self.residents)), bool)
            is_probed[query_indices[selected.owners()], selected.values] = True
            return (
                list_ids.holding(
                    is_probed[posting_query_indices, list_ids.values]
                ).sums()
                > 0
            ).mean()

        low, high = _LEAST_EXPONENT, _GREATEST_EXPONENT
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            low, high = (
                (low, middle) if recall_at(1 + 2**middle) >= recall else (middle, high)
            )
        log.info(
            "a distance ratio of %.4f gives a recall of %.3f on the sample",
            1 + 2**high,
            recall_at(1 + 2**high),
        )
        return 1 + 2**high


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Cluster a bounded sample of the vectors, and assign every vector to its nearest posting lists.

    A row is skipped if its id is null, or if its vector is null, empty or zero or contains a null or non-finite
    component. Shorter vectors are zero-padded. Rows that share an id are treated as one candidate, with their
    highest score. Other columns are ignored, and an empty table produces an index that returns no results.
    """
    valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    num_vectors, dim, max_norm = valid_vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    sample = _sample_vectors(valid_vectors, settings.sample_rows, num_vectors)[
        "vector"
    ].combine_chunks()
    num_lists = min(math.ceil(num_vectors / settings.list_rows), settings.most_lists)
    graph = CentroidGraph.fit(
        _augment_vectors(sample, dim, max_norm) if num_vectors else np.zeros((1, 2)),
        num_lists,
    )

    def assign_posting_lists(vectors: pa.Array) -> pa.Array:
        list_ids, is_assigned = graph.assign(
            _augment_vectors(vectors, dim, max_norm),
            settings.replicas,
            settings.boundary_ratio,
        )
        return RaggedArray.of_lengths(
            list_ids[is_assigned].astype(np.int32), is_assigned.sum(axis=1)
        ).to_lists()

    entries = checkpoint_and_release(
        valid_vectors.withColumn(
            "lists", F.arrow_udf(assign_posting_lists, "array<int>")("vector")
        )
    )
    primary_lists = entries.groupBy("id").agg(F.min(F.col("lists")[0]).alias("list"))
    primary_counts, list_sizes = (
        _count_rows_per_list(df, len(graph.centroids))
        for df in (primary_lists, _explode_lists(entries))
    )
    return VectorIndex(entries, graph, primary_counts, list_sizes, settings.shard_rows)


def _explode_lists(df: DataFrame) -> DataFrame:
    return df.withColumn("list", F.explode("lists")).drop("lists")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    return vectors.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def _sample_vectors(vectors: DataFrame, sample_size: int, total_rows: int) -> pa.Table:
    """Sample at most ``sample_size`` rows, independent of partitioning. Tasks emit only about twice as many in total."""
    # Sorting by the expression itself would hash both vectors again at every comparison.
    hashed = vectors.withColumn("draw", F.xxhash64("id", "vector") / 2.0**64 + 0.5)
    return (
        hashed.filter(F.col("draw") * total_rows <= 2 * sample_size + 20)
        .orderBy("draw")
        .limit(sample_size)
        .drop("draw")
        .toArrow()
    )


def _augment_vectors(vectors: pa.Array, dim: int, max_norm: float) -> np.ndarray:
    scaled = to_matrix(vectors, dim) / max_norm
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - norms(scaled) ** 2, 0))])


def _augment_queries(vectors: pa.Array, graph: CentroidGraph) -> np.ndarray:
    dim = graph.centroids.shape[1] - 1
    normalized = l2_normalize(to_matrix(vectors))[:, :dim]
    return np.pad(normalized, ((0, 0), (0, dim + 1 - normalized.shape[1])))


def _count_rows_per_list(df: DataFrame, num_lists: int) -> np.ndarray:
    counts = dict(df.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(num_lists)])


def _shard_count(list_sizes: np.ndarray, shard_rows: int) -> Column:
    """Return the number of shards for the row's posting list, or 0 if the list is empty."""
    shard_counts = ", ".join(str(math.ceil(size / shard_rows)) for size in list_sizes)
    return F.expr(f"array({shard_counts})")[F.col("list")].cast("long")


def _shard_id(num_shards: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_shards)


def _search_tiles(tiles: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    ids = tiles["id"].to_numpy()
    vectors = to_matrix(tiles["vector"])
    is_query = tiles["is_query"].to_numpy(zero_copy_only=False)
    offsets = group_offsets(tiles["tile"])
    candidates = []
    for start, end in zip(offsets, offsets[1:]):
        query_start = start + np.searchsorted(is_query[start:end], True)
        if start < query_start:
            candidates += _find_candidates(
                ids[query_start:end],
                vectors[query_start:end],
                ids[start:query_start],
                vectors[start:query_start],
                k,
            )
    yield _select_top_k(candidates, k)


def _find_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query id, id, score) arrays for all candidates that may be in a query's top ``k``.

    A matrix product rounds differently from row to row, which would break ties arbitrarily. It is only used to
    build a shortlist, with an error margin; the shortlisted scores are then recomputed by summing in order.
    """
    shortlist_size = min(k + 1 + len(ids) - len(np.unique(ids)), len(ids))
    margins = 1e-12 * norms(queries) * norms(vectors).max()
    for chunk in slice_by_budget(np.full(len(queries), len(ids)), _SCORES_PER_BATCH):
        approx_scores = queries[chunk] @ vectors.T
        thresholds = (
            np.partition(approx_scores, -shortlist_size, axis=1)[:, -shortlist_size]
            - margins[chunk]
        )
        is_candidate = (approx_scores >= thresholds[:, None]) & (
            query_ids[chunk, None] != ids
        )
        query_indices, vector_indices = np.divmod(
            np.flatnonzero(is_candidate), len(ids)
        )
        shortlists = RaggedArray.of_lengths(
            vector_indices, np.bincount(query_indices, minlength=len(approx_scores))
        )
        scores = _inner_products(queries[chunk], vectors, shortlists)
        # Duplicate vectors all tie, which can make a shortlist as long as the posting list.
        if (shortlists.lengths > shortlist_size).any():
            top_indices = _argsort_by_keys(query_indices, -scores, ids[vector_indices])[
                shortlists.positions() < shortlist_size
            ]
            query_indices = query_indices[top_indices]
            vector_indices = vector_indices[top_indices]
            scores = scores[top_indices]
        yield query_ids[chunk][query_indices], ids[vector_indices], scores


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, shortlists: RaggedArray
) -> np.ndarray:
    """Score each query against its shortlist, summing one component at a time to avoid copying vectors per pair."""
    scores = np.full(
        len(shortlists.values), -0.0
    )  # Starting from -0.0 rather than 0.0 preserves signed zeros.
    lengths = shortlists.lengths
    for query_column, vector_column in zip(queries.T, vectors.T):
        scores += (
            query_column.repeat(lengths)
            * np.ascontiguousarray(vector_column)[shortlists.values]
        )
    return scores


def _argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices. Arrow uses later keys only to break ties, whereas ``lexsort`` fully sorts by each."""
    columns = pa.record_batch({f"key_{index}": key for index, key in enumerate(keys)})
    return pc.sort_indices(
        columns, [(name, "ascending") for name in columns.column_names]
    ).to_numpy()


def _select_top_k(
    candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int
) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct ids, in descending score order."""
    empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query_ids, ids, scores = map(np.concatenate, zip(empty, *candidates))
    order = _argsort_by_keys(query_ids, ids, -scores)
    order = order[run_offsets(query_ids[order], ids[order])[:-1]]
    order = order[_argsort_by_keys(query_ids[order], -scores[order])]
    ranked = RaggedArray(order, run_offsets(query_ids[order]))
    top_k = ranked.without(ranked.positions() >= k)
    list_columns = {
        name: top_k.holding(values[top_k.values]).to_lists()
        for name, values in (("ids", ids), ("scores", scores))
    }
    return pa.record_batch(
        {"query_id": query_ids[order[ranked.starts]], **list_columns}
    )


def _merged(batches: Iterable[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge partial ``_select_top_k`` results into one top ``k`` per query."""
    return _select_top_k([_prune_candidates(batch, k) for batch in batches], k)


def _prune_candidates(
    candidates: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten to (query id, id, score), dropping candidates outscored by a full row of ``k`` to avoid sorting them."""
    query_ids, query_indices = np.unique(
        candidates["query_id"].to_numpy(), return_inverse=True
    )
    ids = RaggedArray.of_lists(candidates["ids"])
    scores = RaggedArray.of_lists(candidates["scores"])
    thresholds = np.full(len(query_ids), -np.inf)
    is_full = scores.lengths == k
    np.maximum.at(
        thresholds,
        query_indices[is_full],
        scores.values[scores.starts[is_full] + k - 1],
    )
    flat_query_indices = query_indices[scores.owners()]
    keep_mask = ~(scores.values < thresholds[flat_query_indices])
    return (
        query_ids[flat_query_indices[keep_mask]],
        ids.values[keep_mask],
        scores.values[keep_mask],
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_query = _select_top_k([], k)
        for batch in filter(len, batches):
            top_k = _merged([last_query, batch], k)
            yield top_k[:-1]
            last_query = top_k[-1:]
        yield last_query

    merged = (
        candidates.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _CANDIDATES_SCHEMA)
    )
    neighbours = merged.select(
        "query_id", "scores", F.posexplode("ids").alias("place", "vec_id")
    )
    rank = F.col("place") + 1
    score = F.col("scores")[F.col("place")]
    return neighbours.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    )
