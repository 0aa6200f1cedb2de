"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

The upper levels of each label's tree are built in Spark. Cells too large for one task are split level by level,
and at each level the candidate cell pairs are expanded and pruned by their covering radii. Each remaining pair
becomes a tile, whose task builds a cover tree for each of its two cells and traverses them together.

Pruning effectiveness depends on the data. No exact index helps with uniformly distributed high-dimensional vectors;
the cost is then quadratic in the number of vectors per label, though it is still split into tasks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    pairwise_distances,
    find_candidate_pairs,
)
from ticketrail.llm.frames import (
    digest,
    explode_range,
    group_offsets,
    salted_join,
    checkpoint_and_release,
    summarise,
    with_salt,
)
from ticketrail.llm.similarity import (
    Links,
    SimilarityJoin,
    deduplicate_contents,
    checkpoint_items,
)
from ticketrail.llm.tiles import LEFT, RIGHT, WITHIN
from ticketrail.llm.vectors import (
    l2_normalize,
    is_valid_vector,
    norms,
    rescale_rows,
    to_matrix,
)

_MAX_CHILDREN = 64
# Cells still oversized at this depth (e.g. many scalar multiples of one vector) fall back to hash partitioning.
_MAX_DEPTH = 6


def cosine_join(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> SimilarityJoin:
    """Link exactly the same-label vector pairs whose double-precision cosine similarity is at least ``threshold``.

    If ``label_col`` is None, all vectors are compared. ``cell_rows`` only affects partitioning. A vector is never
    linked if its label is null, or if it is null, empty, all zeros or contains a null or non-finite component.
    Shorter vectors are zero-padded. Rows with duplicate or null ids count as separate items, and a null id is
    used as the group id only if the group has no non-null id. Other columns are ignored.
    """
    if not (-1 <= threshold <= 1 and cell_rows > 0):
        raise ValueError("threshold must be a cosine and cell_rows positive")
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    vector = F.col(vector_col)
    items = checkpoint_items(
        vectors.select(
            F.col(id_col).cast("long").alias("id"),
            *digest(label, vector, is_valid_vector(vector)),
            (label.isNotNull() & is_valid_vector(vector)).alias("usable"),
            F.hex(label).alias("cell"),
            vector.alias("vector"),
        )
    )
    contents = deduplicate_contents(items, "cell", "vector")
    max_distance = math.sqrt(2 - 2 * threshold)
    points = with_salt(
        contents.select("node", "lowest_id", "copies", "vector", "cell"), "node"
    )
    tiles = _assign_tiles(*_partition_into_cells(points, max_distance, cell_rows))
    return SimilarityJoin(
        items,
        contents,
        tiles,
        lambda batch: _find_links(batch, threshold, max_distance),
    )


def _partition_into_cells(
    points: DataFrame, max_distance: float, cell_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Partition points into task-sized cells. Return the points, cells and candidate cell pairs (``one``, ``other``)."""
    num_partitions = F.ceil(F.count(F.lit(1)) / cell_rows)
    cells = checkpoint_and_release(summarise(points, ["cell"], parts=num_partitions))
    pairs = cells.select(F.col("cell").alias("one"), F.col("cell").alias("other"))
    for _ in range(_MAX_DEPTH):
        if cells.filter(F.col("parts") > 1).isEmpty():
            break
        points = checkpoint_and_release(_split_cells(points, cells))
        aggregates = {
            "parts": num_partitions,
            "radius": F.max("distance"),
            "centre": F.first("centre", ignorenulls=True),
        }
        cells = checkpoint_and_release(summarise(points, ["cell"], **aggregates))
        pairs = checkpoint_and_release(_child_pairs(pairs, cells, max_distance))
        points = points.drop("distance", "centre")
    return points, cells, pairs


def _split_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign each point to the child cell of its nearest pivot. A cell within the size limit gets a single child."""
    cell_sizes = cells.select("cell", "salts", "parts")
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("cell", "node"))
    )
    pivots = points.select("cell", "vector", sample_rank.alias("drawn")).filter(
        F.col("drawn") <= _MAX_CHILDREN
    )
    pivots = pivots.join(cell_sizes, "cell").filter(F.col("drawn") < 2 * F.col("parts"))
    pivots = pivots.select("drawn", "cell", "vector", explode_range(F.col("parts")))
    pivots = pivots.toDF("drawn", "of_cell", "pivot", "of_part")
    partitioned_df = salted_join(points, cell_sizes, ["cell"]).select(
        *points.columns, _point_partition()
    )
    passthrough_df = points.drop("cell")
    passthrough_cols = passthrough_df.columns

    def assign_nearest_pivot(members: pa.Table, candidates: pa.Table) -> pa.Table:
        unit_vectors = l2_normalize(
            to_matrix(
                pa.concat_arrays(
                    [*members["vector"].chunks, *candidates["pivot"].chunks]
                )
            )
        )
        distances = pairwise_distances(
            unit_vectors[: len(members)], unit_vectors[len(members) :]
        )
        nearest = distances.argmin(axis=1)
        child_ids = [
            f"{candidates['of_cell'][0]}/{rank}"
            for rank in candidates["drawn"].to_pylist()
        ]
        # Emit the centre only on the first row of each child cell.
        null_mask = np.ones(len(members), bool)
        null_mask[np.unique(nearest, return_index=True)[1]] = False
        new_columns = {
            "cell": pa.array(child_ids).take(nearest),
            "distance": distances.min(axis=1),
            "centre": pa.array(list(unit_vectors[len(members) :])).take(
                pa.array(nearest, mask=null_mask)
            ),
        }
        return pa.table(
            {name: members[name] for name in passthrough_cols} | new_columns
        )

    schema = f"{passthrough_df.schema.toDDL()}, cell STRING, distance DOUBLE, centre ARRAY<DOUBLE>"
    return (
        partitioned_df.groupBy("cell", "part")
        .cogroup(pivots.groupBy("of_cell", "of_part"))
        .applyInArrow(assign_nearest_pivot, schema)
    )


def _child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: float
) -> DataFrame:
    for side in ("one", "other"):
        parent = F.regexp_replace("cell", r"/\d+$", "").alias(side)
        pairs = pairs.join(
            children.select(
                parent, F.struct("cell", "centre", "radius").alias(f"{side}_child")
            ),
            side,
        )
    left = F.col("one_child")
    right = F.col("other_child")
    products = F.array_compact(
        F.zip_with(left["centre"], right["centre"], lambda x, y: x * y)
    )
    centre_distance = F.sqrt(
        F.greatest(
            2 - 2 * F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x),
            F.lit(0.0),
        )
    )
    is_candidate = (
        centre_distance - left["radius"] - right["radius"]
        <= max_distance + DISTANCE_TOLERANCE
    )
    is_canonical_order = (F.col("one") != F.col("other")) | (
        left["cell"] <= right["cell"]
    )
    return pairs.filter(is_canonical_order & is_candidate).select(
        left["cell"].alias("one"), right["cell"].alias("other")
    )


def _assign_tiles(points: DataFrame, cells: DataFrame, pairs: DataFrame) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(
            cells.select(
                F.col("cell").alias(side),
                explode_range(F.col("parts")).alias(f"{side}_part"),
            ),
            side,
        )
    pairs = pairs.filter(
        (F.col("one") != F.col("other")) | (F.col("one_part") <= F.col("other_part"))
    )
    tile = F.concat_ws(":", "one", "one_part", "other", "other_part").alias("tile")
    is_self_pair = (F.col("one") == F.col("other")) & (
        F.col("one_part") == F.col("other_part")
    )
    left_assignments = pairs.select(
        "one", "one_part", tile, F.when(is_self_pair, WITHIN).otherwise(LEFT)
    )
    right_assignments = pairs.filter(~is_self_pair).select(
        "other", "other_part", tile, F.lit(RIGHT)
    )
    assignments = left_assignments.union(right_assignments).toDF(
        "cell", "part", "tile", "side"
    )

    joined_df = salted_join(points, cells.select("cell", "salts", "parts"), ["cell"])
    return (
        joined_df.select(*points.columns, _point_partition())
        .join(assignments, ["cell", "part"])
        .drop("cell", "part", "salt")
    )


def _point_partition() -> Column:
    return F.pmod(F.xxhash64("node", "cell"), "parts").alias("part")


def _find_links(tiles: pa.RecordBatch, threshold: float, max_distance: float) -> Links:
    vectors = rescale_rows(to_matrix(tiles["vector"]))
    vector_norms = norms(vectors)
    sides = tiles["side"].to_numpy()
    unit_vectors = vectors / vector_norms[:, None]
    offsets = group_offsets(tiles["tile"])
    for start, end in zip(offsets, offsets[1:]):
        split = start + np.searchsorted(sides[start:end], RIGHT)
        left_tree = CoverTree.of(unit_vectors[start:split])
        right_tree, right_start = (
            (CoverTree.of(unit_vectors[split:end]), split)
            if split < end
            else (left_tree, start)
        )
        for left, right in find_candidate_pairs(left_tree, right_tree, max_distance):
            left, right = left + start, right + right_start
            cosine = np.einsum("ij,ij->i", vectors[left], vectors[right]) / (
                vector_norms[left] * vector_norms[right]
            )
            is_match = cosine >= threshold
            yield left[is_match], right[is_match], cosine[is_match]
