"""Tiled pairwise comparison within buckets of any size.

A large bucket is split into blocks, and each pair of blocks forms one *tile*. Every pair of members belongs to
exactly one tile, a tile holds at most two blocks, and pairs are only materialized as index arrays inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.arrays import concat_ranges, run_offsets, slice_by_budget
from ticketrail.llm.frames import (
    explode_range,
    salted_join,
    checkpoint_and_release,
    summarise,
    with_salt,
)

# A row's ``side`` in its tile: WITHIN for a block compared with itself, LEFT or RIGHT for two different blocks.
WITHIN, LEFT, RIGHT = 0, 1, 2
_PAIRS_PER_BATCH = 2**18


def assign_tiles(
    members: DataFrame,
    block_size: int | Column,
    is_reference: Column | None = None,
    *,
    few_buckets: bool = False,
) -> DataFrame:
    """Explode each (``bucket``, ``node``) into one row per ``tile`` it belongs to. Singleton buckets are dropped.

    Members flagged by ``is_reference`` are compared with the rest of their bucket, but not with each other. With
    ``few_buckets``, bucket sizes are computed eagerly and broadcast to avoid shuffling the members.
    """
    is_reference = F.lit(False) if is_reference is None else is_reference
    salted_df = with_salt(members, "node")
    sizes_df = summarise(
        salted_df,
        ["bucket"],
        size=F.count(F.lit(1)),
        open_size=F.count_if(~is_reference),
    )
    sizes_df = sizes_df.filter((F.col("size") > 1) & (F.col("open_size") > 0))
    joined_df = salted_join(
        salted_df,
        F.broadcast(checkpoint_and_release(sizes_df)) if few_buckets else sizes_df,
        ["bucket"],
    )

    query_blocks, reference_blocks = (
        F.ceil(F.expr(size) / block_size) for size in ("open_size", "size - open_size")
    )
    node_hash = F.xxhash64("bucket", "node")
    other_block = F.col("other_part")
    block = F.when(
        is_reference, query_blocks + F.pmod(node_hash, reference_blocks)
    ).otherwise(F.pmod(node_hash, query_blocks))
    num_tiles = F.when(is_reference, query_blocks).otherwise(
        query_blocks + reference_blocks
    )
    return joined_df.withColumn("other_part", explode_range(num_tiles)).select(
        *members.drop("bucket").columns,
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.when(block == other_block, WITHIN)
        .when(block < other_block, LEFT)
        .otherwise(RIGHT)
        .alias("side"),
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs in bounded batches. Expects complete tiles sorted by ``tile`` and ``side``."""
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    rows = np.arange(len(tiles))
    right_starts = np.where(side == WITHIN, rows + 1, _run_ends(tile, side))
    pair_counts = _run_ends(tile) - right_starts
    for chunk in slice_by_budget(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], pair_counts[chunk]), concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    offsets = run_offsets(*keys)
    return np.repeat(offsets[1:], np.diff(offsets))
