"""Skew-resistant deduplication, sorting, ranking and running totals.

A plain window sends each group to a single task. Here, each group is split into consecutive blocks. Windows
run within each block, and one summary row per block supplies the offset from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketrail.storage.workspace import checkpoint


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``version_cols``. Nulls sort lowest.

    The other columns break ties, so the result never depends on row order. Using an aggregate reduces
    hot keys before the shuffle and also works on streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    if not version_cols and not other_cols:
        return df.distinct()
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def sort_evenly(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort globally, allowing rows with equal sort keys to span multiple partitions to avoid skew."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_cols, "_origin")
        .drop("_origin")
    )


def assign_sorted_blocks(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition rows into sorted blocks of similar size, for sort keys with no natural buckets.

    Adds ``block`` and ``row_id``, which both increase in sort order; ``row_id`` is consecutive within a block.
    Range boundaries are sampled, so the result is checkpointed to keep them the same for every consumer.
    """
    id_cols = {
        "block": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    return checkpoint(sort_evenly(df, *sort_cols).withColumns(id_cols))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add the running sum of each amount per non-null key. ``df.block`` must increase with ``sort_cols``.

    Without keys, Spark warns about a single-partition window. That window holds only one row per block.
    """
    preceding_blocks = preceding_frame(Window.partitionBy(*keys).orderBy("block"))
    block_window = cumulative_frame(
        Window.partitionBy(*keys, "block").orderBy(*sort_cols)
    )
    block_offsets = df.groupBy(*keys, "block").agg(
        *(
            F.sum(F.sum(amount)).over(preceding_blocks).alias(name)
            for name, amount in amounts.items()
        )
    )
    totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(amount).over(block_window)
        for name, amount in amounts.items()
    }
    return df.join(block_offsets, [*keys, "block"]).withColumns(totals)


def with_rank(df: DataFrame, key: str, value: Column, output_col: str) -> DataFrame:
    """Add the rank within each non-null ``key``: 1 plus the number of rows with a strictly lower ``value``."""
    blocks = assign_sorted_blocks(df.withColumn("_value", value), key, "_value")
    block_stats = blocks.groupBy(key, "block").agg(
        F.count(F.lit(1)).alias("size"),
        F.min("_value").alias("lowest"),
        F.min("row_id").alias("first_id"),
        F.max(
            F.struct(
                F.col("_value").alias("value"), (-F.col("row_id")).alias("minus_id")
            )
        ).alias("top"),
    )
    preceding_blocks = preceding_frame(Window.partitionBy(key).orderBy("block"))
    block_stats = block_stats.withColumn(
        "_ahead", F.coalesce(F.sum("size").over(preceding_blocks), F.lit(0))
    )

    # Ties may cross block boundaries. A block's lowest value then takes the rank of its first occurrence.
    max_value_rank = F.col("_ahead") - F.col("top.minus_id") - F.col("first_id") + 1
    preceding_max = F.max(
        F.struct("top.value", (-max_value_rank).alias("minus_rank"))
    ).over(preceding_blocks)
    min_value_rank = F.when(
        preceding_max["value"] == F.col("lowest"), -preceding_max["minus_rank"]
    )
    block_offsets = block_stats.select(
        key, "block", "_ahead", min_value_rank.alias("_lowest_rank")
    )

    local_rank = F.rank().over(Window.partitionBy(key, "block").orderBy("_value"))
    ranked = blocks.withColumn(output_col, local_rank).join(
        block_offsets, [key, "block"]
    )
    rank = F.coalesce(
        F.when(F.col(output_col) == 1, F.col("_lowest_rank")),
        F.col("_ahead") + F.col(output_col),
    )
    return ranked.select(*df.columns, rank.alias(output_col))
