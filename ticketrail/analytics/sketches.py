"""Approximate metrics across all branches, using small, mergeable sketches to avoid shuffling orders.

Sketches are built per bucket of input partitions (the ``lane`` column) and then merged. Otherwise a single
merge would receive one sketch from each of several hundred thousand tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions.measures import order_count
from ticketrail.operators.ordering import cumulative_frame
from ticketrail.operators.timings import (
    filter_dated,
    read_accepted,
    read_tickets,
    filter_export,
    timed,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import POS_ORDERS
from ticketrail.storage.tables import DatePartitionedTable
from ticketrail.storage.workspace import resolve_output_dir

SKETCH_BUCKETS = 64
# A KLL sketch of this size has a worst-case normalized rank error of about 0.001.
KLL_SIZE = 3000
# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4 percent.
HLL_BITS = 16


def estimate_percentiles(
    orders: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles of timed orders per business date and for ``all`` dates combined."""
    sketches = (
        filter_dated(orders)
        .withColumn("lane", _sketch_bucket())
        .groupBy("business_date", "lane")
        .agg(F.kll_sketch_agg_bigint("centiminutes", KLL_SIZE).alias("sketch"))
    )
    merged = sketches.rollup("business_date").agg(
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch")
    )
    percentiles = (
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)) / 100).alias(
            f"p{percent}_minutes"
        )
        for percent in percents
    )
    return merged.select(
        F.coalesce(F.col("business_date").cast("string"), F.lit("all")).alias(
            "period_label"
        ),
        F.kll_sketch_get_n_bigint("sketch").alias("timed_orders"),
        *percentiles,
    )


def approx_service_percentiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate service-time percentiles across all branches, per date and for the whole history."""
    return estimate_percentiles(timed(read_accepted(spark, data_dir, rules)))


def refresh_order_sketches(export: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally refresh and return the ``order_sketches`` table, which has one row per load date.

    Load times never decrease, so only the last stored date and later dates are reprocessed.
    """
    schema = "load_date DATE, loaded_rows BIGINT, sketch BINARY"
    table = DatePartitionedTable(
        export.sparkSession, f"{output_dir}/order_sketches", schema, "load_date"
    )
    sketches = (
        filter_export(export, loaded_from=table.complete_through())
        .filter(F.col("reference").isNotNull())
        .withColumn("lane", _sketch_bucket())
        .groupBy(F.col("loaded_at").cast("date").alias("load_date"), "lane")
        .agg(
            order_count().alias("loaded_rows"),
            F.hll_sketch_agg("reference", HLL_BITS).alias("sketch"),
        )
        .groupBy("load_date")
        .agg(
            F.sum("loaded_rows").alias("loaded_rows"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    table.replace_dates(sketches)
    table.mark_complete()
    return table.read()


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct orders by load date. The unpartitioned window has one row per day."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        cumulative_frame(Window.orderBy("load_date"))
    )
    return sketches.select(
        "load_date",
        "loaded_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_orders"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders per load day and to date, to monitor duplicates without rescanning history."""
    output_dir = resolve_output_dir(spark, output_dir, "approx_distinct_orders")
    return estimate_distinct_counts(
        refresh_order_sketches(POS_ORDERS.read(spark, data_dir), output_dir)
    )


def find_heavy_hitter_hours(tickets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the (branch, local hour) pairs that account for at least ``min_share`` of all delays.

    A frequent-items sketch estimates the counts to within a tenth of that share. The result may therefore
    include false positives just below the threshold, but has no false negatives.
    """
    max_items_tracked = F.lit(round(30 / min_share))
    cutoff_share = 0.8 * min_share
    item = F.concat_ws(" ", F.hour("kitchen_received").cast("string"), "branch_code")
    bucket_sketch = F.call_function("approx_top_k_accumulate", item, max_items_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    overall = (
        tickets.filter("is_delayed")
        .withColumn("lane", _sketch_bucket())
        .groupBy("lane")
        .agg(bucket_sketch.alias("sketch"), order_count().alias("delays"))
        # Spark cannot merge zero sketches. Grouping by a constant key yields no rows when there are no delays.
        .groupBy(F.lit("fleet"))
        .agg(merged_sketch.alias("sketch"), F.sum("delays").alias("delays"))
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(round(2 / min_share))
    )
    items = overall.select(F.inline(top_k), "delays").filter(
        F.col("count") >= F.col("delays") * cutoff_share
    )
    parts = F.split("item", " ", 2)
    return items.select(
        parts[1].alias("branch_code"),
        parts[0].cast("int").alias("hour_of_day"),
        F.col("count").alias("estimated_delays"),
        F.col("delays").alias("total_delays"),
    )


def frequent_delay_hotspots(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the branch and hour pairs that account for a notable share of all delays, with approximate counts."""
    return find_heavy_hitter_hours(read_tickets(spark, data_dir, rules))


def _sketch_bucket() -> Column:
    return F.spark_partition_id() % SKETCH_BUCKETS
