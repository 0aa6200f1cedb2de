"""Random sampling of orders per branch. Results are deterministic for a given seed, regardless of row order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.operators.histograms import duration_histogram, histogram_mean
from ticketrail.operators.timings import filter_plausible_durations, read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules


def sample_delays(tickets: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Sample up to ``size`` distinct delayed order numbers per branch, each with its sampling ``weight``.

    The order numbers with the lowest seeded hashes are selected, so duplicates do not raise an order's
    selection probability, and Spark keeps only ``size`` rows per branch before the shuffle.
    """
    order_refs = (
        tickets.where("is_delayed")
        .select("branch_code", "order_ref")
        .dropna()
        .distinct()
    )
    seeded_hash = F.xxhash64(F.lit(seed), "branch_code", "order_ref")
    hash_rank = F.row_number().over(
        Window.partitionBy("branch_code").orderBy(seeded_hash, "order_ref")
    )
    sampled = (
        order_refs.withColumn("draw_no", hash_rank)
        .where(F.col("draw_no") <= size)
        .drop("draw_no")
    )
    populations = order_refs.groupBy("branch_code").agg(
        F.count("order_ref").alias("population")
    )
    weight = F.col("population") / F.least("population", F.lit(size))
    return sampled.join(populations, "branch_code").withColumn("weight", weight)


def delayed_order_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 20,
    seed: int = 42,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a reproducible random sample of delayed orders from every branch for manual audit."""
    return sample_delays(read_tickets(spark, data_dir, rules), size, seed)


def bootstrap_means(
    tickets: DataFrame, resamples: int = 500, min_orders: int = 100, seed: int = 42
) -> DataFrame:
    """Compute a 95 percent percentile-bootstrap interval for the mean of each branch's plausible durations.

    Resampling orders is equivalent to a multinomial draw from their histogram. An hour has 3,600 distinct
    durations, so a task receives at most that many bins per branch, regardless of order volume.
    """

    @F.pandas_udf("array<double>")
    def bootstrap_interval_udf(
        durations: pd.Series, order_counts: pd.Series, branch_seeds: pd.Series
    ) -> pd.Series:
        def compute_interval(
            centiminutes: np.ndarray, counts: np.ndarray, branch_seed: int
        ) -> np.ndarray:
            rng = np.random.default_rng(branch_seed)
            total = counts.sum()
            sums = rng.multinomial(total, counts / total, resamples) @ centiminutes
            return np.quantile(sums / (total * 100), [0.025, 0.975])

        return pd.Series(
            map(compute_interval, durations, order_counts, branch_seeds), dtype=object
        )

    histograms = (
        duration_histogram(filter_plausible_durations(tickets))
        .groupBy("branch_code")
        .agg(
            F.sum("orders").alias("timed_orders"),
            histogram_mean().alias("mean_minutes"),
            F.sort_array(F.collect_list(F.struct("centiminutes", "orders"))).alias(
                "bars"
            ),
        )
        .where(F.col("timed_orders") >= min_orders)
    )
    branch_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "branch_code"), 1)
    bounds = bootstrap_interval_udf("bars.centiminutes", "bars.orders", branch_seed)
    return histograms.withColumns(
        {"low_minutes": bounds[0], "high_minutes": bounds[1]}
    ).drop("bars")


def bootstrap_mean_intervals(
    spark: SparkSession, data_dir: str, *, seed: int = 42, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate a 95 percent bootstrap confidence interval for each branch's mean service time."""
    return bootstrap_means(read_tickets(spark, data_dir, rules), seed=seed)
