"""Per-branch service-time distributions that supplement the report's single mean and delay threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import measures, times
from ticketrail.operators.balance import lookup
from ticketrail.operators.histograms import (
    duration_histogram,
    percentile_term,
    with_cumulative_counts,
)
from ticketrail.operators.timings import filter_dated, read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint


def compute_branch_percentiles(
    tickets: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles and the maximum of each branch's service times, in minutes."""
    percentile_exprs = (
        (F.sum(percentile_term("centiminutes", percent / 100)) / 100).alias(
            f"p{percent}_minutes"
        )
        for percent in percents
    )
    return (
        with_cumulative_counts(
            duration_histogram(tickets), ["branch_code"], "centiminutes"
        )
        .groupBy("branch_code")
        .agg(
            F.sum("orders").alias("timed_orders"),
            *percentile_exprs,
            (F.max("centiminutes") / 100).alias("max_minutes"),
        )
    )


def service_time_percentiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each branch's exact median and tail service times, which the report's mean does not capture."""
    return compute_branch_percentiles(read_tickets(spark, data_dir, rules))


def find_mad_outliers(tickets: DataFrame, mad_multiplier: float = 5) -> DataFrame:
    """Return tickets more than ``mad_multiplier`` median absolute deviations (MAD) from their branch's median.

    The median and MAD are multiples of 0.25 centiminutes, which doubles represent exactly, so rounding error
    never flags a ticket exactly at the threshold. A branch with a MAD of 0 has no outliers.
    """
    histogram = with_cumulative_counts(
        duration_histogram(tickets), ["branch_code"], "centiminutes"
    )
    median = F.sum(percentile_term("centiminutes", 0.5)).over(
        Window.partitionBy("branch_code")
    )
    abs_deviation = F.abs(F.col("centiminutes") - F.col("median"))
    deviations = histogram.withColumn("median", median).withColumn(
        "distance", abs_deviation
    )
    branch_stats = (
        with_cumulative_counts(deviations, ["branch_code"], "distance")
        .groupBy("branch_code")
        .agg(
            F.max("median").alias("median"),
            F.sum(percentile_term("distance", 0.5)).alias("mad"),
        )
        .filter(F.col("mad") > 0)
    )
    tickets_with_stats = lookup(
        tickets, checkpoint(branch_stats), ["branch_code"], "inner"
    )
    return tickets_with_stats.filter(
        abs_deviation > F.col("mad") * mad_multiplier
    ).select(
        "order_ref",
        "branch_code",
        "period_minutes",
        (F.col("median") / 100).alias("median_minutes"),
        (F.col("mad") / 100).alias("mad_minutes"),
        F.when(F.col("centiminutes") > F.col("median"), "slow")
        .otherwise("fast")
        .alias("side"),
    )


def duration_outliers(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag tickets whose duration is an outlier for their branch, such as those left open on the kitchen display."""
    return find_mad_outliers(read_tickets(spark, data_dir, rules))


def sweep_thresholds(
    tickets: DataFrame, thresholds: Sequence[int] = range(0, 61, 5)
) -> DataFrame:
    """Count each branch's orders above each threshold and in the bin between it and the previous threshold.

    ``thresholds`` must be in ascending order.
    """
    counts_above = [
        F.count_if(F.col("centiminutes") > minutes * 100) for minutes in thresholds
    ]
    total = measures.order_count()
    threshold_metrics = [
        F.struct(
            F.lit(minutes).alias("threshold_minutes"),
            (previous_count - delayed_count).alias("bin_orders"),
            delayed_count.alias("delayed_orders"),
            (delayed_count / total).alias("delay_rate"),
        )
        for minutes, delayed_count, previous_count in zip(
            thresholds, counts_above, [total, *counts_above]
        )
    ]
    branch_metrics = tickets.groupBy("branch_code").agg(
        F.array(threshold_metrics).alias("steps")
    )
    return branch_metrics.select("branch_code", F.inline("steps"))


def delay_threshold_sweep(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each branch's duration histogram and its delay rate under alternative thresholds."""
    return sweep_thresholds(read_tickets(spark, data_dir, rules))


def get_slowest_daily_tickets(tickets: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` slowest tickets per branch and business date.

    Ties are broken by lowest ``order_ref``, then earliest ``kitchen_received``. Spark limits each group to
    ``top_n`` rows before the shuffle, so a high-volume branch does not cause skew.
    """
    rank_window = Window.partitionBy("branch_code", "business_date").orderBy(
        F.desc("period_minutes"), F.asc_nulls_last("order_ref"), "kitchen_received"
    )
    return (
        filter_dated(tickets)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "branch_code",
            "business_date",
            "place",
            "order_ref",
            "kitchen_received",
            "period_minutes",
        )
    )


def slowest_orders_per_branch(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the three slowest orders per branch and date, for review at the morning meeting."""
    return get_slowest_daily_tickets(read_tickets(spark, data_dir, rules))


def compute_wait_breakdown(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean pre-kitchen and in-kitchen time per branch and order type (0 if the type is unknown).

    ``hidden_delays`` counts orders where the kitchen was on time but the guest's total wait exceeded the threshold.
    """
    pre_kitchen_seconds = F.col("received_s") - F.col("created_s")
    total_wait_exceeds_threshold = (
        F.col("done_s") - F.col("created_s") > rules.threshold_seconds
    )
    return (
        tickets.dropna(subset="created_s")
        .fillna(0, "order_type")
        .groupBy("branch_code", "order_type")
        .agg(
            measures.order_count().alias("timed_orders"),
            (
                F.sum(pre_kitchen_seconds) / (measures.order_count() * times.MINUTE)
            ).alias("mean_wait_minutes"),
            measures.mean_minutes().alias("mean_kitchen_minutes"),
            measures.delayed_count().alias("delayed_orders"),
            F.count_if(total_wait_exceeds_threshold & ~F.col("is_delayed")).alias(
                "hidden_delays"
            ),
        )
    )


def order_wait_breakdown(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split the guest's wait into pre-kitchen and in-kitchen time, and count delays that kitchen time alone misses."""
    return compute_wait_breakdown(read_tickets(spark, data_dir, rules), rules)
