"""Ticket histograms and the exact order statistics derived from them.

Durations are whole seconds, so their cardinality per group is bounded regardless of order volume: 86,400
values cover a full day. They are pre-aggregated before the shuffle, so window functions process only the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.functions.measures import delay_metrics, order_count
from ticketrail.functions.times import HOURS_PER_DAY
from ticketrail.operators.ordering import cumulative_frame


def duration_histogram(
    tickets: DataFrame, keys: Sequence[str] = ("branch_code",)
) -> DataFrame:
    """Count ``orders`` per key and duration in ``centiminutes``."""
    return tickets.groupBy(*keys, "centiminutes").agg(order_count().alias("orders"))


def hourly_profiles(tickets: DataFrame) -> DataFrame:
    """Return each branch's delay metrics, with ``hourly_orders`` and ``hourly_centiminutes`` indexed by local hour."""

    def sum_by_hour(value: Column) -> Column:
        sums = (
            F.sum(F.when(F.col("hour") == hour, value).otherwise(0))
            for hour in range(HOURS_PER_DAY)
        )
        return F.array(*sums)

    return (
        tickets.withColumn("hour", F.hour("kitchen_received"))
        .groupBy("branch_code")
        .agg(
            *delay_metrics(),
            sum_by_hour(F.lit(1)).alias("hourly_orders"),
            sum_by_hour(F.col("centiminutes")).alias("hourly_centiminutes"),
        )
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's order count in preceding bins by ``value_col`` (``ahead``) and its total (``group_orders``)."""
    group_window = Window.partitionBy(*keys)
    preceding_orders = F.sum("orders").over(
        cumulative_frame(group_window.orderBy(value_col))
    ) - F.col("orders")
    return histogram.withColumns(
        {"ahead": preceding_orders, "group_orders": F.sum("orders").over(group_window)}
    )


def percentile_term(value_col: str, quantile: float) -> Column:
    """Return a bin's contribution to a linearly interpolated percentile; sum over a group to get the percentile.

    Requires the columns added by ``with_cumulative_counts``.
    """
    target_rank = (F.col("group_orders") - 1) * quantile
    first_rank = F.col("ahead")
    last_rank = F.col("ahead") + F.col("orders") - 1
    distance = F.greatest(first_rank - target_rank, target_rank - last_rank, F.lit(0.0))
    return F.when(distance < 1, F.col(value_col) * (1 - distance))


def histogram_mean() -> Column:
    """Return an aggregate expression for a histogram's unrounded mean duration in minutes."""
    return F.sum(F.col("centiminutes") * F.col("orders")) / (F.sum("orders") * 100)
