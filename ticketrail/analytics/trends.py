"""Delay trends per branch, by hour of the week and over time.

Tickets are pre-aggregated per branch and day, or per hour of the week, so window partitions hold only a few
hundred rows per branch and year, regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ticketrail.functions import measures
from ticketrail.operators.ordering import preceding_frame
from ticketrail.operators.timings import branch_days, read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules


def aggregate_by_hour_of_week(tickets: DataFrame) -> DataFrame:
    """Aggregate volume and delays per branch by local weekday (Monday is 1) and hour of arrival."""
    weekday_no = (F.weekday("kitchen_received") + 1).alias("weekday_no")
    branch_delays = F.sum("delayed_orders").over(Window.partitionBy("branch_code"))
    return (
        tickets.groupBy(
            "branch_code", weekday_no, F.hour("kitchen_received").alias("hour_of_day")
        )
        .agg(*measures.delay_metrics())
        .withColumn("share_of_delays", F.try_divide("delayed_orders", branch_delays))
    )


def weekday_hour_delay_profile(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report volume and delays by local weekday and hour for each branch, to support shift planning."""
    return aggregate_by_hour_of_week(read_tickets(spark, data_dir, rules))


def compute_trailing_weeks(branch_days: DataFrame) -> DataFrame:
    """Compute metrics for the seven calendar days ending on each branch day, and the previous seven's delay rate."""
    current_week = _trailing_days_window(6, 0)
    previous_week = _trailing_days_window(13, 7)
    timed = F.sum("timed_orders")
    delayed = F.sum("delayed_orders")
    return branch_days.select(
        "branch_code",
        "business_date",
        timed.over(current_week).alias("timed_7d"),
        delayed.over(current_week).alias("delayed_7d"),
        (delayed.over(current_week) / timed.over(current_week)).alias("rate_7d"),
        (
            F.sum("centiminutes").over(current_week) / (timed.over(current_week) * 100)
        ).alias("mean_minutes_7d"),
        (delayed.over(previous_week) / timed.over(previous_week)).alias(
            "previous_rate_7d"
        ),
    )


def rolling_delay_trend(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each branch's rolling seven-day delay rate and mean duration, with the prior seven days' rate."""
    return compute_trailing_weeks(branch_days(read_tickets(spark, data_dir, rules)))


def find_anomalous_days(
    branch_days: DataFrame,
    baseline_days: int = 14,
    min_orders: int = 5,
    min_baseline_orders: int = 30,
    z_threshold: float = 3.09,
) -> DataFrame:
    """Return branch days with significantly more delays than the recent baseline, using a binomial z-test.

    The default threshold is exceeded by chance on one day in a thousand. The baseline uses Laplace smoothing
    (one extra delayed and one extra on-time order), so its variance is non-zero even with no delays.
    """
    baseline_window = _trailing_days_window(baseline_days, 1)
    baseline_orders = F.sum("timed_orders").over(baseline_window)
    baseline_rate = (F.sum("delayed_orders").over(baseline_window) + 1) / (
        baseline_orders + 2
    )
    expected = F.col("timed_orders") * F.col("baseline_rate")
    z_score = (F.col("delayed_orders") - expected) / F.sqrt(
        expected * (1 - F.col("baseline_rate"))
    )
    return (
        branch_days.drop("centiminutes")
        .withColumns(
            {"baseline_orders": baseline_orders, "baseline_rate": baseline_rate}
        )
        .filter(
            (F.col("timed_orders") >= min_orders)
            & (F.col("baseline_orders") >= min_baseline_orders)
        )
        .withColumn("z_score", z_score)
        .filter(F.col("z_score") > z_threshold)
    )


def delay_anomaly_days(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag the days on which a branch had far more delays than its recent baseline predicts."""
    return find_anomalous_days(branch_days(read_tickets(spark, data_dir, rules)))


def find_change_points(branch_days: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the date that best splits each branch's daily series into two segments with different delay rates.

    Each segment needs at least ``min_days`` dates. The best split maximizes the product of both segments'
    order counts and their squared difference in rate. Ties go to the earliest date.
    """
    by_branch = Window.partitionBy("branch_code")
    preceding = preceding_frame(by_branch.orderBy("business_date"))
    sums = {
        "days": F.count(F.lit(1)),
        "orders": F.sum("timed_orders"),
        "delayed": F.sum("delayed_orders"),
    }
    splits = branch_days.select(
        "branch_code",
        F.col("business_date").alias("split_date"),
        *(
            total.over(preceding).alias(f"before_{name}")
            for name, total in sums.items()
        ),
        *(
            (total.over(by_branch) - total.over(preceding)).alias(f"after_{name}")
            for name, total in sums.items()
        ),
    ).filter(F.least("before_days", "after_days") >= min_days)

    # Use a single division of integer-valued terms so that tied scores compare equal as doubles.
    orders_before = F.col("before_orders").cast("double")
    orders_after = F.col("after_orders").cast("double")
    imbalance = (
        F.col("before_delayed") * orders_after - F.col("after_delayed") * orders_before
    )
    score = imbalance * imbalance / (orders_before * orders_after)
    ranked = splits.withColumn(
        "place", F.row_number().over(by_branch.orderBy(score.desc(), "split_date"))
    )
    return ranked.filter(F.col("place") == 1).select(
        "branch_code",
        "split_date",
        "before_orders",
        (F.col("before_delayed") / orders_before).alias("before_rate"),
        "after_orders",
        (F.col("after_delayed") / orders_after).alias("after_rate"),
    )


def delay_change_point(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the date on which each branch's delay rate shifted most, e.g. after a staff or equipment change."""
    return find_change_points(branch_days(read_tickets(spark, data_dir, rules)))


def _trailing_days_window(start_days_ago: int, end_days_ago: int) -> WindowSpec:
    """Return a per-branch range window over past calendar days; days without orders do not extend the frame."""
    by_date = Window.partitionBy("branch_code").orderBy(F.unix_date("business_date"))
    return by_date.rangeBetween(-start_days_ago, -end_days_ago)
