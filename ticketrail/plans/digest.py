"""Summary metrics sent to each account with its daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import measures
from ticketrail.operators.timings import filter_dated, read_accepted
from ticketrail.rules import DEFAULT_RULES, Rules


def summarize_accounts(orders: DataFrame) -> DataFrame:
    """Aggregate accepted orders by account and business date, keeping groups with at least one valid order.

    ``worst_branch`` is the branch code with the most delays (lowest code on ties), or null if no branch has any.
    """
    counts = {
        "total_orders": measures.order_count(),
        "valid_orders": measures.valid_count(),
        "delayed_orders": measures.delayed_count(),
    }
    per_branch = (
        filter_dated(orders)
        .groupBy("account_id", "business_date", "branch_id")
        .agg(
            *measures.alias_columns(counts), F.sum("centiminutes").alias("centiminutes")
        )
    )
    delayed_count = F.sum("delayed_orders")
    valid_count = F.sum("valid_orders")
    has_delays = F.col("branch_id").isNotNull() & (F.col("delayed_orders") > 0)
    worst_branch = F.min_by(
        "branch_id", F.when(has_delays, F.struct(-F.col("delayed_orders"), "branch_id"))
    )
    prior_week_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(-7, -7)
    )
    return (
        per_branch.groupBy("account_id", "business_date")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            measures.percent_delayed(delayed_count, valid_count).alias("pct_delayed"),
            measures.rounded_mean(F.sum("centiminutes"), valid_count).alias(
                "average_duration_orders"
            ),
            worst_branch.alias("worst_branch"),
        )
        .filter(F.col("valid_orders") > 0)
        .withColumn(
            "pct_delayed_week_before", F.max("pct_delayed").over(prior_week_window)
        )
    )


def daily_account_digest(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each account's daily summary for the report's cover note, with a week-over-week delay comparison."""
    return summarize_accounts(read_accepted(spark, data_dir, rules))
