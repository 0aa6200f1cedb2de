"""Branch and account comparisons: weekly rollups, rankings and Pareto analysis of delayed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import measures, times
from ticketrail.operators.ordering import (
    assign_sorted_blocks,
    with_rank,
    with_running_totals,
)
from ticketrail.operators.timings import filter_dated, read_accepted, read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import BRANCHES


def roll_up_weeks(orders: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate accepted orders by week at three grains: ``city`` within an account, ``account`` and ``all``.

    Orders are pre-aggregated per branch, so the join and the subtotals run on aggregates, not individual orders.
    """
    per_branch = (
        filter_dated(orders)
        .groupBy(
            times.week_start(F.col("business_date")).alias("week_start"),
            "account_id",
            "branch_key",
        )
        .agg(
            measures.order_count().alias("total_orders"),
            measures.valid_count().alias("valid_orders"),
            measures.delayed_count().alias("delayed_orders"),
            F.sum("centiminutes").alias("centiminutes"),
        )
    )
    with_city = per_branch.join(
        branches.select("branch_key", "city"), "branch_key", "left"
    )
    group_cols = ["week_start", "account_id", "city"]
    account_rolled_up = F.grouping("account_id") == 1
    city_rolled_up = F.grouping("city") == 1
    grain = (
        F.when(account_rolled_up, "all")
        .when(city_rolled_up, "account")
        .otherwise("city")
    )
    metrics = {
        **{
            name: F.sum(name)
            for name in ("total_orders", "valid_orders", "delayed_orders")
        },
        "active_branches": F.count_distinct("branch_key"),
        "delay_rate": F.try_divide(F.sum("delayed_orders"), F.sum("valid_orders")),
        "mean_minutes": F.try_divide(
            F.sum("centiminutes"), F.sum("valid_orders") * 100
        ),
    }
    return (
        with_city.fillna("unknown", "city")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(grain.alias("grain"), *measures.alias_columns(metrics))
        .select("grain", *group_cols, *metrics)
    )


def weekly_account_rollup(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report weekly service metrics with subtotals per account and city, per account and overall."""
    return roll_up_weeks(
        read_accepted(spark, data_dir, rules), BRANCHES.read(spark, data_dir)
    )


def rank_branches_weekly(tickets: DataFrame, min_orders: int = 10) -> DataFrame:
    """Rank each week's branches with at least ``min_orders`` tickets by ascending delay rate; ties share a rank."""
    weekly_metrics = (
        filter_dated(tickets)
        .groupBy(
            times.week_start(F.col("business_date")).alias("week_start"), "branch_code"
        )
        .agg(*measures.delay_metrics())
        .drop("mean_minutes")
        .filter(F.col("timed_orders") >= min_orders)
    )
    previous_week = (
        Window.partitionBy("branch_code")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    ranked = with_rank(weekly_metrics, "week_start", F.col("delay_rate"), "place")
    return ranked.withColumn("previous_place", F.max("place").over(previous_week))


def weekly_branch_ranking(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank branches by delay rate each week, alongside their rank in the previous week."""
    return rank_branches_weekly(read_tickets(spark, data_dir, rules))


def compute_late_revenue_curve(tickets: DataFrame) -> DataFrame:
    """Rank branches by revenue from delayed orders, with the cumulative share of all delayed revenue.

    Refunds, free orders and non-finite prices do not count as revenue and are excluded.
    """
    price = F.col("exc_vat_price")
    delayed_revenue = F.col("delayed_revenue")
    per_branch = (
        tickets.filter(measures.is_paid(price))
        .groupBy("branch_code")
        .agg(
            F.sum(price).alias("revenue"),
            F.sum(F.when(F.col("is_delayed"), price).otherwise(0.0)).alias(
                "delayed_revenue"
            ),
        )
    )
    blocks = assign_sorted_blocks(
        per_branch, F.round(delayed_revenue, 2).desc(), "branch_code"
    )
    return with_running_totals(
        blocks, [], ["row_id"], place=F.lit(1), late_so_far=delayed_revenue
    ).select(
        *per_branch.columns,
        (delayed_revenue / F.col("revenue")).alias("delayed_share"),
        "place",
        F.try_divide("late_so_far", blocks.agg(F.sum(delayed_revenue)).scalar()).alias(
            "cumulative_share"
        ),
    )


def delayed_revenue_pareto(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each branch's revenue from delayed orders and the cumulative share of the total."""
    return compute_late_revenue_curve(read_tickets(spark, data_dir, rules))
