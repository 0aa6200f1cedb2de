"""Build the branch report: a summary per branch and detail tables of the underlying orders.

There are two variants. The *full* report covers every accepted order and lists valid and invalid
orders separately. The *timed* report excludes orders without a duration.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions import measures
from ticketrail.operators.balance import salted_left_join
from ticketrail.operators.timings import filter_dated, timed, untimed
from ticketrail.storage.workspace import checkpoint

BRANCH_COLUMNS = ("branch_code", "branch_name")
PERCENT_HEADING = "% of delayed orders"


def filter_identified_branches(orders: DataFrame) -> DataFrame:
    """Return the orders with both a branch code and a branch name, as required for a summary."""
    has_code_and_name = (
        F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull()
    )
    return orders.filter(has_code_and_name).withColumn(
        "branch_code", F.col("branch_id")
    )


def full_summary(orders: DataFrame, by: Sequence[str] = (), *more: Column) -> DataFrame:
    """Compute total, invalid, valid and delayed order counts, percentage delayed and mean minutes per branch.

    All metrics come from a single aggregation, so only partial sums are shuffled and high-volume branches
    cause no skew. Codes and names are compared exactly; a renamed branch has one row per name.
    """
    delayed = measures.delayed_count()
    valid = measures.valid_count()
    return (
        filter_identified_branches(orders)
        .groupBy(*by, *BRANCH_COLUMNS)
        .agg(
            measures.order_count().alias("total_orders"),
            measures.invalid_count().alias("invalid_orders"),
            valid.alias("valid_orders"),
            delayed.alias("delayed_orders"),
            measures.percent_delayed(delayed, valid).alias("pct_delayed"),
            measures.average_duration().alias("average_duration_orders"),
            *more,
        )
    )


def timed_summary(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise timed orders only. Branches with no timed orders are omitted."""
    return full_summary(timed(orders), by).drop("invalid_orders", "valid_orders")


@dataclass(frozen=True)
class ReportSpec:
    """A report definition: its summary function and the order filter for each detail table."""

    summarise: Callable[[DataFrame, Sequence[str]], DataFrame]
    details: Mapping[str, Callable[[DataFrame], DataFrame]]


FULL_REPORT = ReportSpec(
    full_summary, {"valid_orders": timed, "invalid_orders": untimed}
)
TIMED_REPORT = ReportSpec(timed_summary, {"timed_orders": timed})


def apply_percent_heading(summary: DataFrame) -> DataFrame:
    """Rename ``pct_delayed`` to the display heading that managers expect."""
    return summary.withColumnRenamed("pct_delayed", PERCENT_HEADING)


def restore_percent_column(summary: DataFrame) -> DataFrame:
    """Rename a stored summary's percentage column back to ``pct_delayed``."""
    return summary.withColumnRenamed(PERCENT_HEADING, "pct_delayed")


def newest_first() -> list[Column]:
    """Return the sort expressions for detail tables, newest order first."""
    return [F.desc_nulls_last("created_at"), F.desc_nulls_last("order_ref")]


def get_reportable_dates(orders: DataFrame) -> DataFrame:
    """Return the business dates with at least one valid order. Other dates have nothing to report."""
    return filter_dated(timed(orders)).select("business_date").distinct()


def aggregate_branch_metric(
    orders: DataFrame, metric: Column, output_col: str
) -> DataFrame:
    """Aggregate one metric per branch code and name, for the branches present in ``orders``."""
    return (
        filter_identified_branches(orders)
        .groupBy(*BRANCH_COLUMNS)
        .agg(metric.alias(output_col))
    )


def join_metrics_by_code(orders: DataFrame, *metric_cols: str) -> DataFrame:
    """Left-join each branch's total to the given summary metrics, using only the branch code as the join key.

    This reproduces the legacy reports. A code with several names fans out to every combination of its names'
    metrics, so the result has exactly the same extra rows as those reports. Missing counts default to 0,
    and missing means stay null.

    The input is too small for Spark to anticipate the fan-out, so the join is salted to spread it over all tasks.
    """
    summary = checkpoint(
        full_summary(orders).select(*BRANCH_COLUMNS, "total_orders", *metric_cols)
    )
    joined = summary.select(*BRANCH_COLUMNS, "total_orders")
    for name in metric_cols:
        is_count = name != "average_duration_orders"
        metric_df = summary.filter(
            F.col(name) > 0 if is_count else F.col(name).isNotNull()
        )
        joined = salted_left_join(
            joined, metric_df.select("branch_code", name), "branch_code"
        )
        if is_count:
            joined = joined.withColumn(name, measures.null_to_zero(name))
    return joined
