"""Checks for orders that reports misattribute because of inconsistent branch labels or incorrect business dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import order_count
from ticketrail.operators.parsing import with_columns_once
from ticketrail.operators.summary import BRANCH_COLUMNS, aggregate_branch_metric
from ticketrail.operators.timings import read_accepted
from ticketrail.rules import DEFAULT_RULES, Rules


def find_label_variants(orders: DataFrame) -> DataFrame:
    """Find branch labels that differ from a more common one only in case, surrounding spaces or Unicode form."""
    normalized_labels = [
        F.collate(F.trim(name), "UNICODE_CI") for name in BRANCH_COLUMNS
    ]
    frequency_window = Window.partitionBy(normalized_labels).orderBy(
        F.desc("orders"), *BRANCH_COLUMNS
    )
    canonical_columns = {
        "usual_code": "branch_code",
        "usual_name": "branch_name",
        "usual_orders": "orders",
    }
    return (
        aggregate_branch_metric(orders, order_count(), "orders")
        .withColumns(
            {
                name: F.first(source).over(frequency_window)
                for name, source in canonical_columns.items()
            }
        )
        .filter(
            (F.col("branch_code") != F.col("usual_code"))
            | (F.col("branch_name") != F.col("usual_name"))
        )
    )


def branch_label_variants(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find label variants that split a branch across report rows, each with its most common spelling."""
    return find_label_variants(read_accepted(spark, data_dir, rules))


def find_suspect_dates(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find orders whose business date is unparseable or inconsistent with the local date they were opened.

    A business day extends past midnight, so the previous date is also valid.
    """
    opened_on = times.local_time(
        F.coalesce("created_s", "received_s"), rules.zone
    ).cast("date")
    offset_days = F.date_diff("business_date", "opened_on")
    problem = (
        F.when(F.col("business_date").isNull(), "unreadable")
        .when(offset_days < -1, "too_early")
        .when(offset_days > 0, "too_late")
    )
    checked_orders = with_columns_once(orders, opened_on=opened_on).select(
        "order_ref",
        "account_id",
        "branch_id",
        "business_date_text",
        "opened_on",
        problem.alias("problem"),
    )
    return checked_orders.dropna(subset="problem")


def misdated_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List orders reported under the wrong date or not at all, with the date they were actually opened."""
    return find_suspect_dates(read_accepted(spark, data_dir, rules), rules)
