"""Parse and deduplicate order versions from the export and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.operators.balance import repartition_by_count, split_by_skew
from ticketrail.operators.timings import (
    with_kitchen_instants,
    with_raw_kitchen_times,
    with_timing,
)
from ticketrail.rules import DEFAULT_RULES, Rules

# Raw columns that define an order version, in tie-breaking order for equal load times.
ORDER_VALUE_COLUMNS = (
    "status",
    "kitchen_done_at",
    "kitchen_received_at",
    "business_date",
    "subtotal_price",
    "branch_key",
)
RAW_ORDER_SCHEMA = (
    "reference BIGINT, status INT, business_date STRING, subtotal_price DOUBLE, branch_key BIGINT, "
    "kitchen_received_at STRING, kitchen_done_at STRING"
)
# Changes are ordered by event time, regardless of arrival order.
CHANGE_SORT_COLUMNS = ("changed_at", "change_id")


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Flatten the change feed's raw kitchen times and flag deletions with ``is_deleted``."""
    return with_raw_kitchen_times(changes).withColumn(
        "is_deleted", F.col("change_type") == "deleted"
    )


def parse_changes(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the change feed's business date and kitchen times using the same rules as the export."""
    parsed = with_timing(with_kitchen_instants(flatten_changes(changes)), rules)
    return parsed.withColumn("business_date", times.parse_date(F.col("business_date")))


def compute_ticket_lifetimes(changes: DataFrame) -> DataFrame:
    """Return each order's earliest received and done times across all changes, and its last change time."""
    return (
        parse_changes(changes)
        .groupBy("reference")
        .agg(
            F.min("received_s").alias("received_s"),
            F.min("done_s").alias("done_s"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def deduplicate_export(export: DataFrame) -> DataFrame:
    """Return the last loaded version per non-null order reference, with ``copies`` and ``versions`` counts.

    Most orders have one or two rows and need one shuffle. Skewed keys are pre-aggregated before each of two shuffles.
    """

    def deduplicate_unskewed(unskewed_rows: DataFrame) -> DataFrame:
        return _deduplicate_orders(repartition_by_count(unskewed_rows, "reference"))

    rows = with_raw_kitchen_times(export.dropna(subset="reference")).select(
        "reference", "loaded_at", *ORDER_VALUE_COLUMNS
    )
    return split_by_skew(rows, ["reference"], deduplicate_unskewed, _deduplicate_orders)


def _deduplicate_orders(rows: DataFrame) -> DataFrame:
    versions = rows.groupBy("reference", *ORDER_VALUE_COLUMNS).agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("reference")
        .agg(
            F.max(F.struct("loaded_at", *ORDER_VALUE_COLUMNS)).alias("latest"),
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("reference", "latest.*", "copies", "versions")
    )
