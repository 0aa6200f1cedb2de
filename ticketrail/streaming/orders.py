"""Streaming jobs over the order export: a live daily report and deduplicated order timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.balance import semi_join
from ticketrail.operators.summary import BRANCH_COLUMNS, full_summary
from ticketrail.operators.timings import (
    TIMING_COLUMNS,
    TIMING_SCHEMA,
    filter_accepted,
    classify_export,
    filter_dated,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import POS_ORDERS
from ticketrail.storage.tables import (
    BatchLog,
    DatePartitionedTable,
    collect_distinct_dates,
)
from ticketrail.storage.workspace import resolve_output_dir
from ticketrail.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    await_queries,
    start,
)


def stream_accepted_orders(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, rules: Rules
) -> DataFrame:
    """Return a streaming DataFrame of accepted orders from the export in ``data_dir``."""
    return filter_accepted(
        classify_export(POS_ORDERS.stream(spark, data_dir, pace.files_per_batch), rules)
    )


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the daily branch report as orders arrive, instead of waiting for the next morning.

    The stream reuses the batch report's aggregation, whose state is four integers per branch and date.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_daily_report")
    daily_metrics = full_summary(
        filter_dated(stream_accepted_orders(spark, data_dir, pace, rules)),
        ["business_date"],
    )
    summary = DatePartitionedTable(
        spark, f"{output_dir}/live_summary", daily_metrics.schema
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        summary.upsert(batch_df, ["business_date", *BRANCH_COLUMNS])

    await_queries(start(daily_metrics, write_batch, output_dir, "daily_report", pace))
    return summary.read()


def deduplicate_timings(timings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return distinct timings not yet ``delivered``. Rows with no ``order_ref`` cannot be identified, so all are kept."""
    has_order_ref = F.col("order_ref").isNotNull()
    new_timings = timings.filter(has_order_ref).distinct()
    if not delivered.isEmpty():
        existing = semi_join(
            delivered, timings.filter(has_order_ref).select("order_ref").distinct()
        )
        join_conditions = [
            F.col(f"fresh.{name}").eqNullSafe(F.col(f"known.{name}"))
            for name in TIMING_COLUMNS
        ]
        new_timings = new_timings.alias("fresh").join(
            existing.alias("known"), join_conditions, "left_anti"
        )
    return new_timings.unionByName(timings.filter(~has_order_ref))


def stream_dedup_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit each order's timing once, regardless of how often or how late duplicates arrive in the export.

    Keeping every delivered row in streaming state would duplicate the whole table, so the table itself serves as
    state. Duplicates share a business date, so each micro-batch is checked against its own partitions only.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_dedup_orders")
    deliveries = BatchLog(spark, f"{output_dir}/deliveries", TIMING_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivered = deliveries.read(
            collect_distinct_dates(batch_df, "business_date")
        ).filter(F.col("batch_id") < batch_id)
        deliveries.append(deduplicate_timings(batch_df, delivered), batch_id)

    timings = stream_accepted_orders(spark, data_dir, pace, rules).select(
        *TIMING_COLUMNS
    )
    await_queries(start(timings, write_batch, output_dir, "dedup_orders", pace))
    return deliveries.read().drop("batch_id")
