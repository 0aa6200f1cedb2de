"""Standalone queries for each step of the branch report, for tracing a metric back to its source.

The report itself fuses these steps into one scan and one aggregation. Each query here returns the
intermediate result of one step, built from the same functions that the report uses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import measures, times
from ticketrail.functions.json_values import as_integer, type_name
from ticketrail.operators import summary, timings
from ticketrail.operators.pages import (
    decode_responses,
    read_fetched_orders,
    explode_orders,
)
from ticketrail.operators.summary import (
    BRANCH_COLUMNS,
    aggregate_branch_metric,
    full_summary,
    join_metrics_by_code,
)
from ticketrail.operators.timings import TIMING_COLUMNS, read_accepted
from ticketrail.plans.export_reports import DEFAULT_AS_OF, backfill
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import API_RESPONSES, POS_ORDERS
from ticketrail.storage.tables import collect_distinct_dates, build_date_filter
from ticketrail.storage.workspace import resolve_output_dir

_FILTERED_COLUMNS = ("reference", "account_id", "status", "business_date")
_RAW_KITCHEN_TIME_COLUMNS = ("kitchen_received_at", "kitchen_done_at")


def page_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every parseable page body into one row per element, before any run or order validation."""
    elements = explode_orders(decode_responses(API_RESPONSES.read(spark, data_dir)))
    order_ref = as_integer(F.col("order"), "$.reference").alias("order_ref")
    return elements.select(
        "response_id",
        "order_index",
        type_name(F.col("order")).alias("json_type"),
        order_ref,
    )


def union_pages(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the accepted orders from each run's pages, without deduplicating across pages."""
    return read_fetched_orders(spark, data_dir, rules).select("run_id", *TIMING_COLUMNS)


def filter_business_date(
    spark: SparkSession, data_dir: str, *, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Filter the export to the reported business date, which is the day before ``as_of``."""
    export = POS_ORDERS.read(spark, data_dir)
    return timings.filter_export(export, business_date=times.day_before(as_of)).select(
        *_FILTERED_COLUMNS
    )


def filter_status(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter the export to rows whose status matches ``rules.status``."""
    export = POS_ORDERS.read(spark, data_dir)
    return timings.filter_export(export, status=rules.status).select(*_FILTERED_COLUMNS)


def filter_reference_after(
    spark: SparkSession, data_dir: str, *, cursor: int = 0
) -> DataFrame:
    """Filter the export to rows whose ``reference`` is strictly greater than ``cursor``."""
    export = POS_ORDERS.read(spark, data_dir)
    return timings.filter_export(export, reference_after=cursor).select(
        *_FILTERED_COLUMNS
    )


def previous_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each load date, return its report date (the previous day) and the number of rows loaded for it that day."""
    load_date = F.col("loaded_at").cast("date")
    return (
        POS_ORDERS.read(spark, data_dir)
        .withColumns(
            {
                "load_date": load_date,
                "report_date": F.date_sub(load_date, 1).cast("string"),
            }
        )
        .groupBy("load_date", "report_date")
        .agg(
            F.count_if(F.col("business_date") == F.col("report_date")).alias(
                "landed_rows"
            )
        )
    )


def flatten_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five required report fields from every export row, flattened and renamed but not parsed."""
    flattened = timings.flatten_export(POS_ORDERS.read(spark, data_dir))
    return flattened.select(
        "order_ref", "branch_id", "branch_name", "exc_vat_price", "business_date"
    )


def extract_kitchen_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw kitchen times from every export row, returning null if any parent field is null."""
    return timings.flatten_export(POS_ORDERS.read(spark, data_dir)).select(
        "order_ref", *_RAW_KITCHEN_TIME_COLUMNS
    )


def parse_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export row's raw kitchen times with the parsed UTC timestamps."""
    return timings.parse_export(POS_ORDERS.read(spark, data_dir)).select(
        "order_ref",
        *_RAW_KITCHEN_TIME_COLUMNS,
        times.from_epoch_seconds(F.col("received_s")).alias("received_utc"),
        times.from_epoch_seconds(F.col("done_s")).alias("done_utc"),
        "has_unreadable_time",
    )


def to_local_time(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each accepted order's received timestamp in UTC and local time, with the UTC offset."""
    received_utc = times.from_epoch_seconds(F.col("received_s"))
    utc_offset = times.seconds_between(received_utc, F.col("kitchen_received")).alias(
        "utc_offset_seconds"
    )
    orders = read_accepted(spark, data_dir, rules)
    return orders.select(
        "order_ref", received_utc.alias("received_utc"), "kitchen_received", utc_offset
    )


def local_wall_clock(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each accepted order's business date and timezone-naive local kitchen times."""
    orders = read_accepted(spark, data_dir, rules)
    return orders.select(
        "order_ref", "business_date", "kitchen_received", "kitchen_done"
    )


def period_minutes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each accepted order's duration in whole seconds and in minutes as reported."""
    period_seconds = (F.col("done_s") - F.col("received_s")).alias("period_seconds")
    return read_accepted(spark, data_dir, rules).select(
        "order_ref", period_seconds, "period_minutes"
    )


def order_table(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the timings of all accepted orders without writing them to storage."""
    return read_accepted(spark, data_dir, rules).select(*TIMING_COLUMNS)


def valid_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the accepted orders with a non-null duration, including zero and negative durations."""
    return timings.timed(order_table(spark, data_dir, rules=rules))


def invalid_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the accepted orders with a missing kitchen time."""
    return timings.untimed(order_table(spark, data_dir, rules=rules))


def keyed_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the accepted orders that have a branch code and name and are therefore included in the summary."""
    return summary.filter_identified_branches(
        read_accepted(spark, data_dir, rules)
    ).select(*TIMING_COLUMNS)


def reportable_dates(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the reportable business dates: those with at least one valid order."""
    return summary.get_reportable_dates(read_accepted(spark, data_dir, rules))


def branch_total_count(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count accepted orders per branch."""
    return aggregate_branch_metric(
        read_accepted(spark, data_dir, rules), measures.order_count(), "total_orders"
    )


def branch_valid_count(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count valid orders per branch, omitting branches with none."""
    return aggregate_branch_metric(
        valid_orders(spark, data_dir, rules=rules),
        measures.order_count(),
        "valid_orders",
    )


def branch_invalid_count(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count invalid orders per branch, omitting branches with none."""
    orders = invalid_orders(spark, data_dir, rules=rules)
    return aggregate_branch_metric(orders, measures.order_count(), "invalid_orders")


def branch_delayed_count(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count delayed orders per branch, omitting branches with none."""
    orders = read_accepted(spark, data_dir, rules).filter("is_delayed")
    return aggregate_branch_metric(orders, measures.order_count(), "delayed_orders")


def branch_mean_duration(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean reported duration in minutes per branch, omitting branches with no valid orders."""
    orders = timings.timed(read_accepted(spark, data_dir, rules))
    return aggregate_branch_metric(
        orders, measures.average_duration(), "average_duration_orders"
    )


def join_invalid_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join invalid counts to the branch totals on branch code only; unmatched codes get 0."""
    return join_metrics_by_code(read_accepted(spark, data_dir, rules), "invalid_orders")


def join_delayed_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join delayed counts to the branch totals on branch code only; unmatched codes get 0."""
    return join_metrics_by_code(read_accepted(spark, data_dir, rules), "delayed_orders")


def join_mean_duration(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join mean durations to the branch totals on branch code only; unmatched codes get null."""
    return join_metrics_by_code(
        read_accepted(spark, data_dir, rules), "average_duration_orders"
    )


def zero_filled_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count invalid and delayed orders per branch, filling missing counts with 0."""
    category = F.when(F.col("period_minutes").isNull(), "invalid_orders").when(
        F.col("is_delayed"), "delayed_orders"
    )
    orders = summary.filter_identified_branches(
        read_accepted(spark, data_dir, rules)
    ).withColumn("kind", category)
    count_columns = ["invalid_orders", "delayed_orders"]
    counts = orders.groupBy(*BRANCH_COLUMNS).pivot("kind", count_columns).count()
    return counts.withColumns(
        {name: measures.null_to_zero(name) for name in count_columns}
    )


def derived_valid_count(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each branch's total into invalid and valid order counts."""
    metrics = full_summary(read_accepted(spark, data_dir, rules))
    return metrics.select(
        *BRANCH_COLUMNS, "total_orders", "invalid_orders", "valid_orders"
    )


def delayed_percentage(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each branch's delayed percentage with the underlying valid and delayed counts."""
    metrics = full_summary(read_accepted(spark, data_dir, rules))
    return metrics.select(
        *BRANCH_COLUMNS, "valid_orders", "delayed_orders", "pct_delayed"
    )


def round_half_even(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each branch's delayed percentage and mean duration before and after rounding to two decimals."""
    return (
        summary.filter_identified_branches(
            timings.timed(read_accepted(spark, data_dir, rules))
        )
        .groupBy(*BRANCH_COLUMNS)
        .agg(
            (measures.delay_rate() * 100).alias("exact_pct_delayed"),
            measures.percent_delayed(
                measures.delayed_count(), measures.valid_count()
            ).alias("pct_delayed"),
            measures.mean_minutes().alias("exact_mean_minutes"),
            measures.average_duration().alias("average_duration_orders"),
        )
    )


def summary_layout(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the summary of the whole export with the columns and headings of the published sheet."""
    return summary.apply_percent_heading(
        full_summary(read_accepted(spark, data_dir, rules))
    )


def summary_sorted(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Preview every date's summary in the sort order of the published sheets, without writing any output."""
    orders = read_accepted(spark, data_dir, rules)
    dates = collect_distinct_dates(
        summary.get_reportable_dates(orders), "business_date"
    )
    daily_summaries = full_summary(
        orders.filter(build_date_filter("business_date", dates)), ["business_date"]
    )
    return daily_summaries.orderBy("business_date", *BRANCH_COLUMNS)


def report_sink_full(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every date's full report and return the resulting row counts of its three tables."""
    output_dir = resolve_output_dir(spark, output_dir, "report_sink_full")
    return backfill(
        POS_ORDERS.read(spark, data_dir), output_dir, summary.FULL_REPORT, rules
    ).manifest()


def report_sink_timed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every date's timed report and return the resulting row counts of its two tables."""
    output_dir = resolve_output_dir(spark, output_dir, "report_sink_timed")
    return backfill(
        POS_ORDERS.read(spark, data_dir), output_dir, summary.TIMED_REPORT, rules
    ).manifest()
