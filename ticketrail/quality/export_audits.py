"""Audits of the typed export: invalid fields, missing orders, late-arriving data and missing kitchen timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import order_count, valid_count
from ticketrail.operators.timings import (
    filter_known_branch,
    filter_dated,
    parse_export,
    read_accepted,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import BRANCHES, POS_ORDERS

WAIT_HOURS = (0, 3, 6, 12, 24, 48, 96, 168)
WORDS_PER_BLOCK = 1024


def field_rules() -> dict[str, Column]:
    """Map each validation rule name to its failure condition on a parsed export row."""
    price = F.col("exc_vat_price")
    is_label_missing = F.col("branch_id").isNull() | F.col("branch_name").isNull()
    received_at = F.col("kitchen_received_at")
    done_at = F.col("kitchen_done_at")
    return {
        "null_reference": F.col("order_ref").isNull(),
        "null_branch": ~F.col("has_branch"),
        "null_branch_label": F.col("has_branch") & is_label_missing,
        "bad_date": F.col("business_date").isNull(),
        # Spark sorts NaN above infinity, so the last comparison covers both.
        "bad_price": price.isNull() | (price < 0) | (price >= float("inf")),
        "missing_time": times.is_missing(received_at) | times.is_missing(done_at),
        "unreadable_time": F.col("has_unreadable_time"),
        "negative_duration": F.col("done_s") < F.col("received_s"),
    }


def count_rule_failures(export: DataFrame, branches: DataFrame) -> DataFrame:
    """Count failures per load date for each rule in ``field_rules`` and ``unknown_branch``, including zero counts.

    Rows are pre-aggregated by branch key, so the branch table is joined to counts rather than individual orders.
    """
    rules = field_rules()
    branch_counts = (
        parse_export(export)
        .groupBy("load_date", "branch_key")
        .agg(
            order_count().alias("rows"),
            *(F.count_if(condition).alias(name) for name, condition in rules.items()),
        )
    )
    known_branches = branches.select("branch_key", F.lit(True).alias("is_listed"))
    is_unknown = F.col("branch_key").isNotNull() & F.col("is_listed").isNull()
    daily_counts = (
        branch_counts.join(known_branches, "branch_key", "left")
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(F.when(is_unknown, F.col("rows")).otherwise(0)).alias(
                "unknown_branch"
            ),
            *(F.sum(name).alias(name) for name in rules),
        )
    )
    failures = daily_counts.unpivot(
        ["load_date", "total_rows"], None, "rule_name", "failing_rows"
    )
    failure_rate = (F.col("failing_rows") / F.col("total_rows")).alias("failing_share")
    return failures.select(
        "load_date", "rule_name", "failing_rows", "total_rows", failure_rate
    )


def order_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily load against the rules the report depends on, and count the failures."""
    return count_rule_failures(
        POS_ORDERS.read(spark, data_dir), BRANCHES.read(spark, data_dir)
    )


def find_missing_number_ranges(export: DataFrame) -> DataFrame:
    """Return one row per gap between existing order numbers in each account's sequence.

    Order numbers are packed into 64-bit bitmap words for the shuffle. Gaps are then detected within and
    between blocks of consecutive numbers, so a large account is distributed across many tasks.
    """
    bitmap_words = (
        export.filter(F.col("reference").isNotNull())
        .groupBy("account_id", F.shiftright("reference", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(reference & 63)))").alias("bits"))
        .withColumn("block", times.floor_to(F.col("word"), WORDS_PER_BLOCK))
        .repartition("account_id", "block")
    )
    order_numbers = (
        bitmap_words.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit("bits", "bit") == 1)
        .select(
            "account_id",
            "block",
            (F.col("word") * 64 + F.col("bit")).alias("reference"),
        )
    )
    next_number = F.lead("reference").over(
        Window.partitionBy("account_id", "block").orderBy("reference")
    )
    within_block_pairs = order_numbers.withColumn("next", next_number)
    next_block_start = F.lead(F.min("reference")).over(
        Window.partitionBy("account_id").orderBy("block")
    )
    cross_block_pairs = order_numbers.groupBy("account_id", "block").agg(
        F.max("reference").alias("reference"), next_block_start.alias("next")
    )
    gap_start = F.col("reference") + 1
    gap_end = F.col("next") - 1
    gaps = within_block_pairs.unionByName(cross_block_pairs).filter(
        gap_end > F.col("reference")
    )
    return gaps.select(
        "account_id",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_orders"),
    )


def reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order number ranges missing from the export, which suggest lost pages or offline POS terminals."""
    return find_missing_number_ranges(POS_ORDERS.read(spark, data_dir))


def compute_completeness_curve(
    orders: DataFrame,
    wait_hours: Sequence[int] = WAIT_HOURS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the share of each date's orders loaded by each ``wait_hours`` offset from end of day (local midnight)."""
    local_midnight = times.to_epoch_seconds(
        times.midnight_after(F.col("business_date"))
    )
    day_end_micros = F.unix_micros(
        F.to_utc_timestamp(F.timestamp_seconds(local_midnight), rules.zone)
    )
    load_delays = filter_dated(orders).withColumn(
        "waited", times.to_epoch_micros(F.col("loaded_at")) - day_end_micros
    )
    curve_points = [
        F.struct(
            F.lit(hours).alias("wait_hours"),
            F.count_if(
                F.col("waited") <= hours * times.HOUR * times.MICROS_PER_SECOND
            ).alias("loaded_orders"),
        )
        for hours in wait_hours
    ]
    return (
        load_delays.groupBy("business_date")
        .agg(F.array(curve_points).alias("points"), order_count().alias("total_orders"))
        .select("business_date", F.inline("points"), "total_orders")
        .withColumn("loaded_share", F.col("loaded_orders") / F.col("total_orders"))
    )


def report_completeness_curve(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure data completeness per business date after each wait time, to help schedule the report."""
    return compute_completeness_curve(
        read_accepted(spark, data_dir, rules), rules=rules
    )


def count_untimed_causes(orders: DataFrame) -> DataFrame:
    """Count untimed orders by branch and cause, with their share of the branch's accepted orders."""
    is_received_missing = F.col("received_s").isNull()
    is_done_missing = F.col("done_s").isNull()
    cause = (
        F.when(~F.col("has_kitchen_data"), "no_kitchen_data")
        .when(is_received_missing & is_done_missing, "no_times")
        .when(is_received_missing, "no_received")
        .when(is_done_missing, "no_done")
    )
    share = order_count() / F.sum(order_count()).over(Window.partitionBy("branch_code"))
    return (
        filter_known_branch(orders)
        .groupBy("branch_code", cause.alias("cause"))
        .agg(order_count().alias("invalid_orders"), share.alias("share_of_orders"))
        .dropna(subset="cause")
    )


def invalid_order_causes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each branch's untimed orders by which kitchen data is missing."""
    return count_untimed_causes(read_accepted(spark, data_dir, rules))


def find_timing_outages(orders: DataFrame) -> DataFrame:
    """Find ranges of consecutive calendar days on which a branch had orders but none had a duration."""
    outage_days = (
        filter_dated(filter_known_branch(orders))
        .groupBy("branch_code", "business_date")
        .agg(order_count().alias("orders"), valid_count().alias("timed_orders"))
        .filter(F.col("timed_orders") == 0)
    )
    day_rank = F.row_number().over(
        Window.partitionBy("branch_code").orderBy("business_date")
    )
    return (
        outage_days.withColumn("stretch", F.unix_date("business_date") - day_rank)
        .groupBy("branch_code", "stretch")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count(F.lit(1)).alias("dark_days"),
            F.sum("orders").alias("untimed_orders"),
        )
        .drop("stretch")
    )


def kitchen_screen_outages(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find date ranges in which a branch had no timed orders, which the report shows as 0 percent delayed."""
    return find_timing_outages(read_accepted(spark, data_dir, rules))
