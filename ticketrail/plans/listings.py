"""Order-level listings for managers: sorted, filtered or joined to the branches table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import round_two_decimals
from ticketrail.operators.balance import lookup
from ticketrail.operators.ordering import sort_evenly, with_rank
from ticketrail.operators.timings import (
    TIMING_COLUMNS,
    filter_dated,
    read_accepted,
    with_timing,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import BRANCHES, POS_ORDERS


def with_list_position(orders: DataFrame) -> DataFrame:
    """Add ``list_position``, the rank within each business date by descending creation time and order number."""
    sort_key = F.struct(
        *_descending_sort_keys("created_s"), *_descending_sort_keys("order_ref")
    )
    return with_rank(filter_dated(orders), "business_date", sort_key, "list_position")


def orders_newest_first(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each date's orders newest first, matching the sort order of the detail sheets."""
    orders = read_accepted(spark, data_dir, rules)
    projected = orders.select(
        "business_date", "order_ref", "created_s", "branch_id", "period_minutes"
    )
    created_at = times.from_epoch_seconds(F.col("created_s")).alias("created_at")
    return sort_evenly(
        with_list_position(projected), "business_date", "list_position"
    ).select(
        "business_date",
        "list_position",
        "order_ref",
        created_at,
        "branch_id",
        "period_minutes",
    )


def delayed_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List orders that exceeded the delay threshold, with the excess in minutes, for follow-up."""
    minutes_over = round_two_decimals(
        F.col("period_minutes") - rules.threshold_minutes
    ).alias("minutes_over")
    return (
        read_accepted(spark, data_dir, rules)
        .filter("is_delayed")
        .select(*TIMING_COLUMNS, minutes_over)
    )


def join_branches(export: DataFrame, branches: DataFrame) -> DataFrame:
    """Join export rows to the current branch code and name; ``link`` records how the embedded branch compares."""
    current_branches = branches.select(
        "branch_key", F.struct("reference", "name_localized").alias("current")
    )
    match_status = (
        F.when(F.col("branch_key").isNull(), "no_key")
        .when(F.col("current").isNull(), "unknown_key")
        .when(F.col("branch").isNull(), "filled")
        .when(F.col("branch") == F.col("current"), "same")
        .otherwise("differs")
    )
    return lookup(
        export.select("reference", "branch_key", "branch"),
        current_branches,
        ["branch_key"],
    ).select(
        F.col("reference").alias("order_ref"),
        "branch_key",
        F.col("current.reference").alias("branch_code"),
        F.col("current.name_localized").alias("branch_name"),
        match_status.alias("link"),
    )


def attach_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order with its current branch record and flag stale embedded branch data."""
    return join_branches(
        POS_ORDERS.read(spark, data_dir), BRANCHES.read(spark, data_dir)
    )


def convert_to_branch_time(
    orders: DataFrame, branches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert kitchen times to each branch's ``time_zone``, using ``rules.zone`` if it is missing or invalid."""
    is_valid_zone = F.array_contains(
        _get_iana_time_zones(orders.sparkSession), F.col("time_zone")
    )
    zone_overrides = branches.filter((F.col("time_zone") != rules.zone) & is_valid_zone)
    orders_with_zone = lookup(
        orders, zone_overrides.select("branch_key", "time_zone"), ["branch_key"]
    )
    return with_timing(
        orders_with_zone.fillna(rules.zone, "time_zone"), rules, F.col("time_zone")
    )


def branch_local_timings(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return kitchen times in each branch's time zone, with durations unaffected by daylight saving."""
    orders = read_accepted(spark, data_dir, rules).select(
        "order_ref", "branch_key", "received_s", "done_s"
    )
    return convert_to_branch_time(orders, BRANCHES.read(spark, data_dir), rules).select(
        "order_ref",
        "branch_key",
        "time_zone",
        "kitchen_received",
        "kitchen_done",
        "period_minutes",
    )


def _get_iana_time_zones(spark: SparkSession) -> Column:
    """Return an array of the IANA ``Area/Location`` IDs the JVM supports. An unsupported zone would fail the task."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    region_ids = (
        zone_id
        for zone_id in zone_ids
        if "/" in zone_id and not zone_id.startswith("SystemV/")
    )
    return F.split(F.lit(" ".join(region_ids)), " ")


def _descending_sort_keys(col_name: str) -> list[Column]:
    """Return keys that, sorted ascending, put an integer column in descending order with nulls last."""
    return [
        F.col(col_name).isNull().alias(f"no_{col_name}"),
        F.bitwise_not(col_name).alias(col_name),
    ]
