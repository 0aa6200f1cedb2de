"""SCD Type 2 histories of branch names and order statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.operators.ordering import cumulative_frame
from ticketrail.operators.summary import filter_identified_branches
from ticketrail.operators.timings import filter_dated, flatten_export
from ticketrail.operators.versions import CHANGE_SORT_COLUMNS, flatten_changes
from ticketrail.sources.tables import ORDER_CHANGES, POS_ORDERS
from ticketrail.storage.tables import write_table
from ticketrail.storage.workspace import resolve_output_dir


def build_name_history(export: DataFrame) -> DataFrame:
    """Return one row per branch code and date range over which its name was unchanged.

    Each day uses the most frequent name on its orders, so an occasional misspelling does not create a new version.
    """
    name_counts = (
        filter_identified_branches(flatten_export(export))
        .groupBy("branch_code", "business_date", "branch_name")
        .count()
        .withColumn("business_date", times.parse_date(F.col("business_date")))
    )
    most_frequent_name = F.min_by(
        "branch_name", F.struct(-F.col("count"), "branch_name")
    )
    daily_names = (
        filter_dated(name_counts)
        .groupBy("branch_code", "business_date")
        .agg(most_frequent_name.alias("branch_name"))
    )

    date_window = Window.partitionBy("branch_code").orderBy("business_date")
    version_window = Window.partitionBy("branch_code").orderBy("version_no")
    return (
        daily_names.withColumn(
            "version_no", _run_number("branch_name", date_window).cast("int")
        )
        .groupBy("branch_code", "version_no", "branch_name")
        .agg(
            F.min("business_date").alias("valid_from"),
            F.lead(F.min("business_date")).over(version_window).alias("valid_to"),
            F.count(F.lit(1)).alias("observed_days"),
        )
    )


def branch_name_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each branch's name history so that renamed branches can be tracked across reports."""
    output_dir = resolve_output_dir(spark, output_dir, "branch_name_history")
    return write_table(
        build_name_history(POS_ORDERS.read(spark, data_dir)),
        f"{output_dir}/branch_names",
    )


def build_status_history(changes: DataFrame) -> DataFrame:
    """Return one row per order and status interval, merging consecutive changes with the same state.

    An order stuck in a retry loop can heavily skew the feed, so changes are numbered within hourly buckets,
    and the per-order window sorts only one summary row per hour.
    """
    status = F.coalesce(F.col("status").cast("string"), F.lit("unknown"))
    state = (
        F.when(F.col("is_deleted"), "deleted").otherwise(status).alias("order_state")
    )
    hour = times.floor_to(
        times.to_epoch_seconds(F.col("changed_at")), times.HOUR
    ).alias("hour")
    events = flatten_changes(changes).select(
        "reference", hour, *CHANGE_SORT_COLUMNS, state
    )
    # Filter explicitly: Spark would infer this on only one side of the join below, preventing shuffle reuse.
    events = events.filter(F.col("hour").isNotNull()).distinct()

    within_hour_window = Window.partitionBy("reference", "hour").orderBy(
        *CHANGE_SORT_COLUMNS
    )
    events = events.withColumns(
        {
            "run_no": _run_number("order_state", within_hour_window),
            "next_at": F.lead("changed_at").over(within_hour_window),
        }
    )
    intervals = (
        events.join(
            _compute_hourly_offsets(events).hint("merge"), ["reference", "hour"]
        )
        .withColumn("spell_no", (F.col("earlier_spells") + F.col("run_no")).cast("int"))
        .withColumn("next_at", F.coalesce("next_at", "next_hour_at"))
        .groupBy("reference", "spell_no", "order_state")
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.when(F.every(F.col("next_at").isNotNull()), F.max("next_at")).alias(
                "valid_to"
            ),
            F.count(F.lit(1)).alias("change_count"),
        )
    )
    duration = times.seconds_between(F.col("valid_from"), F.col("valid_to")).alias(
        "spell_seconds"
    )
    return intervals.select(*intervals.columns[:-1], duration, "change_count")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change feed into intervals showing how long each order stayed in each status."""
    return build_status_history(ORDER_CHANGES.read(spark, data_dir))


def _run_number(column_name: str, window: WindowSpec) -> Column:
    """Number each run of consecutive equal values, starting at 1."""
    is_run_start = ~F.col(column_name).eqNullSafe(F.lag(column_name).over(window))
    return F.count_if(is_run_start).over(cumulative_frame(window))


def _compute_hourly_offsets(events: DataFrame) -> DataFrame:
    """Return, per order and hour, the count of intervals before its first run and the next change time after the hour."""
    hourly_summary = events.groupBy("reference", "hour").agg(
        F.max("run_no").alias("runs"),
        F.min("changed_at").alias("first_at"),
        F.min_by("order_state", "run_no").alias("first_state"),
        F.max_by("order_state", "run_no").alias("last_state"),
    )
    hour_window = Window.partitionBy("reference").orderBy("hour")
    is_continuation = (
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(hour_window))
        .cast("int")
    )
    intervals_started = F.sum(F.col("runs") - is_continuation).over(
        cumulative_frame(hour_window)
    )
    return hourly_summary.select(
        "reference",
        "hour",
        (intervals_started - F.col("runs")).alias("earlier_spells"),
        F.lead("first_at").over(hour_window).alias("next_hour_at"),
    )
