"""Validate and flatten the typed order export, and derive order timings.

An order is *rejected* if it has no branch or an unparseable kitchen timestamp, and *accepted* otherwise. An
accepted order is *valid*, or timed, if it has both kitchen timestamps, and *delayed* if its duration exceeds
the threshold. Nothing is dropped silently: duplicates and zero or negative durations are all retained.

Besides ``TIMING_COLUMNS``, the DataFrames include columns for analyses, such as ``centiminutes``, ``is_delayed``
and the UTC instants ``created_s``, ``received_s`` and ``done_s``. Spark prunes any unused columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import delayed_count, to_centiminutes, valid_count
from ticketrail.operators.parsing import with_columns_once
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import POS_ORDERS

TIMING_SCHEMA = (
    "order_ref BIGINT, branch_id STRING, branch_name STRING, exc_vat_price DOUBLE, business_date DATE, "
    "kitchen_received TIMESTAMP_NTZ, kitchen_done TIMESTAMP_NTZ, period_minutes DOUBLE"
)
TIMING_COLUMNS = tuple(field.split()[0] for field in TIMING_SCHEMA.split(", "))
MAX_COOKING_MINUTES = 60


def filter_export(
    export: DataFrame,
    *,
    status: int | None = None,
    business_date: date | None = None,
    reference_after: int | None = None,
    loaded_from: date | None = None,
) -> DataFrame:
    """Filter the raw export by the given conditions. All predicates are pushed down to the Parquet scan."""
    if status is not None:
        export = export.filter(F.col("status") == status)
    if business_date is not None:
        export = export.filter(F.col("business_date") == business_date.isoformat())
    if reference_after is not None:
        export = export.filter(F.col("reference") > reference_after)
    if loaded_from is not None:
        export = export.filter(
            F.col("loaded_at") >= F.lit(loaded_from.isoformat()).cast("timestamp_ntz")
        )
    return export


def with_raw_kitchen_times(df: DataFrame) -> DataFrame:
    """Replace ``meta`` with its two raw kitchen timestamps, which are null if a parent struct is null."""
    return df.select(
        "*", "meta.pos.*", F.col("meta.pos").isNotNull().alias("has_kitchen_data")
    ).drop("meta")


def with_kitchen_instants(df: DataFrame) -> DataFrame:
    """Parse the raw kitchen timestamps into ``received_s`` and ``done_s``, and flag ``has_unreadable_time``."""
    received_col = "kitchen_received_at"
    done_col = "kitchen_done_at"
    parsed = with_columns_once(
        df,
        received_s=times.parse_seconds(received_col),
        done_s=times.parse_seconds(done_col),
    )
    is_received_malformed = F.col("received_s").isNull() & ~times.is_missing(
        F.col(received_col)
    )
    is_done_malformed = F.col("done_s").isNull() & ~times.is_missing(F.col(done_col))
    return parsed.withColumn(
        "has_unreadable_time", is_received_malformed | is_done_malformed
    )


def with_timing(df: DataFrame, rules: Rules, zone: Column | None = None) -> DataFrame:
    """Derive local kitchen timestamps and the duration from ``received_s`` and ``done_s``.

    The duration is elapsed time, so it stays correct across daylight saving time transitions.
    """
    time_zone = rules.zone if zone is None else zone
    centiminutes = to_centiminutes(F.col("done_s") - F.col("received_s"))
    return df.withColumns(
        {
            "kitchen_received": times.local_time(F.col("received_s"), time_zone),
            "kitchen_done": times.local_time(F.col("done_s"), time_zone),
            "centiminutes": centiminutes,
            "period_minutes": centiminutes / 100,
            "is_delayed": F.coalesce(
                centiminutes / 100 > rules.threshold_minutes, F.lit(False)
            ),
        }
    )


def flatten_export(export: DataFrame) -> DataFrame:
    """Flatten the export's structs and rename its fields to the report column names. Strings stay unparsed."""
    branch_cols = {
        "branch_id": F.col("branch.reference"),
        "branch_name": F.col("branch.name_localized"),
        "has_branch": F.col("branch").isNotNull(),
    }
    flattened = with_raw_kitchen_times(export).withColumns(branch_cols).drop("branch")
    return flattened.withColumnsRenamed(
        {"reference": "order_ref", "subtotal_price": "exc_vat_price"}
    )


def parse_export(export: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse every export row regardless of status, adding its timing columns and ``reject_reason``, if any."""
    orders = with_timing(with_kitchen_instants(flatten_export(export)), rules)
    created_at = times.parse_time("created_at")
    branch_error = F.when(~F.col("has_branch"), "bad_structure")
    return orders.withColumns(
        {
            "business_date_text": F.col("business_date"),
            "business_date": times.parse_date(F.col("business_date")),
            "created_at": created_at,
            "created_s": times.to_epoch_seconds(created_at),
            "load_date": F.col("loaded_at").cast("date"),
            "reject_reason": branch_error.when(
                F.col("has_unreadable_time"), "bad_timestamp"
            ),
        }
    )


def classify_export(export: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter the export to ``rules.status`` and classify each order as accepted or rejected."""
    return parse_export(filter_export(export, status=rules.status), rules)


def filter_accepted(orders: DataFrame) -> DataFrame:
    """Return the orders with no ``reject_reason``, which are the ones included in reports."""
    return orders.filter(F.col("reject_reason").isNull())


def filter_rejected(orders: DataFrame) -> DataFrame:
    """Return the orders with a ``reject_reason``."""
    return orders.filter(F.col("reject_reason").isNotNull())


def timed(orders: DataFrame) -> DataFrame:
    """Return the orders with a duration, including zero or negative durations."""
    return orders.filter(F.col("period_minutes").isNotNull())


def untimed(orders: DataFrame) -> DataFrame:
    """Return the orders that are missing a kitchen timestamp."""
    return orders.filter(F.col("period_minutes").isNull())


def filter_dated(orders: DataFrame) -> DataFrame:
    """Return the orders with a successfully parsed business date."""
    return orders.filter(F.col("business_date").isNotNull())


def filter_by_duration(orders: DataFrame, max_minutes: float) -> DataFrame:
    """Keep orders with a positive duration up to ``max_minutes``, to exclude clock errors and tickets left open."""
    return orders.filter(
        (F.col("period_minutes") > 0) & (F.col("period_minutes") <= max_minutes)
    )


def filter_plausible_durations(orders: DataFrame) -> DataFrame:
    """Return the orders whose duration is a plausible cooking time."""
    return filter_by_duration(orders, MAX_COOKING_MINUTES)


def filter_known_branch(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null ``branch_id``, copying it to ``branch_code``."""
    return orders.filter(F.col("branch_id").isNotNull()).withColumn(
        "branch_code", F.col("branch_id")
    )


def branch_days(tickets: DataFrame) -> DataFrame:
    """Aggregate timed orders to one row per branch and business date, keeping downstream windows small."""
    return (
        filter_dated(tickets)
        .groupBy("branch_code", "business_date")
        .agg(
            valid_count().alias("timed_orders"),
            delayed_count().alias("delayed_orders"),
            F.sum("centiminutes").alias("centiminutes"),
        )
    )


def read_accepted(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the accepted orders from the export in ``data_dir``."""
    return filter_accepted(classify_export(POS_ORDERS.read(spark, data_dir), rules))


def read_tickets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the export's *tickets*: timed orders with a branch code, the input to most analyses."""
    return filter_known_branch(timed(read_accepted(spark, data_dir, rules)))
