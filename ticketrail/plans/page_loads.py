"""Load orders from logged API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.pages import (
    FETCH_SORT_COLUMNS,
    POSITION_COLUMNS,
    FetchResult,
    group_by_run,
    is_page_kept,
    read_fetch_result,
    read_pages,
)
from ticketrail.operators.timings import (
    TIMING_COLUMNS,
    TIMING_SCHEMA,
    filter_accepted,
    filter_rejected,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.tables import DatePartitionedTable
from ticketrail.storage.workspace import run_in_parallel, resolve_output_dir

_POSITION_SCHEMA = (
    "run_date DATE, account_id BIGINT, run_id BIGINT, page INT, order_index INT"
)
QUARANTINE_SCHEMA = (
    f"{_POSITION_SCHEMA}, order_ref BIGINT, reject_reason STRING, order_json STRING"
)
FETCHED_ORDER_SCHEMA = f"{_POSITION_SCHEMA}, started_at TIMESTAMP_NTZ, {TIMING_SCHEMA}"


def paged_order_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every page requested by each fetch run."""
    last_page = F.when(is_page_kept(), F.col("last_page").try_cast("int")).alias(
        "last_page"
    )
    orders_seen = F.when(is_page_kept(), F.col("orders_seen")).alias("orders_seen")
    pages = read_pages(spark, data_dir)
    return pages.select(
        "run_id", "page", "outcome", "attempt", "status_code", last_page, orders_seen
    )


def quarantine_orders(
    orders: DataFrame, runs: DataFrame, output_dir: str
) -> DatePartitionedTable:
    """Quarantine rejected orders with their ``order_json``, overwriting existing rows for the given runs."""
    table = DatePartitionedTable(
        runs.sparkSession,
        f"{output_dir}/rejected_orders",
        QUARANTINE_SCHEMA,
        "run_date",
    )
    table.replace(filter_rejected(orders), _run_scope(runs))
    return table


def page_order_timings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract timings for the accepted orders on retained pages, and quarantine the rejected ones."""
    fetch_result = read_fetch_result(
        spark, data_dir, rules, [*TIMING_COLUMNS, "order_json"]
    )
    orders = fetch_result.kept_orders()
    quarantine_orders(
        orders,
        fetch_result.runs,
        resolve_output_dir(spark, output_dir, "page_order_timings"),
    )
    return filter_accepted(orders).select(*POSITION_COLUMNS, *TIMING_COLUMNS)


def rejected_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine fetched orders that fail validation, and list each with the first rule it violates."""
    fetch_result = read_fetch_result(
        spark, data_dir, rules, ["order_ref", "order_json"]
    )
    table = quarantine_orders(
        fetch_result.kept_orders(),
        fetch_result.runs,
        resolve_output_dir(spark, output_dir, "rejected_orders"),
    )
    return table.read().select(*POSITION_COLUMNS, "order_ref", "reject_reason")


def merge_fetched_orders(fetch_result: FetchResult, output_dir: str) -> DataFrame:
    """Upsert the accepted orders from a fetch result into ``fetched_orders`` and return that table.

    Each row stores its fetch time, so merges are idempotent and runs can be merged in any order. Orders
    with a null ``order_ref`` have no merge key and are written to ``unnumbered_orders``.
    """
    spark = fetch_result.runs.sparkSession
    orders_table = DatePartitionedTable(
        spark, f"{output_dir}/fetched_orders", FETCHED_ORDER_SCHEMA, "run_date"
    )
    null_key_table = DatePartitionedTable(
        spark, f"{output_dir}/unnumbered_orders", FETCHED_ORDER_SCHEMA, "run_date"
    )
    orders = filter_accepted(fetch_result.kept_orders())
    has_order_ref = F.col("order_ref").isNotNull()
    run_in_parallel(
        spark,
        [
            lambda: orders_table.merge(
                orders.filter(has_order_ref), "order_ref", FETCH_SORT_COLUMNS
            ),
            lambda: null_key_table.replace(
                orders.filter(~has_order_ref), _run_scope(fetch_result.runs)
            ),
        ],
    )
    return orders_table.read()


def merge_partial_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge all fetch runs, complete or partial, into one deduplicated orders table."""
    output_dir = resolve_output_dir(spark, output_dir, "merge_partial_runs")
    merged = merge_fetched_orders(read_fetch_result(spark, data_dir, rules), output_dir)
    return merged.select("run_id", *TIMING_COLUMNS)


def compute_next_cursors(fetch_result: FetchResult) -> DataFrame:
    """Return the highest order number from complete runs per requested account and date, with a minimum of 0.

    Pages are returned newest first, so a partial run has the highest order numbers but lacks lower ones. It
    must not advance the cursor, or the missing orders would never be fetched.
    """
    return (
        group_by_run(fetch_result.pages_with(F.max("order_ref").alias("order_ref")))
        .agg(F.when(F.every(is_page_kept()), F.max("order_ref")).alias("order_ref"))
        .groupBy("account_id", "business_date")
        .agg(F.greatest(F.max("order_ref"), F.lit(0)).alias("reference_after"))
    )


def next_fetch_cursors(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the order number high-water mark for the next incremental fetch of each account and date.

    Pass the result to ``fetch_days``. It lands incremental runs in the ``top_ups`` subdirectory so they are not
    mistaken for full-day runs. Run ``merge_partial_runs`` on that directory as well to add their orders.
    """
    return compute_next_cursors(
        read_fetch_result(spark, data_dir, rules, ["order_ref"])
    )


def _run_scope(runs: DataFrame) -> DataFrame:
    return runs.select(F.col("business_date").alias("run_date"), "run_id")
