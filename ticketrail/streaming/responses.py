"""Streaming jobs over the API response log: order ingestion and fetch progress tracking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.balance import lookup, semi_join
from ticketrail.operators.json_orders import classify_json_orders
from ticketrail.operators.pages import decode_responses, explode_orders
from ticketrail.operators.timings import (
    TIMING_COLUMNS,
    TIMING_SCHEMA,
    filter_accepted,
    filter_rejected,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.api_client import HTTP_OK
from ticketrail.sources.tables import API_RESPONSES
from ticketrail.storage.tables import (
    BatchLog,
    DatePartitionedTable,
    collect_distinct_dates,
)
from ticketrail.storage.workspace import cached, run_in_parallel, resolve_output_dir
from ticketrail.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    await_queries,
    start,
)

_POSITION_SCHEMA = "response_id BIGINT, order_index INT"
QUARANTINE_SCHEMA = f"{_POSITION_SCHEMA}, reject_reason STRING, rejected_text STRING, answered_date DATE"
REQUESTS_SCHEMA = (
    "run_id BIGINT, page INT, attempt INT, last_page BIGINT, answered_date DATE"
)
PROGRESS_SCHEMA = (
    "run_id BIGINT, requests BIGINT, pages_received BIGINT, last_page INT, missing_pages BIGINT, "
    "is_complete BOOLEAN, dates ARRAY<DATE>, answered_date DATE"
)


def extract_response_orders(
    responses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract accepted and rejected orders from HTTP 200 responses, plus one ``unusable_body`` row per invalid body."""
    decoded = decode_responses(responses.filter(F.col("status_code") == HTTP_OK))
    unusable_body = F.when(F.col("orders_seen").isNull(), F.coalesce("body", F.lit("")))
    exploded = explode_orders(
        decoded.withColumn("unusable_body", unusable_body), keep_empty=True
    )
    is_unusable = F.col("unusable_body").isNotNull()
    orders = classify_json_orders(
        exploded.filter(is_unusable | F.col("order_index").isNotNull()), rules
    )
    return orders.select(
        "response_id",
        "order_index",
        *TIMING_COLUMNS,
        F.col("answered_at").cast("date").alias("answered_date"),
        F.when(is_unusable, "unusable_body")
        .otherwise(F.col("reject_reason"))
        .alias("reject_reason"),
        F.coalesce("unusable_body", "order_json").alias("rejected_text"),
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append order timings from API responses as they arrive, and quarantine invalid records."""
    output_dir = resolve_output_dir(spark, output_dir, "stream_page_ingest")
    timings = BatchLog(
        spark, f"{output_dir}/response_timings", f"{_POSITION_SCHEMA}, {TIMING_SCHEMA}"
    )
    quarantine = BatchLog(
        spark, f"{output_dir}/quarantined_responses", QUARANTINE_SCHEMA, "answered_date"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = [
            (timings, filter_accepted(batch_df)),
            (quarantine, filter_rejected(batch_df)),
        ]
        run_in_parallel(
            spark, (partial(table.append, df, batch_id) for table, df in outputs)
        )

    orders = extract_response_orders(
        API_RESPONSES.stream(spark, data_dir, pace.files_per_batch), rules
    )
    await_queries(start(orders, write_batch, output_dir, "page_ingest", pace))
    return timings.read().drop("batch_id")


def compute_run_progress(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Add counts of distinct successful pages and missing pages to the ``aggregate_requests_by_run`` totals."""
    received_pages = (
        requests.dropna(subset="last_page").select("run_id", "page").distinct()
    )
    page_counts = (
        lookup(received_pages, totals.select("run_id", "last_page"), ["run_id"])
        .groupBy("run_id")
        .agg(
            F.count("page").alias("pages_received"),
            F.count_if(F.col("page").between(1, F.col("last_page"))).alias(
                "expected_pages"
            ),
        )
    )
    missing_pages = F.greatest("last_page", F.lit(0)) - F.col("expected_pages")
    return (
        totals.join(page_counts, "run_id", "left")
        .fillna(0, "pages_received")
        .withColumns(
            {"missing_pages": missing_pages, "is_complete": missing_pages.eqNullSafe(0)}
        )
        .withColumn("last_page", F.col("last_page").try_cast("int"))
    )


def aggregate_requests_by_run(requests: DataFrame) -> DataFrame:
    """Return each run's request count, response dates, and the ``last_page`` from its highest successful page."""
    highest_page = F.max(
        F.when(F.col("last_page").isNotNull(), F.struct("page", "attempt", "last_page"))
    )
    return requests.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        highest_page["last_page"].alias("last_page"),
        F.collect_set("answered_date").alias("dates"),
        F.min("answered_date").alias("answered_date"),
    )


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Track each fetch run's pages as responses arrive, so its report can start once all pages are received.

    A run can have any number of pages, so they are stored in a narrow table rather than in a single state
    row. Each micro-batch recomputes progress only for the runs it contains.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_run_progress")
    request_log = BatchLog(
        spark, f"{output_dir}/run_requests", REQUESTS_SCHEMA, "answered_date"
    )
    progress = DatePartitionedTable(
        spark, f"{output_dir}/run_progress", PROGRESS_SCHEMA, "answered_date"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_log.append(batch_df, batch_id)
        run_ids = batch_df.select("run_id").distinct()
        existing_dates = collect_distinct_dates(
            semi_join(progress.recovered(), run_ids), F.explode("dates")
        )
        candidate_requests = request_log.read(
            existing_dates | collect_distinct_dates(batch_df, "answered_date")
        )
        affected_requests = lookup(candidate_requests, run_ids, ["run_id"], "left_semi")
        with cached(affected_requests) as requests, cached(
            aggregate_requests_by_run(requests)
        ) as totals:
            replace_scope = totals.select(
                "run_id", F.explode("dates").alias("answered_date")
            )
            progress.replace(compute_run_progress(requests, totals), replace_scope)

    requests = decode_responses(
        API_RESPONSES.stream(spark, data_dir, pace.files_per_batch)
    ).select(
        "run_id",
        "page",
        "attempt",
        F.when(F.col("data").isNotNull(), F.col("last_page")).alias("last_page"),
        F.col("answered_at").cast("date").alias("answered_date"),
    )
    await_queries(start(requests, write_batch, output_dir, "run_progress", pace))
    return progress.read().drop("dates", "answered_date")
