"""Audits of API fetch runs: order counts, duplicates, completeness and request metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import order_count, null_to_zero
from ticketrail.operators.balance import lookup
from ticketrail.operators.intervals import sweep_spans
from ticketrail.operators.ordering import with_running_totals
from ticketrail.operators.pages import (
    FetchResult,
    group_by_run,
    is_page_kept,
    filter_kept_pages,
    filter_dropped_pages,
    read_fetched_orders,
    read_fetch_result,
    read_pages,
    with_page_block,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.api_client import (
    HTTP_OK,
    RETRY_POLICY,
    HTTP_RATE_LIMITED,
    FetchPolicy,
)
from ticketrail.sources.tables import API_RESPONSES, FETCH_RUNS
from ticketrail.storage.workspace import checkpoint

HTTP_GATEWAY_TIMEOUT = 504
COUNTED_COLUMNS = ("period_minutes", "branch_id", "branch_name")
PAGE_COUNTS = (
    "kept_pages",
    "seen_orders",
    "accepted_orders",
    "valid_orders",
    "invalid_orders",
    "unkeyed_orders",
)


def count_page_orders(fetch_result: FetchResult) -> DataFrame:
    """Compute ``PAGE_COUNTS`` for each visited page of a fetch result that includes ``COUNTED_COLUMNS``.

    All counts are 0 for dropped pages.
    """
    is_label_missing = F.col("branch_id").isNull() | F.col("branch_name").isNull()
    pages = fetch_result.pages_with(
        order_count().alias("accepted_orders"),
        F.count("period_minutes").alias("valid_orders"),
        F.count_if(F.col("period_minutes").isNull()).alias("invalid_orders"),
        F.count_if(is_label_missing).alias("unkeyed_orders"),
    )
    pages = pages.withColumns(
        {"kept_pages": F.lit(1), "seen_orders": F.col("orders_seen")}
    )
    return pages.withColumns(
        {
            name: null_to_zero(F.when(is_page_kept(), F.col(name)))
            for name in PAGE_COUNTS
        }
    )


def aggregate_run_totals(page_counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_page_orders`` per run, and add ``first_problem`` and ``announced_pages``."""
    return group_by_run(page_counts).agg(
        *(F.sum(name).alias(name) for name in PAGE_COUNTS),
        F.min_by("outcome", F.when(~is_page_kept(), F.col("page"))).alias(
            "first_problem"
        ),
        F.max(F.when(is_page_kept(), F.col("last_page"))).alias("announced_pages"),
    )


def run_totals(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each fetch run's pages and orders, and classify whether it has enough data for a report."""
    verdict = (
        F.when(F.col("accepted_orders") == 0, "no_orders")
        .when(F.col("valid_orders") == 0, "no_valid_orders")
        .otherwise("report")
    )
    totals = aggregate_run_totals(
        count_page_orders(read_fetch_result(spark, data_dir, rules, COUNTED_COLUMNS))
    )
    return totals.select(
        "run_id", "account_id", "business_date", *PAGE_COUNTS, verdict.alias("verdict")
    )


def page_audit(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the orders seen, accepted and rejected on each kept page, with a cumulative accepted count per run."""
    page_counts = filter_kept_pages(
        count_page_orders(read_fetch_result(spark, data_dir, rules, COUNTED_COLUMNS))
    )
    rejected_count = (F.col("seen_orders") - F.col("accepted_orders")).alias(
        "rejected_orders"
    )
    pages = checkpoint(
        page_counts.select(
            "run_id", "page", "seen_orders", "accepted_orders", rejected_count
        )
    )
    running_totals = with_running_totals(
        with_page_block(pages),
        ["run_id"],
        ["page"],
        running_accepted=F.col("accepted_orders"),
    )
    return running_totals.drop("block")


def page_overlap_duplicates(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate orders within a run, caused by new orders shifting page boundaries during pagination."""
    return (
        read_fetched_orders(spark, data_dir, rules, ["order_ref"])
        .groupBy("run_id", "order_ref")
        .agg(
            F.count("order_ref").alias("copies"),
            F.count_distinct("page").alias("distinct_pages"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter(F.col("copies") > 1)
    )


def find_incomplete_fetches(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Find account and date pairs with no complete run, along with the latest run's first dropped page."""
    first_problem = F.min(F.struct("page", "outcome")).alias("problem")
    run_problems = filter_dropped_pages(pages).groupBy("run_id").agg(first_problem)
    attempted_fetches = (
        runs.join(run_problems, "run_id", "left")
        .groupBy("account_id", "business_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.bool_or(F.col("problem").isNull()).alias("is_complete"),
            F.max(F.struct("started_at", "run_id", "problem")).alias("latest"),
        )
    )
    business_dates = runs.agg(F.collect_set("business_date")).scalar()
    accounts = (
        runs.select("account_id").distinct().withColumn("calendar", business_dates)
    )
    expected_fetches = accounts.select(
        "account_id", F.explode("calendar").alias("business_date")
    )
    return (
        expected_fetches.join(
            attempted_fetches, ["account_id", "business_date"], "left"
        )
        .filter(~F.col("is_complete").eqNullSafe(True))
        .select(
            "account_id",
            "business_date",
            null_to_zero("runs").alias("runs"),
            F.col("latest.run_id").alias("last_run_id"),
            F.coalesce("latest.problem.page", F.lit(1)).alias("resume_page"),
            F.coalesce("latest.problem.outcome", F.lit("never_run")).alias("reason"),
        )
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account and date that must be fetched again, and the page to resume from."""
    return find_incomplete_fetches(
        FETCH_RUNS.read(spark, data_dir), read_pages(spark, data_dir)
    )


def find_partial_reports(totals: DataFrame) -> DataFrame:
    """Find runs in the output of ``aggregate_run_totals`` whose report is published despite a missing page."""
    run_columns = (
        "run_id",
        "first_problem",
        "kept_pages",
        "announced_pages",
        "accepted_orders",
    )
    return (
        totals.filter(F.col("valid_orders") > 0)
        .groupBy("account_id", "business_date")
        .agg(
            F.max(F.struct("started_at", *run_columns)).alias("published"),
            F.max("accepted_orders").alias("most_orders_of_a_run"),
        )
        .select("account_id", "business_date", "published.*", "most_orders_of_a_run")
        .dropna(subset="first_problem")
        .drop("started_at")
    )


def partial_reports(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the daily reports built from an incomplete fetch, and whether another run had more orders."""
    return find_partial_reports(
        aggregate_run_totals(
            count_page_orders(
                read_fetch_result(spark, data_dir, rules, COUNTED_COLUMNS)
            )
        )
    )


def profile_requests(
    runs: DataFrame, responses: DataFrame, policy: FetchPolicy = RETRY_POLICY
) -> DataFrame:
    """Aggregate request outcomes, backoff time and peak requests per minute by account and UTC day."""
    group_columns = ["account_id", "request_date"]
    requests = responses.select("run_id", "attempt", "status_code", "answered_at")
    requests = lookup(
        requests, runs.select("run_id", "account_id"), ["run_id"], "inner"
    )

    status = F.col("status_code")
    backoff = F.lit(0)
    for attempt in range(1, policy.attempts + 1):
        is_rate_limited = (status == HTTP_RATE_LIMITED) & (F.col("attempt") == attempt)
        backoff = F.when(is_rate_limited, policy.backoff_seconds(attempt)).otherwise(
            backoff
        )
    status_codes = {
        "succeeded": HTTP_OK,
        "rate_limited": HTTP_RATE_LIMITED,
        "timed_out": HTTP_GATEWAY_TIMEOUT,
    }
    metrics = {name: status.eqNullSafe(code) for name, code in status_codes.items()}
    metrics |= {
        "other_errors": status.isNull() | ~status.isin(*status_codes.values()),
        "backoff_seconds": backoff,
    }

    # Model each request as a one-minute interval: the maximum overlap is the peak count in any sliding minute.
    minute_micros = times.MINUTE * times.MICROS_PER_SECOND
    start_micros = times.to_epoch_micros(F.col("answered_at"))
    intervals = requests.withColumns(
        {
            "request_date": F.col("answered_at").cast("date"),
            "start": start_micros,
            "end": start_micros + minute_micros,
        }
        | {name: metric.cast("long") for name, metric in metrics.items()}
    )
    return (
        sweep_spans(intervals, group_columns, minute_micros, at_start=list(metrics))
        .groupBy(group_columns)
        .agg(
            F.sum("started").alias("requests"),
            *(F.sum(name).alias(name) for name in metrics),
            F.max("open").alias("peak_requests"),
        )
    )


def rate_limit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throttling, errors, backoff and peak request rate per account and day, to tune request pacing."""
    return profile_requests(
        FETCH_RUNS.read(spark, data_dir), API_RESPONSES.read(spark, data_dir)
    )
