"""Daily job that publishes a report per account and business date from logged API responses.

Alongside the report tables, the output directory contains:

* ``rejected_orders``: quarantined orders, with their JSON and reject reason;
* ``page_problems``: visited pages that were dropped, so partial reports can be identified;
* ``published_runs``: the source run of each report, by account and date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import valid_count
from ticketrail.operators.balance import lookup
from ticketrail.operators.ordering import get_latest_rows
from ticketrail.operators.pages import (
    FetchResult,
    group_by_run,
    parse_fetch_runs,
    is_page_kept,
    filter_kept_pages,
    filter_dropped_pages,
    join_to_pages,
)
from ticketrail.operators.summary import FULL_REPORT, TIMED_REPORT, ReportSpec
from ticketrail.operators.timings import TIMING_COLUMNS, filter_accepted
from ticketrail.plans.page_loads import quarantine_orders
from ticketrail.plans.report_store import ReportStore
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.api_client import RETRY_POLICY, NO_RETRY_POLICY
from ticketrail.sources.tables import API_RESPONSES, FETCH_RUNS, require_tables
from ticketrail.storage.tables import DatePartitionedTable
from ticketrail.storage.workspace import checkpoint, run_in_parallel, resolve_output_dir

REPORT_KEY = ("account_id", "business_date")
# The API returns an account's orders newest first; the detail tables preserve that order.
FETCH_POSITION_COLUMNS = ("account_id", "page", "order_index")
PARTIAL_RUN_CHOICES = ("publish", "hold", "fail")
PAGE_PROBLEMS_SCHEMA = (
    "business_date DATE, account_id BIGINT, run_id BIGINT, page INT, outcome STRING, attempt INT, "
    "status_code INT"
)
REPORT_COLUMNS = (*TIMING_COLUMNS, "centiminutes", "is_delayed", "order_json")


def daily_report_full(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | str | None = None,
    partial_runs: str = "publish",
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each account's daily report of all orders, from fetches that retry rate-limited pages.

    If ``as_of`` is set, only runs for the previous day are read. ``partial_runs`` controls how to handle a
    run that missed a page: ``publish`` it, ``hold`` it back, or ``fail`` the job before anything is written.
    """
    output_dir = _validate_and_resolve_output(spark, data_dir, output_dir, partial_runs)
    fetch_result = parse_fetch_runs(
        *_read_fetch_log(spark, data_dir, as_of), REPORT_COLUMNS, RETRY_POLICY, rules
    )
    return publish_run_reports(fetch_result, output_dir, FULL_REPORT, partial_runs)


def daily_report_timed(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | str | None = None,
    partial_runs: str = "publish",
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each account's daily report of timed orders only, from fetches without retries.

    Takes the same options as ``daily_report_full``.
    """
    output_dir = _validate_and_resolve_output(spark, data_dir, output_dir, partial_runs)
    fetch_result = parse_fetch_runs(
        *_read_fetch_log(spark, data_dir, as_of), REPORT_COLUMNS, NO_RETRY_POLICY, rules
    )
    return publish_run_reports(fetch_result, output_dir, TIMED_REPORT, partial_runs)


def publish_run_reports(
    fetch_result: FetchResult,
    output_dir: str,
    report_spec: ReportSpec = FULL_REPORT,
    partial_runs: str = "publish",
) -> DataFrame:
    """Publish reports from a fetch result containing ``REPORT_COLUMNS`` and return the stored summary.

    A run is reportable if it fetched a valid order. The latest reportable run per account and date supersedes
    the others, even if an older run is processed later. Other accounts and dates are left unchanged, so
    the job is idempotent and can process either one day's runs or the full history.
    """
    spark = fetch_result.runs.sparkSession
    if partial_runs == "fail" and (
        dropped_page := filter_dropped_pages(fetch_result.pages).first()
    ):
        raise RuntimeError(
            f"page {dropped_page.page} of run {dropped_page.run_id} was {dropped_page.outcome}"
        )

    published_runs = DatePartitionedTable(
        spark, f"{output_dir}/published_runs", FETCH_RUNS.schema
    )

    def publish() -> ReportStore:
        reportable_runs = _get_reportable_runs(
            fetch_result, complete_only=partial_runs == "hold"
        )
        latest_runs = _drop_superseded_runs(reportable_runs, published_runs.recovered())
        selected_pages = checkpoint(
            filter_kept_pages(fetch_result.pages).join(
                latest_runs, "run_id", "left_semi"
            )
        )
        selected_runs = group_by_run(selected_pages).count()
        orders = with_run_business_date(
            join_to_pages(filter_accepted(fetch_result.elements), selected_pages)
        )
        extra_columns = ("order_business_date", *FETCH_POSITION_COLUMNS)
        store = ReportStore(
            orders,
            output_dir,
            report_spec,
            (*REPORT_KEY, "run_id"),
            extra_columns,
            FETCH_POSITION_COLUMNS,
        )
        report_keys = selected_runs.select(*REPORT_KEY)
        run_in_parallel(
            spark,
            [
                lambda: store.replace(orders, report_keys),
                lambda: published_runs.replace(selected_runs, report_keys),
            ],
        )
        return store

    store, *_ = run_in_parallel(
        spark,
        [
            publish,
            lambda: record_page_problems(fetch_result, output_dir),
            lambda: quarantine_orders(
                fetch_result.kept_orders(), fetch_result.runs, output_dir
            ),
        ],
    )
    return store.read_summary()


def with_run_business_date(orders: DataFrame) -> DataFrame:
    """Set ``business_date`` to the run's requested date, keeping the original as ``order_business_date``."""
    return orders.withColumns(
        {
            "order_business_date": F.col("business_date"),
            "business_date": F.col("run_date"),
        }
    )


def record_page_problems(fetch_result: FetchResult, output_dir: str) -> None:
    """Write visited pages that were dropped to ``page_problems``, replacing existing rows for the same runs."""
    table = DatePartitionedTable(
        fetch_result.runs.sparkSession,
        f"{output_dir}/page_problems",
        PAGE_PROBLEMS_SCHEMA,
    )
    dropped_pages = filter_dropped_pages(fetch_result.pages).withColumnRenamed(
        "run_date", "business_date"
    )
    table.replace(dropped_pages, fetch_result.runs.select("business_date", "run_id"))


def _validate_and_resolve_output(
    spark: SparkSession, data_dir: str, output_dir: str | None, partial_runs: str
) -> str:
    if partial_runs not in PARTIAL_RUN_CHOICES:
        raise ValueError(
            f"partial_runs must be one of {PARTIAL_RUN_CHOICES}, got {partial_runs!r}"
        )
    require_tables(spark, data_dir, FETCH_RUNS, API_RESPONSES)
    return resolve_output_dir(spark, output_dir, "daily_report")


def _read_fetch_log(
    spark: SparkSession, data_dir: str, as_of: date | str | None
) -> tuple[DataFrame, DataFrame]:
    """Read the fetch runs to report on and their API responses."""
    runs = FETCH_RUNS.read(spark, data_dir)
    responses = API_RESPONSES.read(spark, data_dir)
    if as_of is None:
        return runs, responses
    runs = runs.filter(F.col("business_date") == times.day_before(as_of))
    # Finding these runs' timestamp range reads only two narrow columns and lets the scan skip older response bodies.
    run_responses = lookup(
        responses.select("run_id", "answered_at"),
        runs.select("run_id"),
        ["run_id"],
        "left_semi",
    )
    time_range = run_responses.agg(
        F.min("answered_at").cast("string"), F.max("answered_at").cast("string")
    ).first()
    start_time, end_time = (F.lit(bound).cast("timestamp_ntz") for bound in time_range)
    return runs, responses.filter(F.col("answered_at").between(start_time, end_time))


def _get_reportable_runs(
    fetch_result: FetchResult, *, complete_only: bool
) -> DataFrame:
    """Return the runs with at least one valid order on a kept page."""
    pages = fetch_result.pages_with(valid_count().alias("valid_orders"))
    is_reportable = F.bool_or(is_page_kept() & (F.col("valid_orders") > 0))
    if complete_only:
        is_reportable &= F.every(is_page_kept())
    return (
        group_by_run(pages)
        .agg(is_reportable.alias("reports"))
        .filter("reports")
        .drop("reports")
    )


def _drop_superseded_runs(
    incoming_runs: DataFrame, published_runs: DataFrame
) -> DataFrame:
    """Keep incoming runs that are the latest for their account and date across incoming and published runs."""
    candidates = incoming_runs.withColumn("is_offered", F.lit(True)).unionByName(
        published_runs, allowMissingColumns=True
    )
    latest_runs = get_latest_rows(
        candidates, REPORT_KEY, ["started_at", "run_id", "is_offered"]
    )
    return latest_runs.filter("is_offered").drop("is_offered")
