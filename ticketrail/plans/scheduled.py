"""Scheduled jobs that validate their configuration, fetch orders from the API and publish reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import order_count, valid_count
from ticketrail.operators.balance import (
    lookup,
    semi_join,
    anti_join,
    repartition_by_count,
)
from ticketrail.operators.ordering import preceding_frame
from ticketrail.operators.pages import (
    RESPONSE_KEY,
    FetchResult,
    group_by_run,
    parse_fetch_runs,
    is_page_kept,
    filter_kept_pages,
    join_to_pages,
)
from ticketrail.operators.summary import (
    FULL_REPORT,
    TIMED_REPORT,
    ReportSpec,
    full_summary,
)
from ticketrail.operators.timings import TIMING_SCHEMA, filter_accepted, timed
from ticketrail.plans.daily_report import (
    REPORT_COLUMNS,
    REPORT_KEY,
    with_run_business_date,
    publish_run_reports,
    record_page_problems,
)
from ticketrail.plans.export_reports import DEFAULT_AS_OF
from ticketrail.plans.page_loads import quarantine_orders
from ticketrail.plans.report_store import ReportStore
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.api_client import (
    RETRY_POLICY,
    NO_RETRY_POLICY,
    ApiFactory,
    OrderApi,
)
from ticketrail.sources.api_fetch import fetch_pages, plan_runs, check_tokens
from ticketrail.sources.tables import FETCH_RUNS, require_tables
from ticketrail.storage.tables import (
    DatePartitionedTable,
    collect_distinct_dates,
    build_date_filter,
)
from ticketrail.storage.workspace import checkpoint, run_in_parallel, resolve_output_dir


def fetch_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str,
    as_of: date | str = DEFAULT_AS_OF,
    started_at: str | None = None,
    connect: ApiFactory = OrderApi,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch and store each known account's orders for the day before ``as_of``, then publish that day's reports.

    Returns ``verdict`` and ``is_complete`` for every account, joined to its summary rows, if any. A rerun
    resumes the previous run and writes the same reports; pass a different ``started_at`` to refetch the day.
    """
    api = connect(base_url, RETRY_POLICY)
    business_date = times.day_before(as_of)
    start_time = times.as_utc(started_at or times.as_date(as_of).isoformat())
    require_tables(spark, data_dir, FETCH_RUNS)
    output_dir = resolve_output_dir(spark, output_dir, "fetch_and_report")

    requested_runs = FETCH_RUNS.read(spark, data_dir).withColumn(
        "business_date", F.lit(business_date)
    )
    runs = check_tokens(plan_runs(requested_runs, start_time), api)
    fetch_result = parse_fetch_runs(
        runs.drop("has_token"),
        fetch_pages(runs, api, output_dir, rules),
        REPORT_COLUMNS,
        RETRY_POLICY,
        rules,
    )
    summary = publish_run_reports(fetch_result, output_dir, FULL_REPORT).filter(
        F.col("business_date") == business_date
    )
    return (
        _classify_runs(fetch_result)
        .join(summary, [*REPORT_KEY, "run_id"], "left")
        .drop("run_id", "started_at")
    )


class IncrementalReports:
    """Timed reports updated incrementally, using the highest stored order number as the fetch cursor.

    Reports are built from ``stored_orders``. ``finished_fetches`` records each fetch's cursors and is
    written last, so an interrupted job retries the same fetches, reuses their stored responses and
    overwrites any partial output.

    Each request needs the previous fetch's cursor, so fetches for the same account and date run in sequential
    batches, up to ``MOST_TURNS``. Any remaining backlog shares the last batch's request cursor. This over-fetches
    but is safe: each fetch still stores only the orders above its own cursor.
    """

    MOST_TURNS = 5
    _ORDERS = (
        f"{TIMING_SCHEMA}, centiminutes BIGINT, is_delayed BOOLEAN, order_business_date DATE, "
        "account_id BIGINT, run_id BIGINT, reference_after BIGINT, page INT, order_index INT"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.orders = DatePartitionedTable(
            spark, f"{folder}/stored_orders", self._ORDERS
        )
        self.finished = DatePartitionedTable(
            spark,
            f"{folder}/finished_fetches",
            f"{FETCH_RUNS.schema}, reference_after BIGINT, next_cursor BIGINT",
        )
        lineage_columns = (
            "order_business_date",
            "run_id",
            "reference_after",
            "page",
            "order_index",
        )
        sort_columns = ("account_id", F.desc("reference_after"), "page", "order_index")
        report_spec = ReportSpec(self._summarise, TIMED_REPORT.details)
        self.reports = ReportStore(
            self.orders.read([]),
            folder,
            report_spec,
            REPORT_KEY,
            lineage_columns,
            sort_columns,
        )

    def fetch(
        self, runs: DataFrame, api: OrderApi, rules: Rules = DEFAULT_RULES
    ) -> None:
        """Run the pending fetches and update the affected reports."""
        dates = collect_distinct_dates(runs, "business_date")
        finished_runs = self.finished.recovered(dates)
        run_rank = F.row_number().over(_fetch_order_window())
        pending_runs = anti_join(runs, finished_runs.select("run_id")).withColumn(
            "turn", F.least(run_rank, F.lit(self.MOST_TURNS))
        )
        pending_runs = check_tokens(pending_runs, api)
        num_batches = pending_runs.agg(F.max("turn")).first()[0]
        if not num_batches:
            return

        fetched_runs = finished_runs.limit(0)
        fetch_results = []
        for batch_number in range(1, num_batches + 1):
            cursors = _get_next_cursors(
                finished_runs.unionByName(fetched_runs)
            ).withColumnRenamed("next_cursor", "reference_after")
            batch_runs = pending_runs.filter(F.col("turn") == batch_number).join(
                cursors, list(REPORT_KEY), "left"
            )
            batch_runs = checkpoint(
                batch_runs.fillna(0, "reference_after").drop("turn")
            )
            responses = fetch_pages(batch_runs, api, self.folder, rules)
            if batch_number > 1:
                # Later batches span few response log files, so repartition to avoid parsing in just one or two tasks.
                responses = repartition_by_count(responses, *RESPONSE_KEY)
            fetch_results.append(
                parse_fetch_runs(
                    batch_runs.drop("has_token"),
                    responses,
                    REPORT_COLUMNS,
                    api.policy,
                    rules,
                )
            )
            fetched_runs = checkpoint(
                fetched_runs.unionByName(_with_cursors(fetch_results[-1]))
            )

        existing_dates = self.orders.recovered_dates() & dates
        new_orders = self._store(reduce(FetchResult.union, fetch_results), fetched_runs)
        report_keys = fetched_runs.select(*REPORT_KEY)
        # New date partitions contain only the orders just written, so there is no need to read them back.
        new_partition_orders = new_orders.dropna(subset=REPORT_KEY).filter(
            ~build_date_filter("business_date", existing_dates)
        )
        self.reports.replace(
            semi_join(self.orders.read(existing_dates), report_keys).unionByName(
                new_partition_orders
            ),
            report_keys,
        )
        self.finished.upsert(fetched_runs, ["business_date", "run_id"])

    def read_summary(self) -> DataFrame:
        """Return the stored summary with the next fetch cursor for each account and date."""
        summary = self.reports.read_summary()
        return lookup(
            summary, checkpoint(_get_next_cursors(self.finished.read())), REPORT_KEY
        )

    def _store(self, fetch_result: FetchResult, fetched_runs: DataFrame) -> DataFrame:
        """Write the new orders, page problems and quarantined orders, and return the new orders."""
        # Join the cursors to the pages first, so the much larger orders DataFrame is joined only once.
        cursors = fetched_runs.select("run_id", "reference_after")
        pages = checkpoint(
            lookup(
                filter_kept_pages(fetch_result.pages).drop("reference_after"),
                cursors,
                ["run_id"],
            )
        )
        accepted_orders = with_run_business_date(
            join_to_pages(
                filter_accepted(fetch_result.elements), pages, "reference_after"
            )
        )
        orders_after_cursor = accepted_orders.filter(
            F.col("order_ref") > F.col("reference_after")
        )
        new_orders = checkpoint(orders_after_cursor.select(self.orders.schema.names))
        run_in_parallel(
            self.spark,
            [
                lambda: self.orders.replace(
                    new_orders, fetch_result.runs.select("business_date", "run_id")
                ),
                lambda: record_page_problems(fetch_result, self.folder),
                lambda: quarantine_orders(
                    fetch_result.kept_orders(), fetch_result.runs, self.folder
                ),
            ],
        )
        return new_orders

    @staticmethod
    def _summarise(orders: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        incremental_count = F.count_if(F.col("reference_after") > 0).alias(
            "topped_up_orders"
        )
        return full_summary(timed(orders), group_columns, incremental_count).drop(
            "invalid_orders", "valid_orders"
        )


def cursor_top_up_report(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str,
    started_at: str | None = None,
    connect: ApiFactory = OrderApi,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch orders above the stored cursor, without retries, and add them to the timed report for their date.

    Runs one fetch per row of ``fetch_runs``. If ``started_at`` is set, runs one fetch per known account for
    the previous day instead. Each report is always rebuilt from all orders stored for its date.
    """
    api = connect(base_url, NO_RETRY_POLICY)
    require_tables(spark, data_dir, FETCH_RUNS)
    runs = FETCH_RUNS.read(spark, data_dir)
    if started_at is not None:
        start_time = times.as_utc(started_at)
        runs = checkpoint(
            plan_runs(
                runs.withColumn("business_date", F.lit(times.day_before(start_time))),
                start_time,
            )
        )
    incremental_reports = IncrementalReports(
        spark, resolve_output_dir(spark, output_dir, "cursor_top_up_report")
    )
    incremental_reports.fetch(runs, api, rules)
    return incremental_reports.read_summary()


def _classify_runs(fetch_result: FetchResult) -> DataFrame:
    pages = fetch_result.pages_with(
        order_count().alias("accepted_orders"), valid_count().alias("valid_orders")
    )
    has_valid, has_accepted = (
        F.bool_or(is_page_kept() & (F.col(name) > 0))
        for name in ("valid_orders", "accepted_orders")
    )
    verdict = (
        F.when(has_valid, "report")
        .when(has_accepted, "no_valid_orders")
        .otherwise("no_orders")
    )
    return group_by_run(pages).agg(
        verdict.alias("verdict"), F.every(is_page_kept()).alias("is_complete")
    )


def _with_cursors(fetch_result: FetchResult) -> DataFrame:
    """Return each run with its start cursor (``reference_after``) and end cursor (``next_cursor``)."""
    pages = fetch_result.pages_with(F.max("order_ref").alias("order_ref"))
    max_order_ref = F.max(F.when(is_page_kept(), F.col("order_ref")))
    runs = group_by_run(pages).agg(
        F.max("reference_after").alias("reference_after"),
        max_order_ref.alias("next_cursor"),
    )
    cursor = F.greatest(
        "reference_after",
        F.max("next_cursor").over(preceding_frame(_fetch_order_window())),
    )
    return runs.withColumns(
        {"reference_after": cursor, "next_cursor": F.greatest(cursor, "next_cursor")}
    )


def _fetch_order_window() -> WindowSpec:
    return Window.partitionBy(*REPORT_KEY).orderBy("started_at", "run_id")


def _get_next_cursors(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*REPORT_KEY).agg(F.max("next_cursor").alias("next_cursor"))
