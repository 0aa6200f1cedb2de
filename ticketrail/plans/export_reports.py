"""Reports built from the typed export: full-history, single-day, backfill and CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import null_to_zero
from ticketrail.operators.parsing import with_columns_once
from ticketrail.operators.summary import (
    BRANCH_COLUMNS,
    FULL_REPORT,
    TIMED_REPORT,
    ReportSpec,
    get_reportable_dates,
    full_summary,
    newest_first,
    timed_summary,
    apply_percent_heading,
)
from ticketrail.operators.timings import (
    TIMING_COLUMNS,
    TIMING_SCHEMA,
    filter_accepted,
    classify_export,
    filter_dated,
    read_accepted,
    filter_export,
    timed,
)
from ticketrail.plans.export_loads import QUARANTINE_COLUMNS
from ticketrail.plans.report_store import ReportStore
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import POS_ORDERS
from ticketrail.storage import files
from ticketrail.storage.csv_sheets import read_csv, write_sheet
from ticketrail.storage.tables import (
    DatePartitionedTable,
    Dates,
    collect_distinct_dates,
    fingerprint,
    create_empty_df,
    build_date_filter,
)
from ticketrail.storage.workspace import (
    checkpoint,
    run_in_parallel,
    resolve_output_dir,
    get_shared_dir,
)

log = logging.getLogger(__name__)

DEFAULT_AS_OF = date(2024, 4, 8)
SHEET_TITLES = {"valid_orders": "Valid Orders", "invalid_orders": "Invalid Orders"}

# Ledger sentinel: the date has a report, but the next backfill must republish it.
_UNCHECKED_FINGERPRINT = "unchecked"
_REPORT_INPUT_COLUMNS = (*TIMING_COLUMNS, "centiminutes", "is_delayed", "created_at")
# Values of the ``kind`` column in staged rows.
_VALID, _INVALID, _UNREPORTED = range(3)

Ledger = dict[date | None, str]


def branch_report_full(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise all accepted orders in the export per branch, sorted by code and name."""
    return full_summary(read_accepted(spark, data_dir, rules)).orderBy(*BRANCH_COLUMNS)


def branch_report_timed(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise only the timed orders in the export per branch, sorted by code and name."""
    return timed_summary(read_accepted(spark, data_dir, rules)).orderBy(*BRANCH_COLUMNS)


def yesterday_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | str = DEFAULT_AS_OF,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the full report for the day before ``as_of``, overwriting only that date."""
    output_dir = resolve_output_dir(spark, output_dir, "yesterday_report")
    return publish_day(
        POS_ORDERS.read(spark, data_dir),
        times.day_before(as_of),
        output_dir,
        FULL_REPORT,
        rules,
    )


def yesterday_timed_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | str = DEFAULT_AS_OF,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the timed-orders report for the day before ``as_of``, overwriting only that date."""
    output_dir = resolve_output_dir(spark, output_dir, "yesterday_timed_report")
    return publish_day(
        POS_ORDERS.read(spark, data_dir),
        times.day_before(as_of),
        output_dir,
        TIMED_REPORT,
        rules,
    )


def publish_day(
    export: DataFrame,
    day: date,
    output_dir: str,
    report_spec: ReportSpec = FULL_REPORT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite one date's report and return its summary. If no order is valid, log why and skip the write."""
    orders = filter_accepted(
        classify_export(filter_export(export, business_date=day), rules)
    )
    orders = checkpoint(orders.select(*_REPORT_INPUT_COLUMNS))
    store = ReportStore(orders, output_dir, report_spec)
    if timed(orders).isEmpty():
        reason = (
            "it has no accepted orders"
            if orders.isEmpty()
            else "none of its orders has a duration"
        )
        log.warning("No report was written for %s: %s.", day, reason)
        return store.read_summary(dates=[])
    _write_ledger(store, _read_ledger(store) | {day: _UNCHECKED_FINGERPRINT})
    store.replace_dates(orders, [day])
    return store.read_summary([day])


def backfill(
    export: DataFrame,
    output_dir: str,
    report_spec: ReportSpec = FULL_REPORT,
    rules: Rules = DEFAULT_RULES,
    dates_per_step: int = 92,
    *,
    is_in_time: Column | None = None,
    on_first_summary: Callable[[DataFrame], None] | None = None,
) -> ReportStore:
    """Refresh the report for every business date in ``export``, clearing dates that are no longer reportable.

    Rejected rows and rows without a parseable date are excluded from reports and written to ``unreported_rows``.

    A ledger alongside the tables stores a fingerprint of each fully published date's raw rows, so unchanged
    dates cost one scan and are neither parsed nor copied. The fingerprint is invalidated before a date is
    rewritten and updated once all tables are written, so a restart repeats only the interrupted step.

    ``is_in_time`` is an optional predicate on the export's columns and ``day``. If set, an unpublished date gets
    an initial report from matching rows only, and is republished only if it also has late rows. ``on_first_summary``
    receives the stored summary of the initial reports before any is replaced. Rows are parsed once for both reports.
    """
    store = _create_report_store(export, output_dir, report_spec, rules)
    is_in_time = F.lit(False) if is_in_time is None else is_in_time.eqNullSafe(True)
    ledger, (fingerprints, initial_fingerprints) = _read_ledger(
        store
    ), _compute_fingerprints(export, is_in_time, rules)
    changed_dates = sorted(
        (day for day, digest in fingerprints.items() if ledger.get(day) != digest),
        key=str,
    )
    initial_updates = {
        day: digest for day, digest in initial_fingerprints.items() if day not in ledger
    }
    final_updates = {
        day: fingerprints[day]
        for day in changed_dates
        if initial_updates.get(day) != fingerprints[day]
    }
    steps = list(batched(changed_dates, dates_per_step))
    if steps:
        with files.staging_folder(
            store.spark, get_shared_dir(store.spark)
        ) as staging_dir:
            staged = _stage_by_step(export, steps, is_in_time, staging_dir, rules)
            _publish_steps(staged.filter("is_in_time"), steps, initial_updates, store)
            if initial_updates and on_first_summary:
                on_first_summary(store.read_summary(initial_updates))
            _publish_steps(
                staged, steps, final_updates, store, only_growing=initial_updates
            )
    log.info(
        "Published %d dates; %d were up to date.",
        len(changed_dates),
        len(fingerprints) - len(changed_dates),
    )
    return store


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the full report for every business date in the export, resuming any interrupted backfill."""
    output_dir = resolve_output_dir(spark, output_dir, "backfill_reports")
    return backfill(
        POS_ORDERS.read(spark, data_dir), output_dir, FULL_REPORT, rules
    ).read_summary()


def backfill_timed_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the timed-orders report for every business date in the export."""
    output_dir = resolve_output_dir(spark, output_dir, "backfill_timed_reports")
    return backfill(
        POS_ORDERS.read(spark, data_dir), output_dir, TIMED_REPORT, rules
    ).read_summary()


def late_order_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_hour: int = 3,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Republish dates with late-arriving orders and return the branch metrics that changed.

    A date's initial report covers rows loaded by ``first_run_hour`` UTC the next day. It is written
    for unpublished dates; then only dates with late rows are overwritten.
    """
    export = POS_ORDERS.read(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir, "late_order_restatement")
    cutoff = times.midnight_after(F.col("day")) + F.lit(first_run_hour).cast(
        "interval hour"
    )
    is_in_time = F.col("loaded_at") <= cutoff
    on_time_rows = _with_day(export).filter(is_in_time)

    # Initial reports from earlier runs may have been overwritten, so recompute their metrics without republishing.
    ledger = _read_ledger(_create_report_store(export, output_dir, FULL_REPORT, rules))
    initial_orders = filter_accepted(
        classify_export(on_time_rows.filter(build_date_filter("day", ledger)), rules)
    )
    initial_dates = collect_distinct_dates(
        get_reportable_dates(initial_orders), "business_date"
    )
    initial_summaries = [
        full_summary(
            initial_orders.filter(build_date_filter("business_date", initial_dates)),
            ["business_date"],
        )
    ]

    def capture_summary(summary: DataFrame) -> None:
        initial_summaries.append(checkpoint(summary))

    store = backfill(
        export,
        output_dir,
        FULL_REPORT,
        rules,
        is_in_time=is_in_time,
        on_first_summary=capture_summary,
    )

    join_keys = ["business_date", *BRANCH_COLUMNS]
    initial_summary = reduce(DataFrame.unionByName, initial_summaries)
    comparison = (
        store.read_summary()
        .alias("now")
        .join(initial_summary.alias("first"), join_keys, "left")
    )
    return comparison.select(
        *join_keys,
        null_to_zero("first.total_orders").alias("first_total"),
        null_to_zero("first.delayed_orders").alias("first_delayed"),
        F.col("first.average_duration_orders").alias("first_average"),
        "now.total_orders",
        "now.delayed_orders",
        "now.average_duration_orders",
    ).filter(F.col("total_orders") != F.col("first_total"))


def export_sheets(orders: DataFrame, output_dir: str) -> None:
    """Write the full report for every reportable date as CSV, with one directory per sheet and date."""
    orders = checkpoint(filter_dated(orders).select(*_REPORT_INPUT_COLUMNS))
    dates = collect_distinct_dates(get_reportable_dates(orders), "business_date")
    reportable_orders = orders.filter(build_date_filter("business_date", dates))
    summary = apply_percent_heading(full_summary(reportable_orders, ["business_date"]))
    write_tasks = [
        partial(
            write_sheet,
            summary,
            f"{output_dir}/summary",
            summary.columns,
            BRANCH_COLUMNS,
        )
    ]
    write_tasks += [
        partial(
            write_sheet,
            filter_orders(reportable_orders),
            f"{output_dir}/{name}",
            TIMING_COLUMNS,
            newest_first(),
        )
        for name, filter_orders in FULL_REPORT.details.items()
    ]
    run_in_parallel(orders.sparkSession, write_tasks)


def report_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export every date's report as CSV for managers, then read back and return the detail sheets."""
    output_dir = resolve_output_dir(spark, output_dir, "report_csv_export")
    export_sheets(read_accepted(spark, data_dir, rules), output_dir)
    sheets = (
        read_csv(spark, f"{output_dir}/{name}", TIMING_SCHEMA).withColumn(
            "sheet", F.lit(title)
        )
        for name, title in SHEET_TITLES.items()
    )
    return reduce(DataFrame.unionByName, sheets).select("sheet", *TIMING_COLUMNS)


def _create_report_store(
    export: DataFrame, output_dir: str, report_spec: ReportSpec, rules: Rules
) -> ReportStore:
    template = create_empty_df(
        export.sparkSession,
        classify_export(export, rules).select(*_REPORT_INPUT_COLUMNS).schema,
    )
    return ReportStore(template, output_dir, report_spec)


def _with_day(export: DataFrame) -> DataFrame:
    return with_columns_once(
        export.drop("day"), day=times.parse_date(F.col("business_date"))
    )


def _compute_fingerprints(
    export: DataFrame, is_in_time: Column, rules: Rules
) -> tuple[Ledger, Ledger]:
    """Fingerprint the report inputs for each date that has rows of any status.

    The second ledger covers initial reports built from on-time rows. Dates that also have late rows are unchecked in it.
    """
    raw_columns = (
        "reference",
        "status",
        "subtotal_price",
        "created_at",
        "account_id",
        "branch_key",
        "loaded_at",
        "branch",
    )
    nested_columns = (
        "branch.reference",
        "meta.pos.kitchen_received_at",
        "meta.pos.kitchen_done_at",
    )
    aggregations = (
        fingerprint("business_date", *raw_columns, *nested_columns),
        F.bool_or(is_in_time),
        F.every(is_in_time),
    )
    fingerprints, initial_fingerprints = {}, {}
    for day, digest, any_in_time, all_in_time in (
        _with_day(export).groupBy("day").agg(*aggregations).collect()
    ):
        fingerprints[day] = (
            f"{digest} {rules.status} {rules.threshold_minutes:g} {rules.zone}"
        )
        if any_in_time:
            initial_fingerprints[day] = (
                fingerprints[day] if all_in_time else _UNCHECKED_FINGERPRINT
            )
    return fingerprints, initial_fingerprints


def _stage_by_step(
    export: DataFrame,
    steps: Sequence[Dates],
    is_in_time: Column,
    staging_dir: str,
    rules: Rules,
) -> DataFrame:
    """Parse rows for the dates in ``steps`` once and stage them, partitioned by ``step``, ``kind`` and ``is_in_time``.

    Valid and invalid orders go to separate files, so readers can skip either using Parquet null-count statistics.
    """
    if all(None not in dates for dates in steps):
        export = export.filter(
            F.col("business_date").isin(
                [day.isoformat() for dates in steps for day in dates]
            )
        )
    step = F.coalesce(
        *(
            F.when(build_date_filter("day", dates), step_index)
            for step_index, dates in enumerate(steps)
        )
    )
    rows = classify_export(
        _with_day(export).withColumn("step", step).filter(F.col("step").isNotNull()),
        rules,
    )
    rows = rows.withColumn(
        "reject_reason",
        F.coalesce("reject_reason", F.when(F.col("day").isNull(), "undated")),
    )
    unreported = F.when(
        F.col("reject_reason").isNotNull(), F.struct(*QUARANTINE_COLUMNS)
    ).alias("unreported")
    kind = F.when(F.isnotnull("reject_reason"), _UNREPORTED).when(
        F.isnull("period_minutes"), _INVALID
    )
    # Encode all three as digits of one partition key, since each partition column widens the rows the writer sorts.
    partition_key = (
        F.col("step") * 100 + kind.otherwise(_VALID) * 10 + is_in_time.cast("int")
    )
    rows = rows.select(*_REPORT_INPUT_COLUMNS, unreported, partition_key.alias("part"))
    rows.write.mode("append").partitionBy("part").parquet(staging_dir)
    staged = export.sparkSession.read.schema(rows.schema).parquet(staging_dir)
    return staged.selectExpr(
        "*",
        "part div 100 AS step",
        "part div 10 % 10 AS kind",
        "part % 10 = 1 AS is_in_time",
    )


def _publish_steps(
    staged: DataFrame,
    steps: Sequence[Dates],
    fingerprints: Ledger,
    store: ReportStore,
    only_growing: Dates = (),
) -> None:
    """Publish the dates in ``fingerprints`` step by step, committing each to the ledger once all tables are written.

    Dates in ``only_growing`` have had no rows removed since they were stored, so their partitions need no clearing.
    """
    ledger = _read_ledger(store)
    for step_index, step_dates in enumerate(steps):
        if dates := [day for day in step_dates if day in fingerprints]:
            _write_ledger(store, ledger | dict.fromkeys(dates, _UNCHECKED_FINGERPRINT))
            rows = staged.filter(
                (F.col("step") == step_index)
                & build_date_filter("business_date", dates)
            )
            _publish_step(
                rows, [day for day in dates if day not in only_growing], store
            )
            ledger |= {day: fingerprints[day] for day in dates}
            _write_ledger(store, ledger)


def _publish_step(rows: DataFrame, dates: Dates, store: ReportStore) -> None:
    """Overwrite every table's partitions for the dates in ``rows``, and clear any others listed in ``dates``."""
    orders = rows.filter(F.col("kind") != _UNREPORTED)
    unreported = rows.filter(F.col("kind") == _UNREPORTED).select(
        "unreported.*", "business_date"
    )
    unreported_table = DatePartitionedTable(
        store.spark, f"{store.folder}/unreported_rows", unreported.schema
    )

    def publish() -> None:
        reportable_dates = collect_distinct_dates(
            get_reportable_dates(orders), "business_date"
        )
        store.replace_dates(
            orders.filter(build_date_filter("business_date", reportable_dates)), dates
        )

    run_in_parallel(
        store.spark,
        [publish, lambda: unreported_table.replace_dates(unreported, dates)],
    )


def _read_ledger(store: ReportStore) -> Ledger:
    ledger = (
        files.read_metadata_file(store.spark, f"{store.folder}/published_dates.json")
        or {}
    )
    return {
        date.fromisoformat(day) if day else None: digest
        for day, digest in ledger.items()
    }


def _write_ledger(store: ReportStore, ledger: Ledger) -> None:
    content = dict(
        sorted(
            (day.isoformat() if day else "", digest) for day, digest in ledger.items()
        )
    )
    files.write_note(store.spark, f"{store.folder}/published_dates.json", content)
