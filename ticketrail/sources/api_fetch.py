"""Distributed ingestion of orders from the paginated API for many accounts.

The job lands ``fetch_runs`` and ``api_responses`` in a data directory without parsing the orders. Page contents
shift between requests, so reports are always built from the landed responses and never from a second fetch.

Work is split into ranges of consecutive pages and fetched in rounds. The first round fetches one range per run,
which is enough for most runs. Later rounds distribute the rest of a long run across several tasks. Each task
handles a bounded number of ranges and each round is written in a few steps, so an executor failure or a restart
repeats only a small fraction of the requests.

A run that cannot make progress is recorded in ``stalled_runs`` and stays open so that a rerun can resume it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterator
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketrail.functions import times
from ticketrail.operators.balance import lookup, semi_join
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.api_client import (
    RETRY_POLICY,
    TOKEN_ENV_VAR,
    ApiFactory,
    FetchPolicy,
    OrderApi,
)
from ticketrail.sources.tables import API_RESPONSES, FETCH_RUNS, InputTable
from ticketrail.storage import files
from ticketrail.storage.tables import DatePartitionedTable, create_empty_df
from ticketrail.storage.workspace import checkpoint, resolve_output_dir, get_shared_dir

log = logging.getLogger(__name__)

# The response log as written by this job. Two extra columns allow planning a round without reading response bodies.
FETCH_LOG = InputTable(
    API_RESPONSES.name, f"{API_RESPONSES.schema}, last_page BIGINT, ends_run BOOLEAN"
)
# Runs with a cursor cover only part of a day, so they land in this subdirectory, which daily reports do not read.
INCREMENTAL_SUBDIR = "top_ups"
_FEWEST_LEGS_PER_TASK = 16
_MOST_LEGS_PER_TASK = 1000
# Each step is a Spark job that adds files, so cap the step count and let the step size grow instead.
_MAX_FETCH_STEPS = 8
_RESPONSES_PER_BATCH = 200


def plan_runs(account_dates_df: DataFrame, started_at: datetime) -> DataFrame:
    """Plan one run per distinct ``account_id`` and ``business_date``, including ``reference_after`` if present.

    Run IDs are deterministic, so rerunning the job with the same arguments resumes the same runs.
    """
    started_at_col = (
        F.lit(started_at.isoformat()).cast("timestamp_ntz").alias("started_at")
    )
    key_cols = ["account_id", "business_date"]
    cursor_cols = (
        ["reference_after"] if "reference_after" in account_dates_df.columns else []
    )
    runs_df = (
        account_dates_df.dropna(subset=key_cols)
        .select(*key_cols, *cursor_cols, started_at_col)
        .distinct()
    )
    return runs_df.select(
        F.shiftrightunsigned(F.xxhash64(*runs_df.columns), 1).alias("run_id"), "*"
    )


def check_tokens(runs_df: DataFrame, api: OrderApi) -> DataFrame:
    """Add ``has_token``, evaluated on the executors, and checkpoint the runs. Raise if no account has a token."""

    def has_token(account_ids: pa.Array) -> pa.Array:
        return pa.array(map(api.has_token, account_ids.to_pylist()), pa.bool_())

    checked_df = checkpoint(
        runs_df.withColumn("has_token", F.arrow_udf(has_token, "boolean")("account_id"))
    )
    if checked_df.where("has_token").isEmpty() and not checked_df.isEmpty():
        raise LookupError(
            f"no account has a token; give the executors {TOKEN_ENV_VAR}[_<account>]"
        )
    return checked_df


def fetch_pages(
    runs_df: DataFrame,
    api: OrderApi,
    landing_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    pages_per_leg: int = 50,
    max_concurrency: int = 8,
) -> DataFrame:
    """Fetch the remaining pages of each run into ``landing_dir`` and return the runs' landed responses.

    ``runs_df`` has the ``fetch_runs`` columns, plus an optional ``reference_after`` to request only higher order
    numbers. At most ``max_concurrency`` tasks fetch an account at once, sharing its rate limit.
    Neither that nor the range size, ``pages_per_leg``, affects which pages a run requests.
    """
    spark = runs_df.sparkSession
    landing_dir = _resolve_landing_dir(runs_df, landing_dir)
    runs_df = runs_df if "has_token" in runs_df.columns else check_tokens(runs_df, api)
    is_resumed = _register_runs(runs_df, landing_dir)
    # Runs are registered before their first request, so existing log files are only needed when resuming.
    existing_log_df = _read_landed(
        spark, FETCH_LOG, landing_dir, None if is_resumed else ()
    )
    initial_df = runs_df.withColumns({"fetched": F.lit(0), "known": F.lit(0)})
    open_runs_df = checkpoint(
        _get_open_runs(initial_df, existing_log_df).withColumn(
            "resumed_after", F.col("fetched")
        )
    )
    new_files: set[str] = set()
    while True:
        page_ranges_df = checkpoint(
            _plan_page_ranges(open_runs_df, api.policy, pages_per_leg, max_concurrency)
        )
        if page_ranges_df.isEmpty():
            break
        round_files = _fetch_and_land_ranges(
            page_ranges_df, api, landing_dir, rules.status
        )
        new_files |= round_files
        open_runs_df = checkpoint(
            _get_open_runs(
                open_runs_df, _read_landed(spark, FETCH_LOG, landing_dir, round_files)
            )
        )
        if open_runs_df.isEmpty():
            break
    _record_stalled_runs(open_runs_df, runs_df, landing_dir)
    responses_df = _read_landed(
        spark, API_RESPONSES, landing_dir, None if is_resumed else new_files
    )
    return semi_join(responses_df, runs_df.select("run_id"))


def fetch_days(
    account_dates_df: DataFrame,
    api: OrderApi,
    landing_dir: str,
    started_at: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch orders for each ``account_id`` and ``business_date`` and return one row per request.

    ``failure`` holds the reason a run stalled. A run that made no requests gets a single row with a null page.
    """
    runs_df = check_tokens(plan_runs(account_dates_df, started_at), api)
    log_df = (
        fetch_pages(runs_df, api, landing_dir, rules)
        .withColumn("body_bytes", F.octet_length("body"))
        .drop("body")
    )
    stalled_df = stalled_runs(
        runs_df.sparkSession, _resolve_landing_dir(runs_df, landing_dir)
    ).read()
    unstarted_df = stalled_df.where(F.col("fetched") == 0).select("run_id")
    run_info_df = runs_df.join(stalled_df.select("run_id", "failure"), "run_id", "left")
    return lookup(
        log_df.unionByName(unstarted_df, allowMissingColumns=True),
        run_info_df,
        ["run_id"],
        "inner",
    ).select(
        "run_id",
        "account_id",
        "business_date",
        "page",
        "attempt",
        "status_code",
        "body_bytes",
        "failure",
    )


def fetch_previous_day(
    accounts_df: DataFrame,
    api: OrderApi,
    landing_dir: str,
    started_at: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run ``fetch_days`` for every ``account_id``, using the day before ``started_at`` as the business date."""
    account_dates_df = accounts_df.withColumn(
        "business_date", F.lit(times.day_before(started_at))
    )
    return fetch_days(account_dates_df, api, landing_dir, started_at, rules)


def live_order_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str,
    started_at: str,
    policy: FetchPolicy = RETRY_POLICY,
    cursor: int | None = None,
    connect: ApiFactory = OrderApi,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch the previous day's orders for every known account from the API and land the raw responses.

    ``started_at`` is the scheduled UTC start time in ISO format. Reuse it to resume, or change it to start a new fetch.
    With a ``cursor``, only higher order numbers are requested and the runs land in the ``top_ups`` subdirectory.
    """
    api = connect(base_url, policy)
    start_time = times.as_utc(started_at)
    accounts_df = FETCH_RUNS.read(spark, data_dir)
    if cursor is not None:
        accounts_df = accounts_df.withColumn(
            "reference_after", F.lit(cursor).cast("long")
        )
    return fetch_previous_day(
        accounts_df,
        api,
        resolve_output_dir(spark, output_dir, "live_order_fetch"),
        start_time,
        rules,
    )


def stalled_runs(spark: SparkSession, landing_dir: str) -> DatePartitionedTable:
    """Return the table of runs stalled by a missing token (``no_token``) or persistent 429s (``throttled``)."""
    return DatePartitionedTable(
        spark,
        f"{landing_dir}/stalled_runs",
        f"{FETCH_RUNS.schema}, fetched INT, failure STRING",
    )


def _resolve_landing_dir(runs_df: DataFrame, landing_dir: str) -> str:
    return (
        f"{landing_dir}/{INCREMENTAL_SUBDIR}"
        if "reference_after" in runs_df.columns
        else landing_dir
    )


def _read_landed(
    spark: SparkSession,
    table: InputTable,
    landing_dir: str,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Read a landed table. If ``file_names`` is given, only those files are opened."""
    if file_names:
        return table.read(spark, landing_dir).where(
            F.col("_metadata.file_name").isin(*file_names)
        )
    if file_names is None and files.exists(spark, table.path(landing_dir)):
        return table.read(spark, landing_dir)
    return create_empty_df(spark, StructType.fromDDL(table.schema))


def _register_runs(runs_df: DataFrame, landing_dir: str) -> bool:
    """Append new runs to ``fetch_runs`` and return whether any of the given runs were already registered."""
    existing_df = _read_landed(runs_df.sparkSession, FETCH_RUNS, landing_dir)
    columns = [
        name
        for name in runs_df.columns
        if name in (*existing_df.columns, "reference_after")
    ]
    is_resumed = not runs_df.join(existing_df, "run_id", "left_semi").isEmpty()
    new_runs_df = (
        runs_df.join(existing_df, "run_id", "left_anti") if is_resumed else runs_df
    )
    new_runs_df.select(columns).write.mode("append").parquet(
        FETCH_RUNS.path(landing_dir)
    )
    return is_resumed


def _get_open_runs(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return unfinished runs, with their highest ``fetched`` and ``known`` pages updated from the responses."""
    progress_cols = ("page", "last_page", "ends_run")
    progress_df = responses_df.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in progress_cols)
    )
    open_runs_df = runs_df.join(progress_df, "run_id", "left").where(
        ~F.col("ends_run").eqNullSafe(True)
    )
    high_water_marks = {
        "fetched": F.greatest("fetched", "page"),
        "known": F.greatest("known", "last_page"),
    }
    return open_runs_df.withColumns(high_water_marks).drop(*progress_cols)


def _plan_page_ranges(
    open_runs_df: DataFrame,
    policy: FetchPolicy,
    pages_per_leg: int,
    max_concurrency: int,
) -> DataFrame:
    """Plan the next round's page ranges, assigning each to one of its account's concurrency slots (``lane``).

    Pages known to exist are fetched in parallel. Beyond those, a run probes one range at a time, up to
    the ``policy.patience_pages`` limit.
    """
    max_page = (
        F.greatest(F.least("known", F.lit(2**30)), "resumed_after")
        + policy.patience_pages
    )
    known_range_count = F.ceil((F.col("known") - F.col("fetched")) / pages_per_leg)
    range_count = F.least(
        F.greatest(known_range_count, F.lit(1)), F.lit(max_concurrency)
    )
    first_page = F.col("fetched") + F.col("leg_no") * pages_per_leg + 1
    account_window = Window.partitionBy("account_id")
    return (
        open_runs_df.where(F.col("has_token") & (F.col("fetched") < max_page))
        .withColumn("leg_no", F.explode(F.sequence(F.lit(0), range_count - 1)))
        .select(
            *open_runs_df.columns,
            first_page.alias("first"),
            F.least(first_page + pages_per_leg, max_page + 1).alias("beyond"),
            (
                F.row_number().over(account_window.orderBy("run_id", "leg_no"))
                % max_concurrency
            ).alias("lane"),
            F.least(
                F.count("run_id").over(account_window), F.lit(max_concurrency)
            ).alias("lanes"),
        )
    )


def _fetch_and_land_ranges(
    page_ranges_df: DataFrame, api: OrderApi, landing_dir: str, status: int
) -> set[str]:
    """Fetch the page ranges, append the responses to the log and return the names of the new files."""
    spark = page_ranges_df.sparkSession
    log_path = FETCH_LOG.path(landing_dir)
    existing_files = files.list_entry_names(spark, log_path)
    range_count = page_ranges_df.count()
    cores = spark.sparkContext.defaultParallelism
    step_count = min(
        math.ceil(range_count / (cores * _FEWEST_LEGS_PER_TASK)), _MAX_FETCH_STEPS
    )
    task_count = min(
        cores * math.ceil(range_count / step_count / cores / _MOST_LEGS_PER_TASK),
        range_count,
    )
    # Map an account's slots to consecutive partitions. Range partitioning would add a sampling scan to every step.
    partition_id = F.pmod(
        F.hash("account_id").cast("long") + F.col("lane"), F.lit(task_count)
    ).cast("int")
    for step_df in _split_into_steps(api.equip(page_ranges_df), step_count, task_count):
        _fetch_page_ranges(
            step_df.repartitionById(task_count, partition_id), api, status
        ).write.mode("append").parquet(log_path)
    return files.list_entry_names(spark, log_path) - existing_files


def _split_into_steps(
    page_ranges_df: DataFrame, step_count: int, files_per_step: int
) -> Iterator[DataFrame]:
    """Yield each step's page ranges, bucketed by run. Staging is partitioned by step to allow partition pruning."""
    if step_count == 1:
        yield checkpoint(page_ranges_df)
        return
    spark = page_ranges_df.sparkSession
    with_step_df = page_ranges_df.withColumn(
        "step", F.pmod(F.xxhash64("run_id"), F.lit(step_count))
    )
    partition_id = F.col("step") * files_per_step + F.pmod(
        F.hash("run_id", "first"), F.lit(files_per_step)
    )
    repartitioned_df = with_step_df.repartitionById(
        step_count * files_per_step, partition_id.cast("int")
    )
    with files.staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        repartitioned_df.write.partitionBy("step").parquet(f"{staging_dir}/legs")
        staged_df = spark.read.schema(with_step_df.schema).parquet(
            f"{staging_dir}/legs"
        )
        for step in range(step_count):
            yield staged_df.where(F.col("step") == step).drop("step")


def _fetch_page_ranges(
    page_ranges_df: DataFrame, api: OrderApi, status: int
) -> DataFrame:
    schema = StructType.fromDDL(FETCH_LOG.schema)
    arrow_schema = to_arrow_schema(schema)

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for page_range in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            args = (
                page_range["account_id"],
                page_range["business_date"],
                status,
                range(page_range["first"], page_range["beyond"]),
            )
            responses = api.for_leg(page_range).walk(
                *args, page_range.get("reference_after"), page_range["lanes"]
            )
            yield from (
                {"run_id": page_range["run_id"], **response._asdict()}
                for response in responses
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(fetch_responses(batches), _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    response_id = F.shiftrightunsigned(F.xxhash64("run_id", "page", "attempt"), 1)
    return page_ranges_df.mapInArrow(fetch_partition, schema).withColumn(
        "response_id", response_id
    )


def _record_stalled_runs(
    open_runs_df: DataFrame, runs_df: DataFrame, landing_dir: str
) -> None:
    table = stalled_runs(runs_df.sparkSession, landing_dir)
    stalled_count = open_runs_df.count()
    if stalled_count:
        log.error(
            "%d runs failed and are listed in %s. Repeat the job to go on with them.",
            stalled_count,
            table.path,
        )
    if stalled_count or table.stored_dates():
        failure_reason = F.when(F.col("has_token"), "throttled").otherwise("no_token")
        table.replace(
            open_runs_df.withColumn("failure", failure_reason),
            runs_df.select("business_date", "run_id"),
        )
