"""Repair the response log by refetching incomplete days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketrail.functions import times
from ticketrail.quality.fetch_audits import refetch_plan
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.api_client import RETRY_POLICY, ApiFactory, OrderApi
from ticketrail.sources.api_fetch import fetch_days
from ticketrail.storage.workspace import resolve_output_dir


def refetch_incomplete_days(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str,
    started_at: str,
    connect: ApiFactory = OrderApi,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refetch every account and date that has no complete run, and land the raw responses.

    Each new run starts at page 1, because pagination will have shifted since the failed run and a report is
    built from a single run. If ``output_dir`` is the data directory, the next daily report picks up the new runs.
    """
    client = connect(base_url, RETRY_POLICY)
    start_time = times.as_utc(started_at)
    output_dir = resolve_output_dir(spark, output_dir, "refetch_incomplete_days")
    return fetch_days(
        refetch_plan(spark, data_dir), client, output_dir, start_time, rules
    )
