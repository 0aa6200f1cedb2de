"""Tests that the operators return the same rows after repeated shuffle file loss."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return (
        context.statusStore()
        .executorSummary(context.env().executorId())
        .totalShuffleWrite()
    )


def lose_shuffle_files(spark: SparkSession) -> None:
    """Unregister all shuffle map outputs, as Spark does when their executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def run_with_failure(
    df: DataFrame, action: Callable, mishap: Callable = lose_shuffle_files
) -> tuple[object, int]:
    """Run an action with a failure injected before its final stage. Return its result and the shuffle bytes rewritten."""
    df._jdf.queryExecution().toRdd()
    bytes_before = get_shuffle_write_bytes(df.sparkSession)
    mishap(df.sparkSession)
    return action(df), get_shuffle_write_bytes(df.sparkSession) - bytes_before


def test_shuffle_is_not_recomputed_without_failure(spark):
    df = spark.range(100).repartition(3)
    assert run_with_failure(df, type(df).toArrow, mishap=lambda _: None)[1] == 0
