"""Test helpers for result comparison and fault injection."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count, takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import TABLE_SCHEMAS
from ticketrail.definitions import load_definition

# Make Spark plan small inputs like large ones by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
FETCHING_JOBS = {
    "live_order_fetch",
    "refetch_incomplete_days",
    "fetch_and_report",
    "cursor_top_up_report",
}


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_duckdb_query(load_definition(name), data_dir)


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float error from summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"row {got}, expected {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_after(owner: object, function: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure after ``function`` has completed ``calls`` times, and assert that the block raises it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise InterruptedError("stopped for the test")
        return result

    with patch.object(owner, function, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def measure_row_io(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run the action and return the number of rows read from and written to files, using Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(
            None, False, False, gateway.new_array(gateway.jvm.double, 0), None
        )
        return map(stages.apply, range(stages.size()))

    baseline_stage_id = next(iter_stages_newest_first()).stageId()
    action()
    stages = list(
        takewhile(
            lambda stage: stage.stageId() > baseline_stage_id,
            iter_stages_newest_first(),
        )
    )
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [_value_sort_key(value) for value in row]


def _value_sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 6))
    return (2,) if value is None else (0, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
