"""Tests that compaction rewrites data files while preserving all rows."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import DAY
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    stopped_after,
)
from ticketrail.plans.compaction import compact_stored_table, compact_timing_table
from ticketrail.storage import files
from ticketrail.storage.tables import BatchLog

SCHEMA = "value BIGINT, business_date DATE"
NEXT_DAY = DAY + timedelta(days=1)


def list_data_files(root_dir: str) -> set[Path]:
    return set(Path(root_dir).glob("**/business_date=*/part-*"))


@pytest.fixture
def log(spark, output_dir):
    """Create a log of three batches, each with DAY and null-date rows. Only the first also has a NEXT_DAY row."""
    table = BatchLog(spark, output_dir, SCHEMA)
    rows = [(7, day, batch_id) for batch_id in range(3) for day in (DAY, DAY, None)] + [
        (None, NEXT_DAY, 0)
    ]
    table.append_batches(spark.createDataFrame(rows, table.schema))
    return table


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_timing_table_compaction_preserves_rows_and_is_idempotent(
    spark, request, output_dir, folder
):
    data_dir = request.getfixturevalue(folder)
    counts_df = compact_timing_table(spark, data_dir, output_dir=output_dir)

    assert_same_rows(
        counts_df.drop("files_before", "files_after"),
        run_sql_definition("loaded_timing_counts", data_dir),
    )
    assert counts_df.filter("files_before < load_batches OR files_after <> 1").isEmpty()
    timings = run_sql_definition("order_timings", data_dir)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/loaded_timings").select(timings.column_names),
        timings,
    )

    compacted_files = list_data_files(output_dir)
    assert (
        compact_timing_table(spark, data_dir, output_dir=output_dir)
        .filter("files_before <> 1")
        .isEmpty()
    )
    assert list_data_files(output_dir) == compacted_files


def test_standalone_compaction_recovers_from_crash_and_skips_compacted_partitions(
    spark, log, output_dir
):
    original_rows = collect_sorted_rows(log.read())
    original_files = list_data_files(output_dir)
    assert all(
        len(pq.ParquetFile(path).read()["batch_id"].unique()) == 1
        for path in original_files
    )
    with stopped_after(files, "write_note"):
        log.compact()
    # Simulate the worst-case crash: a partition's old files are deleted but the new ones are not yet in place.
    log.replace_dates(log.read([]), [DAY])

    counts_df = compact_stored_table(spark, output_dir)
    assert collect_sorted_rows(counts_df, "date", "files_after") == [
        (DAY, 1),
        (NEXT_DAY, 1),
        (None, 1),
    ]
    assert collect_sorted_rows(log.read()) == original_rows
    assert [
        path.parent.name for path in list_data_files(output_dir) & original_files
    ] == [f"business_date={NEXT_DAY}"]


def test_append_after_compaction_is_idempotent_and_accepts_new_or_changed_batches(
    spark, log
):
    log.compact()
    batches = {
        1: [(7, DAY), (7, DAY), (7, None)],
        2: [(8, DAY)],
        3: [(9, DAY)],
        -1: [(6, None)],
    }
    for batch_id, rows in batches.items():
        log.append(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert collect_sorted_rows(log.read().groupBy("batch_id").sum("value")) == [
        (-1, 6),
        (0, 21),
        (1, 21),
        (2, 8),
        (3, 9),
    ]


def test_large_partition_is_split_into_files_near_target_size(spark, output_dir):
    table = BatchLog(spark, output_dir, SCHEMA)
    df = (
        spark.range(100_000)
        .selectExpr("xxhash64(id)", f"DATE '{DAY}'", "id % 20")
        .toDF(*table.schema.names)
    )
    table.append_batches(df)
    table.compact(target_bytes=250_000)
    assert [
        150_000 < path.stat().st_size <= 250_000 for path in list_data_files(output_dir)
    ] == [True] * 4
    assert table.read().count() == 100_000


def test_streaming_appends_trigger_auto_compaction(spark, output_dir, monkeypatch):
    monkeypatch.setattr(BatchLog, "SPARE_FILES", 2)
    table = BatchLog(spark, output_dir, SCHEMA)
    for batch_id in range(5):
        table.append(spark.createDataFrame([(batch_id, DAY)], SCHEMA), batch_id)
    assert (len(list_data_files(output_dir)), table.read().count()) == (2, 5)
