"""Tests for date-partitioned tables, batch logs, keyed tables and the shared working directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import collect_sorted_rows, stopped_after
from ticketrail.storage import files, keyed
from ticketrail.storage.keyed import KeyedTable
from ticketrail.storage.tables import BatchLog, DatePartitionedTable
from ticketrail.storage.workspace import checkpoint, get_shared_dir

SCHEMA = "key BIGINT, version BIGINT, business_date DATE"
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def table(spark, output_dir):
    return DatePartitionedTable(spark, output_dir, SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_merge_moves_rows_between_partitions_and_ignores_older_versions(table, rows):
    table.merge(rows((1, 5, MONDAY), (2, 5, None), (3, 5, TUESDAY)), "key", ["version"])
    table.merge(
        rows((1, 6, None), (2, 7, TUESDAY), (2, 6, MONDAY), (3, 4, MONDAY)),
        "key",
        ["version"],
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 6, None),
        (2, 7, TUESDAY),
        (3, 5, TUESDAY),
    ]
    assert collect_sorted_rows(table.read([None, MONDAY])) == [(1, 6, None)]


def test_interrupted_upsert_loses_no_rows(table, rows):
    table.overwrite(rows((1, 1, MONDAY), (2, 1, MONDAY)))
    with stopped_after(files, "write_note"):
        table.upsert(rows((2, 2, MONDAY)), ["key"])
    # Simulate the worst-case crash: the partition's old files are deleted and the new ones are not yet in place.
    table.replace_dates(rows(), [MONDAY])

    table.upsert(rows((3, 1, TUESDAY)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (1, 1, MONDAY),
        (2, 2, MONDAY),
        (3, 1, TUESDAY),
    ]


def test_batch_append_is_idempotent(spark, output_dir, rows):
    log = BatchLog(spark, output_dir, SCHEMA)
    for batch_id in (0, 1, 1):
        log.append(rows((1, 1, MONDAY), (2, 1, None)), batch_id)
    assert collect_sorted_rows(log.read(), "key", "batch_id") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_partial_batch_can_be_overwritten_with_rows_from_same_log(
    spark, output_dir, rows
):
    log = BatchLog(spark, output_dir, SCHEMA)
    log.append(rows((1, 1, MONDAY), (2, 1, MONDAY)), 0)
    log.append(rows((1, 1, MONDAY)), 1)
    log.append(log.read().filter("batch_id = 0"), 1)
    assert collect_sorted_rows(log.read(), "key", "batch_id") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_keyed_table_compacts_versions_and_recovers_from_interruption(
    spark, output_dir, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "APPENDS_PER_TIER", 3)
    table = KeyedTable(spark, output_dir, SCHEMA, ["key"], ["version"])
    table.upsert(rows((1, 99, MONDAY), (-(2**63), 0, None)))
    table.upsert(rows((2, 0, None)))
    # Interrupt compaction after it writes the merged rows to the next tier but before it deletes the old ones.
    with stopped_after(DataFrameWriter, "parquet", calls=2):
        table.upsert(rows((2, 1, None)))
    for version in range(1, 7):
        table.upsert(rows((1, version, TUESDAY), (2, version, TUESDAY)))

    assert collect_sorted_rows(table.read()) == [
        (-(2**63), 0, None),
        (1, 99, MONDAY),
        (2, 6, TUESDAY),
    ]
    assert table.versions().count() <= 7
    lookup_keys = spark.createDataFrame(
        [(2,), (2,), (None,), (5,), (-(2**63),)], "key LONG"
    )
    assert collect_sorted_rows(table.lookup(lookup_keys)) == [
        (-(2**63), 0, None),
        (2, 6, TUESDAY),
    ]


def test_truncated_metadata_file_reads_as_none(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"dates": [')
    assert files.read_metadata_file(spark, str(tmp_path / "note.json")) is None


def test_checkpoint_writes_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
