"""Compact the small files that repeated loads and streams leave in a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import measures
from ticketrail.operators.timings import TIMING_COLUMNS, TIMING_SCHEMA, read_accepted
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.tables import TARGET_FILE_BYTES, BatchLog, DatePartitionedTable
from ticketrail.storage.workspace import checkpoint, resolve_output_dir


def compact_timing_table(
    spark: SparkSession,
    data_dir: str,
    *,
    target_bytes: int = TARGET_FILE_BYTES,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append each load date's timings to a table partitioned by business date, then compact it.

    Batches already in the table are skipped. Returns per-date metrics read back from the compacted table.
    """
    table = BatchLog(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'compact_timing_table')}/loaded_timings",
        TIMING_SCHEMA,
    )
    batch_id = F.unix_date("load_date").alias("batch_id")
    table.append_batches(
        read_accepted(spark, data_dir, rules).select(*TIMING_COLUMNS, batch_id)
    )
    file_counts = _compact_table_files(table, target_bytes)

    stored = table.read().withColumn(
        "centiminutes", F.round(F.col("period_minutes") * 100).cast("long")
    )
    daily_metrics = stored.groupBy("business_date").agg(
        F.count_distinct("batch_id").alias("load_batches"),
        measures.order_count().alias("total_orders"),
        measures.valid_count().alias("valid_orders"),
        measures.mean_minutes().alias("mean_minutes"),
    )
    return daily_metrics.join(
        file_counts, F.col("business_date").eqNullSafe(F.col("date"))
    ).drop("date")


def compact_stored_table(
    spark: SparkSession, data_dir: str, *, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the table stored at ``data_dir``, such as a streaming sink.

    The table's writer must be idle. Returns each date's file count before and after compaction.
    """
    return _compact_table_files(DatePartitionedTable.at(spark, data_dir), target_bytes)


def _compact_table_files(table: DatePartitionedTable, target_bytes: int) -> DataFrame:
    table.recovered([])
    before = checkpoint(
        table.file_sizes().select("date", F.col("files").alias("files_before"))
    )
    table.compact(target_bytes)
    after = table.file_sizes().select("date", F.col("files").alias("files_after"))
    counts = before.unionByName(after, allowMissingColumns=True).groupBy("date")
    return counts.agg(
        *(F.sum(name).alias(name) for name in ("files_before", "files_after"))
    )
