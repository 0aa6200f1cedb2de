"""Date-partitioned Parquet output tables, updated one partition at a time.

Every update is an append or a dynamic partition overwrite, so other partitions are untouched and any Parquet
reader can use the result. Updates are idempotent, so jobs can restart safely. Each table assumes a single writer.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.operators.balance import semi_join, anti_join
from ticketrail.operators.ordering import get_latest_rows, sort_evenly
from ticketrail.storage import files
from ticketrail.storage.workspace import checkpoint

Dates = Collection[date | None]
TARGET_FILE_BYTES = 128 * 2**20
_ROWS_PER_APPEND_TASK = 2_000_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_distinct_dates(df: DataFrame, column: Column | str) -> set[date | None]:
    """Collect a column's distinct dates to the driver. Date cardinality is bounded regardless of row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


def build_date_filter(column: str, dates: Dates) -> Column:
    """Build a predicate that matches the given dates, where ``None`` matches a null date."""
    # Use SQL literals, because Python dates before 1583 are not converted correctly to the JVM.
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in dates if day is not None
    )
    in_dates = (
        F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)
    )
    return in_dates | F.col(column).isNull() if None in dates else in_dates


class DatePartitionedTable:
    """A Parquet table partitioned by ``date_column``.

    If ``order`` is set, each partition's rows are in that sort order when its files are read in file name order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        date_column: str = "business_date",
        order: Sequence[Column | str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.date_column = date_column
        self.order = order
        self._pending_note = f"{path}/_pending.json"
        self._complete_note = f"{path}/_complete_through.json"

    @staticmethod
    def at(spark: SparkSession, path: str) -> DatePartitionedTable:
        """Open the table at ``path``, inferring its schema and partition column from its files."""
        pending = files.read_metadata_file(spark, f"{path}/_pending.json")
        if pending:
            return DatePartitionedTable(
                spark,
                path,
                spark.read.parquet(pending["folder"]).schema,
                pending["date_column"],
            )
        partition_columns = {
            name.partition("=")[0]
            for name in files.list_entry_names(spark, path)
            if "=" in name
        }
        if len(partition_columns) != 1:
            raise ValueError(f"{path} is not a table with a folder for each date")
        (date_column,) = partition_columns
        schema = (
            spark.read.parquet(path)
            .withColumn(date_column, F.lit(None).cast("date"))
            .schema
        )
        return DatePartitionedTable(spark, path, schema, date_column)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the table, or only the partitions for ``dates``. A table that was never written reads as empty."""
        existing_dates = self.stored_dates()
        selected_dates = (
            existing_dates if dates is None else existing_dates.intersection(dates)
        )
        if not selected_dates:
            return create_empty_df(self.spark, self.schema)
        # Pass explicit partition paths so Spark does not list the files of every other partition.
        paths = (
            [self.path]
            if selected_dates == existing_dates
            else map(self._folder, selected_dates)
        )
        return self._conform(
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def stored_dates(self) -> set[date | None]:
        """List the partition dates from directory names, without reading any rows."""
        prefix = f"{self.date_column}="
        partition_dirs = (
            name
            for name in files.list_entry_names(self.spark, self.path)
            if name.startswith(prefix)
        )
        values = (name.removeprefix(prefix) for name in partition_dirs)
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def file_sizes(self) -> DataFrame:
        """Return the number of data ``files`` and their total ``bytes`` for each partition ``date``."""
        if not self.stored_dates():
            return create_empty_df(
                self.spark, StructType.fromDDL("date DATE, files BIGINT, bytes BIGINT")
            )
        partition_date = (
            F.regexp_extract("path", "=([^/]+)/[^/]+$", 1)
            .try_cast("date")
            .alias("date")
        )
        files_by_date = files.list_data_files(self.spark, self.path).groupBy(
            partition_date
        )
        return files_by_date.agg(
            F.count("path").alias("files"), F.sum("length").alias("bytes")
        )

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, spare_files: int = 0
    ) -> None:
        """Compact partitions that exceed their target file count by more than ``spare_files``. Rows are unchanged.

        Compacted files are smaller than their inputs combined, so this repeats until no partition qualifies.
        """
        if target_bytes < 1 or self.order:
            raise ValueError(
                "only a table without an order can be compacted, and only toward a positive size"
            )
        self._finish_interrupted_rewrite()
        target_file_count = F.ceil(F.col("bytes") / target_bytes)
        while True:
            fragmented = self.file_sizes().filter(
                F.col("files") > target_file_count + spare_files
            )
            file_counts = dict(fragmented.select("date", target_file_count).collect())
            if not file_counts:
                return
            self.rewrite(self.read(file_counts), file_counts, file_counts)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")

    def replace_dates(
        self, df: DataFrame, dates: Dates = (), file_counts: Mapping | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any other partitions in ``dates``.

        ``file_counts`` optionally maps each date to its number of output files.
        """
        dates_to_truncate = self.stored_dates().intersection(dates)
        if dates_to_truncate:
            dates_to_truncate -= collect_distinct_dates(df, self.date_column)
        if file_counts:
            self._save(
                _repartition_by_value(self._conform(df), self.date_column, file_counts),
                "dynamic",
            )
        else:
            self._write(df, "dynamic")
        # Dynamic overwrite skips partitions with no new rows, which would leave their old rows in place.
        for day in dates_to_truncate:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.date_column)
            empty_df.write.mode("overwrite").parquet(self._folder(day))

    def replace(self, df: DataFrame, scope: DataFrame) -> None:
        """Delete existing rows that match a row of ``scope`` on all its columns, and insert ``df``.

        If ``scope`` includes the date column, it must cover ``df``, and only its partitions are read. Otherwise
        the table is scanned once on the scope's columns to find the partitions to rewrite.
        """
        if self._is_new():
            self._write(df, "dynamic")
            return
        df = self._conform(df)
        affected = (
            scope
            if self.date_column in scope.columns
            else semi_join(self.read(), scope).unionByName(df)
        )
        dates = collect_distinct_dates(affected, self.date_column)
        self.rewrite(anti_join(self.read(dates), scope).unionByName(df), dates)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows that have the same non-null values in ``key_columns``."""
        self.replace(df, df.select(*key_columns))

    def merge(
        self, updates: DataFrame, key: str, version_columns: Sequence[str]
    ) -> None:
        """Merge ``updates``, keeping the latest row per ``key`` by ``version_columns``, regardless of arrival order."""
        latest_updates = get_latest_rows(self._conform(updates), [key], version_columns)
        if self._is_new():
            self._write(latest_updates, "dynamic")
            return
        latest_updates = checkpoint(latest_updates)
        existing = semi_join(self.read(), latest_updates.select(key)).select(
            key,
            F.struct(*version_columns).alias("_stored"),
            F.col(self.date_column).alias("_stored_on"),
        )
        is_new = F.col("_stored").isNull()
        is_newer = F.struct(*version_columns) > F.col("_stored")
        upserts = checkpoint(
            latest_updates.join(existing, key, "left").filter(is_new | is_newer)
        )
        old_date = F.when(is_new, F.col(self.date_column)).otherwise(
            F.col("_stored_on")
        )
        dates = collect_distinct_dates(
            upserts, F.explode(F.array(self.date_column, old_date))
        )
        self.rewrite(
            anti_join(self.read(dates), upserts.select(key)).unionByName(
                self._conform(upserts)
            ),
            dates,
        )

    def rewrite(
        self, df: DataFrame, dates: Dates, file_counts: Mapping | None = None
    ) -> None:
        """Overwrite partitions like ``replace_dates``, for a DataFrame derived from this same table.

        Spark swaps partitions one at a time, so a failure midway could lose the only copy of some rows.
        The rows are therefore staged first, and the next update completes any interrupted swap.
        """
        if not dates:
            return
        if not self.stored_dates().intersection(dates):
            self._write(df, "dynamic")
            return
        with files.staging_folder(self.spark, f"{self.path}/_staging") as staging_dir:
            staged = write_table(self._conform(df), staging_dir)
            iso_dates = [day and day.isoformat() for day in dates]
            pending = {
                "folder": staging_dir,
                "date_column": self.date_column,
                "dates": iso_dates,
            }
            files.write_note(self.spark, self._pending_note, pending)
            self.replace_dates(staged, dates, file_counts)
            files.write_note(self.spark, self._pending_note, None)

    def recovered(self, dates: Dates | None = None) -> DataFrame:
        """Complete any interrupted rewrite, then read the table. Intended for the table's writer."""
        self._finish_interrupted_rewrite()
        return self.read(dates)

    def recovered_dates(self) -> set[date | None]:
        """Complete any interrupted rewrite, then list the partition dates."""
        self._finish_interrupted_rewrite()
        return self.stored_dates()

    def complete_through(self) -> date | None:
        """Return the high-water mark date an incremental load resumes from, or ``None`` if a full load is needed."""
        high_water_mark = files.read_metadata_file(self.spark, self._complete_note)
        return high_water_mark and date.fromisoformat(high_water_mark)

    def mark_complete(self) -> None:
        """Mark the table complete through its latest date. After a failure, directories alone cannot prove this."""
        if dates := self.stored_dates() - {None}:
            files.write_note(self.spark, self._complete_note, max(dates).isoformat())

    def _folder(self, day: date | None) -> str:
        return f"{self.path}/{self.date_column}={day or _NULL_PARTITION}"

    def _is_new(self) -> bool:
        self._finish_interrupted_rewrite()
        return not self.stored_dates()

    def _finish_interrupted_rewrite(self) -> None:
        pending = files.read_metadata_file(self.spark, self._pending_note)
        if pending:
            staged = self.spark.read.schema(self.schema).parquet(pending["folder"])
            self.replace_dates(
                staged, [day and date.fromisoformat(day) for day in pending["dates"]]
            )
            files.write_note(self.spark, self._pending_note, None)

    def _write(self, df: DataFrame, mode: str) -> None:
        # Both layouts spread a large partition across many tasks and write a small one as a single file.
        if self.order:
            self._save(
                self._conform(sort_evenly(df, self.date_column, *self.order)), mode
            )
        else:
            self._save(self._conform(df).hint("rebalance", self.date_column), mode)

    def _save(self, df: DataFrame, mode: str) -> None:
        """Write ``df`` in ``append``, ``static`` (table overwrite) or ``dynamic`` (partition overwrite) mode."""
        writer = df.write.partitionBy(self.date_column)
        if mode == "append":
            writer.mode("append").parquet(self.path)
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
                self.path
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema.toNullable())


class BatchLog(DatePartitionedTable):
    """An append-only, date-partitioned table where replaying a batch does not create duplicates.

    Rows retain their ``batch_id``, even after compaction. A batch whose ID exceeds all previous IDs is appended
    directly. Any other batch is first compared with the rows already stored under its ID.
    """

    # Number of excess files a partition may accumulate before a stream compacts it.
    SPARE_FILES = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str = "business_date",
    ) -> None:
        super().__init__(spark, path, f"{schema}, batch_id BIGINT", date_column)
        self._highest_note = f"{path}/_highest_batch.json"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, replacing any rows written by a previous attempt at the same batch."""
        self._write(
            self._unstored(df.withColumn("batch_id", F.lit(batch_id)), [batch_id]),
            "append",
        )
        if (batch_id + 1) % self.SPARE_FILES == 0:
            self.compact(spare_files=self.SPARE_FILES)

    def append_batches(self, df: DataFrame) -> None:
        """Idempotently append up to a few thousand batches, identified by ``df.batch_id``. Batches never share a file."""
        row_counts = dict(df.groupBy("batch_id").count().collect())
        if row_counts:
            task_counts = {
                batch_id: math.ceil(count / _ROWS_PER_APPEND_TASK)
                for batch_id, count in row_counts.items()
            }
            self._save(
                _repartition_by_value(
                    self._unstored(df, row_counts), "batch_id", task_counts
                ),
                "append",
            )

    def _unstored(self, df: DataFrame, batch_ids: Collection[int]) -> DataFrame:
        """Return the rows of new or changed batches, after deleting any existing rows of those batches."""
        df, is_new = self._conform(df), self._is_new()
        max_batch_id = (
            None if is_new else files.read_metadata_file(self.spark, self._highest_note)
        )
        if max_batch_id is None and not is_new:
            max_batch_id = self.read().agg(F.max("batch_id")).first()[0]
        files.write_note(
            self.spark, self._highest_note, max({max_batch_id, *batch_ids} - {None})
        )
        if max_batch_id is None or min(batch_ids) > max_batch_id:
            return df

        existing = self.read().filter(F.col("batch_id").isin(*batch_ids))
        checksums = (
            set(side.groupBy("batch_id").agg(fingerprint(*side.columns)).collect())
            for side in (df, existing)
        )
        unchanged_ids = {batch_id for batch_id, _ in set.intersection(*checksums)}
        needs_write = F.col("batch_id").isin(
            [batch_id for batch_id in batch_ids if batch_id not in unchanged_ids]
        )
        dates = collect_distinct_dates(existing.filter(needs_write), self.date_column)
        if not dates:
            return df.filter(needs_write)
        # Checkpoint first, because the input may be derived from the files that are about to be replaced.
        rows_to_write = checkpoint(df.filter(needs_write))
        self.rewrite(self.read(dates).filter(~needs_write), dates)
        return rows_to_write


def fingerprint(*columns: str) -> Column:
    """Build an aggregate expression that computes an order-independent checksum of the rows.

    Spark's hash skips nulls, so each value is paired with a null flag. Otherwise a value moving to an adjacent null
    column would go undetected. Hashes are summed in three 21-bit chunks, so trillions of rows do not overflow.
    """
    row_hash = F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), name))
    )
    return F.concat_ws(
        "-",
        *(
            F.sum(F.shiftright(row_hash, bits).bitwiseAND(2**21 - 1))
            for bits in (0, 21, 42)
        ),
    )


def _repartition_by_value(
    df: DataFrame, column: str, task_counts: Mapping
) -> DataFrame:
    """Repartition so each value of ``column`` gets the number of dedicated tasks given in ``task_counts``."""
    offsets = accumulate(task_counts.values(), initial=0)
    values_sql = ", ".join(
        f"('{value}', {offset}, {count})"
        for (value, count), offset in zip(task_counts.items(), offsets)
    )
    task_ranges = df.sparkSession.sql(
        f"VALUES {values_sql} AS shares(_value, _first, _count)"
    )
    joined = df.join(
        F.broadcast(task_ranges),
        F.expr(f"_value = coalesce(string({column}), '{None}')"),
    )
    task_id = F.col("_first") + F.pmod(
        F.hash(F.spark_partition_id(), *df.columns), "_count"
    )
    return (
        joined.select(*df.columns, task_id.alias("_task"))
        .repartitionById(sum(task_counts.values()), "_task")
        .drop("_task")
    )
