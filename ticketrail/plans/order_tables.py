"""Incrementally maintain the latest row per order, and a summary of those rows, as corrections arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.functions import times
from ticketrail.functions.measures import null_to_zero
from ticketrail.operators.ordering import get_latest_rows
from ticketrail.operators.timings import with_raw_kitchen_times
from ticketrail.operators.versions import (
    CHANGE_SORT_COLUMNS,
    ORDER_VALUE_COLUMNS,
    RAW_ORDER_SCHEMA,
    deduplicate_export,
    flatten_changes,
    parse_changes,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import ORDER_CHANGES, POS_ORDERS
from ticketrail.storage import files
from ticketrail.storage.keyed import KeyedTable
from ticketrail.storage.tables import (
    DatePartitionedTable,
    collect_distinct_dates,
    write_table,
)
from ticketrail.storage.workspace import checkpoint, run_in_parallel, resolve_output_dir


def latest_order_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the export to each order's last loaded version, writing null-reference rows separately."""
    output_dir = resolve_output_dir(spark, output_dir, "latest_order_versions")
    export = POS_ORDERS.read(spark, data_dir)
    columns = [
        *StructType.fromDDL(RAW_ORDER_SCHEMA).names,
        "loaded_at",
        "copies",
        "versions",
    ]
    latest_orders, _ = run_in_parallel(
        spark,
        [
            lambda: write_table(
                deduplicate_export(export).select(columns),
                f"{output_dir}/latest_orders",
            ),
            lambda: write_table(
                export.filter(F.col("reference").isNull()),
                f"{output_dir}/unnumbered_rows",
            ),
        ],
    )
    return latest_orders


class CurrentOrders:
    """A persisted table of each order's latest version, from the export or from the change feed.

    Rows carry a version timestamp, and deleted orders are retained as tombstones. Merges are therefore
    idempotent and independent of batching and arrival order, and a stale change never restores a deleted order.
    """

    # On a timestamp tie, an export row takes precedence over a change.
    _VERSION = ("version_at", "is_export", "change_id", *ORDER_VALUE_COLUMNS)
    _BOOKKEEPING = "version_at TIMESTAMP_NTZ, is_export BOOLEAN, change_id BIGINT, is_deleted BOOLEAN"

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{RAW_ORDER_SCHEMA}, {self._BOOKKEEPING}, order_date DATE"
        self.table = DatePartitionedTable(spark, path, schema, "order_date")

    def merge_export(self, export: DataFrame) -> None:
        """Upsert export rows, using ``loaded_at`` as the version timestamp."""
        metadata = {
            "is_export": F.lit(True),
            "is_deleted": F.lit(False),
            "change_id": F.lit(None).cast("long"),
        }
        keyed_rows = with_raw_kitchen_times(
            export.filter(F.col("reference").isNotNull())
        )
        self._merge(
            keyed_rows.withColumns({"version_at": F.col("loaded_at"), **metadata})
        )

    def merge_changes(self, changes: DataFrame) -> None:
        """Merge inserts, updates and deletes, using ``changed_at`` as the version timestamp."""
        metadata = {"version_at": F.col("changed_at"), "is_export": F.lit(False)}
        self._merge(flatten_changes(changes).withColumns(metadata))

    def read(self) -> DataFrame:
        """Return non-deleted orders with their raw values and ``origin`` (export or change)."""
        return (
            self.table.read()
            .filter(~F.col("is_deleted"))
            .withColumn(
                "origin", F.when(F.col("is_export"), "export").otherwise("change")
            )
            .drop("version_at", "is_export", "change_id", "is_deleted", "order_date")
        )

    def _merge(self, versions: DataFrame) -> None:
        self.table.merge(_with_order_date(versions), "reference", self._VERSION)


def merge_order_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export's orders, then apply the change feed's inserts, updates and deletes."""
    orders = CurrentOrders(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'merge_order_changes')}/current_orders",
    )
    orders.merge_export(POS_ORDERS.read(spark, data_dir))
    orders.merge_changes(ORDER_CHANGES.read(spark, data_dir))
    return orders.read()


class RefreshedSummary:
    """A materialised summary per business date and branch key, refreshed incrementally from the change feed.

    ``order_states`` holds each order's current contribution. A batch looks up only the affected orders, subtracts
    their old contributions and adds the new ones. Results are staged and recorded before either table is updated,
    so an interrupted batch is rolled forward rather than double-counted.
    """

    _GROUP = ("business_date", "branch_key")
    _SUMS = ("total_orders", "valid_orders", "delayed_orders", "centiminutes")

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.states = KeyedTable(
            spark,
            f"{folder}/order_states",
            "reference BIGINT, changed_at TIMESTAMP_NTZ, change_id BIGINT, business_date DATE, "
            "branch_key BIGINT, counts BOOLEAN, centiminutes BIGINT, is_delayed BOOLEAN",
            ["reference"],
            CHANGE_SORT_COLUMNS,
        )
        self.summary = DatePartitionedTable(
            spark,
            f"{folder}/branch_summary",
            "business_date DATE, branch_key BIGINT, total_orders BIGINT, valid_orders BIGINT, "
            "delayed_orders BIGINT, mean_minutes DOUBLE, centiminutes BIGINT",
        )
        self._consumed_note = f"{folder}/consumed_files.json"
        self._pending_note = f"{folder}/pending_batch.json"

    def catch_up(self, data_dir: str, batches: int) -> None:
        """Apply new and modified feed files, including late data, in up to ``batches`` batches split by ``sent_at``."""
        file_listing = files.list_data_files(self.spark, ORDER_CHANGES.path(data_dir))
        fingerprints = dict(
            file_listing.select(
                "path", F.xxhash64("modificationTime", "length")
            ).collect()
        )
        processed_files = (
            files.read_metadata_file(self.spark, self._consumed_note) or {}
        )
        new_files = [
            path
            for path, fingerprint in fingerprints.items()
            if processed_files.get(path) != fingerprint
        ]
        if not new_files:
            return
        remaining = self.spark.read.schema(ORDER_CHANGES.schema).parquet(*new_files)
        sent_at = F.col("sent_at")
        cutoffs = F.percentile_approx(
            sent_at, [i / batches for i in range(1, batches + 1)], 100
        )
        cutoffs, max_sent_at = remaining.agg(
            cutoffs.cast("array<string>"), F.max(sent_at).cast("string")
        ).first()
        for cutoff in dict.fromkeys([*cutoffs[:-1], max_sent_at]) if cutoffs else ():
            is_in_batch = sent_at <= F.lit(cutoff).cast("timestamp_ntz")
            self.apply(remaining.filter(is_in_batch))
            remaining = remaining.filter(~is_in_batch)
        files.write_note(self.spark, self._consumed_note, fingerprints)

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch. Changes that were already applied or superseded have no effect."""
        self._complete_pending()
        has_group_keys = (
            F.col("branch_key").isNotNull() & F.col("business_date").isNotNull()
        )
        is_reportable = ~F.col("is_deleted") & F.col("status").eqNullSafe(
            self.rules.status
        )
        is_counted = has_group_keys & is_reportable & ~F.col("has_unreadable_time")
        incoming_states = (
            parse_changes(changes, self.rules)
            .withColumn("counts", is_counted)
            .to(self.states.schema)
        )
        old_states = self.states.lookup(changes.select("reference"))

        with files.staging_folder(self.spark, f"{self.folder}/_staging") as staging_dir:
            new_states = get_latest_rows(
                incoming_states.unionByName(old_states),
                ["reference"],
                CHANGE_SORT_COLUMNS,
            )
            new_states = write_table(new_states, f"{staging_dir}/states")
            deltas = self._summed(
                self._contributions(new_states, 1), self._contributions(old_states, -1)
            )
            deltas = checkpoint(
                deltas.filter(" OR ".join(f"{name} <> 0" for name in self._SUMS))
            )
            dates = collect_distinct_dates(deltas, "business_date")
            totals = self._summed(deltas, self.summary.read(dates)).filter(
                F.col("total_orders") > 0
            )
            mean_minutes = F.try_divide("centiminutes", F.col("valid_orders") * 100)
            write_table(
                totals.withColumn("mean_minutes", mean_minutes),
                f"{staging_dir}/summary",
            )
            files.write_note(
                self.spark,
                self._pending_note,
                {"folder": staging_dir, "dates": list(map(str, dates))},
            )
            self._complete_pending()

    def read(self) -> DataFrame:
        return self.summary.read().drop("centiminutes")

    def _complete_pending(self) -> None:
        pending_batch = files.read_metadata_file(self.spark, self._pending_note)
        if not pending_batch:
            return
        staged_states = self.spark.read.schema(self.states.schema).parquet(
            f"{pending_batch['folder']}/states"
        )
        staged_summary = self.spark.read.schema(self.summary.schema).parquet(
            f"{pending_batch['folder']}/summary"
        )
        dates = list(map(date.fromisoformat, pending_batch["dates"]))
        writes = [
            lambda: self.states.upsert(staged_states),
            lambda: self.summary.replace_dates(staged_summary, dates),
        ]
        run_in_parallel(self.spark, writes)
        files.write_note(self.spark, self._pending_note, None)

    def _contributions(self, states: DataFrame, sign: int) -> DataFrame:
        metrics = (
            F.lit(1),
            F.col("centiminutes").isNotNull(),
            F.col("is_delayed"),
            null_to_zero("centiminutes"),
        )
        signed_metrics = (
            (metric.cast("long") * sign).alias(name)
            for name, metric in zip(self._SUMS, metrics)
        )
        return states.filter("counts").select(*self._GROUP, *signed_metrics)

    def _summed(self, left: DataFrame, right: DataFrame) -> DataFrame:
        combined = left.unionByName(right, allowMissingColumns=True)
        return combined.groupBy(*self._GROUP).agg(
            *(F.sum(name).alias(name) for name in self._SUMS)
        )


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally refresh the daily branch summary from batches of voided, deleted, retimed or reassigned orders."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    view = RefreshedSummary(
        spark,
        resolve_output_dir(spark, output_dir, "incremental_summary_refresh"),
        rules,
    )
    view.catch_up(data_dir, batches)
    return view.read()


def _with_order_date(orders: DataFrame) -> DataFrame:
    """Add the ``order_date`` partition column for tables that store ``business_date`` as a raw string."""
    return orders.withColumn("order_date", times.parse_date(F.col("business_date")))
