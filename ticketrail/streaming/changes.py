"""Streaming jobs over the change feed: a live order board and overdue ticket alerts.

Each order's state is a minimum or maximum over its changes, so duplicates and arrival order do not affect it.
The streaming queries are stateless. State is stored in keyed tables, which micro-batches only append to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.operators.balance import lookup
from ticketrail.operators.ordering import get_latest_rows
from ticketrail.operators.versions import CHANGE_SORT_COLUMNS, parse_changes
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import BRANCHES, ORDER_CHANGES
from ticketrail.storage import files
from ticketrail.storage.keyed import KeyedTable
from ticketrail.storage.workspace import checkpoint, resolve_output_dir
from ticketrail.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    await_queries,
    start,
)

BOARD_SCHEMA = (
    "reference BIGINT, change_id BIGINT, status INT, branch_code STRING, stage STRING, "
    "period_minutes DOUBLE, changed_at TIMESTAMP_NTZ, is_deleted BOOLEAN"
)
_MICROS_PER_SECOND = 1_000_000


def get_order_board_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the order board table. Deleted orders remain as tombstones, flagged with ``is_deleted``."""
    return KeyedTable(
        spark,
        f"{output_dir}/order_board",
        BOARD_SCHEMA,
        ["reference"],
        CHANGE_SORT_COLUMNS,
    )


def derive_order_states(changes: DataFrame) -> DataFrame:
    """Derive the order's state after each change, including its kitchen ``stage``."""
    stage = (
        F.when(F.col("done_s").isNotNull(), "done")
        .when(F.col("received_s").isNotNull(), "cooking")
        .otherwise("waiting")
    )
    state_columns = (
        *CHANGE_SORT_COLUMNS,
        "is_deleted",
        "status",
        "branch_key",
        stage.alias("stage"),
        "period_minutes",
    )
    return parse_changes(changes).select("reference", *state_columns)


def stream_order_board(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a board of each order's latest state and branch. Deleted orders are excluded from the result."""
    output_dir = resolve_output_dir(spark, output_dir, "stream_order_board")
    board = get_order_board_table(spark, output_dir)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        branches = BRANCHES.read(spark, data_dir).select(
            "branch_key", F.col("reference").alias("branch_code")
        )
        board.upsert(
            lookup(
                get_latest_rows(batch_df, ["reference"], CHANGE_SORT_COLUMNS),
                branches,
                ["branch_key"],
            )
        )

    states = derive_order_states(
        ORDER_CHANGES.stream(spark, data_dir, pace.files_per_batch)
    )
    await_queries(start(states, write_batch, output_dir, "order_board", pace))
    return board.read().filter(~F.col("is_deleted")).drop("changed_at", "is_deleted")


def derive_ticket_deadlines(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive ticket due and done times per change, in epoch seconds. ``clock_s`` is the event time, rounded up."""
    changed_at_micros = times.to_epoch_micros(F.col("changed_at"))
    return parse_changes(changes, rules).select(
        "reference",
        (F.col("received_s") + rules.threshold_seconds).alias("due_s"),
        "done_s",
        F.ceil(changed_at_micros.cast("decimal(19,0)") / _MICROS_PER_SECOND)
        .cast("long")
        .alias("clock_s"),
    )


class OverdueAlerts:
    """The ``overdue_alerts`` table and its ``tickets`` state table. A retracted alert has a null ``alert``.

    The clock is the latest event time seen across all orders. Each micro-batch evaluates its own tickets and
    those that became due since the previous batch, so an alert fires even if its order does not change again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def build_table(name: str, columns_ddl: str) -> KeyedTable:
            schema = f"reference BIGINT, alert STRING, {columns_ddl}, batch_id BIGINT"
            return KeyedTable(
                spark, f"{folder}/{name}", schema, ["reference"], ["batch_id"]
            )

        self.spark = spark
        self.alerts = build_table(
            "overdue_alerts", "due_at TIMESTAMP_NTZ, done_at TIMESTAMP_NTZ"
        )
        self.tickets = build_table(
            "tickets", "due_s BIGINT, done_s BIGINT, clock_s BIGINT"
        )
        self._clock_note = f"{folder}/clock.json"

    def update(self, deadlines: DataFrame, batch_id: int) -> None:
        """Update alerts and ticket state from a micro-batch of ``derive_ticket_deadlines`` output."""
        previous_time = files.read_metadata_file(self.spark, self._clock_note)
        ticket_versions = self.tickets.versions()
        clock_source = (
            deadlines
            if previous_time is not None
            else deadlines.unionByName(ticket_versions, allowMissingColumns=True)
        )
        current_time = clock_source.agg(
            F.greatest(F.max("clock_s"), F.lit(previous_time))
        ).first()[0]
        due, done = F.col("due_s"), F.col("done_s")
        is_overdue = done.isNull() & (due < current_time)
        newly_overdue = ticket_versions.filter(
            is_overdue if previous_time is None else is_overdue & (due >= previous_time)
        )
        existing = self.tickets.lookup(
            deadlines.select("reference").union(newly_overdue.select("reference"))
        )

        earliest_times = (F.min(name).alias(name) for name in ("due_s", "done_s"))
        alert = F.when(done > due, "done_late").when(is_overdue, "still_open")
        tickets = checkpoint(
            deadlines.unionByName(existing, allowMissingColumns=True)
            .groupBy("reference")
            .agg(
                *earliest_times,
                F.max("clock_s").alias("clock_s"),
                F.max("alert").alias("earlier_alert"),
            )
            .withColumns({"alert": alert, "batch_id": F.lit(batch_id)})
        )
        # Write alerts first and the clock last, so a retry after a failure reprocesses the same tickets.
        alerts = tickets.dropna("all", subset=["alert", "earlier_alert"])
        self.alerts.upsert(
            alerts.withColumns(
                {
                    "due_at": times.from_epoch_seconds(due),
                    "done_at": times.from_epoch_seconds(done),
                }
            )
        )
        self.tickets.upsert(tickets)
        files.write_note(self.spark, self._clock_note, current_time)


def stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Alert on tickets whose kitchen time exceeds the threshold, even if no done time ever arrives."""
    output_dir = resolve_output_dir(spark, output_dir, "stream_overdue_alerts")
    overdue = OverdueAlerts(spark, output_dir)
    deadlines = derive_ticket_deadlines(
        ORDER_CHANGES.stream(spark, data_dir, pace.files_per_batch), rules
    )
    await_queries(start(deadlines, overdue.update, output_dir, "overdue_alerts", pace))
    return overdue.alerts.read().dropna(subset="alert").drop("batch_id")
