"""Streaming jobs that monitor each kitchen for rushes and for one-hour windows of mostly delayed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import measures, times
from ticketrail.operators.intervals import merge_spans_per_day, merge_spans_per_key
from ticketrail.operators.timings import (
    TIMING_COLUMNS,
    TIMING_SCHEMA,
    filter_known_branch,
    timed,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.keyed import KeyedTable
from ticketrail.storage.tables import (
    BatchLog,
    DatePartitionedTable,
    collect_distinct_dates,
    build_date_filter,
)
from ticketrail.storage.workspace import checkpoint, run_in_parallel, resolve_output_dir
from ticketrail.streaming.orders import stream_accepted_orders
from ticketrail.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    await_queries,
    start,
)

STALE_AFTER_SECONDS = 6 * times.HOUR
MIN_WINDOW_ORDERS = 3
RUSH_GAP_SECONDS = 600
MIN_RUSH_ORDERS = 3


def count_tickets_by_sliding_window(tickets: DataFrame) -> DataFrame:
    """Count timed and delayed tickets per branch in one-hour windows of local done time, sliding every 15 minutes."""
    window_start = F.window("kitchen_done", "60 minutes", "15 minutes")["start"].alias(
        "window_start"
    )
    return (
        tickets.groupBy("branch_code", window_start)
        .agg(
            measures.valid_count().alias("timed_orders"),
            measures.delayed_count().alias("delayed_orders"),
        )
        .withColumn("window_s", times.to_epoch_seconds(F.col("window_start")))
    )


class DelayAlerts:
    """The ``delay_alerts`` table and its ``window_counts`` state table. A retracted alert has ``is_alarming`` false.

    A micro-batch looks up and appends only its own windows. Each window records the last batch applied to it,
    so replays are idempotent.
    """

    _WINDOW = ("window_s", "branch_code")
    _SCHEMA = (
        "window_s BIGINT, branch_code STRING, window_start TIMESTAMP_NTZ, timed_orders BIGINT, "
        "delayed_orders BIGINT, is_alarming BOOLEAN, batch_id BIGINT"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.alerts = KeyedTable(
            spark, f"{folder}/delay_alerts", self._SCHEMA, self._WINDOW, ["batch_id"]
        )
        self.counts = KeyedTable(
            spark, f"{folder}/window_counts", self._SCHEMA, self._WINDOW, ["batch_id"]
        )

    def add(self, tickets: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint(count_tickets_by_sliding_window(tickets))
        existing_counts = self.counts.lookup(batch_counts.select(*self._WINDOW))

        def merge_count(name: str) -> Column:
            return F.coalesce(
                F.max(F.when(F.col("batch_id") == batch_id, F.col(name))), F.sum(name)
            ).alias(name)

        order_count = F.col("timed_orders")
        is_alarming = (order_count >= MIN_WINDOW_ORDERS) & (
            F.col("delayed_orders") * 2 > order_count
        )
        windows = (
            batch_counts.unionByName(existing_counts, allowMissingColumns=True)
            .groupBy(*self._WINDOW, "window_start")
            .agg(
                merge_count("timed_orders"),
                merge_count("delayed_orders"),
                F.max("is_alarming").alias("was_alarming"),
            )
            .withColumns({"is_alarming": is_alarming, "batch_id": F.lit(batch_id)})
        )
        # Write alerts first, because a retry needs the previous counts to determine which alerts to retract.
        self.alerts.upsert(windows.filter(F.col("is_alarming") | F.col("was_alarming")))
        self.counts.upsert(windows)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return (
            self.alerts.read()
            .filter("is_alarming")
            .drop("window_s", "is_alarming", "batch_id")
        )


def stream_delay_alert_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Alert when most orders that a branch finished within a one-hour sliding window were delayed.

    An alert is retracted if later orders bring the delayed share to half or less. An order loaded over six hours
    after it was done is too stale to act on and goes to ``late_orders``. Staleness depends on the row alone, not
    on a watermark, so replaying history raises the same alerts.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_delay_alert_windows")
    alerts = DelayAlerts(spark, output_dir)
    late_schema = f"{TIMING_SCHEMA}, loaded_at TIMESTAMP_NTZ, load_date DATE"
    late_orders = BatchLog(spark, f"{output_dir}/late_orders", late_schema, "load_date")
    is_stale = F.col("loaded_at") > times.from_epoch_seconds(
        F.col("done_s") + STALE_AFTER_SECONDS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        fresh = batch_df.filter(~is_stale)
        stale = batch_df.filter(is_stale)
        run_in_parallel(
            spark,
            [
                lambda: alerts.add(fresh, batch_id),
                lambda: late_orders.append(stale, batch_id),
            ],
        )

    columns = (
        *TIMING_COLUMNS,
        "branch_code",
        "centiminutes",
        "is_delayed",
        "done_s",
        "loaded_at",
        "load_date",
    )
    tickets = filter_known_branch(
        timed(stream_accepted_orders(spark, data_dir, pace, rules))
    ).select(*columns)
    await_queries(start(tickets, write_batch, output_dir, "delay_alerts", pace))
    return alerts.read()


class TicketSessionTable:
    """A table of gap-based ticket sessions per branch, split at UTC midnight.

    A late ticket can merge two sessions of any age, which Spark's session windows support only with unbounded
    state. Instead, each micro-batch merges into its own date partitions, and reads merge sessions across midnight.
    """

    _AMOUNTS = ("rush_orders", "delayed_orders")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "branch_code STRING, start BIGINT, end BIGINT, rush_orders BIGINT, delayed_orders BIGINT, "
            "batch_id BIGINT, received_date DATE"
        )
        self.table = DatePartitionedTable(spark, path, schema, "received_date")

    @staticmethod
    def of_single_orders(orders: DataFrame) -> DataFrame:
        """Convert each accepted order with a received time and a known branch into a single-order session."""
        received = F.col("received_s")
        return filter_known_branch(orders.filter(received.isNotNull())).select(
            "branch_code",
            received.alias("start"),
            received.alias("end"),
            F.lit(1).alias("rush_orders"),
            F.col("is_delayed").cast("int").alias("delayed_orders"),
            times.from_epoch_seconds(received).cast("date").alias("received_date"),
        )

    def add(self, sessions: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Each partition records its last batch, so replays are idempotent."""
        dates = collect_distinct_dates(sessions, "received_date")
        existing = self.table.recovered(dates)
        dates -= collect_distinct_dates(
            existing.filter(F.col("batch_id") >= batch_id), "received_date"
        )
        combined = (
            existing.drop("batch_id")
            .unionByName(sessions)
            .filter(build_date_filter("received_date", dates))
        )
        merged = merge_spans_per_day(
            combined, ["branch_code", "received_date"], self._AMOUNTS, RUSH_GAP_SECONDS
        )
        self.table.rewrite(merged.withColumn("batch_id", F.lit(batch_id)), dates)

    def rushes(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return the sessions with at least ``MIN_RUSH_ORDERS`` orders, with timestamps in local time."""
        sessions = merge_spans_per_key(
            self.table.read(), ["branch_code"], self._AMOUNTS, RUSH_GAP_SECONDS
        )
        return sessions.filter(F.col("rush_orders") >= MIN_RUSH_ORDERS).select(
            "branch_code",
            times.local_time(F.col("start"), rules.zone).alias("first_received"),
            times.local_time(F.col("end"), rules.zone).alias("last_received"),
            *self._AMOUNTS,
        )


def stream_rush_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect rushes (three or more orders at a branch, at most ten minutes apart) as orders arrive."""
    output_dir = resolve_output_dir(spark, output_dir, "stream_rush_sessions")
    session_table = TicketSessionTable(spark, f"{output_dir}/bursts")
    sessions = TicketSessionTable.of_single_orders(
        stream_accepted_orders(spark, data_dir, pace, rules)
    )
    await_queries(start(sessions, session_table.add, output_dir, "rush_sessions", pace))
    return session_table.rushes(rules)
