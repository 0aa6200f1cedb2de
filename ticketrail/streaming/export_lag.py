"""Measure the lag between an order closing in the change feed and being loaded into the export.

A stream-stream outer join would have to drop late rows and withhold the last unmatched ones. Instead, both
streams are logged by order, and each micro-batch rematches only its own orders around its own time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.operators.ordering import cumulative_frame
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import ORDER_CHANGES, POS_ORDERS
from ticketrail.storage.keyed import KeyedTable
from ticketrail.storage.workspace import run_in_parallel, resolve_output_dir
from ticketrail.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    await_queries,
    start,
)

MAX_LAG = timedelta(hours=1)
EVENT_SCHEMA = "change_id BIGINT, reference BIGINT, at TIMESTAMP_NTZ"
LAG_SCHEMA = (
    "change_id BIGINT, reference BIGINT, changed_at TIMESTAMP_NTZ, first_loaded_at TIMESTAMP_NTZ, "
    "lag_seconds BIGINT, batch_id BIGINT"
)


def build_order_events(
    changes: DataFrame, export: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union change feed close events with export load events. Only close events have a ``change_id``."""
    closed = changes.filter(F.col("status") == rules.status)
    close_events = closed.select(
        "change_id", "reference", F.col("changed_at").alias("at")
    )
    load_events = export.filter(F.col("reference").isNotNull()).select(
        "reference", F.col("loaded_at").alias("at")
    )
    return close_events.unionByName(load_events, allowMissingColumns=True)


def match_closings_to_loads(events: DataFrame) -> DataFrame:
    """Match each close event to its order's first load event within the following ``MAX_LAG``, if any.

    Close and load events are sorted together instead of joined. Time is split into ``MAX_LAG`` buckets, with each
    load also copied to the previous bucket, so an order with many changes is spread across many tasks.
    """
    bucket_seconds = int(MAX_LAG.total_seconds())
    bucket = times.floor_to(times.to_epoch_seconds(F.col("at")), bucket_seconds)
    is_load = F.col("change_id").isNull()
    buckets = F.when(is_load, F.array(bucket, bucket - bucket_seconds)).otherwise(
        F.array(bucket)
    )
    latest_first = Window.partitionBy("reference", "block").orderBy(
        F.desc("at"), F.asc_nulls_first("change_id")
    )
    next_loaded_at = F.min(F.when(is_load, F.col("at"))).over(
        cumulative_frame(latest_first)
    )
    loaded_at = F.when(
        F.col("next_landing") <= F.col("at") + MAX_LAG, F.col("next_landing")
    )
    return (
        events.distinct()
        .withColumn("block", F.explode(buckets))
        .withColumn("next_landing", next_loaded_at)
        .filter(~is_load)
        .withColumns(
            {
                "first_loaded_at": loaded_at,
                "lag_seconds": times.seconds_between(F.col("at"), loaded_at),
            }
        )
        .withColumnRenamed("at", "changed_at")
    )


def stream_export_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match closed orders in the change feed to the export. Orders not loaded within an hour have a null lag."""
    output_dir = resolve_output_dir(spark, output_dir, "stream_export_lag")
    event_log = KeyedTable(
        spark,
        f"{output_dir}/order_events",
        EVENT_SCHEMA,
        ["reference", "at", "change_id"],
    )
    lags = KeyedTable(
        spark, f"{output_dir}/export_lags", LAG_SCHEMA, ["change_id"], ["batch_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_range = batch_df.agg(
            F.min("at").cast("string"), F.max("at").cast("string")
        ).first()
        min_ts, max_ts = (F.lit(bound).cast("timestamp_ntz") for bound in time_range)
        existing = event_log.lookup(
            batch_df.select("reference"),
            F.col("at").between(min_ts - MAX_LAG, max_ts + MAX_LAG),
        )
        matched = match_closings_to_loads(batch_df.unionByName(existing)).filter(
            F.col("changed_at") <= max_ts
        )
        matched = matched.withColumn("batch_id", F.lit(batch_id))
        run_in_parallel(
            spark,
            [
                lambda: lags.upsert(matched),
                lambda: event_log.upsert(batch_df.dropna(subset="reference")),
            ],
        )

    changes = ORDER_CHANGES.stream(spark, data_dir, pace.files_per_batch)
    export = POS_ORDERS.stream(spark, data_dir, pace.files_per_batch)
    await_queries(
        start(
            build_order_events(changes, export, rules),
            write_batch,
            output_dir,
            "export_lag",
            pace,
        )
    )
    return lags.read().drop("batch_id")
