"""Helpers for starting streaming queries and awaiting their termination.

Orders arrive days late, so no query sets a watermark or drops late data. Each query stores its
checkpoint in ``_checkpoints`` under its output directory and writes idempotently, so micro-batches are
safe to replay. Rerunning a job with the same output directory therefore resumes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticketrail.storage.tables import create_empty_df
from ticketrail.storage.workspace import cached


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of new files per micro-batch; the rest are deferred to later batches.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query processes
            all available data and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each non-empty micro-batch's new or updated rows and batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union moves the batch into the caller's session; the streaming session has AQE disabled.
        with cached(
            create_empty_df(stream_df.sparkSession, batch_df.schema).unionByName(
                batch_df
            )
        ) as updates_df:
            if updates_df.count():
                write_batch(updates_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/_checkpoints/{name}")
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
