"""Interval overlap operators that avoid self-joins.

A span has integer columns ``start`` and ``end``. Spans are partitioned into time blocks, and a hot key's events
are pre-aggregated by timestamp before the shuffle, so work per task is bounded by block width regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.functions.times import DAY, HOUR, floor_to
from ticketrail.operators.balance import join_back, repartition_by_count, split_by_skew
from ticketrail.operators.ordering import preceding_frame, cumulative_frame

# Span event types, in the order they are processed when timestamps tie.
_ENDS, _TAKES_OVER, _STARTS = range(3)


def sweep_spans(
    spans: DataFrame,
    keys: Sequence[str],
    block_width: int,
    at_start: Sequence[str] = (),
    at_end: Sequence[str] = (),
) -> DataFrame:
    """Run a sweep line over half-open spans, counting those ``open`` after each start or end ``moment``.

    A span is replicated to every ``block`` it overlaps. It is ``opened`` at its actual start, which may precede
    the block, and ``closed`` at the earlier of its end and the block's, so blocks are independent. ``started``
    and the sums of the ``at_start`` and ``at_end`` columns count each span once, at its actual start or end.
    """
    start = F.col("start")
    end = F.col("end")
    block = F.col("block")
    events = _explode_to_blocks(spans, block_width).select(
        "*",
        F.posexplode(F.array(start, F.least(end, block + block_width))).alias(
            "closes", "moment"
        ),
    )
    is_opening = F.col("closes") == 0
    is_span_start = is_opening & (start >= block)
    is_span_end = ~is_opening & (F.col("moment") == end)
    sweep_df = events.groupBy(*keys, "block", "moment").agg(
        F.count_if(is_opening).alias("opened"),
        F.count_if(~is_opening).alias("closed"),
        F.max(F.when(is_opening, end)).alias("latest_end"),
        F.count_if(is_span_start).alias("started"),
        *(F.sum(F.when(is_span_start, F.col(name))).alias(name) for name in at_start),
        *(F.sum(F.when(is_span_end, F.col(name))).alias(name) for name in at_end),
    )
    time_window = cumulative_frame(Window.partitionBy(*keys, "block").orderBy("moment"))
    return sweep_df.withColumn(
        "open", F.sum(F.col("opened") - F.col("closed")).over(time_window)
    )


def backlog_at_starts(sweep_df: DataFrame) -> DataFrame:
    """Filter ``sweep_spans`` output to start times and add ``backlog``, the count of earlier spans still open."""
    return sweep_df.filter(F.col("started") > 0).withColumn(
        "backlog", F.col("open") - F.col("opened")
    )


def oldest_backlog_at_starts(sweep_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``backlog`` at each start time with its ``oldest_start``, which is null for an empty backlog.

    A span can only become the oldest open span if it ends after all earlier ones, and it does so once they
    have all ended (a takeover event). The most recent takeover therefore identifies the oldest open span.
    """
    time_window = Window.partitionBy(*keys, "block").orderBy("moment")
    sweep_df = sweep_df.withColumn(
        "earlier_end", F.max("latest_end").over(preceding_frame(time_window))
    )
    takes_over_at = F.greatest("moment", "earlier_end")
    takeover_time = F.when(F.col("latest_end") > takes_over_at, takes_over_at)
    probe_time = F.when(F.col("started") > 0, F.col("moment"))
    events = sweep_df.select(
        "*", F.posexplode(F.array(takeover_time, probe_time)).alias("is_probe", "at")
    )
    events = events.dropna(subset="at")

    event_window = cumulative_frame(
        Window.partitionBy(*keys, "block").orderBy("at", "is_probe")
    )
    oldest = F.max(F.when(F.col("is_probe") == 0, F.col("moment"))).over(event_window)
    probes = backlog_at_starts(
        events.withColumn("oldest_start", oldest).filter(F.col("is_probe") == 1)
    )
    oldest_start = F.when(F.col("backlog") > 0, F.col("oldest_start")).alias(
        "oldest_start"
    )
    return probes.select(*keys, "moment", "backlog", oldest_start)


def with_backlog(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``backlog``, the count of earlier spans still open at each span's start, and their ``oldest_start``.

    ``spans`` must be checkpointed and measured in seconds. Spans are shuffled once, by key and hour. Keys that
    are skewed in any hour go through ``sweep_spans`` instead, and the results are joined back.
    """

    def with_skewed_backlog(skewed_df: DataFrame) -> DataFrame:
        backlogs = oldest_backlog_at_starts(sweep_spans(skewed_df, keys, DAY), keys)
        return join_back(
            skewed_df, backlogs.withColumnRenamed("moment", "start"), [*keys, "start"]
        )

    hour = floor_to(F.col("start"), HOUR)
    return split_by_skew(
        spans,
        keys,
        lambda df: _backlog_by_hour(df, keys),
        with_skewed_backlog,
        within=[hour],
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], gap: int = 0
) -> DataFrame:
    """Merge spans (in seconds) that overlap, touch or lie within ``gap`` of each other, summing ``sum_cols``.

    Spans are merged per day first, so only the daily results are merged across a key's full history. The
    denser a key's spans, the fewer rows reach that second stage.
    """
    return merge_spans_per_key(
        merge_spans_per_day(spans, keys, sum_cols, gap), keys, sum_cols, gap
    )


def merge_spans_per_day(
    spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], gap: int
) -> DataFrame:
    """Run the first stage of ``merge_spans``. Pre-aggregating by start caps each key and day at 86,400 rows."""
    sums = (F.sum(name).alias(name) for name in sum_cols)
    per_start = spans.groupBy(*keys, "start").agg(F.max("end").alias("end"), *sums)
    per_day = per_start.withColumn("day", floor_to(F.col("start"), DAY))
    return merge_spans_per_key(per_day, [*keys, "day"], sum_cols, gap).drop("day")


def merge_spans_per_key(
    spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], gap: int
) -> DataFrame:
    """Run the second stage of ``merge_spans``. Each key must have few enough spans to sort in one task."""
    start_window = Window.partitionBy(*keys).orderBy("start")
    is_new_interval = (
        F.col("start") > F.max("end").over(preceding_frame(start_window)) + gap
    )
    sums = (F.sum(name).alias(name) for name in sum_cols)
    return (
        spans.withColumn(
            "stretch", F.count_if(is_new_interval).over(cumulative_frame(start_window))
        )
        .groupBy(*keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *sums)
        .drop("stretch")
    )


def _explode_to_blocks(spans: DataFrame, width: int) -> DataFrame:
    """Explode each span into one row per ``block`` that it overlaps."""
    blocks = F.sequence(
        floor_to(F.col("start"), width), floor_to(F.col("end") - 1, width), F.lit(width)
    )
    return spans.withColumn("block", F.explode(blocks))


def _backlog_by_hour(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``backlog`` as earlier starts minus ends, and ``oldest_start`` as in ``oldest_backlog_at_starts``."""
    start, end, event, takes_over_at = map(
        F.col, ("start", "end", "event", "takes_over_at")
    )
    block_window = Window.partitionBy(*keys, "block")
    start_window = block_window.orderBy(start)
    event_window = cumulative_frame(block_window.orderBy("at", event))
    ranked = repartition_by_count(
        _explode_to_blocks(spans, HOUR), *keys, "block"
    ).select(
        "*",
        (F.rank().over(start_window) - 1).alias("started_earlier"),
        F.greatest(start, F.max(end).over(preceding_frame(start_window))).alias(
            "takes_over_at"
        ),
    )
    event_times = F.array(
        end,
        F.when(end > takes_over_at, takes_over_at),
        F.when(start >= F.col("block"), start),
    )
    events = ranked.select("*", F.posexplode(event_times).alias("event", "at")).dropna(
        subset="at"
    )
    backlogs = events.select(
        *spans.columns,
        event,
        (
            F.col("started_earlier") - F.count_if(event == _ENDS).over(event_window)
        ).alias("backlog"),
        F.max(F.when(event == _TAKES_OVER, start))
        .over(event_window)
        .alias("oldest_start"),
    )
    oldest_start = F.when(F.col("backlog") > 0, F.col("oldest_start"))
    return (
        backlogs.filter(event == _STARTS)
        .drop("event")
        .withColumn("oldest_start", oldest_start)
    )
