"""Kitchen load (the number of concurrently open tickets) and its effect on service time.

A ticket is open over the half-open interval ``[received, done)``, in seconds. Tickets with a non-positive
duration or a duration of more than a day do not reflect real load and are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.operators.intervals import (
    backlog_at_starts,
    merge_spans,
    sweep_spans,
    with_backlog,
)
from ticketrail.operators.timings import filter_by_duration, read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint

MAX_TICKET_MINUTES = 1440
_KITCHEN_KEYS = ["branch_code"]


def get_open_intervals(tickets: DataFrame) -> DataFrame:
    """Return tickets with a plausible duration, adding ``start`` and ``end`` in UTC epoch seconds."""
    plausible = filter_by_duration(tickets, MAX_TICKET_MINUTES)
    return plausible.withColumns({"start": F.col("received_s"), "end": F.col("done_s")})


def compute_load_at_arrival(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket with the number of earlier tickets open at its arrival and the age of the oldest."""
    spans = checkpoint(
        get_open_intervals(tickets).select(
            "order_ref", "branch_code", "period_minutes", "start", "end"
        )
    )
    return with_backlog(spans, _KITCHEN_KEYS).select(
        "order_ref",
        "branch_code",
        times.local_time(F.col("start"), rules.zone).alias("kitchen_received"),
        "period_minutes",
        F.col("backlog").alias("open_orders"),
        (F.col("start") - F.col("oldest_start")).alias("oldest_open_seconds"),
    )


def kitchen_load_at_receipt(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how many tickets were already open when each order arrived, and the age of the oldest."""
    return compute_load_at_arrival(read_tickets(spark, data_dir, rules), rules)


def aggregate_by_load_band(tickets: DataFrame) -> DataFrame:
    """Aggregate delays by branch and load at arrival, bucketed into bands of 0, 1, 2, 4, 8 and so on."""
    spans = get_open_intervals(tickets).withColumn(
        "delayed", F.col("is_delayed").cast("int")
    )
    arrivals = backlog_at_starts(
        sweep_spans(
            spans, _KITCHEN_KEYS, times.DAY, at_start=["delayed", "centiminutes"]
        )
    )
    highest_bit = F.pow(2, F.length(F.bin("backlog")) - 1).cast("long")
    order_count = F.sum("started")
    return arrivals.groupBy(
        "branch_code", F.least("backlog", highest_bit).alias("load_band")
    ).agg(
        order_count.alias("timed_orders"),
        F.sum("delayed").alias("delayed_orders"),
        (F.sum("delayed") / order_count).alias("delay_rate"),
        (F.sum("centiminutes") / (order_count * 100)).alias("mean_minutes"),
    )


def delay_by_kitchen_load(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how each kitchen's delay rate varies with the number of open tickets."""
    return aggregate_by_load_band(read_tickets(spark, data_dir, rules))


def compute_hourly_occupancy(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute arrivals, open ticket-seconds and peak load per branch and local hour with an open ticket."""
    utc_offset = times.local_seconds(F.col("start"), rules.zone) - F.col("start")
    spans = get_open_intervals(tickets).withColumn("offset", utc_offset)
    local_spans = spans.withColumns(
        {bound: F.col(bound) + F.col("offset") for bound in ("start", "end")}
    )
    seconds_into_hour = F.greatest(F.col("moment") - F.col("block"), F.lit(0))
    by_hour = sweep_spans(local_spans, _KITCHEN_KEYS, times.HOUR).groupBy(
        "branch_code", "block"
    )
    return (
        by_hour.agg(
            F.sum("started").alias("received_orders"),
            F.sum((F.col("closed") - F.col("opened")) * seconds_into_hour).alias(
                "open_seconds"
            ),
            F.max("open").alias("peak_open"),
        )
        .withColumn("block", times.from_epoch_seconds(F.col("block")))
        .withColumnRenamed("block", "hour_start")
    )


def kitchen_hourly_occupancy(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report total open-ticket time and the peak number of open tickets per kitchen and hour."""
    return compute_hourly_occupancy(read_tickets(spark, data_dir, rules), rules)


def find_busy_periods(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the maximal intervals, in local time, during which a branch had at least one open ticket."""
    counters = {
        "timed_orders": F.lit(1),
        "delayed_orders": F.col("is_delayed").cast("int"),
    }
    return merge_spans(
        get_open_intervals(tickets).withColumns(counters), _KITCHEN_KEYS, list(counters)
    ).select(
        "branch_code",
        times.local_time(F.col("start"), rules.zone).alias("busy_from"),
        times.local_time(F.col("end"), rules.zone).alias("busy_until"),
        *counters,
    )


def kitchen_busy_periods(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge overlapping ticket intervals into continuous busy periods for each kitchen."""
    return find_busy_periods(read_tickets(spark, data_dir, rules), rules)
