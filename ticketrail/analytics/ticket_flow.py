"""Ticket flow through a kitchen: delay streaks, out-of-order completion and survival analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import delayed_count, null_to_zero
from ticketrail.operators.balance import join_back
from ticketrail.operators.nesting import count_nested
from ticketrail.operators.ordering import cumulative_frame, with_running_totals
from ticketrail.operators.timings import filter_dated, read_tickets
from ticketrail.operators.versions import compute_ticket_lifetimes
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import ORDER_CHANGES
from ticketrail.storage.workspace import checkpoint

MINUTES_PER_BLOCK = 2**14


def find_delay_streaks(
    tickets: DataFrame, min_orders: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find maximal runs of delayed tickets per branch and business date, ordered by received, then done time.

    Among tickets received in the same second, on-time tickets finish first, so a second can only end one
    streak and then start the next. This allows pre-aggregating tickets per second before sorting.
    """
    day_keys = ["branch_code", "business_date"]
    per_second = (
        filter_dated(tickets)
        .groupBy(*day_keys, "received_s")
        .agg(
            F.bool_or(~F.col("is_delayed")).alias("ends_streak"),
            delayed_count().alias("delayed"),
            F.max("done_s").alias("done_s"),
            F.max("period_minutes").alias("period_minutes"),
        )
    )
    streak_no = F.count_if("ends_streak").over(
        cumulative_frame(Window.partitionBy(day_keys).orderBy("received_s"))
    )
    return (
        per_second.withColumn("streak_no", streak_no)
        .filter(F.col("delayed") > 0)
        .groupBy(*day_keys, "streak_no")
        .agg(
            times.local_time(F.min("received_s"), rules.zone).alias("first_received"),
            times.local_time(F.max("done_s"), rules.zone).alias("last_done"),
            F.sum("delayed").alias("streak_orders"),
            F.max("period_minutes").alias("worst_minutes"),
        )
        .filter(F.col("streak_orders") >= min_orders)
        .drop("streak_no")
    )


def delay_streaks(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of consecutive delayed orders, which indicate that a kitchen has fallen behind."""
    return find_delay_streaks(read_tickets(spark, data_dir, rules), rules=rules)


def count_overtakes(tickets: DataFrame) -> DataFrame:
    """For each delayed ticket, count the tickets in its branch that were received later and done earlier."""
    output_cols = ("order_ref", "branch_code", "kitchen_received", "period_minutes")
    bounds = (F.col("received_s").alias("start"), F.col("done_s").alias("end"))
    spans = checkpoint(
        tickets.filter(F.col("centiminutes") > 0).select(
            *output_cols, *bounds, "is_delayed"
        )
    )
    nested_counts = count_nested(spans, "branch_code", F.col("is_delayed"))
    with_counts = join_back(
        spans.filter("is_delayed"), nested_counts, ["branch_code", "start", "end"]
    )
    return with_counts.select(
        *output_cols, null_to_zero("nested").alias("overtaken_by")
    )


def overtaken_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count later tickets finished before each delayed one, to distinguish skipped tickets from a slow kitchen."""
    return count_overtakes(read_tickets(spark, data_dir, rules))


def estimate_survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of open tickets, with durations rounded up to whole minutes.

    A ticket that was never marked done is right-censored at its last change: it is known to have been open,
    and counts as at risk, until then.
    """
    end_micros = F.coalesce(
        F.col("done_s") * times.MICROS_PER_SECOND,
        times.to_epoch_micros(F.col("last_changed_at")),
    )
    micros_per_minute = times.MINUTE * times.MICROS_PER_SECOND
    minute_no = F.call_function(
        "div", F.col("lasted") + (micros_per_minute - 1), F.lit(micros_per_minute)
    )
    per_minute = checkpoint(
        lifetimes.withColumn(
            "lasted", end_micros - F.col("received_s") * times.MICROS_PER_SECOND
        )
        .filter(F.col("lasted") >= 0)
        .groupBy(minute_no.alias("minute_no"))
        .agg(
            F.count("done_s").alias("finished"),
            F.count_if(F.col("done_s").isNull()).alias("censored"),
        )
        .withColumn("block", F.floor(F.col("minute_no") / MINUTES_PER_BLOCK))
    )
    exit_count = F.col("finished") + F.col("censored")
    total_tickets = per_minute.agg(F.sum(exit_count)).scalar()
    cumulative_exits = with_running_totals(
        per_minute, [], ["minute_no"], gone=exit_count
    )
    risk_table = checkpoint(
        cumulative_exits.withColumn(
            "at_risk", total_tickets - F.col("gone") + exit_count
        )
    )

    # Compute the cumulative product as a sum of logs. Only the last minute can have no survivors; log(0) is null.
    log_survival_factor = F.log1p(-F.col("finished") / F.col("at_risk"))
    survival_probability = F.when(log_survival_factor.isNull(), 0.0).otherwise(
        F.exp("log_waiting")
    )
    return with_running_totals(
        risk_table, [], ["minute_no"], log_waiting=log_survival_factor
    ).select(
        "minute_no",
        "at_risk",
        "finished",
        "censored",
        survival_probability.alias("still_waiting"),
    )


def open_ticket_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an order is still open after each minute, including tickets never done."""
    return estimate_survival_curve(
        compute_ticket_lifetimes(ORDER_CHANGES.read(spark, data_dir))
    )
