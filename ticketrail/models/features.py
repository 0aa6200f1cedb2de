"""Point-in-time order and kitchen features, as of the ticket's arrival.

There is no look-ahead leakage. Kitchen state includes every ticket on the screen, regardless of its final
status, and uses a done time only once that time has passed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import is_paid
from ticketrail.operators.balance import join_back
from ticketrail.operators.intervals import backlog_at_starts, sweep_spans
from ticketrail.operators.ordering import preceding_frame
from ticketrail.operators.timings import (
    MAX_COOKING_MINUTES,
    filter_accepted,
    filter_known_branch,
    parse_export,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import POS_ORDERS
from ticketrail.storage.workspace import checkpoint

# By default, models train on business dates before this one.
DEFAULT_CUTOFF = date(2024, 4, 1)
# Dine-in, pickup, delivery and drive-through.
ORDER_TYPES = (1, 2, 3, 4)

# Feature columns returned by ``with_features``, grouped by what they describe.
FEATURE_GROUPS = {
    "load": ("load", "overload"),
    "hour": ("hour",),
    "order_size": ("is_paid", "log_price"),
    "order_type": ("known_type",),
}
NUMERIC_FEATURES = (*FEATURE_GROUPS["load"], *FEATURE_GROUPS["order_size"])
CATEGORICAL_FEATURES = (*FEATURE_GROUPS["hour"], *FEATURE_GROUPS["order_type"])

_ORDER_COLUMNS = (
    "order_ref",
    "branch_code",
    "business_date",
    "order_type",
    "exc_vat_price",
)
_TARGET_COLUMNS = ("period_minutes", "is_delayed")


@dataclass(frozen=True)
class ClipLimits:
    """Bounds that limit the influence of outliers on a fit. Out-of-range values are clipped; no order is dropped.

    Attributes:
        shortest_minutes: Minimum duration. Shorter tickets were cleared immediately rather than cooked.
        longest_minutes: Maximum duration. Longer tickets were left open on the screen by mistake.
        forgotten_after_minutes: Timeout after which an open ticket stops counting toward its kitchen's load.
        load_limit: Maximum absolute deviation of the log load from its branch average.
        lowest_price: Minimum price. Lower prices carry no further information about the workload.
        highest_price: Maximum price. Higher prices are data entry errors or banquet orders.
    """

    shortest_minutes: float = 2
    longest_minutes: float = MAX_COOKING_MINUTES
    forgotten_after_minutes: int = MAX_COOKING_MINUTES
    load_limit: float = 2
    lowest_price: float = 3
    highest_price: float = 400

    def __post_init__(self) -> None:
        has_valid_bounds = (
            0 < self.shortest_minutes <= self.longest_minutes
            and 0 < self.lowest_price <= self.highest_price
        )
        if (
            not has_valid_bounds
            or min(self.forgotten_after_minutes, self.load_limit) <= 0
        ):
            raise ValueError(
                "limits must be positive, and no lower one may exceed its upper one"
            )


DEFAULT_CLIP_LIMITS = ClipLimits()


def with_kitchen_state(
    parsed_orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Return the accepted orders from a parsed export, joined with their kitchen's state on arrival.

    ``backlog`` counts open tickets that have not timed out.
    ``finished`` and ``finished_log_minutes`` aggregate the tickets cooked earlier on the same UTC day. An order
    that never reached the screen uses its creation time as its arrival time.
    """
    arrival_time = F.coalesce("received_s", "created_s").alias("start")
    required_cols = (
        *_ORDER_COLUMNS,
        *_TARGET_COLUMNS,
        "status",
        "reject_reason",
        "received_s",
        "done_s",
        arrival_time,
    )
    log_minutes = F.log(
        _clip(F.col("period_minutes"), limits.shortest_minutes, limits.longest_minutes)
    )
    tickets_df = checkpoint(
        filter_known_branch(parsed_orders).select(*required_cols)
    ).withColumn("log_minutes", log_minutes)

    orders_df = filter_accepted(tickets_df).filter(F.col("status") == rules.status)
    return join_back(
        orders_df, _compute_kitchen_states(tickets_df, limits), ["branch_code", "start"]
    ).select(
        *_ORDER_COLUMNS,
        *_TARGET_COLUMNS,
        *("log_minutes", "backlog", "finished", "finished_log_minutes"),
        times.local_time(F.col("received_s"), rules.zone).alias("kitchen_received"),
        times.local_time(F.col("done_s"), rules.zone).alias("kitchen_done"),
        F.hour(times.local_time(F.col("start"), rules.zone)).alias("hour"),
    )


def read_arrivals(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Apply ``with_kitchen_state`` to the export in ``data_dir``, checkpointed for reuse in training and scoring."""
    return checkpoint(
        with_kitchen_state(
            parse_export(POS_ORDERS.read(spark, data_dir), rules), rules, limits
        )
    )


def usual_load() -> Column:
    """Return an aggregate for a branch's mean backlog, on a log scale to limit the effect of ticket spikes."""
    return F.avg(F.log1p("backlog")).alias("usual_load")


def with_features(
    arrivals: DataFrame, limits: ClipLimits = DEFAULT_CLIP_LIMITS
) -> DataFrame:
    """Add ``NUMERIC_FEATURES`` and ``CATEGORICAL_FEATURES`` to arrivals that include their branch's ``usual_load``."""
    load = _clip(
        F.log1p("backlog") - F.col("usual_load"), -limits.load_limit, limits.load_limit
    )
    price = F.col("exc_vat_price")
    log_price = F.log(_clip(price, limits.lowest_price, limits.highest_price))
    return arrivals.withColumns(
        {
            "load": load,
            "overload": F.when(load > 0, load * load),
            "is_paid": is_paid(price),
            "log_price": F.when(is_paid(price), log_price),
            "known_type": F.when(
                F.col("order_type").isin(*ORDER_TYPES), F.col("order_type")
            ),
        }
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _compute_kitchen_states(tickets: DataFrame, limits: ClipLimits) -> DataFrame:
    """Return one row of kitchen state per branch and order arrival second (``start``)."""
    start = F.col("start")
    received_at = F.col("received_s")
    timeout_at = received_at + limits.forgotten_after_minutes * times.MINUTE
    closed_at = F.when(received_at.isNotNull(), F.least("done_s", timeout_at))
    is_cooked = (F.col("done_s") == closed_at) & (closed_at > start)
    measures = {
        "cooked": is_cooked.cast("int"),
        "log_minutes": F.when(is_cooked, F.col("log_minutes")),
    }
    spans_df = tickets.withColumns(
        {"end": F.greatest(closed_at, start + 1), **measures}
    )

    same_day_window = preceding_frame(
        Window.partitionBy("branch_code", "block").orderBy("moment")
    )
    running_totals = {
        "finished": F.sum("cooked").over(same_day_window),
        "finished_log_minutes": F.sum("log_minutes").over(same_day_window),
    }
    events_df = sweep_spans(
        spans_df, ["branch_code"], times.DAY, at_end=list(measures)
    ).withColumns(running_totals)
    return backlog_at_starts(events_df).select(
        "branch_code", F.col("moment").alias("start"), "backlog", *running_totals
    )
