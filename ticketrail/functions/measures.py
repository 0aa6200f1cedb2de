"""Service metrics and rounding helpers.

Durations are stored as ``centiminutes``, integer hundredths of a minute. Integer sums do not depend on
summation order, so means are deterministic under any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``agg`` and ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def to_centiminutes(seconds: Column) -> Column:
    """Round whole seconds to the nearest centiminute. Fractions are always thirds, so ties cannot occur."""
    return F.rint(seconds * 100 / 60).cast("long")


def round_two_decimals(value: Column) -> Column:
    """Scale a double by 100, round half to even and scale back: 3.125 becomes 3.12."""
    return F.rint(value * 100) / 100


def percent_delayed(delayed: Column, valid: Column) -> Column:
    """Return the percentage of valid orders that were delayed, to two decimals, or 0 if none are valid."""
    return F.coalesce(
        round_two_decimals(F.try_divide(delayed, valid) * 100), F.lit(0.0)
    )


def rounded_mean(total_centiminutes: Column, num_orders: Column) -> Column:
    """Return the mean duration in minutes using decimal division, rounded half to even to two decimals."""
    exact_mean = F.try_divide(
        total_centiminutes.cast("decimal(19,0)"), num_orders.cast("decimal(19,0)")
    )
    return F.bround(exact_mean).cast("long") / 100


def is_paid(price: Column) -> Column:
    """Return true for a finite, positive price. Spark sorts NaN above infinity, so NaN is excluded too."""
    return (price > 0) & (price < float("inf"))


def null_to_zero(count: Column | str) -> Column:
    """Coalesce a null count, such as one from an outer join or an empty sum, to zero."""
    return F.coalesce(count, F.lit(0)).cast("long")


def order_count() -> Column:
    """Aggregate: count all orders, including duplicates."""
    return F.count(F.lit(1))


def valid_count() -> Column:
    """Aggregate: count orders with a non-null duration."""
    return F.count("centiminutes")


def invalid_count() -> Column:
    """Aggregate: count orders with a null duration."""
    return order_count() - valid_count()


def delayed_count() -> Column:
    """Aggregate: count orders that exceeded the delay threshold."""
    return F.count_if("is_delayed")


def delay_rate() -> Column:
    """Aggregate: return the ratio of delayed to valid orders, or null if there are no valid orders."""
    return F.try_divide(delayed_count(), valid_count())


def mean_minutes() -> Column:
    """Aggregate: return the unrounded mean duration, or null if there are no valid orders."""
    return F.try_divide(F.sum("centiminutes"), valid_count() * 100)


def delay_metrics() -> list[Column]:
    """Return the standard aggregates for timed orders: count, delayed count, delay rate and mean duration."""
    return [
        valid_count().alias("timed_orders"),
        delayed_count().alias("delayed_orders"),
        delay_rate().alias("delay_rate"),
        mean_minutes().alias("mean_minutes"),
    ]


def average_duration() -> Column:
    """Aggregate: return the exact mean duration rounded half to even to two decimals, or null with no valid orders."""
    return rounded_mean(F.sum("centiminutes"), valid_count())
