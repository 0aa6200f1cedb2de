"""Empirical Bayes shrinkage of daily delay rates for low-volume branches.

Branch-days are modelled as beta-binomial draws. Their shared prior is fitted by maximum likelihood and adds
pseudo-counts of ``a`` delayed and ``b`` on-time orders to every day.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.timings import branch_days, read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint

PRIOR_RANGE = (0.01, 10_000.0)


@dataclass(frozen=True)
class _CountHistogram:
    """The number of branch ``days`` with each count of ``orders``, for one of the likelihood's three terms."""

    orders: np.ndarray
    days: np.ndarray

    def log_term(self, prior: float) -> float:
        return self.days @ [
            math.lgamma(orders + prior) - math.lgamma(prior) for orders in self.orders
        ]

    def slope(self, prior: float) -> float:
        digammas = _digamma(np.append(self.orders, 0) + prior)
        return self.days @ (digammas[:-1] - digammas[-1])


def fit_prior(branch_days: DataFrame) -> tuple[float, float]:
    """Fit ``a`` and ``b`` to the output of ``branch_days`` by maximum likelihood, within ``PRIOR_RANGE``."""
    delayed, on_time, timed = _build_count_histograms(branch_days)

    def optimize_a(b: float) -> float:
        return _maximize_by_bisection(
            lambda a: delayed.slope(a) - timed.slope(a + b), *PRIOR_RANGE
        )

    def log_likelihood(b: float) -> float:
        a = optimize_a(b)
        return delayed.log_term(a) + on_time.log_term(b) - timed.log_term(a + b)

    grid = np.geomspace(*PRIOR_RANGE, 25)
    best_index = int(np.argmax([log_likelihood(b) for b in grid]))
    bracket = grid.take([best_index - 1, best_index + 1], mode="clip")
    b = _maximize_by_bisection(
        lambda b: on_time.slope(b) - timed.slope(optimize_a(b) + b), *bracket
    )
    return optimize_a(b), b


def shrink_rates(branch_days: DataFrame) -> DataFrame:
    """Return each branch-day with the fitted prior mean and its own delay rate shrunk toward that mean."""
    branch_days = checkpoint(
        branch_days.select(
            "branch_code", "business_date", "timed_orders", "delayed_orders"
        )
    )
    a, b = fit_prior(branch_days)
    shrunk_rate = (F.col("delayed_orders") + a) / (F.col("timed_orders") + a + b)
    return branch_days.withColumns(
        {"prior_rate": F.lit(a / (a + b)), "shrunk_rate": shrunk_rate}
    )


def shrunk_delay_rates(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stabilise low-volume branches' daily delay rates by shrinking them toward a prior fitted to all branch-days."""
    return shrink_rates(branch_days(read_tickets(spark, data_dir, rules)))


def _build_count_histograms(branch_days: DataFrame) -> list[_CountHistogram]:
    """Build histograms of delayed, on-time and timed order counts, the likelihood's sufficient statistics.

    With n orders in total there are at most sqrt(2n) distinct counts, so they are safe to collect to the driver.
    """
    counts = F.array(
        "delayed_orders",
        F.col("timed_orders") - F.col("delayed_orders"),
        "timed_orders",
    )
    rows = (
        branch_days.select(F.posexplode(counts).alias("term", "orders"))
        .groupBy("term", "orders")
        .count()
        .collect()
    )
    term, orders, day_counts = np.array(rows, dtype=float).reshape(-1, 3).T
    return [_CountHistogram(orders[term == i], day_counts[term == i]) for i in range(3)]


def _maximize_by_bisection(
    derivative: Callable[[float], float], low: float, high: float
) -> float:
    """Find a function's argmax between two positive bounds by bisection on its derivative."""
    for _ in range(40):
        middle = math.sqrt(low * high)
        low, high = (middle, high) if derivative(middle) > 0 else (low, middle)
    return math.sqrt(low * high)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma from its asymptotic series at x + 20, where it is accurate, and the recurrence back to x."""
    offsets = np.arange(20)
    z = x + len(offsets)
    series = (
        np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    )
    return series - (1 / np.add.outer(x, offsets)).sum(axis=1)
