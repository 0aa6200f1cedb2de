"""Adjust branch service times for hour-of-day effects.

Ticket duration is modelled as a branch fixed effect plus an hour effect shared by all branches.
Given the hour effects, each branch effect is just a mean, so the branch effects can be eliminated from the
least-squares problem. Spark aggregates the reduced problem into 24 normal equations, regardless of the
number of branches, and no iteration is needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import HOURS_PER_DAY
from ticketrail.operators.histograms import hourly_profiles
from ticketrail.operators.timings import filter_plausible_durations, read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint


def fit_hour_effects(profiles: DataFrame) -> np.ndarray:
    """Fit each local hour's effect in minutes from ``hourly_profiles``. The order-weighted mean effect is zero."""
    orders = F.col("orders")
    branch_total = F.col("timed_orders")
    residual = F.col("hourly_centiminutes")[F.col("hour")] / 100 - orders * F.col(
        "mean_minutes"
    )
    overlap_exprs = [
        F.sum(orders / branch_total * F.col("hourly_orders")[hour])
        for hour in range(HOURS_PER_DAY)
    ]
    equations = (
        profiles.select("*", F.posexplode("hourly_orders").alias("hour", "orders"))
        .filter(orders > 0)
        .groupBy("hour")
        .agg(F.sum(orders), F.sum(residual), F.array(overlap_exprs))
        .collect()
    )
    effects = np.zeros(HOURS_PER_DAY)
    if equations:
        hours, counts, residual_sums, overlap = map(np.array, zip(*equations))
        effects[hours] = _solve_hour_effects(
            counts.astype(float), overlap[:, hours], residual_sums
        )
    return effects


def adjust_for_hours(tickets: DataFrame) -> DataFrame:
    """Return each branch's raw and hour-adjusted mean duration, using only tickets with plausible durations."""
    profiles = checkpoint(hourly_profiles(filter_plausible_durations(tickets)))
    effects = fit_hour_effects(profiles)
    total_hour_effect = sum(
        F.col("hourly_orders")[hour] * effect
        for hour, effect in enumerate(effects.tolist())
    )
    adjusted = (
        F.col("mean_minutes") - total_hour_effect / F.col("timed_orders")
    ).alias("adjusted_minutes")
    return profiles.select("branch_code", "timed_orders", "mean_minutes", adjusted)


def hour_adjusted_service_time(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute hour-adjusted mean service times, so that branches with different peak hours are comparable."""
    return adjust_for_hours(read_tickets(spark, data_dir, rules))


def _solve_hour_effects(
    counts: np.ndarray, overlap: np.ndarray, residual_sums: np.ndarray
) -> np.ndarray:
    """Solve the normal equations, centring each connected component of hours on zero.

    Effects of hours connected through shared branches are identified only up to a constant.
    """
    connected = np.linalg.matrix_power(overlap > 0, len(counts))
    centring = connected * np.outer(counts, counts) / (connected @ counts)
    return np.linalg.solve(np.diag(counts) - overlap + centring, residual_sums)
