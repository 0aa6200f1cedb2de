"""Gaussian mixture model of tickets that are cleared instantly, cooked normally or left open on the screen.

Log durations are fitted by expectation-maximisation (EM), with one component per ticket type. Orders are
scanned once; each iteration is a small aggregation over their histogram.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.histograms import duration_histogram
from ticketrail.operators.parsing import with_columns_once
from ticketrail.operators.timings import read_accepted
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint


class Component(NamedTuple):
    """A mixture component: its mixing weight, and the mean and variance of its log minutes."""

    name: str
    weight: float
    mean: float
    variance: float


INITIAL_COMPONENTS = (
    Component("instant", 0.05, math.log(0.2), 1.0),
    Component("cooked", 0.9, math.log(10), 1.0),
    Component("forgotten", 0.05, math.log(120), 1.0),
)
# Variance floor that prevents a component from collapsing onto a single frequent duration.
MIN_VARIANCE = 0.01


def fit_mixture(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit the mixture to positive durations. Return one row per component, or no rows if none is positive."""
    histogram = duration_histogram(orders.filter(F.col("centiminutes") > 0), keys=())
    histogram = checkpoint(
        histogram.select(F.log(F.col("centiminutes") / 100).alias("x"), "orders")
    )
    has_orders = not histogram.isEmpty()
    component_structs = [
        F.struct(
            F.lit(component.name).alias("component"),
            F.lit(component.weight).alias("weight"),
            F.lit(math.exp(component.mean)).alias("typical_minutes"),
            F.lit(math.sqrt(component.variance)).alias("log_sd"),
        )
        for component in _run_em(histogram, iterations if has_orders else 0)
    ]
    return orders.sparkSession.tvf.inline(F.array(component_structs)).filter(
        F.lit(has_orders)
    )


def duration_mixture(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the proportions of tickets cleared instantly, cooked normally or left open on the screen."""
    return fit_mixture(read_accepted(spark, data_dir, rules))


def _run_em(histogram: DataFrame, iterations: int) -> Sequence[Component]:
    """Alternate between soft-assigning each bin's orders to the components (E-step) and refitting them (M-step)."""
    components, x, names = (
        INITIAL_COMPONENTS,
        F.col("x"),
        [component.name for component in INITIAL_COMPONENTS],
    )
    log_densities = {
        name: _log_density(x, F.col("guess")[i]) for i, name in enumerate(names)
    }
    densities = {name: F.exp(F.col(name) - F.greatest(*names)) for name in names}
    soft_counts = (
        F.col("orders") * F.col(name) / sum(map(F.col, names)) for name in names
    )
    moment_exprs = [
        F.array(F.sum(count), F.sum(count * x), F.sum(count * x * x))
        for count in soft_counts
    ]
    for _ in range(iterations):
        # Pass the parameters as a column rather than constants, so the generated code is the same every iteration.
        with_params = with_columns_once(
            histogram, guess=F.lit([list(component[1:]) for component in components])
        )
        sums = (
            with_params.withColumns(log_densities)
            .withColumns(densities)
            .agg(*moment_exprs)
            .collect()[0]
        )
        total = sum(count for count, _, _ in sums)
        components = [
            _component_from_moments(prev, total, *moments)
            for prev, moments in zip(components, sums)
        ]
    return components


def _log_density(x: Column, params: Column) -> Column:
    weight = params[0]
    mean = params[1]
    variance = params[2]
    log_weight = F.coalesce(F.log(weight), F.lit(-math.inf))
    return log_weight - F.log(variance) / 2 - (x - mean) ** 2 / (2 * variance)


def _component_from_moments(
    prev: Component, total: float, count: float, sum_x: float, sum_squares: float
) -> Component:
    if not count:
        return prev._replace(weight=0.0)
    mean = sum_x / count
    return Component(
        prev.name, count / total, mean, max(sum_squares / count - mean**2, MIN_VARIANCE)
    )
