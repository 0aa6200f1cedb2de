"""Forecast each branch's orders for the coming week.

A forecast is the branch's recent level times a weekday factor. A single branch has too little history to estimate
weekly seasonality reliably, so the factors are pooled across all branches and shift toward a branch's own as its
order count grows. The forecast is zero for a branch that has stopped trading or never opens on that weekday.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import order_count, null_to_zero
from ticketrail.models.features import DEFAULT_CUTOFF
from ticketrail.operators.timings import (
    filter_known_branch,
    filter_dated,
    read_accepted,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint

DAYS_PER_WEEK = 7
SPIKE_FACTOR = 5
LEVEL_HALF_LIFE_DAYS = 14
TRADING_HALF_LIFE_DAYS = 2
# Minimum recency-weighted share of open days for a branch to count as trading. Tolerates two closed days.
MIN_TRADING_SHARE = 0.4
# Order count for a weekday at which a branch's own seasonality has the same weight as the pooled estimate.
SEASONALITY_PRIOR_ORDERS = 300


def replace_spikes(history: DataFrame, spike_factor: float = SPIKE_FACTOR) -> DataFrame:
    """Replace spikes in daily orders, such as those caused by a duplicated export, with the branch median."""
    median = F.median("orders").over(Window.partitionBy("branch_code"))
    is_spike = F.col("orders") > F.col("median") * spike_factor
    cleaned_orders = F.when(is_spike, F.col("median")).otherwise(F.col("orders"))
    return (
        history.withColumn("median", median)
        .withColumn("orders", cleaned_orders)
        .drop("median")
    )


def compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's total orders relative to the same branches' daily average, starting with Monday."""
    branch_avg = F.avg("orders").over(Window.partitionBy("branch_code"))
    by_weekday = history.withColumn("usual", branch_avg).groupBy(
        F.weekday("business_date")
    )
    factors = dict(by_weekday.agg(F.sum("orders") / F.sum("usual")).collect())
    return [factors.get(weekday, 1.0) for weekday in range(DAYS_PER_WEEK)]


def forecast_week(history: DataFrame, start_date: date) -> DataFrame:
    """Return seven days of ``forecast_orders`` per branch, based on its ``orders`` on earlier business dates."""
    factors = compute_weekday_factors(history)
    weekday = F.weekday("business_date")
    factor = F.lit(factors)[weekday]
    age_days = F.date_diff(F.lit(start_date), "business_date") - 1
    weight = F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)
    level = F.try_divide(F.sum(weight * F.col("orders")), F.sum(weight * factor))
    decay = 0.5 ** (1 / TRADING_HALF_LIFE_DAYS)
    is_trading = F.sum(F.pow(decay, age_days)) * (1 - decay) >= MIN_TRADING_SHARE

    def forecast_day(day: date) -> Column:
        is_same_weekday = weekday == day.weekday()
        observed = F.sum(F.when(is_same_weekday, F.col("orders")).otherwise(0))
        expected = (
            F.sum("orders")
            * F.sum(F.when(is_same_weekday, factor).otherwise(0))
            / F.sum(factor)
        )
        branch_factor = (observed + SEASONALITY_PRIOR_ORDERS) / (
            expected + SEASONALITY_PRIOR_ORDERS
        )
        is_closed_day = (observed == 0) & (F.count(F.lit(1)) >= 2 * DAYS_PER_WEEK)
        orders = F.when(
            is_trading & ~is_closed_day, level * branch_factor * factors[day.weekday()]
        ).otherwise(0.0)
        return F.struct(
            F.lit(day).alias("business_date"), orders.alias("forecast_orders")
        )

    forecasts = F.array(
        [
            forecast_day(start_date + timedelta(days=offset))
            for offset in range(DAYS_PER_WEEK)
        ]
    )
    return (
        history.groupBy("branch_code")
        .agg(forecasts.alias("week"))
        .select("branch_code", F.inline("week"))
    )


def backtest_forecast(
    orders: DataFrame,
    cutoff: date | str = DEFAULT_CUTOFF,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Forecast the week starting at ``cutoff`` from earlier accepted orders and join the actual order counts."""
    start_date = times.as_date(cutoff)
    key_cols = ["branch_code", "business_date"]
    daily_df = checkpoint(
        filter_dated(filter_known_branch(orders))
        .groupBy(key_cols)
        .agg(order_count().alias("orders"))
    )
    is_before_cutoff = F.col("business_date") < start_date
    forecast_df = forecast_week(
        replace_spikes(daily_df.filter(is_before_cutoff), spike_factor), start_date
    )
    joined_df = forecast_df.join(daily_df.filter(~is_before_cutoff), key_cols, "left")
    return joined_df.select(
        *key_cols, null_to_zero("orders").alias("actual_orders"), "forecast_orders"
    )


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | str = DEFAULT_CUTOFF,
    spike_factor: float = SPIKE_FACTOR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each branch's orders for the coming seven days, so that kitchens can be staffed in time."""
    return backtest_forecast(
        read_accepted(spark, data_dir, rules), cutoff, spike_factor
    )
