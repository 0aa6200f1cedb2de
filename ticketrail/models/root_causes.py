"""Attribute an increase in a branch's delay rate to changes in its workload or in kitchen performance.

This is an Oaxaca-Blinder decomposition. A linear model pooled over all branches estimates each feature's
effect on delay probability. A cause's contribution is the change in its mean effect between a branch's
baseline and recent periods, and the residual is ``unexplained``. The contributions sum to the increase.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import alias_columns
from ticketrail.models import features
from ticketrail.models.features import (
    FEATURE_GROUPS,
    DEFAULT_CUTOFF,
    DEFAULT_CLIP_LIMITS,
    ClipLimits,
    read_arrivals,
)
from ticketrail.models.regression import fit_least_squares
from ticketrail.operators.balance import lookup
from ticketrail.operators.timings import filter_dated, timed
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint


def explain_delay_increases(
    arrivals: DataFrame,
    cutoff: date | str = DEFAULT_CUTOFF,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Rank causes by descending contribution for each branch whose delay rate is higher from ``cutoff`` onward.

    A ``rise_z_score`` below about 2 means that the increase itself is not statistically significant.
    """
    tickets = filter_dated(timed(arrivals)).withColumn(
        "delayed", F.col("is_delayed").cast("double")
    )
    branch_stats = tickets.groupBy("branch_code").agg(
        F.avg("delayed").alias("usual_rate"), features.usual_load()
    )
    tickets = features.with_features(
        lookup(tickets, checkpoint(branch_stats), ["branch_code"]), limits
    )
    # Control for the branch's mean delay rate, so that slow kitchens do not inflate the effects of their order mix.
    fit = fit_least_squares(
        tickets,
        "delayed",
        ["usual_rate", *features.NUMERIC_FEATURES],
        features.CATEGORICAL_FEATURES,
    )
    effects = {
        cause: sum(map(fit.term, feature_cols))
        for cause, feature_cols in FEATURE_GROUPS.items()
    }
    with_effects = tickets.withColumns(effects)

    is_recent = F.col("business_date") >= times.as_date(cutoff)

    def avg_if(name: str, condition: Column) -> Column:
        return F.avg(F.when(condition, F.col(name)))

    branch_metrics = {
        "baseline_orders": F.count_if(~is_recent),
        "baseline_rate": avg_if("delayed", ~is_recent),
        "recent_orders": F.count_if(is_recent),
        "recent_rate": avg_if("delayed", is_recent),
    }
    contributions = {
        cause: avg_if(cause, is_recent) - avg_if(cause, ~is_recent) for cause in effects
    }
    rate_increase = F.col("recent_rate") - F.col("baseline_rate")
    rank_window = Window.partitionBy("branch_code").orderBy(
        F.desc("contribution"), "cause"
    )
    return (
        with_effects.groupBy("branch_code")
        .agg(*alias_columns(branch_metrics | contributions))
        .filter(rate_increase > 0)
        .withColumn("rise_z_score", rate_increase / _pooled_standard_error())
        .withColumn("unexplained", rate_increase - sum(map(F.col, contributions)))
        .unpivot(
            ["branch_code", *branch_metrics, "rise_z_score"],
            None,
            "cause",
            "contribution",
        )
        .withColumn("share_of_rise", F.col("contribution") / rate_increase)
        .withColumn("place", F.row_number().over(rank_window))
    )


def delay_root_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | str = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Attribute each branch's delay rate increase to load, hour, order size and order type, ranked by contribution."""
    return explain_delay_increases(
        read_arrivals(spark, data_dir, rules, limits), cutoff, limits
    )


def _pooled_standard_error() -> Column:
    """Return the standard error of the difference between the two periods' rates, assuming equal true rates."""
    baseline = F.col("baseline_orders")
    recent = F.col("recent_orders")
    pooled_rate = (
        F.col("baseline_rate") * baseline + F.col("recent_rate") * recent
    ) / (baseline + recent)
    return F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / baseline + 1 / recent))
