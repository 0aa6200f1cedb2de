"""Mean service time that is robust to outliers such as tickets left open and clock errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.operators.histograms import duration_histogram, histogram_mean
from ticketrail.operators.ordering import preceding_frame, cumulative_frame
from ticketrail.operators.timings import read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules


def compute_huber_means(tickets: DataFrame, delta_minutes: float = 5) -> DataFrame:
    """Return each branch's arithmetic mean and Huber location estimate, solved exactly without iteration.

    The estimate is the root of the score function, the sum of residuals clipped to +/- delta. The score is
    piecewise linear and decreases from its maximum, with a knot one delta before and after every duration.
    One ordered pass over the knots finds the root, or the midpoint if the score is zero over an interval.
    """
    delta = round(delta_minutes * 100)
    knots = (
        duration_histogram(tickets)
        .withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
        .withColumn("corner", F.col("centiminutes") + F.col("side") * delta)
    )
    branch_window = Window.partitionBy("branch_code")
    knot_window = branch_window.orderBy("corner", "side")
    timed_orders = F.sum(F.when(F.col("side") == 1, F.col("orders")))
    segments = knots.withColumns(
        {
            "slope": F.sum(-F.col("side") * F.col("orders")).over(
                cumulative_frame(knot_window)
            ),
            "length": F.lead("corner").over(knot_window) - F.col("corner"),
        }
    )
    score_decrease = F.coalesce(
        F.sum(F.col("slope") * F.col("length")).over(preceding_frame(knot_window)),
        F.lit(0),
    )
    segments = segments.withColumn(
        "pull", timed_orders.over(branch_window) * delta - score_decrease
    )

    score = F.col("pull")
    contains_root = (F.col("slope") > 0) & score.between(
        0, F.col("slope") * F.col("length")
    )
    root = F.when(contains_root, F.col("corner") + score / F.col("slope"))
    return segments.groupBy("branch_code").agg(
        timed_orders.alias("timed_orders"),
        histogram_mean().alias("mean_minutes"),
        ((F.min(root) + F.max(root)) / 200).alias("robust_minutes"),
    )


def robust_branch_mean(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each branch's Huber mean service time, clipping each ticket's residual at five minutes."""
    return compute_huber_means(read_tickets(spark, data_dir, rules))
