"""Impute missing order durations and restate the report's delay rates.

Durations are not missing completely at random: staff skip screens at peak times or leave them off for days.
Each untimed order is therefore predicted from its branch, hour, size and type rather than assigned its
branch's rate. A branch with no timed orders falls back to the fleet average, so its restated rate is unreliable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.measures import delayed_count, order_count
from ticketrail.models.features import DEFAULT_CLIP_LIMITS, ClipLimits, read_arrivals
from ticketrail.models.service_time import train_and_predict
from ticketrail.operators.timings import timed, untimed
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.tables import DatePartitionedTable
from ticketrail.storage.workspace import resolve_output_dir

IMPUTED_SCHEMA = "order_ref BIGINT, branch_code STRING, business_date DATE, predicted_minutes DOUBLE, delay_probability DOUBLE"


def impute_durations(
    arrivals: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Write and return ``imputed_orders``: each untimed order's predicted duration and delay probability."""
    table = DatePartitionedTable(
        arrivals.sparkSession, f"{output_dir}/imputed_orders", IMPUTED_SCHEMA
    )
    table.overwrite(
        train_and_predict(
            arrivals, untimed(arrivals), f"{output_dir}/model", rules, limits
        )
    )
    return table.read()


def restate_rates(arrivals: DataFrame, imputed: DataFrame) -> DataFrame:
    """Return each branch's observed delay rate and its rate including imputed orders.

    Each imputed order contributes its delay probability. Counting only orders predicted to be late would miss
    the delays caused by variance around the point estimate.
    """
    expected_delays = F.coalesce(F.sum("delay_probability"), F.lit(0.0))
    return (
        timed(arrivals)
        .unionByName(imputed, allowMissingColumns=True)
        .groupBy("branch_code")
        .agg(
            order_count().alias("total_orders"),
            F.count("period_minutes").alias("timed_orders"),
            delayed_count().alias("delayed_orders"),
            F.try_divide(delayed_count(), F.count("period_minutes")).alias(
                "observed_rate"
            ),
            F.count("predicted_minutes").alias("imputed_orders"),
            F.avg("predicted_minutes").alias("imputed_mean_minutes"),
            expected_delays.alias("imputed_delays"),
            ((delayed_count() + expected_delays) / order_count()).alias(
                "restated_rate"
            ),
        )
    )


def untimed_order_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Impute the durations of untimed orders and restate each branch's delay rate to include them."""
    arrivals = read_arrivals(spark, data_dir, rules, limits)
    imputed = impute_durations(
        arrivals,
        resolve_output_dir(spark, output_dir, "untimed_order_imputation"),
        rules,
        limits,
    )
    return restate_rates(arrivals, imputed)
