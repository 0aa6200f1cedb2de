"""Predict a ticket's service time when it arrives in the kitchen.

One model produces the predicted duration, the time promised to the guest and the delay probability, so the
three are always consistent. Log minutes are regressed on the inputs in ``features``, and residual quantiles
turn each point estimate into a distribution. Training takes a fixed number of passes over the orders.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.measures import order_count
from ticketrail.models import features
from ticketrail.models.features import (
    DEFAULT_CUTOFF,
    DEFAULT_CLIP_LIMITS,
    ClipLimits,
    read_arrivals,
)
from ticketrail.models.regression import LinearFit, fit_least_squares
from ticketrail.operators.balance import lookup
from ticketrail.operators.timings import filter_plausible_durations, timed
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage import files
from ticketrail.storage.tables import write_table
from ticketrail.storage.workspace import resolve_output_dir

PROMISE_QUANTILE = 0.9
# Pseudo-count: the prior's weight, in tickets, when shrinking a small-sample mean toward it.
PRIOR_TICKETS = 8
PREDICTION_COLUMNS = ("predicted_minutes", "promised_minutes", "delay_probability")
_TICKET_COLUMNS = ("order_ref", "branch_code", "kitchen_received")


@dataclass(frozen=True)
class ServiceTimeModel:
    """A saved regression model of log minutes.

    Attributes:
        norms: Each known branch's smoothed mean log minutes (``level``) and its ``usual_load``.
        fit: The fitted regression.
        limits: The clipping limits applied to the features.
        fleet_level: The fallback ``level`` for unseen branches.
        median_error: The median of the training residuals.
        promise_error: The ``PROMISE_QUANTILE`` quantile of the training residuals.
    """

    norms: DataFrame
    fit: LinearFit
    limits: ClipLimits
    fleet_level: float
    median_error: float
    promise_error: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ServiceTimeModel:
        """Load a model saved by ``train``."""
        params = files.read_metadata_file(spark, f"{model_dir}/weights.json")
        if params is None:
            raise FileNotFoundError(f"{model_dir} holds no complete model")
        reader = spark.read.schema(
            "branch_code STRING, level DOUBLE, usual_load DOUBLE"
        )
        fit = LinearFit(**params.pop("fit"))
        limits = ClipLimits(**params.pop("limits"))
        return cls(reader.parquet(f"{model_dir}/branch_norms"), fit, limits, **params)

    def predict(self, arrivals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Add ``PREDICTION_COLUMNS`` to every row, including those with unseen branches or null features."""
        median = F.col("predicted_minutes")
        margin = self.promise_error - self.median_error
        # The delay probability comes from the log-logistic distribution with this median and promised quantile.
        shape = math.log(PROMISE_QUANTILE / (1 - PROMISE_QUANTILE)) / max(margin, 0.01)
        delay_probability = 1 / (1 + (rules.threshold_minutes / median) ** shape)
        return (
            _with_model_inputs(arrivals, self.norms, self.fleet_level, self.limits)
            .withColumn(
                "predicted_minutes", F.exp(self.fit.prediction() + self.median_error)
            )
            .withColumns(
                {
                    "promised_minutes": median * math.exp(margin),
                    "delay_probability": delay_probability,
                }
            )
            .select(*arrivals.columns, *PREDICTION_COLUMNS)
        )


def train(
    arrivals: DataFrame, model_dir: str, limits: ClipLimits = DEFAULT_CLIP_LIMITS
) -> bool:
    """Fit a model to the timed arrivals and save it. If there are none, save nothing and return ``False``.

    Rows are not deduplicated, consistent with the report. ``arrivals`` is scanned several times.
    """
    spark = arrivals.sparkSession
    weights_path = f"{model_dir}/weights.json"
    training = timed(arrivals)
    fleet_level = training.agg(F.avg("log_minutes")).first()[0]
    if fleet_level is None:
        return False
    level = (F.sum("log_minutes") + fleet_level * PRIOR_TICKETS) / (
        order_count() + PRIOR_TICKETS
    )
    branch_stats = training.groupBy("branch_code").agg(
        level.alias("level"), features.usual_load()
    )

    # Clear the weights first and write them last, so that a partially overwritten model cannot be loaded.
    files.write_note(spark, weights_path, None)
    examples = _with_model_inputs(
        training,
        write_table(branch_stats, f"{model_dir}/branch_norms"),
        fleet_level,
        limits,
    )
    fit = fit_least_squares(
        examples,
        "log_minutes",
        ["level", "pace", *features.NUMERIC_FEATURES],
        features.CATEGORICAL_FEATURES,
    )
    residual = F.col("log_minutes") - fit.prediction()
    median_error, promise_error = examples.agg(
        F.percentile_approx(residual, [0.5, PROMISE_QUANTILE], 2000)
    ).first()[0]
    params = {
        "fleet_level": fleet_level,
        "median_error": median_error,
        "promise_error": promise_error,
    }
    files.write_note(
        spark, weights_path, {"fit": fit._asdict(), "limits": asdict(limits), **params}
    )
    return True


def train_and_predict(
    training: DataFrame,
    arrivals: DataFrame,
    model_dir: str,
    rules: Rules,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Train on ``training`` and score ``arrivals`` with the saved model. Return no rows if no model was trained."""
    if not train(training, model_dir, limits):
        return arrivals.limit(0).withColumns(
            dict.fromkeys(PREDICTION_COLUMNS, F.lit(None).cast("double"))
        )
    return ServiceTimeModel.load(arrivals.sparkSession, model_dir).predict(
        arrivals, rules
    )


def predict_from_cutoff(
    arrivals: DataFrame,
    cutoff: date | str,
    model_dir: str,
    rules: Rules,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Train on orders with a business date before ``cutoff``, and score those dated on or after it."""
    is_before_cutoff = F.col("business_date") < times.as_date(cutoff)
    return train_and_predict(
        arrivals.filter(is_before_cutoff),
        arrivals.filter(~is_before_cutoff),
        model_dir,
        rules,
        limits,
    )


def delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Predict each ticket's delay probability at the time it reaches the kitchen."""
    model_dir = f"{resolve_output_dir(spark, output_dir, 'delay_risk_model')}/model"
    predictions = predict_from_cutoff(
        timed(read_arrivals(spark, data_dir, rules, limits)),
        cutoff,
        model_dir,
        rules,
        limits,
    )
    return predictions.select(*_TICKET_COLUMNS, "is_delayed", "delay_probability")


def service_time_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ClipLimits = DEFAULT_CLIP_LIMITS,
) -> DataFrame:
    """Predict each new order's service time and the 90th-percentile time to promise the guest."""
    model_dir = (
        f"{resolve_output_dir(spark, output_dir, 'service_time_estimate')}/model"
    )
    predictions = predict_from_cutoff(
        filter_plausible_durations(read_arrivals(spark, data_dir, rules, limits)),
        cutoff,
        model_dir,
        rules,
        limits,
    )
    return predictions.select(
        *_TICKET_COLUMNS, "period_minutes", "predicted_minutes", "promised_minutes"
    )


def _with_model_inputs(
    arrivals: DataFrame, branch_stats: DataFrame, fleet_level: float, limits: ClipLimits
) -> DataFrame:
    """Add the order features, the branch's ``level`` and its ``pace`` (smoothed deviation from that level today)."""
    enriched = lookup(arrivals, branch_stats, ["branch_code"]).fillna(
        fleet_level, "level"
    )
    excess_log_minutes = F.col("finished_log_minutes") - F.col("finished") * F.col(
        "level"
    )
    pace = excess_log_minutes / (F.col("finished") + PRIOR_TICKETS)
    return features.with_features(enriched, limits).withColumn("pace", pace)
