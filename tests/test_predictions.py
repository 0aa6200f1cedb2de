"""Tests for model accuracy on held-out orders and for data leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import TEN_AM, order
from tests.support import FETCHING_JOBS, run_sql_definition, collect_sorted_rows
from ticketrail.definitions import has_definition
from ticketrail.jobs import JOBS
from ticketrail.models.demand import order_volume_forecast
from ticketrail.models.features import DEFAULT_CUTOFF, ClipLimits, read_arrivals
from ticketrail.models.imputation import (
    impute_durations,
    restate_rates,
    untimed_order_imputation,
)
from ticketrail.models.root_causes import delay_root_causes
from ticketrail.models.service_time import (
    ServiceTimeModel,
    delay_risk_model,
    service_time_estimate,
)

APRIL = datetime(2024, 4, 2, 10)
ESTIMATING_JOBS = [
    name for name in JOBS if not has_definition(name) and name not in FETCHING_JOBS
]


def split_tickets(data_dir: str):
    tickets = (
        run_sql_definition("tickets", data_dir)
        .to_pandas()
        .dropna(subset="business_date")
    )
    is_training = tickets.business_date < DEFAULT_CUTOFF
    return tickets[is_training], tickets[~is_training]


@pytest.mark.parametrize("name", ESTIMATING_JOBS)
def test_empty_input_returns_no_estimates(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_delay_risk_meets_auc_and_calibration_targets_on_held_out_orders(
    spark, sample_dir
):
    training, held_out = split_tickets(sample_dir)
    scored = delay_risk_model(spark, sample_dir).toPandas()
    delayed = scored.is_delayed
    risk = scored.delay_probability

    assert len(scored) == len(held_out)
    roc_auc = (risk.rank()[delayed].mean() - (delayed.sum() + 1) / 2) / (~delayed).sum()
    assert roc_auc >= 0.8
    assert ((risk - delayed) ** 2).mean() < 0.8 * (
        ((training.period_minutes > 15).mean() - delayed) ** 2
    ).mean()
    assert risk.mean() == pytest.approx(delayed.mean(), abs=0.02)


def test_predicted_and_promised_minutes_beat_constant_baselines(spark, sample_dir):
    training, held_out = (
        split.query("0 < period_minutes <= 60") for split in split_tickets(sample_dir)
    )
    scored = service_time_estimate(spark, sample_dir).toPandas()
    actual = scored.period_minutes
    train_minutes = training.period_minutes

    def pinball_loss(predicted) -> float:
        return np.maximum(0.9 * (actual - predicted), 0.1 * (predicted - actual)).mean()

    assert len(scored) == len(held_out)
    assert (actual - scored.predicted_minutes).abs().mean() <= 0.75 * (
        actual - train_minutes.median()
    ).abs().mean()
    assert 0.87 <= (actual <= scored.promised_minutes).mean() <= 0.93
    assert pinball_loss(scored.promised_minutes) <= 0.75 * pinball_loss(
        train_minutes.quantile(0.9)
    )


def test_malformed_orders_and_unseen_branches_get_valid_predictions(
    spark, awkward_dir, output_dir
):
    scored = delay_risk_model(spark, awkward_dir, output_dir=output_dir)
    assert scored.count() == len(split_tickets(awkward_dir)[1])

    with_unseen_branch = read_arrivals(spark, awkward_dir).replace(
        "B02", "unseen", "branch_code"
    )
    predictions = (
        ServiceTimeModel.load(spark, f"{output_dir}/model")
        .predict(with_unseen_branch)
        .toPandas()
    )
    assert predictions.delay_probability.between(0, 1).all()
    assert predictions.predicted_minutes.between(
        0.01, predictions.promised_minutes
    ).all()


def test_estimates_require_at_least_one_training_order(spark, data_dir_of):
    assert service_time_estimate(
        spark, data_dir_of(pos_orders=[order(2, at=APRIL)])
    ).isEmpty()
    estimates = service_time_estimate(
        spark, data_dir_of(pos_orders=[order(1), order(2, at=APRIL)])
    )
    assert collect_sorted_rows(estimates, "order_ref", "predicted_minutes") == [
        (2, pytest.approx(10))
    ]


def test_both_models_train_on_order_spanning_cutoff_midnight(spark, data_dir_of):
    data_dir = data_dir_of(
        pos_orders=[
            order(1, seconds=1200, at=datetime(2024, 3, 31, 20, 50)),
            order(2, at=APRIL),
        ]
    )
    assert collect_sorted_rows(
        service_time_estimate(spark, data_dir), "predicted_minutes"
    ) == [(pytest.approx(20),)]
    assert delay_risk_model(spark, data_dir).first().delay_probability > 0.5


def test_duplicates_affect_training_and_clip_limits_are_configurable(
    spark, data_dir_of
):
    def predict_minutes(copies: int, **options) -> float:
        rows = [
            order(1, seconds=300),
            order(2, seconds=300),
            *[order(3, seconds=1800)] * copies,
            order(4, at=APRIL),
        ]
        return (
            service_time_estimate(spark, data_dir_of(pos_orders=rows), **options)
            .first()
            .predicted_minutes
        )

    actual = (
        predict_minutes(1),
        predict_minutes(50),
        predict_minutes(50, limits=ClipLimits(longest_minutes=20)),
    )
    assert actual == pytest.approx((5, 30, 20))


def test_kitchen_state_features_do_not_leak_future_data(spark, data_dir_of):
    def get_features_at_ten_am(**outcome):
        rows = [
            order(1, seconds=300, at=TEN_AM - timedelta(minutes=20)),
            order(2, seconds=None, at=TEN_AM - timedelta(minutes=61)),
            order(3, at=TEN_AM - timedelta(minutes=1), **outcome),
            order(4, at=TEN_AM, **outcome),
            order(5, at=TEN_AM, seconds=outcome["seconds"]),
            order(6, seconds=-600, at=TEN_AM + timedelta(minutes=1)),
        ]
        arrivals = read_arrivals(spark, data_dir_of(pos_orders=rows)).where(
            F.col("order_ref") == 5
        )
        return collect_sorted_rows(
            arrivals, "backlog", "finished", "finished_log_minutes"
        )

    for outcome in (
        {"seconds": 61},
        {"seconds": 90_000},
        {"seconds": None, "status": 7},
    ):
        assert get_features_at_ten_am(**outcome) == [(1, 1, pytest.approx(np.log(5)))]


def test_predictions_ignore_outcomes_after_prediction_time(spark, data_dir_of):
    def predict_risk(seconds: int) -> list[tuple]:
        rows = [
            order(i, seconds=100 * i, at=TEN_AM + timedelta(days=i))
            for i in range(3, 15)
        ]
        open_order = order(2, seconds=seconds, at=APRIL - timedelta(minutes=1))
        data_dir = data_dir_of(
            pos_orders=[*rows, open_order, order(1, seconds=seconds, at=APRIL)]
        )
        return collect_sorted_rows(
            delay_risk_model(spark, data_dir), "order_ref", "delay_probability"
        )

    assert predict_risk(200) == predict_risk(3000) != []


def test_imputation_reduces_rate_bias_when_large_orders_lack_durations(
    spark, sample_dir, output_dir
):
    ground_truth = read_arrivals(spark, sample_dir).dropna(subset="period_minutes")
    is_masked = F.coalesce(
        (F.col("exc_vat_price") > 50) & (F.hash("order_ref") % 4 != 0), F.lit(False)
    )
    masked = ground_truth.withColumn(
        "period_minutes", F.when(~is_masked, F.col("period_minutes"))
    )

    rates = (
        restate_rates(masked, impute_durations(masked, output_dir))
        .toPandas()
        .set_index("branch_code")
    )
    rates = rates.assign(
        true_rate=ground_truth.toPandas().groupby("branch_code").is_delayed.mean()
    )
    rates = rates.query("total_orders >= 100")
    assert (rates.timed_orders + rates.imputed_orders == rates.total_orders).all()
    restated_mae, observed_mae = (
        (rates[c] - rates.true_rate).abs().mean()
        for c in ("restated_rate", "observed_rate")
    )
    assert restated_mae < observed_mae / 3


def test_every_untimed_order_is_imputed(spark, awkward_dir, output_dir):
    orders = (
        run_sql_definition("accepted_orders", awkward_dir)
        .to_pandas()
        .dropna(subset="branch_code")
    )
    rates = untimed_order_imputation(
        spark, awkward_dir, output_dir=output_dir
    ).toPandas()
    assert (
        dict(zip(rates.branch_code, rates.total_orders))
        == orders.branch_code.value_counts().to_dict()
    )
    assert rates.restated_rate.between(0, 1).all()
    assert (
        spark.read.parquet(f"{output_dir}/imputed_orders").count()
        == orders.period_minutes.isna().sum()
    )


def test_injected_root_causes_are_ranked_first(spark, data_dir_of):
    rng = Random(3)

    def generate_orders(cause: str, day: int) -> list[dict]:
        """Generate orders where each active factor raises the delay risk. ``cause`` becomes frequent in April."""
        at = datetime(2024, 3, 1, rng.randrange(6), rng.randrange(30)) + timedelta(
            days=day
        )
        factors = ("load", "hour", "order_size", "order_type", "unexplained")
        active = {
            factor: rng.random() < (0.9 if factor == cause and at.month == 4 else 0.1)
            for factor in factors
        }
        at += timedelta(hours=12 * active["hour"])
        seconds = 1000 if rng.random() < 0.05 + 0.4 * sum(active.values()) else 500
        fields = {
            "subtotal_price": 200.0 if active["order_size"] else 20.0,
            "order_type": 1 + active["order_type"],
        }
        backlog_orders = (
            [order(0, cause, 9, at - timedelta(seconds=5), status=7)]
            * 8
            * active["load"]
        )
        return [order(day, cause, seconds, at, **fields), *backlog_orders]

    causes = ["hour", "load", "order_size", "order_type", "unexplained"]
    rows = [
        row
        for cause in causes
        for day in [*range(45)] * 10
        for row in generate_orders(cause, day)
    ]
    rows += [order(1, "improved", 1000), order(2, "improved", 500, APRIL)]
    root_causes = delay_root_causes(spark, data_dir_of(pos_orders=rows))

    assert collect_sorted_rows(
        root_causes.where("place = 1"), "branch_code", "cause"
    ) == list(zip(causes, causes))
    assert np.allclose(
        root_causes.toPandas().groupby("branch_code").share_of_rise.sum(), 1
    )
    assert root_causes.where("rise_z_score < 3").isEmpty()


def test_rate_increase_on_small_sample_has_low_z_score(spark, data_dir_of):
    root_causes = delay_root_causes(
        spark, data_dir_of(pos_orders=[order(1), order(2, seconds=1000, at=APRIL)])
    )
    assert (
        collect_sorted_rows(root_causes, "rise_z_score")
        == [pytest.approx((2**0.5,))] * 5
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    orders = run_sql_definition("accepted_orders", sample_dir).to_pandas()
    counts = orders.value_counts(["branch_code", "business_date"]).to_dict()
    forecast = order_volume_forecast(spark, sample_dir).collect()

    assert len(forecast) == 7 * len(
        {code for code, day in counts if day < DEFAULT_CUTOFF}
    )
    assert all(
        actual == counts.get((code, day), 0) for code, day, actual, _ in forecast
    )
    naive_error = sum(
        abs(actual - counts.get((code, day - timedelta(7)), 0))
        for code, day, actual, _ in forecast
    )
    assert (
        sum(abs(row.actual_orders - row.forecast_orders) for row in forecast)
        < 0.85 * naive_error
    )


def test_forecast_reflects_days_off_and_closures_but_ignores_spikes_and_future_data(
    spark, data_dir_of
):
    march = [datetime(2024, 3, day, 10) for day in range(4, 32)]
    rows = [order(1, "rests", at=at) for at in march if at.weekday() != 2] * 5
    rows += [order(1, "closed", at=at) for at in march[:14]] + [
        order(1, "ancient", business_date="1900-01-01")
    ]

    def run_forecast(pos_orders: list[dict]) -> list[tuple]:
        forecast = order_volume_forecast(spark, data_dir_of(pos_orders=pos_orders))
        return collect_sorted_rows(
            forecast, "branch_code", "business_date", "forecast_orders"
        )

    forecast = run_forecast(rows)
    assert [orders for _, _, orders in forecast] == pytest.approx(
        [0] * 14 + [5, 5, 0, 5, 5, 5, 5]
    )
    assert run_forecast(rows + [rows[0]] * 2000) == forecast
    assert forecast[16][1] == date(2024, 4, 3)
    assert (
        run_forecast(
            rows + [order(1, "closed", at=APRIL), order(1, "new", at=APRIL)] * 9
        )
        == forecast
    )
