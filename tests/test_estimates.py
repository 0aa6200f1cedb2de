"""Test sketches, samples and statistical models against brute-force results on the same orders."""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.builders import TEN_AM, order
from tests.support import run_sql_definition, collect_sorted_rows
from ticketrail.analytics.sampling import (
    bootstrap_mean_intervals,
    delayed_order_audit_sample,
    sample_delays,
)
from ticketrail.analytics.sketches import (
    approx_distinct_orders,
    approx_service_percentiles,
    frequent_delay_hotspots,
    find_heavy_hitter_hours,
)
from ticketrail.models.hour_effects import hour_adjusted_service_time
from ticketrail.models.mixture import duration_mixture
from ticketrail.models.peers import branch_peer_groups
from ticketrail.models.robust_mean import robust_branch_mean
from ticketrail.models.shrinkage import PRIOR_RANGE, fit_prior, shrunk_delay_rates
from ticketrail.operators.timings import branch_days, read_tickets


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_reference_df(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql_definition(name, data_dir).to_pandas()


def load_cooked_tickets(data_dir: str) -> pd.DataFrame:
    return load_reference_df("tickets", data_dir).query("0 < period_minutes <= 60")


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    orders = load_reference_df("accepted_orders", data_dir).dropna(
        subset=["business_date", "period_minutes"]
    )
    minutes_by_period = {
        str(day): group.period_minutes for day, group in orders.groupby("business_date")
    }
    minutes_by_period["all"] = orders.period_minutes

    estimates = approx_service_percentiles(spark, data_dir).collect()
    assert sorted(row.period_label for row in estimates) == sorted(minutes_by_period)
    for label, count, *percentiles in estimates:
        minutes = minutes_by_period[label]
        assert count == len(minutes)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert (minutes == value).any()
            assert (minutes < value).mean() <= quantile + 0.005
            assert (minutes <= value).mean() >= quantile - 0.005


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    rows = load_reference_df("export_rows", data_dir).dropna(subset="reference")
    estimates = approx_distinct_orders(spark, data_dir).collect()
    assert len(estimates) == rows.load_date.nunique()
    for day, row_count, distinct, cumulative in estimates:
        assert row_count == (rows.load_date == day).sum()
        assert distinct == pytest.approx(
            rows.reference[rows.load_date == day].nunique(), rel=0.03, abs=2
        )
        assert cumulative == pytest.approx(
            rows.reference[rows.load_date <= day].nunique(), rel=0.03, abs=2
        )


def test_cumulative_distinct_counts_use_stored_sketches_for_history(
    spark, data_dir_of, output_dir
):
    def make_orders(day: int, *order_refs: int) -> list[dict]:
        return [
            order(order_ref, at=TEN_AM + timedelta(days=day))
            for order_ref in order_refs
        ]

    approx_distinct_orders(
        spark,
        data_dir_of(pos_orders=make_orders(0, 1, 2) + make_orders(1, 2)),
        output_dir=output_dir,
    )
    without_history = data_dir_of(
        pos_orders=make_orders(1, 2, 3) + make_orders(2, 1, 4, 4)
    )
    counts = approx_distinct_orders(spark, without_history, output_dir=output_dir)
    assert [row[1:] for row in collect_sorted_rows(counts)] == [
        (2, 2, 2),
        (2, 2, 3),
        (3, 2, 4),
    ]
    assert len(list(Path(output_dir).glob("order_sketches/load_date=*"))) == 3


def test_hotspots_include_all_heavy_hitters(spark, data_dir):
    delays = load_reference_df("tickets", data_dir).query("period_minutes > 15")
    counts = delays.groupby(["branch_code", delays.kitchen_received.dt.hour]).size()
    total = len(delays)

    hotspots = {
        (row[0], row[1]): row
        for row in frequent_delay_hotspots(spark, data_dir).collect()
    }
    assert (
        set(counts[counts >= 0.002 * total].index)
        <= set(hotspots)
        <= set(counts[counts >= 0.001 * total].index)
    )
    assert all(
        abs(row.estimated_delays - counts[key]) <= 0.001 * total
        for key, row in hotspots.items()
    )
    assert {row.total_delays for row in hotspots.values()} == {total}


def test_finds_heavy_hitters_when_branch_cardinality_exceeds_sketch_capacity(spark):
    tickets = spark.range(1_000_000, numPartitions=100).selectExpr(
        "if(id % 500 = 0, 'at the limit', if(id % 1111 = 1, 'below', string(id))) AS branch_code",
        "TIMESTAMP_NTZ '2024-01-15 13:00:00' AS kitchen_received",
        "true AS is_delayed",
    )
    assert collect_sorted_rows(find_heavy_hitter_hours(tickets)) == [
        ("at the limit", 13, pytest.approx(2000, abs=200), 1_000_000)
    ]


def test_audit_sample_has_expected_stratum_sizes_and_ignores_row_order(spark, data_dir):
    delays = (
        load_reference_df("tickets", data_dir)
        .query("period_minutes > 15")
        .dropna(subset="order_ref")
    )
    populations = delays.groupby("branch_code").order_ref.agg(set)
    sample = delayed_order_audit_sample(spark, data_dir)

    strata = sample.toPandas().groupby("branch_code")
    assert set(strata.groups) == set(populations.index)
    for code, rows in strata:
        population = populations[code]
        assert (
            len(rows)
            == len(set(rows.order_ref) & population)
            == min(20, len(population))
        )
        assert set(zip(rows.population, rows.weight)) == {
            (len(population), len(population) / len(rows))
        }
    shuffled_df = read_tickets(spark, data_dir).repartition(5)
    assert (
        collect_sorted_rows(sample)
        == collect_sorted_rows(sample_delays(shuffled_df))
        != collect_sorted_rows(sample_delays(shuffled_df, seed=1))
    )


def test_duplicates_do_not_increase_sampling_probability(spark):
    tickets = spark.range(4000).selectExpr(
        "string(id) AS branch_code",
        "explode(array(1, 1, 1, 1, 1, 2, 3, 4)) AS order_ref",
        "true AS is_delayed",
    )
    sample_counts = sample_delays(tickets, size=1).groupBy("order_ref").count()
    assert [count for _, count in collect_sorted_rows(sample_counts)] == pytest.approx(
        [1000] * 4, abs=100
    )


def test_bootstrap_intervals_agree_with_standard_error(spark, data_dir):
    groups = load_cooked_tickets(data_dir).groupby("branch_code").period_minutes
    minutes = {code: values for code, values in groups if len(values) >= 100}

    intervals = bootstrap_mean_intervals(spark, data_dir).collect()
    assert {row.branch_code for row in intervals} == set(minutes)
    for code, count, mean, low, high in intervals:
        std_error = minutes[code].std(ddof=0) / math.sqrt(count)
        assert (count, mean) == (
            len(minutes[code]),
            pytest.approx(minutes[code].mean()),
        )
        assert [low, high] == pytest.approx(
            [mean - 1.96 * std_error, mean + 1.96 * std_error], abs=0.75 * std_error
        )


def test_robust_means_match_bisection(spark, data_dir):
    def bisect_huber(minutes: np.ndarray, target_score: float) -> float:
        low, high = minutes.min() - 5, minutes.max() + 5
        for _ in range(80):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if np.clip(minutes - mid, -5, 5).sum() > target_score
                else (low, mid)
            )
        return low

    expected = {
        code: pytest.approx(
            (
                len(x),
                x.mean(),
                (bisect_huber(x.values, 1e-9) + bisect_huber(x.values, -1e-9)) / 2,
            ),
            abs=1e-7,
        )
        for code, x in load_reference_df("tickets", data_dir)
        .groupby("branch_code")
        .period_minutes
    }
    assert {
        row[0]: row[1:] for row in robust_branch_mean(spark, data_dir).collect()
    } == expected


def test_robust_mean_of_two_distant_clusters_is_their_midpoint(spark, data_dir_of):
    minutes = {
        "apart": [1, 2, 100, 9000],
        "single": [7],
        "dragged": [10, 10, 10, 10, 10, 9000],
    }
    rows = [
        order(code=code, seconds=60 * value)
        for code, values in minutes.items()
        for value in values
    ]
    means = robust_branch_mean(spark, data_dir_of(pos_orders=rows))
    assert collect_sorted_rows(means, "branch_code", "robust_minutes") == [
        ("apart", 51.0),
        ("dragged", 11.0),
        ("single", 7.0),
    ]


def assert_least_squares_levels(spark, data_dir: str) -> None:
    tickets = load_cooked_tickets(data_dir)
    hour_dummies = pd.get_dummies(tickets.kitchen_received.dt.hour, dtype=float)
    hour_dummies /= np.sqrt(hour_dummies.sum())
    centred = hour_dummies - hour_dummies.groupby(tickets.branch_code).transform("mean")
    effects = np.linalg.pinv(centred, rtol=1e-9) @ tickets.period_minutes
    levels = (
        (tickets.period_minutes - hour_dummies @ effects)
        .groupby(tickets.branch_code)
        .mean()
    )

    adjusted = collect_sorted_rows(
        hour_adjusted_service_time(spark, data_dir), "branch_code", "adjusted_minutes"
    )
    assert dict(adjusted) == pytest.approx(levels.to_dict())


def test_hour_adjustment_matches_least_squares(spark, data_dir):
    assert_least_squares_levels(spark, data_dir)


def test_hour_adjustment_handles_branches_with_disjoint_hours(spark, data_dir_of):
    cases = [
        ("A", 0, 5),
        ("A", 1, 9),
        ("A", 1, 11),
        ("B", 1, 20),
        ("C", 5, 7),
        ("C", 6, 30),
        ("D", 9, 12),
    ]
    rows = [
        order(1, code, 60 * minutes, TEN_AM + timedelta(hours=hour))
        for code, hour, minutes in cases
    ]
    assert_least_squares_levels(spark, data_dir_of(pos_orders=rows))


def test_fitted_prior_maximizes_likelihood(spark, data_dir):
    day_counts = (
        load_reference_df("branch_days", data_dir)
        .value_counts(["timed_orders", "delayed_orders"])
        .to_dict()
    )

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(a: float, b: float) -> float:
        return sum(
            days * (log_beta(d + a, n - d + b) - log_beta(a, b))
            for (n, d), days in day_counts.items()
        )

    a, b = fit_prior(branch_days(read_tickets(spark, data_dir)))
    local_grid = [
        (a * x, b * y) for x in (0.9999, 1, 1.0001) for y in (0.9999, 1, 1.0001)
    ]
    global_grid = [
        (x, y)
        for x in np.geomspace(*PRIOR_RANGE, 15)
        for y in np.geomspace(*PRIOR_RANGE, 15)
    ]
    assert max(
        local_grid + global_grid, key=lambda params: log_likelihood(*params)
    ) == (a, b)

    rates = shrunk_delay_rates(spark, data_dir).toPandas()
    assert len(rates) == sum(day_counts.values())
    assert np.allclose(rates.prior_rate, a / (a + b))
    assert np.allclose(
        rates.shrunk_rate, (rates.delayed_orders + a) / (rates.timed_orders + a + b)
    )


@pytest.mark.parametrize(
    ("days", "prior"),
    [
        ([(9, 0)] * 3, (0.01, 10_000)),
        ([(9, 0), (9, 9)], (0.01, 0.01)),
        ([(8, 4)] * 3, (10_000, 10_000)),
    ],
)
def test_fitted_prior_stays_within_bounds(spark, days, prior):
    assert fit_prior(
        spark.createDataFrame(days, "timed_orders LONG, delayed_orders LONG")
    ) == pytest.approx(prior)


def test_mixture_matches_row_level_em_fit(spark, data_dir):
    x = np.log(
        load_reference_df("accepted_orders", data_dir)
        .query("period_minutes > 0")
        .period_minutes.values
    )[:, None]
    weight = np.array([0.05, 0.9, 0.05])
    mean = np.log([0.2, 10, 120])
    variance = np.ones(3)
    for _ in range(20):
        log_probs = (
            np.log(weight) - np.log(variance) / 2 - (x - mean) ** 2 / (2 * variance)
        )
        posteriors = np.exp(
            log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        )
        weight = posteriors.mean(0)
        mean = (posteriors * x).sum(0) / posteriors.sum(0)
        variance = np.maximum(
            (posteriors * (x - mean) ** 2).sum(0) / posteriors.sum(0), 0.01
        )

    fitted = duration_mixture(spark, data_dir).toPandas().set_index("component")
    expected = np.column_stack([weight, np.exp(mean), np.sqrt(variance)])
    assert np.allclose(
        fitted.loc[["instant", "cooked", "forgotten"]], expected, rtol=1e-9
    )


def test_mixture_applies_variance_floor_to_constant_durations(spark, data_dir_of):
    fitted = duration_mixture(spark, data_dir_of(pos_orders=[order(seconds=600)] * 3))
    assert (
        collect_sorted_rows(fitted, "typical_minutes", "log_sd")
        == [pytest.approx((10, 0.1))] * 3
    )


def test_peer_groups_explain_most_demand_variance(spark, sample_dir):
    tickets = (
        load_reference_df("tickets", sample_dir)
        .groupby("branch_code")
        .filter(lambda rows: len(rows) >= 30)
    )
    profiles = pd.crosstab(
        tickets.branch_code, tickets.kitchen_received.dt.hour, normalize="index"
    )

    peers = (
        branch_peer_groups(spark, sample_dir)
        .toPandas()
        .set_index("branch_code")
        .sort_index()
    )
    assert list(peers.index) == list(profiles.index)
    assert set(peers.peer_group) == {0, 1, 2, 3}
    residuals = profiles - profiles.groupby(peers.peer_group).transform("mean")
    assert (residuals**2).values.sum() <= 0.45 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    rates = (
        (tickets.period_minutes > 15)
        .groupby(tickets.branch_code.map(peers.peer_group))
        .mean()
    )
    assert np.allclose(peers.peer_delay_rate, peers.peer_group.map(rates))


@pytest.mark.parametrize("hours", [[0], [0, 0, 1], [0] * 30 + [1, 2, 3]])
def test_each_distinct_profile_gets_own_group_up_to_cluster_limit(
    spark, data_dir_of, hours
):
    rows = [
        order(1, f"B{n}", at=TEN_AM + timedelta(hours=hour))
        for n, hour in enumerate(hours)
    ] * 30
    peers = branch_peer_groups(spark, data_dir_of(pos_orders=rows))
    assert peers.select("peer_group").distinct().count() == len(set(hours))
