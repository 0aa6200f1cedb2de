"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan, settings
from ticketrail.jobs import JOBS
from ticketrail.operators.json_orders import classify_json_orders
from ticketrail.operators.pages import decode_responses, explode_orders
from ticketrail.operators.timings import TIMING_COLUMNS, filter_accepted
from ticketrail.sources.tables import API_RESPONSES

EXPECTED_SHUFFLES = {
    "delayed_orders": 0,
    "misdated_orders": 0,
    "attach_branch": 0,
    "branch_local_timings": 0,
    "branch_report_full": 1,
    "branch_report_timed": 1,
    "delay_threshold_sweep": 1,
    "order_wait_breakdown": 1,
    "report_completeness_curve": 1,
    "slowest_orders_per_branch": 1,
    "service_time_percentiles": 2,
    "robust_branch_mean": 2,
    "rolling_delay_trend": 2,
    "delay_change_point": 2,
    "delay_streaks": 2,
    "kitchen_hourly_occupancy": 2,
}


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plan_has_one_pruned_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert plan.count("pos_orders.parquet") == 1
    assert plan.count("hashpartitioning") == shuffles
    assert not re.search(
        "kitchen_notes|SinglePartition|Python|Pandas|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("branch_report_full", "EqualTo(status,4)"),
        ("filter_business_date", "EqualTo(business_date,2024-04-07)"),
        ("filter_reference_after", "GreaterThan(reference,0)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, name, pushed):
    assert pushed in get_physical_plan(JOBS[name](spark, sample_dir))


def test_kitchen_timestamps_are_parsed_once_and_unused_fields_are_pruned(
    spark, sample_dir
):
    plan = get_physical_plan(JOBS["service_time_percentiles"](spark, sample_dir))
    assert plan.count("regexp_replace") == 2
    assert "name_localized" not in plan


@pytest.mark.parametrize(
    "name", ["slowest_orders_per_branch", "delayed_order_audit_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(JOBS[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["order_status_history", "reference_gaps", "delayed_order_audit_sample"]
)
def test_dataframe_used_twice_reuses_exchange(spark, sample_dir, name):
    result = JOBS[name](spark, sample_dir)
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


def test_response_bodies_are_parsed_once_and_codegen_fits_jit_limit(
    spark, sample_dir, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        elements = explode_orders(
            decode_responses(API_RESPONSES.read(spark, sample_dir))
        )
        orders = filter_accepted(classify_json_orders(elements)).select(*TIMING_COLUMNS)
        assert get_physical_plan(orders).count("parseJson") == 1
        orders.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
