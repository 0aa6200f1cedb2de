"""End-to-end tests for the daily job, from API pages to output tables, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.builders import (
    ABSENT,
    DAY,
    TEN_AM,
    make_json_order,
    make_kitchen_meta,
    make_page_body,
    make_page_responses,
    make_response,
    make_run,
)
from tests.support import collect_sorted_rows
from ticketrail import Rules
from ticketrail.operators.pages import filter_kept_pages, read_pages
from ticketrail.plans.daily_report import daily_report_full, daily_report_timed
from ticketrail.plans.page_loads import (
    merge_partial_runs,
    page_order_timings,
    paged_order_scan,
)
from ticketrail.sources.api_client import NO_RETRY_POLICY

FIRST_PAGE = [
    make_json_order(1, seconds=620),
    make_json_order(2, seconds=900),
    make_json_order(3, seconds=901),
    make_json_order(4, seconds=1800, at=datetime(2024, 1, 15, 20, 50)),
    make_json_order(5, seconds=None),
    make_json_order(6, meta=make_kitchen_meta("", TEN_AM)),
    make_json_order(7, "B02", 0),
    make_json_order(8, "B02", -300),
    make_json_order(9, "B02", 480),
]
SECOND_PAGE = [
    make_json_order(9, "B02", 480),
    make_json_order(10, "B03", meta=ABSENT),
    make_json_order(11, "B03", meta={}),
    make_json_order(
        12, seconds=1200, branch={"reference": "B04", "name_localized": None}
    ),
    make_json_order(13, "B05", 1200, subtotal_price=None),
    make_json_order(
        14, "B05", meta=make_kitchen_meta("2024-1-15 9:5:0", "2024-01-15 09:10:00")
    ),
    make_json_order(15, "B05", 450),
    make_json_order(16, branch=ABSENT),
    make_json_order(17, subtotal_price=ABSENT),
    make_json_order(18, branch=None),
    make_json_order(19, meta=None),
    make_json_order(20, meta=[]),
    make_json_order(21, meta=make_kitchen_meta("2024-01-15T10:00:00Z", TEN_AM)),
]
METRIC_COLUMNS = ("delayed_orders", "pct_delayed", "average_duration_orders")


@pytest.fixture
def golden_dir(data_dir_of):
    return data_dir_of(
        fetch_runs=[make_run()],
        api_responses=make_page_responses(1, FIRST_PAGE, SECOND_PAGE),
    )


def test_full_report_accounts_for_every_order(spark, golden_dir, output_dir):
    summary_df = daily_report_full(spark, golden_dir, output_dir=output_dir)

    assert collect_sorted_rows(
        summary_df,
        "branch_code",
        "total_orders",
        "invalid_orders",
        "valid_orders",
        *METRIC_COLUMNS,
    ) == [
        ("B01", 6, 2, 4, 2, 50.0, 17.59),
        ("B02", 4, 0, 4, 0, 0.0, 2.75),
        ("B03", 2, 2, 0, 0, 0.0, None),
        ("B05", 3, 0, 3, 1, 33.33, 10.83),
    ]
    assert "% of delayed orders" in spark.read.parquet(f"{output_dir}/summary").columns
    valid_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/valid_orders"), "order_ref", "kitchen_done"
    )
    assert [order_ref for order_ref, _ in valid_rows] == [
        1,
        2,
        3,
        4,
        7,
        8,
        9,
        9,
        12,
        13,
        14,
        15,
    ]
    assert valid_rows[3] == (4, datetime(2024, 1, 16, 0, 20))
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/invalid_orders"), "order_ref"
    ) == [(5,), (6,), (10,), (11,)]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_orders")
    assert collect_sorted_rows(rejected_df, "order_ref", "reject_reason") == [
        (16, "missing_key"),
        (17, "missing_key"),
        (18, "bad_structure"),
        (19, "bad_structure"),
        (20, "bad_structure"),
        (21, "bad_timestamp"),
    ]
    assert all(
        f'"reference":{order_ref}' in order_json
        for order_ref, order_json in collect_sorted_rows(
            rejected_df, "order_ref", "order_json"
        )
    )


def test_timed_report_ignores_untimed_orders(spark, golden_dir, output_dir):
    summary_df = daily_report_timed(spark, golden_dir, output_dir=output_dir)

    assert collect_sorted_rows(
        summary_df, "branch_code", "total_orders", *METRIC_COLUMNS
    ) == [
        ("B01", 4, 2, 50.0, 17.59),
        ("B02", 4, 0, 0.0, 2.75),
        ("B05", 3, 1, 33.33, 10.83),
    ]
    assert spark.read.parquet(f"{output_dir}/timed_orders").count() == 12


def test_page_outcomes_depend_on_second_page_responses(spark, data_dir_of):
    second_page_by_run = {
        1: [(200, make_page_body([], 2, 3))],
        2: [(429, None), (200, make_page_body([], 2, 3))],
        3: [(429, None)] * 3,
        4: [(504, None)],
        5: [(None, None)],
        6: [(200, "<html>")],
        7: [],
    }
    responses = [
        make_response(run_id, page, make_page_body([], page, 3))
        for run_id in second_page_by_run
        for page in (1, 3)
    ]
    for run_id, attempts in second_page_by_run.items():
        responses += [
            make_response(run_id, 2, body, status, n)
            for n, (status, body) in enumerate(attempts, 1)
        ]
    data_dir = data_dir_of(
        fetch_runs=[make_run(run_id) for run_id in second_page_by_run],
        api_responses=responses,
    )

    page_outcomes = collect_sorted_rows(
        paged_order_scan(spark, data_dir), "run_id", "page", "outcome"
    )
    assert [
        [outcome for page_run_id, _, outcome in page_outcomes if page_run_id == run_id]
        for run_id in second_page_by_run
    ] == [
        ["kept", "kept", "kept"],
        ["kept", "kept", "kept"],
        ["kept", "skipped", "kept"],
        ["kept", "failed"],
        ["lost", "crashed"],
        ["lost", "crashed"],
        ["kept", "unlogged"],
    ]
    no_retry_df = filter_kept_pages(read_pages(spark, data_dir, NO_RETRY_POLICY))
    assert collect_sorted_rows(no_retry_df, "run_id", "page") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 1),
        (7, 1),
    ]


def test_rerun_overwrites_only_matching_account_and_date(
    spark, data_dir_of, output_dir
):
    def publish(*runs_with_orders):
        responses = [
            page
            for run, orders in runs_with_orders
            for page in make_page_responses(run["run_id"], orders)
        ]
        data_dir = data_dir_of(
            fetch_runs=[run for run, _ in runs_with_orders], api_responses=responses
        )
        return collect_sorted_rows(
            daily_report_full(spark, data_dir, output_dir=output_dir),
            "run_id",
            "branch_code",
        )

    mixed_orders = [make_json_order(1), make_json_order(2, "B02", None)]
    publish(
        (make_run(1), mixed_orders),
        (make_run(2, account_id=2), mixed_orders[:1]),
        (make_run(3, day=DAY + timedelta(1)), mixed_orders),
    )

    after_rerun = publish((make_run(4, hour=9), [make_json_order(3, "B03")]))
    assert after_rerun == [(2, "B01"), (3, "B01"), (3, "B02"), (4, "B03")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/valid_orders"), "run_id"
    ) == [(2,), (3,), (4,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/invalid_orders"), "run_id"
    ) == [(3,)]

    older_run = (make_run(5, hour=6), mixed_orders)
    run_without_valid_order = (make_run(6, hour=12), mixed_orders[1:])
    assert publish(older_run, run_without_valid_order) == after_rerun


def test_partial_runs_are_recorded_and_follow_fail_hold_or_publish_policy(
    spark, data_dir_of, output_dir
):
    partial_responses = [
        make_response(2, 1, make_page_body([make_json_order()], 1, 2)),
        make_response(2, 2, status=504),
    ]
    responses = [*make_page_responses(1, [make_json_order()]), *partial_responses]
    data_dir = data_dir_of(
        fetch_runs=[make_run(1), make_run(2, hour=9)], api_responses=responses
    )

    def run_report(partial_runs: str) -> list[tuple]:
        summary_df = daily_report_full(
            spark, data_dir, partial_runs=partial_runs, output_dir=output_dir
        )
        return collect_sorted_rows(summary_df, "run_id")

    with pytest.raises(RuntimeError, match="page 2 of run 2"):
        run_report("fail")
    assert not Path(output_dir).exists()
    assert [run_report("hold"), run_report("publish")] == [[(1,)], [(2,)]]
    problems_df = spark.read.parquet(f"{output_dir}/page_problems")
    assert collect_sorted_rows(
        problems_df, "run_id", "page", "outcome", "status_code"
    ) == [(2, 2, "failed", 504)]


def test_scheduled_run_reports_only_previous_day(spark, data_dir_of):
    runs = [make_run(1), make_run(2, day=DAY + timedelta(1))]
    responses = make_page_responses(
        1, [make_json_order()], [make_json_order()]
    ) + make_page_responses(2, [make_json_order()])
    data_dir = data_dir_of(fetch_runs=runs, api_responses=responses)
    assert collect_sorted_rows(
        daily_report_full(spark, data_dir, as_of="2024-01-16"), "run_id", "total_orders"
    ) == [(1, 2)]
    assert daily_report_full(spark, data_dir, as_of="2024-06-01").isEmpty()


def test_report_uses_requested_business_date(spark, data_dir_of):
    orders = [
        make_json_order(business_date="2020-01-01"),
        make_json_order(business_date=None),
    ]
    data_dir = data_dir_of(
        fetch_runs=[make_run(day=date(2024, 2, 2))],
        api_responses=make_page_responses(1, orders),
    )
    assert collect_sorted_rows(
        daily_report_full(spark, data_dir), "business_date", "total_orders"
    ) == [(date(2024, 2, 2), 2)]


def test_arguments_are_validated_before_reading(spark, golden_dir, tmp_path):
    with pytest.raises(ValueError, match="data_dir"):
        daily_report_full(spark, "")
    with pytest.raises(FileNotFoundError, match="fetch_runs, api_responses"):
        daily_report_full(spark, str(tmp_path))
    with pytest.raises(ValueError, match="output_dir"):
        daily_report_timed(spark, golden_dir, output_dir=" ")


def test_vendor_key_is_configurable(spark, data_dir_of):
    meta = {"till": make_kitchen_meta(TEN_AM, TEN_AM + timedelta(minutes=7))["pos"]}
    data_dir = data_dir_of(
        fetch_runs=[make_run()],
        api_responses=make_page_responses(1, [make_json_order(meta=meta)]),
    )
    timings_df = page_order_timings(spark, data_dir, rules=Rules(vendor_key="till"))
    assert collect_sorted_rows(timings_df, "period_minutes") == [(7.0,)]


def test_page_with_duplicate_json_key_is_not_dropped(spark, data_dir_of):
    body = make_page_body([make_json_order(1), make_json_order(2)]).replace(
        '"reference": 2', '"reference": 9, "reference": 2'
    )
    data_dir = data_dir_of(
        fetch_runs=[make_run()], api_responses=[make_response(1, 1, body)]
    )
    assert collect_sorted_rows(page_order_timings(spark, data_dir), "order_ref") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("sequence", [(1, 2), (2, 1, 2)])
def test_merge_result_is_independent_of_run_order(
    spark, data_dir_of, output_dir, sequence
):
    orders_by_run = {
        1: [make_json_order(1), make_json_order(2), make_json_order(None)],
        2: [
            make_json_order(2, seconds=300),
            make_json_order(2, seconds=None),
            make_json_order(None),
        ],
    }
    for run_id in sequence:
        run = make_run(run_id, day=DAY + timedelta(run_id))
        data_dir = data_dir_of(
            fetch_runs=[run],
            api_responses=make_page_responses(run_id, orders_by_run[run_id]),
        )
        merged_df = merge_partial_runs(spark, data_dir, output_dir=output_dir)
    assert collect_sorted_rows(merged_df, "order_ref", "run_id", "period_minutes") == [
        (1, 1, 10.0),
        (2, 2, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/unnumbered_orders"), "run_id"
    ) == [(1,), (2,)]
