"""Test that no job fails on the boundary values of each column type. All data is synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from tests.builders import (
    make_change,
    make_json_order,
    make_kitchen_meta,
    order,
    make_page_body,
    make_response,
    make_run,
    write_tables,
)
from tests.support import FETCHING_JOBS, assert_same_rows
from ticketrail.jobs import JOBS
from ticketrail.streaming.runner import TriggerConfig

TIMES = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "2024-01-15 10:00:00",
    "2024-01-15 10:20:00",
]
TIMES += ["9999-12-31 23:30:00", "9999-12-31 23:59:59", None]
DATES = ["0001-01-01", "1582-10-10", "9999-12-31"]
LABELS = ["a\0b", "a\0c", "\N{BYTE ORDER MARK}\r", "x" * 70_000]
PRICES = [1.7e308, 5e-324, -0.0]


def extreme_fields() -> list[dict]:
    return [
        {
            "reference": 2**63 - 1 - 2 * index,
            "meta": make_kitchen_meta(received_at, done_at),
            "business_date": business_date,
            "subtotal_price": PRICES[index % 5 % 3],
            "branch": {
                "reference": LABELS[index % 2],
                "name_localized": LABELS[index % 4],
            },
        }
        for index, (received_at, done_at, business_date) in enumerate(
            product(TIMES, TIMES, DATES)
        )
    ]


def test_all_jobs_handle_extreme_values(spark, tmp_path):
    fields = extreme_fields()
    orders = [make_json_order(**values) for values in fields] + [
        make_json_order(2**64, subtotal_price=10**400)
    ]
    for run_id in (1, 2):
        data_dir = write_tables(
            tmp_path,
            pos_orders=[order(**values) for values in fields] * 3,
            order_changes=[
                make_change(run_id * 1000 + n, minute=n, **values)
                for n, values in enumerate(fields)
            ],
            fetch_runs=[make_run(run_id)],
            api_responses=[
                make_response(run_id, 1, make_page_body(orders, -1, 2**40)),
                make_response(run_id, 2**31 - 1, "[" * 5000),
            ],
        )

    def run_and_capture_error(name: str) -> str | None:
        job_kwargs = (
            {"pace": TriggerConfig(files_per_batch=1)}
            if name.startswith("stream_")
            else {}
        )
        try:
            JOBS[name](spark, data_dir, **job_kwargs).toArrow()
        except Exception as error:
            return f"{name}: {str(error)[:200]} {str(error)[-200:]}"
        return None

    job_names = {
        name
        for name, job in JOBS.items()
        if not job.__module__.endswith("report_steps")
    } - FETCHING_JOBS
    with ThreadPoolExecutor(5) as pool:
        errors = list(filter(None, pool.map(run_and_capture_error, job_names)))
    assert not errors, "\n".join(errors)


def test_extreme_values_round_trip_through_csv(spark, data_dir_of):
    data_dir = data_dir_of(pos_orders=[order(**values) for values in extreme_fields()])
    exported_df = JOBS["report_csv_export"](spark, data_dir)
    expected_df = JOBS["order_table"](spark, data_dir)
    string_casts = [f"string({name}) AS {name}" for name in expected_df.columns]
    assert_same_rows(
        exported_df.selectExpr(string_casts), expected_df.selectExpr(string_casts)
    )
