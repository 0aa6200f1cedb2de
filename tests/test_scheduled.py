"""End-to-end tests for the fetch jobs against a fake API. The URL and tokens are dummy values."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.builders import DAY, make_json_order, make_page_body, make_run
from tests.support import measure_row_io, collect_sorted_rows, stopped_after
from ticketrail.plans.daily_report import daily_report_full
from ticketrail.plans.page_loads import next_fetch_cursors
from ticketrail.plans.report_store import ReportStore
from ticketrail.plans.scheduled import (
    IncrementalReports,
    cursor_top_up_report,
    fetch_and_report,
)
from ticketrail.sources.api_client import RETRY_POLICY, NO_RETRY_POLICY, OrderApi
from ticketrail.sources.api_fetch import fetch_days, fetch_pages, live_order_fetch
from ticketrail.sources.tables import FETCH_RUNS
from ticketrail.storage import files

BASE_URL = "https://orders.invalid"
STARTED_AT = "2024-01-16T05:00"


def make_api_settings(
    orders: dict[int, list[dict]], page_errors: dict[int, int] | None = None
) -> dict:
    """Build job settings for a fake API that returns two orders per page.

    Only accounts in ``orders`` have tokens. Pages in ``page_errors`` always fail with the given status code.
    """

    def get(url, headers):
        query = dict(parse_qsl(urlsplit(url).query))
        page = int(query["page"])
        cursor = int(query.get("filter[reference_after]", 0))
        matches = [
            order
            for order in orders[int(headers["Authorization"].split()[1])]
            if order["reference"] > cursor
        ]
        meta = {"current_page": page, "last_page": max(-(-len(matches) // 2), 1)}
        return (page_errors or {}).get(page, 200), json.dumps(
            {"data": matches[2 * page - 2 : 2 * page], "meta": meta}
        )

    tokens = {account: str(account) for account in orders}
    return {
        "base_url": BASE_URL,
        "connect": partial(
            OrderApi, token_for=tokens.get, get=get, sleep=lambda _: None
        ),
    }


def make_numbered_orders(count: int) -> list[dict]:
    return [make_json_order(reference) for reference in range(count, 0, -1)]


def test_fetch_and_report_isolates_missing_token_to_its_account(
    spark, data_dir_of, output_dir
):
    data_dir = data_dir_of(
        fetch_runs=[make_run(account, account) for account in range(1, 6)]
    )
    api = make_api_settings(
        {
            1: make_numbered_orders(2),
            2: make_numbered_orders(5),
            3: [make_json_order(seconds=None)],
            4: [],
        },
        {2: 429},
    )

    for _ in range(2):
        result = fetch_and_report(
            spark, data_dir, as_of="2024-01-16", output_dir=output_dir, **api
        )
        assert collect_sorted_rows(
            result, "account_id", "verdict", "is_complete", "total_orders"
        ) == [
            (1, "report", True, 2),
            (2, "report", False, 3),
            (3, "no_valid_orders", True, None),
            (4, "no_orders", True, None),
            (5, "no_orders", False, None),
        ]

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(f"{output_dir}/{name}"), *columns)

    assert read_output("stalled_runs", "account_id", "business_date", "failure") == [
        (5, DAY, "no_token")
    ]
    assert read_output("page_problems", "account_id", "page", "outcome") == [
        (2, 2, "skipped"),
        (5, 1, "unlogged"),
    ]
    assert (
        len(read_output("api_responses.parquet")),
        len(read_output("valid_orders")),
    ) == (8, 5)


@pytest.mark.parametrize(
    "job", [fetch_and_report, cursor_top_up_report, live_order_fetch]
)
def test_url_and_tokens_are_validated_before_any_request_or_write(
    spark, data_dir_of, output_dir, job
):
    run_job = partial(
        job,
        spark,
        data_dir_of(fetch_runs=[make_run()]),
        started_at=STARTED_AT,
        output_dir=output_dir,
    )
    with pytest.raises(ValueError, match="base_url"):
        run_job(base_url="https://")
    with pytest.raises(LookupError, match="no account has a token"):
        run_job(**make_api_settings({}))
    assert not Path(output_dir).exists()


def test_fetched_pages_are_independent_of_batch_size(spark, data_dir_of, tmp_path):
    runs = FETCH_RUNS.read(spark, data_dir_of(fetch_runs=[make_run()]))
    api = make_api_settings(
        {1: make_numbered_orders(240)}, dict.fromkeys([*range(1, 51), 120], 429)
    )["connect"](BASE_URL)
    for batch_size in (20, 50, 1000):
        responses = fetch_pages(
            runs, api, str(tmp_path / str(batch_size)), pages_per_leg=batch_size
        )
        assert collect_sorted_rows(responses.filter("status_code = 200"), "page") == [
            (page,) for page in (*range(51, 120), 121)
        ]


def test_stalled_runs_are_reported_and_resume_on_rerun(spark, data_dir_of, output_dir):
    def fetch(*accounts: int) -> list[tuple]:
        api = make_api_settings(
            dict.fromkeys(accounts, make_numbered_orders(8)),
            dict.fromkeys([1, 2, 3], 429),
        )
        policy = replace(RETRY_POLICY, attempts=1, patience_pages=2)
        data_dir = data_dir_of(fetch_runs=[make_run(1, 1), make_run(2, 2)])
        requests = live_order_fetch(
            spark,
            data_dir,
            started_at=STARTED_AT,
            policy=policy,
            output_dir=output_dir,
            **api,
        )
        return collect_sorted_rows(
            requests.groupBy("account_id", "failure").max("page")
        )

    assert fetch(1) == [(1, "throttled", 2), (2, "no_token", None)]
    assert fetch(1, 2) == [(1, None, 4), (2, "throttled", 2)]


def test_retry_policy_and_cursor_are_configurable(spark, data_dir_of, output_dir):
    options = {
        "started_at": STARTED_AT,
        "policy": NO_RETRY_POLICY,
        "cursor": 3,
        **make_api_settings({1: make_numbered_orders(9)}, {2: 429}),
    }
    requests = live_order_fetch(
        spark, data_dir_of(fetch_runs=[make_run()]), output_dir=output_dir, **options
    )
    assert collect_sorted_rows(requests, "page", "status_code") == [(1, 200), (2, 429)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/top_ups/fetch_runs.parquet"),
        "reference_after",
    ) == [(3,)]


def test_incremental_fetch_into_data_dir_does_not_replace_daily_report(
    spark, data_dir_of
):
    data_dir = data_dir_of(fetch_runs=[make_run()])
    live_order_fetch(
        spark,
        data_dir,
        started_at=STARTED_AT,
        output_dir=data_dir,
        **make_api_settings({1: make_numbered_orders(10)}),
    )
    api = make_api_settings({1: make_numbered_orders(11)})["connect"](BASE_URL)

    assert (
        fetch_days(
            next_fetch_cursors(spark, data_dir), api, data_dir, datetime(2024, 1, 16, 6)
        ).count()
        == 1
    )

    assert collect_sorted_rows(daily_report_full(spark, data_dir), "total_orders") == [
        (10,)
    ]


def test_incremental_fetches_update_report_and_recover_from_interruption(
    spark, data_dir_of, output_dir
):
    data_dir = data_dir_of(fetch_runs=[make_run()])

    def run_incremental(hour: int, orders: list[dict]) -> list[tuple]:
        options = {
            "started_at": f"2024-01-16T{hour:02}:00",
            "output_dir": output_dir,
            **make_api_settings({1: orders}),
        }
        summary = cursor_top_up_report(spark, data_dir, **options)
        return collect_sorted_rows(
            summary, "total_orders", "topped_up_orders", "next_cursor"
        )

    assert run_incremental(3, make_numbered_orders(10)) == [(10, 0, 10)]
    updated_orders = [
        make_json_order(13, meta=None),
        make_json_order(12, seconds=None),
        *make_numbered_orders(11),
    ]
    with stopped_after(ReportStore, "replace"):
        run_incremental(4, updated_orders)
    assert (
        run_incremental(4, updated_orders)
        == run_incremental(4, updated_orders)
        == [(11, 1, 12)]
    )

    fetches = spark.read.parquet(f"{output_dir}/finished_fetches")
    assert collect_sorted_rows(fetches, "reference_after", "next_cursor") == [
        (0, 10),
        (10, 12),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_orders"), "order_ref"
    ) == [(13,)]
    assert spark.read.parquet(f"{output_dir}/timed_orders").count() == 11
    assert (
        spark.read.parquet(f"{output_dir}/top_ups/api_responses.parquet").count()
        == 5 + 2
    )


@pytest.mark.parametrize(("turns", "sent_cursors"), [(1, [0, 0, 0]), (2, [0, 3, 3])])
def test_fetch_backlog_stores_each_order_once(
    spark, data_dir_of, output_dir, monkeypatch, turns, sent_cursors
):
    monkeypatch.setattr(IncrementalReports, "MOST_TURNS", turns)
    data_dir = data_dir_of(fetch_runs=[make_run(1), make_run(2), make_run(3)])

    summary = cursor_top_up_report(
        spark,
        data_dir,
        output_dir=output_dir,
        **make_api_settings({1: make_numbered_orders(3)}),
    )

    assert collect_sorted_rows(
        summary, "total_orders", "topped_up_orders", "next_cursor"
    ) == [(3, 0, 3)]
    fetch_runs = spark.read.parquet(f"{output_dir}/top_ups/fetch_runs.parquet")
    assert collect_sorted_rows(fetch_runs, "run_id", "reference_after") == list(
        enumerate(sent_cursors, start=1)
    )


def test_new_fetch_does_not_scan_previous_responses(spark, data_dir_of, output_dir):
    api = make_api_settings({1: make_numbered_orders(200), 2: make_numbered_orders(1)})[
        "connect"
    ](BASE_URL)
    long_run, short_run = (
        FETCH_RUNS.read(spark, data_dir_of(fetch_runs=[make_run(n, n)])) for n in (1, 2)
    )
    assert fetch_pages(long_run, api, output_dir).count() == 100

    rows_read, _ = measure_row_io(
        spark, lambda: fetch_pages(short_run, api, output_dir).collect()
    )

    assert 0 < rows_read < 10


def test_initial_load_of_date_is_reported_without_rereading_orders(
    spark, data_dir_of, output_dir
):
    body = make_page_body(make_numbered_orders(500))
    connect = partial(OrderApi, token_for=str, get=lambda *_: (200, body))
    job = partial(
        cursor_top_up_report, base_url=BASE_URL, connect=connect, output_dir=output_dir
    )
    data_dir = data_dir_of(fetch_runs=[make_run()])
    assert FETCH_RUNS.read(spark, data_dir).count() == 1

    rows_read, _ = measure_row_io(spark, lambda: job(spark, data_dir).collect())

    assert 0 < rows_read < 50
    for name in ("stored_orders", "timed_orders"):
        assert spark.read.parquet(f"{output_dir}/{name}").count() == 500


def test_existing_and_new_dates_load_together_after_interrupted_partition_swap(
    spark, data_dir_of, output_dir
):
    def run_incremental(runs: list[dict], order_count: int) -> list[tuple]:
        api = make_api_settings(
            dict.fromkeys([1, 2], make_numbered_orders(order_count))
        )
        summary = cursor_top_up_report(
            spark, data_dir_of(fetch_runs=runs), output_dir=output_dir, **api
        )
        return collect_sorted_rows(
            summary, "account_id", "business_date", "total_orders", "topped_up_orders"
        )

    next_day = DAY + timedelta(days=1)
    run_incremental([make_run(1, 1), make_run(2, 2)], 3)
    new_runs = [make_run(3, 1, hour=4), make_run(4, 1, next_day)]
    with stopped_after(files, "write_note"):
        run_incremental(new_runs, 5)
    shutil.rmtree(f"{output_dir}/stored_orders/business_date={DAY}")

    assert run_incremental(new_runs, 5) == [
        (1, DAY, 5, 2),
        (1, next_day, 5, 0),
        (2, DAY, 3, 0),
    ]


def test_duplicate_orders_are_counted_and_null_account_run_is_stored_but_not_reported(
    spark, data_dir_of, output_dir
):
    body = make_page_body(
        [
            make_json_order(7),
            make_json_order(7),
            make_json_order(None),
            make_json_order(8, code=None),
        ]
    )
    connect = partial(OrderApi, token_for=str, get=lambda *_: (200, body))
    data_dir = data_dir_of(fetch_runs=[make_run(1), make_run(2, account_id=None)])

    summary = cursor_top_up_report(
        spark, data_dir, base_url=BASE_URL, connect=connect, output_dir=output_dir
    )

    assert collect_sorted_rows(
        summary, "account_id", "total_orders", "next_cursor"
    ) == [(1, 2, 8)]
    stored_orders = spark.read.parquet(f"{output_dir}/stored_orders")
    assert collect_sorted_rows(stored_orders.groupBy("account_id").count()) == [
        (1, 3),
        (None, 3),
    ]
