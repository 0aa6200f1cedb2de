"""Tests for order fetching against a stubbed API. The URL and tokens are fake test data."""

from __future__ import annotations

import gzip
import json
from datetime import datetime, timedelta
from io import BytesIO
from unittest.mock import patch
from urllib.error import URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import HTTPSHandler, build_opener
from urllib.response import addinfourl

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    DAY,
    make_json_order,
    make_page_body,
    make_page_responses,
    make_response,
    make_run,
)
from tests.support import collect_sorted_rows, stopped_after
from ticketrail.plans.daily_report import daily_report_full
from ticketrail.plans.page_loads import next_fetch_cursors
from ticketrail.plans.refetch import refetch_incomplete_days
from ticketrail.quality.fetch_audits import refetch_plan
from ticketrail.sources import api_client
from ticketrail.sources.api_client import (
    RETRY_POLICY,
    NO_RETRY_POLICY,
    OrderApi,
    http_get,
    token_from_environment,
)
from ticketrail.sources.api_fetch import fetch_days, fetch_previous_day

BASE_URL = "https://orders.invalid/v1/"
STARTED_AT = datetime(2024, 1, 16, 5)


def walk(statuses: dict[int, list], policy=RETRY_POLICY, **options):
    """Paginate a three-page stub API where each page returns its given statuses first, then 200."""
    requests, waits = [], []

    def get(url, headers):
        query = dict(parse_qsl(urlsplit(url).query))
        requests.append((urlsplit(url).path, query, headers))
        page = int(query["page"])
        return (
            (statuses[page].pop(0), None)
            if statuses.get(page)
            else (200, make_page_body([], page, 3))
        )

    api = OrderApi(
        BASE_URL, policy, lambda account_id: f"token-{account_id}", get, waits.append
    )
    responses = [
        (response.page, response.status_code)
        for response in api.walk(7, DAY, 4, range(1, 9), **options)
    ]
    return responses, waits, requests


def make_fake_api(pages_by_account: dict[int, int]) -> OrderApi:
    """Build a fake API that returns one order per page and always throttles accounts with no pages."""
    template = make_json_order()

    def get(url, headers):
        page = int(dict(parse_qsl(urlsplit(url).query))["page"])
        last_page = pages_by_account[int(headers["Authorization"].split()[1])]
        body = {
            "data": [template | {"reference": page}],
            "meta": {"current_page": page, "last_page": last_page},
        }
        return (200, json.dumps(body)) if last_page else (429, None)

    return OrderApi(BASE_URL, token_for=str, get=get, sleep=lambda _seconds: None)


def test_requests_include_token_and_filters():
    responses, waits, requests = walk({}, reference_after=41)
    assert (responses, waits) == ([(1, 200), (2, 200), (3, 200)], [2, 2])
    query = {
        "page": "1",
        "filter[business_date]": "2024-01-15",
        "filter[status]": "4",
        "filter[reference_after]": "41",
        "include": "branch",
        "sort": "-created_at",
    }
    assert requests[0] == ("/v1/orders", query, {"Authorization": "Bearer token-7"})


@pytest.mark.parametrize(
    ("policy", "statuses", "later_answers", "waits"),
    [
        (RETRY_POLICY, [429], [(2, 429), (2, 200), (3, 200)], [2, 4, 2]),
        (RETRY_POLICY, [429] * 3, [(2, 429)] * 3 + [(3, 200)], [2, 4, 8, 16, 2]),
        (RETRY_POLICY, [504], [(2, 504)], [2]),
        (RETRY_POLICY, [None], [(2, None)], [2]),
        (RETRY_POLICY, [200], [(2, 200)], [2]),
        (NO_RETRY_POLICY, [429], [(2, 429)], [1]),
    ],
)
def test_second_page_errors_follow_retry_policy(policy, statuses, later_answers, waits):
    assert walk({2: list(statuses)}, policy)[:2] == ([(1, 200), *later_answers], waits)


def test_parallel_workers_share_rate_limit():
    assert walk({}, lanes=4)[1] == [8, 8, 8]


def test_account_rate_limit_is_shared_across_dates(spark, output_dir):
    waits = []
    echo_wait_api = OrderApi(
        BASE_URL,
        token_for=str,
        sleep=waits.append,
        get=lambda *_: (400, str(waits and waits.pop())),
    )
    account_dates = [(1, DAY - timedelta(days)) for days in range(20)] + [(2, DAY)]

    fetch_days(
        spark.createDataFrame(account_dates, "account_id LONG, business_date DATE"),
        echo_wait_api,
        output_dir,
        STARTED_AT,
    )

    responses_df = spark.read.parquet(f"{output_dir}/api_responses.parquet")
    assert collect_sorted_rows(responses_df.groupBy("body").count()) == [
        ("16", 20),
        ("[]", 1),
    ]


def test_output_file_count_does_not_grow_with_run_count(spark, tmp_path):
    failing_api = OrderApi(BASE_URL, token_for=str, get=lambda *_: (400, None))

    def fetch_and_count_files(num_accounts: int) -> int:
        landing_dir = tmp_path / str(num_accounts)
        requests_df = fetch_previous_day(
            spark.range(num_accounts).toDF("account_id"),
            failing_api,
            str(landing_dir),
            STARTED_AT,
        )
        assert collect_sorted_rows(requests_df, "account_id", "page") == [
            (account_id, 1) for account_id in range(num_accounts)
        ]
        return len(list(landing_dir.glob("api_responses.parquet/*.parquet")))

    num_accounts = 200 * spark.sparkContext.defaultParallelism
    assert fetch_and_count_files(10 * num_accounts) <= fetch_and_count_files(
        num_accounts
    )


class StubTransport(HTTPSHandler):
    """Stub only the connection, so that urllib's real error and redirect handling still runs."""

    def __init__(self, *responses: tuple[int, dict, bytes]) -> None:
        super().__init__()
        self.replies, self.tokens = list(responses), []

    def https_open(self, request):
        self.tokens.append(request.get_header("Authorization"))
        if not self.replies:
            raise URLError("unreachable")
        status, headers, body = self.replies.pop(0)
        response = addinfourl(BytesIO(body), headers, request.full_url, status)
        response.msg = ""
        return response

    def get(self):
        with patch.object(api_client, "urlopen", build_opener(self).open):
            return http_get(BASE_URL, {"Authorization": "Bearer secret"})


def test_http_get_returns_status_and_body_without_raising():
    compressed = gzip.compress("فرع".encode())
    gzip_headers = {"Content-Encoding": "gzip"}
    transport = StubTransport(
        (200, gzip_headers, compressed),
        (429, {}, b"slow down"),
        (200, gzip_headers, compressed[:-9]),
    )
    assert [transport.get() for _ in range(4)] == [
        (200, "فرع"),
        (429, "slow down"),
        (None, None),
        (None, None),
    ]


def test_token_is_not_forwarded_on_redirect():
    transport = StubTransport(
        (302, {"location": "https://elsewhere.invalid/"}, b""), (200, {}, b"moved")
    )
    assert transport.get() == (200, "moved")
    assert transport.tokens == ["Bearer secret", None]


def test_account_token_overrides_shared_token(monkeypatch):
    monkeypatch.delenv("ORDER_API_TOKEN", raising=False)
    monkeypatch.setenv("ORDER_API_TOKEN_7", "own")
    with pytest.raises(LookupError):
        token_from_environment(8)
    monkeypatch.setenv("ORDER_API_TOKEN", "shared")
    assert [token_from_environment(7), token_from_environment(8)] == ["own", "shared"]


def test_rejects_non_http_base_url():
    with pytest.raises(ValueError):
        OrderApi("file:///orders")


def test_interrupted_fetch_resumes_and_feeds_daily_report(spark, output_dir):
    accounts_df = spark.createDataFrame(
        [(1,), (1,), (2,), (3,), (None,)], "account_id BIGINT"
    )
    api = make_fake_api({1: 2, 2: 530, 3: 0})
    with stopped_after(DataFrameWriter, "parquet", calls=2):
        fetch_previous_day(accounts_df, api, output_dir, STARTED_AT)
    requests_df = fetch_previous_day(accounts_df, api, output_dir, STARTED_AT)

    # The throttled account tries 50 pages in the first batch, then `patience_pages` more after the job restarts.
    throttled_requests = 3 * (50 + RETRY_POLICY.patience_pages)
    assert collect_sorted_rows(requests_df.groupBy("account_id").count()) == [
        (1, 2),
        (2, 530),
        (3, throttled_requests),
    ]
    assert collect_sorted_rows(
        requests_df.dropna(subset="failure").select("account_id", "failure").distinct()
    ) == [(3, "throttled")]
    summary_df = daily_report_full(spark, output_dir)
    assert collect_sorted_rows(
        summary_df, "account_id", "business_date", "total_orders"
    ) == [(1, DAY, 2), (2, DAY, 530)]


def test_incremental_fetch_starts_after_cursor_from_complete_runs(
    spark, data_dir_of, output_dir
):
    responses = [
        *make_page_responses(1, [make_json_order(7)]),
        make_response(2, 1, make_page_body([make_json_order(9)], 1, 2)),
    ]
    data_dir = data_dir_of(
        fetch_runs=[make_run(1), make_run(2, hour=4)], api_responses=responses
    )
    echo_url_api = OrderApi(
        BASE_URL, token_for=str, get=lambda url, _headers: (400, url)
    )

    fetch_days(
        next_fetch_cursors(spark, data_dir), echo_url_api, output_dir, STARTED_AT
    )

    ((url,),) = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/top_ups/api_responses.parquet"), "body"
    )
    assert dict(parse_qsl(urlsplit(url).query))["filter[reference_after]"] == "7"


def test_refetch_backfills_incomplete_days(spark, data_dir_of):
    responses = [
        *make_page_responses(1, [make_json_order()]),
        make_response(2, 1, status=504),
    ]
    data_dir = data_dir_of(
        fetch_runs=[make_run(1), make_run(2, account_id=2)], api_responses=responses
    )
    api_options = {"base_url": BASE_URL, "connect": lambda *_: make_fake_api({2: 2})}
    requests_df = refetch_incomplete_days(
        spark, data_dir, started_at=str(STARTED_AT), output_dir=data_dir, **api_options
    )
    assert collect_sorted_rows(requests_df, "account_id", "page", "status_code") == [
        (2, 1, 200),
        (2, 2, 200),
    ]
    assert refetch_plan(spark, data_dir).isEmpty()
