"""Tests against hand-calculated results, to catch mistakes shared by a job and its SQL definition."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.builders import (
    DAY,
    TEN_AM,
    make_change,
    make_json_order,
    make_kitchen_meta,
    order,
    make_page_body,
    make_page_responses,
    make_response,
    make_run,
)
from tests.support import collect_sorted_rows
from ticketrail.jobs import JOBS

NEXT_DAY = DAY + timedelta(days=1)
BRANCH_NAME = "فرع B01"


@pytest.fixture
def result_of(spark, data_dir_of):
    return lambda name, **tables: collect_sorted_rows(
        JOBS[name](spark, data_dir_of(**tables))
    )


def at(minute: float):
    return TEN_AM + timedelta(minutes=minute)


def make_branch(name: str | None, code: str | None = "B01") -> dict:
    return {"reference": code, "name_localized": name}


def test_attach_branch(result_of):
    branches = [
        {"branch_key": 1, **make_branch(BRANCH_NAME)},
        {"branch_key": 2, **make_branch(None, "B02")},
    ]
    rows = [
        order(1),
        order(2, branch_key=None),
        order(3, branch_key=9),
        order(4, branch=None),
    ]
    rows += [
        order(5, branch=make_branch(BRANCH_NAME, "b01")),
        *[order(6, branch_key=2, branch=make_branch(None, "B02"), status=7)] * 2,
    ]
    assert result_of("attach_branch", pos_orders=rows, branches=branches) == [
        (1, 1, "B01", BRANCH_NAME, "same"),
        (2, None, None, None, "no_key"),
        (3, 9, None, None, "unknown_key"),
        (4, 1, "B01", BRANCH_NAME, "filled"),
        (5, 1, "B01", BRANCH_NAME, "differs"),
        *[(6, 2, "B02", None, "same")] * 2,
    ]


def test_run_totals_and_page_audit(result_of):
    untimed = make_json_order(3, seconds=None)
    first, _, *rest = make_page_responses(
        1,
        [make_json_order(1), 7, make_json_order(2, None)],
        [make_json_order(9)],
        [],
        [untimed],
    )
    responses = [
        first,
        *(make_response(1, 2, status=429, attempt=attempt) for attempt in (1, 2, 3)),
        *rest,
    ]
    responses += [
        *make_page_responses(2, [untimed]),
        make_response(3, 1, make_page_body([make_json_order()], 1, 2)),
        make_response(3, 2, "<p>"),
    ]
    tables = {
        "fetch_runs": [make_run(run_id) for run_id in range(1, 5)],
        "api_responses": responses,
    }

    assert result_of("run_totals", **tables) == [
        (1, 1, DAY, 3, 4, 3, 2, 1, 1, "report"),
        (2, 1, DAY, 1, 1, 1, 0, 1, 0, "no_valid_orders"),
        (3, 1, DAY, 0, 0, 0, 0, 0, 0, "no_orders"),
        (4, 1, DAY, 0, 0, 0, 0, 0, 0, "no_orders"),
    ]
    expected_pages = [
        (1, 1, 3, 2, 1, 2),
        (1, 3, 0, 0, 0, 2),
        (1, 4, 1, 1, 0, 3),
        (2, 1, 1, 1, 0, 1),
    ]
    assert result_of("page_audit", **tables) == expected_pages


def test_metric_joins_by_code_and_zero_filled_counts(result_of):
    rows = [
        order(seconds=1200, branch=make_branch("new")),
        *[order(seconds=None, branch=make_branch("old"))] * 2,
    ]
    rows += [
        order(branch=make_branch("old")),
        order(seconds=None, branch=make_branch("alone", "B02")),
    ]
    assert result_of("metric_joins_by_code", pos_orders=rows) == [
        ("B01", "new", 1, 2, -1, 1, 10.0),
        ("B01", "new", 1, 2, -1, 1, 20.0),
        ("B01", "old", 3, 2, 1, 1, 10.0),
        ("B01", "old", 3, 2, 1, 1, 20.0),
        ("B02", "alone", 1, 1, 0, 0, None),
    ]
    expected_counts = [
        ("B01", "new", 0, 1),
        ("B01", "old", 2, 0),
        ("B01", BRANCH_NAME, 0, 0),
        ("B02", "alone", 1, 0),
    ]
    assert (
        result_of("zero_filled_counts", pos_orders=[*rows, order()]) == expected_counts
    )


def test_service_time_percentiles(result_of):
    rows = [order(seconds=60 * minutes) for minutes in (-2, 0, 10, 10, 110)] + [
        order(seconds=None),
        order(code=None),
    ]
    ((code, *metrics),) = result_of("service_time_percentiles", pos_orders=rows)
    assert (code, metrics) == ("B01", pytest.approx([5, 10, 70, 90, 106, 110]))


def test_open_ticket_survival(result_of):
    changes = [
        make_change(1, 1, 1, seconds=61),
        make_change(2, 1, 9, seconds=500),
        make_change(3, 2, 2, seconds=None),
    ]
    changes += [
        make_change(4, 3, 5, seconds=300),
        make_change(5, 4, 1, seconds=None),
        make_change(6, 4, 7, "deleted"),
    ]
    changes += [
        make_change(7, 5, 1, seconds=-60),
        make_change(8, 6, 1, meta=make_kitchen_meta(None, TEN_AM)),
    ]
    expected = [(2, 4, 1, 1, 0.75), (5, 2, 1, 0, 0.375), (7, 1, 0, 1, 0.375)]
    assert result_of("open_ticket_survival", order_changes=changes) == list(
        map(pytest.approx, expected)
    )


def test_order_status_history(result_of):
    changes = [
        make_change(1, 1, 0, status=1),
        *[make_change(2, 1, 2, status=1)] * 2,
        make_change(4, 1, 5, "deleted", sent_at=at(0)),
    ]
    changes += [make_change(3, 1, 5, status=None), make_change(5, 1, 6, status=1)]
    assert result_of("order_status_history", order_changes=changes) == [
        (1, 1, "1", at(0), at(5), 300, 2),
        (1, 2, "unknown", at(5), at(5), 0, 1),
        (1, 3, "deleted", at(5), at(6), 60, 1),
        (1, 4, "1", at(6), None, None, 1),
    ]


def test_rate_limit_profile(result_of):
    requests = [
        (1, 1, 429, 0),
        (1, 2, 429, 30),
        (1, 3, 200, 59),
        (2, 3, 429, 60),
        (2, 1, 504, 200),
        (2, 2, None, 300),
    ]
    responses = [
        make_response(run_id, 1, None, status, attempt)
        | {"answered_at": at(second / 60)}
        for run_id, attempt, status, second in [*requests, (9, 1, 200, 1)]
    ]
    profile = result_of(
        "rate_limit_profile",
        fetch_runs=[make_run(1), make_run(2)],
        api_responses=responses,
    )
    assert profile == [(1, DAY, 6, 1, 3, 1, 1, 4 + 8 + 16, 3)]


def test_payload_schema_drift(result_of):
    responses = [
        *make_page_responses(1, [{"a": 1, "b": {"C": None}}, {"a": 2.5}, 7]),
        *make_page_responses(2, [{"a": 1}, {"a": [{"x": 1}]}]),
    ]
    tables = {
        "fetch_runs": [make_run(1), make_run(2, day=NEXT_DAY)],
        "api_responses": [*responses, *make_page_responses(9, [{"z": True}])],
    }
    assert result_of("payload_schema_drift", **tables) == [
        (DAY, "a", "number", 2, 1.0, DAY),
        (DAY, "b", "object", 1, 0.5, DAY),
        (DAY, "b.C", "null", 1, 0.5, DAY),
        (NEXT_DAY, "a", "array", 1, 0.5, NEXT_DAY),
        (NEXT_DAY, "a", "number", 1, 0.5, DAY),
    ]


def test_stream_export_lag(result_of):
    changes = [
        make_change(1, 1, 0),
        make_change(1, 1, 0),
        make_change(2, 1, 1),
        make_change(3, 2, 0),
        make_change(4, 2, 30, status=2),
    ]
    export = [order(1, loaded_at=at(minute), status=7) for minute in (-1, 0, 61)] + [
        order(2, loaded_at=at(60.5))
    ]
    assert result_of("stream_export_lag", order_changes=changes, pos_orders=export) == [
        (1, 1, at(0), at(0), 0),
        (2, 1, at(1), at(61), 3600),
        (3, 2, at(0), None, None),
    ]


def test_stream_run_progress(result_of):
    responses = [
        *make_page_responses(1, [], []),
        make_response(1, 2, make_page_body([], 2, 2), attempt=2),
        make_response(3, 1, "<p>"),
    ]
    responses += [
        make_response(2, 1, make_page_body([], 1, 3)),
        make_response(2, 2, status=429),
        make_response(2, 3, make_page_body([], 3, 4)),
    ]
    expected = [
        (1, 3, 2, 2, 0, True),
        (2, 3, 2, 4, 2, False),
        (3, 1, 0, None, None, False),
    ]
    assert result_of("stream_run_progress", api_responses=responses) == expected
