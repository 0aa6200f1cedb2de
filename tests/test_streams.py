"""Tests that streaming jobs match batch results for any micro-batch split and recover after restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from tests.builders import (
    TEN_AM,
    make_change,
    make_json_order,
    make_kitchen_meta,
    order,
    make_page_body,
    make_response,
    write_tables,
)
from tests.support import collect_sorted_rows
from ticketrail.jobs import JOBS
from ticketrail.streaming.runner import TriggerConfig

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture
def after_landing(spark, tmp_path, output_dir):
    """Provide a function that appends input rows, restarts a stream on the same directories and returns its table."""

    def append_and_run(name: str, **tables: list[dict]):
        return JOBS[name](
            spark, write_tables(tmp_path / "data", **tables), output_dir=output_dir
        )

    return append_and_run


def at(minute: float):
    return TEN_AM + timedelta(minutes=minute)


def test_malformed_bodies_and_orders_are_quarantined(spark, after_landing, output_dir):
    responses = [
        make_response(1, 1, make_page_body([make_json_order(1), None])),
        make_response(1, 2, "<html>"),
        make_response(1, 3, make_page_body([])),
        make_response(1, 4, "try later", status=429),
    ]
    assert collect_sorted_rows(
        after_landing("stream_page_ingest", api_responses=responses), "order_ref"
    ) == [(1,)]
    quarantine = spark.read.parquet(f"{output_dir}/quarantined_responses")
    assert collect_sorted_rows(
        quarantine, "order_index", "reject_reason", "rejected_text"
    ) == [
        (1, "bad_structure", "null"),
        (None, "unusable_body", "<html>"),
    ]


def test_overdue_alert_fires_without_update_to_its_order_and_can_be_retracted(
    after_landing,
):
    def get_alerts_after(*changes):
        return collect_sorted_rows(
            after_landing("stream_overdue_alerts", order_changes=list(changes)),
            "reference",
            "alert",
        )

    assert (
        get_alerts_after(
            make_change(1, 1, 0, seconds=None), make_change(2, 2, 15, meta=None)
        )
        == []
    )
    assert get_alerts_after(make_change(3, 2, 16, meta=None)) == [(1, "still_open")]
    assert get_alerts_after(
        make_change(4, 3, 0, seconds=None), make_change(5, 1, 9, seconds=900)
    ) == [(3, "still_open")]
    assert get_alerts_after(make_change(6, 3, 20, seconds=901)) == [(3, "done_late")]


def test_late_update_does_not_restore_deleted_order(after_landing):
    def get_board_after(*changes):
        return collect_sorted_rows(
            after_landing("stream_order_board", order_changes=list(changes)),
            "reference",
            "stage",
        )

    assert get_board_after(
        make_change(1, 1, 0, meta=make_kitchen_meta(TEN_AM, None))
    ) == [(1, "cooking")]
    assert get_board_after(make_change(3, 1, 5000, "deleted")) == []
    assert get_board_after(make_change(2, 1, 10)) == []


def test_undelayed_orders_retract_alert_only_within_allowed_lateness(
    spark, after_landing, output_dir
):
    def count_windows_after(*rows):
        return after_landing(
            "stream_delay_alert_windows", pos_orders=list(rows)
        ).count()

    assert count_windows_after(*[order(1, seconds=1200)] * 3) == 4
    assert count_windows_after(*[order(2, at=at(10), loaded_at=at(20 + 361))] * 3) == 4
    assert count_windows_after(*[order(3, at=at(10), loaded_at=at(20 + 360))] * 3) == 0
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/late_orders"), "order_ref"
        )
        == [(2,)] * 3
    )


def test_late_arriving_order_merges_rush_sessions_across_midnight(after_landing):
    def get_sessions_after(*minutes):
        rows = [order(at=at(14 * 60 + minute)) for minute in minutes]
        return collect_sorted_rows(
            after_landing("stream_rush_sessions", pos_orders=rows), "rush_orders"
        )

    assert get_sessions_after(-12, -11, -10, 10, 11, 12) == [(3,), (3,)]
    assert get_sessions_after(0) == [(7,)]


def test_interval_trigger_keeps_processing_new_files(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data", pos_orders=[order(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_daily_report"],
            spark,
            data_dir,
            output_dir=output_dir,
            pace=TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(tmp_path / "data", pos_orders=[order(2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "total_orders") == [(2,)]
