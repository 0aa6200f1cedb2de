"""Test the output, failure recovery and rerun behaviour of the jobs that read the typed export."""

from __future__ import annotations

import csv
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    DAY,
    TEN_AM,
    make_change,
    make_json_order,
    make_kitchen_meta,
    order,
    write_tables,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql_definition,
    measure_row_io,
    collect_sorted_rows,
    settings,
    stopped_after,
)
from ticketrail import Rules
from ticketrail.plans.export_loads import (
    cursor_incremental_load,
    json_file_ingest,
    order_timings,
)
from ticketrail.plans.export_reports import (
    backfill,
    backfill_reports,
    branch_report_full,
    late_order_restatement,
    report_csv_export,
    yesterday_report,
    yesterday_timed_report,
)
from ticketrail.plans.listings import orders_newest_first
from ticketrail.plans.order_tables import (
    CurrentOrders,
    incremental_summary_refresh,
    latest_order_versions,
)
from ticketrail.plans.report_steps import summary_sorted
from ticketrail.sources.tables import ORDER_CHANGES, POS_ORDERS
from ticketrail.storage.tables import DatePartitionedTable

NEXT_DAY_TEN_AM = TEN_AM + timedelta(days=1)


def list_partition_files(table_dir: str, day: date) -> list[Path]:
    return sorted(Path(table_dir).glob(f"*={day}/part-*"))


def test_rejected_rows_are_quarantined_with_reason(spark, data_dir_of, output_dir):
    rows = [
        order(1),
        order(2, branch=None),
        order(3, meta=make_kitchen_meta(" ", None)),
        order(4, status=7, branch=None),
    ]
    timings = order_timings(spark, data_dir_of(pos_orders=rows), output_dir=output_dir)

    assert collect_sorted_rows(timings, "order_ref") == [(1,)]
    assert list_partition_files(f"{output_dir}/order_timings/outcome=accepted", DAY)
    rejected_df = (
        spark.read.parquet(f"{output_dir}/order_timings")
        .where("outcome <> 'accepted'")
        .select("set_aside.*")
    )
    assert collect_sorted_rows(rejected_df, "order_ref", "reject_reason") == [
        (2, "bad_structure"),
        (3, "bad_timestamp"),
    ]


def test_sorted_jobs_return_rows_in_key_order(spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        for job in (branch_report_full, orders_newest_first, summary_sorted):
            keys = [row[:2] for row in job(spark, awkward_dir).collect()]
            assert keys == sorted(keys)


def test_stored_reports_are_sorted_across_part_files(spark, data_dir_of, output_dir):
    rows = [
        order(n, f"B{n % 17:02}", at=TEN_AM + timedelta(minutes=n))
        for n in Random(1).sample(range(99), 99)
    ]
    data_dir = data_dir_of(pos_orders=[*rows, order(at=NEXT_DAY_TEN_AM)])
    with settings(spark, LARGE_DATA_CONF):
        yesterday_report(spark, data_dir, as_of="2024-01-16", output_dir=output_dir)
        report_csv_export(spark, data_dir, output_dir=f"{output_dir}/csv")

    def read_column(table: str, column: str) -> list:
        parts = list_partition_files(f"{output_dir}/{table}", DAY)
        return [
            value
            for part in parts
            for value in pq.ParquetFile(part).read()[column].to_pylist()
        ]

    assert read_column("summary", "branch_code") == [f"B{n:02}" for n in range(17)]
    assert read_column("valid_orders", "order_ref") == list(range(98, -1, -1))
    csv_df = pd.concat(
        map(pd.read_csv, list_partition_files(f"{output_dir}/csv/valid_orders", DAY))
    )
    assert (list(csv_df.order_ref), set(csv_df.business_date)) == (
        list(range(98, -1, -1)),
        {"2024-01-15"},
    )


def test_rerun_overwrites_date_partition_even_when_detail_is_empty(
    spark, data_dir_of, output_dir
):
    initial_rows = [
        order(1),
        order(2, "B02", None),
        order(3, at=NEXT_DAY_TEN_AM),
        order(4, seconds=None, at=NEXT_DAY_TEN_AM),
    ]
    backfill_reports(spark, data_dir_of(pos_orders=initial_rows), output_dir=output_dir)
    other_date_files = list_partition_files(
        f"{output_dir}/summary", NEXT_DAY_TEN_AM.date()
    )

    corrected_dir = data_dir_of(
        pos_orders=[order(1), order(2), order(9, at=NEXT_DAY_TEN_AM)]
    )
    summary = yesterday_report(
        spark, corrected_dir, as_of="2024-01-16", output_dir=output_dir
    )

    assert collect_sorted_rows(
        summary, "business_date", "branch_code", "total_orders"
    ) == [(DAY, "B01", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/invalid_orders"), "order_ref"
    ) == [(4,)]
    assert (
        list_partition_files(f"{output_dir}/summary", NEXT_DAY_TEN_AM.date())
        == other_date_files
    )


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([order(branch=None)], "no accepted orders"),
        ([order(seconds=None)], "none of its orders has a duration"),
    ],
)
def test_nothing_is_written_without_a_valid_order(
    spark, data_dir_of, output_dir, caplog, rows, reason
):
    summary = yesterday_report(
        spark, data_dir_of(pos_orders=rows), as_of="2024-01-16", output_dir=output_dir
    )
    assert summary.isEmpty()
    assert not Path(output_dir).exists()
    assert reason in caplog.text


def test_status_threshold_and_time_zone_are_configurable(
    spark, data_dir_of, output_dir
):
    rows = [order(1, seconds=300, status=5), order(2, seconds=301, status=5), order(3)]
    rules = Rules(status=5, threshold_minutes=5, zone="Asia/Kolkata")
    data_dir = data_dir_of(pos_orders=rows)
    summary = yesterday_report(
        spark, data_dir, as_of="2024-01-16", output_dir=output_dir, rules=rules
    )

    assert collect_sorted_rows(summary, "total_orders", "delayed_orders") == [(2, 1)]
    assert spark.read.parquet(
        f"{output_dir}/valid_orders"
    ).first().kitchen_received == TEN_AM + timedelta(hours=5.5)


def test_backfill_rerun_matches_fresh_backfill(spark, data_dir_of, tmp_path):
    def backfill_and_collect(folder: str, rows: list[dict]) -> list:
        backfill(
            POS_ORDERS.read(spark, data_dir_of(pos_orders=rows)),
            str(tmp_path / folder),
            dates_per_step=2,
        )
        tables = ("summary", "valid_orders", "invalid_orders", "unreported_rows")
        return [
            collect_sorted_rows(spark.read.parquet(str(tmp_path / folder / name)))
            for name in tables
        ]

    unchanged = [order(1), order(2, branch=None), order(3, business_date="soon")]
    backfill_and_collect(
        "rerun",
        [
            *unchanged,
            order(4, meta=make_kitchen_meta(TEN_AM, None)),
            order(5, at=NEXT_DAY_TEN_AM),
            order(6, business_date=None),
        ],
    )
    # A timestamp moves from received to done, one date's only order is voided, and a null business date is filled in.
    corrected = [
        *unchanged,
        order(4, meta=make_kitchen_meta(None, TEN_AM)),
        order(5, at=NEXT_DAY_TEN_AM, status=7),
        order(6),
    ]
    assert backfill_and_collect("rerun", corrected) == backfill_and_collect(
        "fresh", corrected
    )


def test_timing_load_and_unchanged_backfill_each_scan_export_once(
    spark, data_dir_of, output_dir
):
    data_dir = data_dir_of(pos_orders=[*map(order, range(50)), order(branch=None)])
    backfill_reports(spark, data_dir, output_dir=output_dir)
    assert measure_row_io(
        spark, lambda: backfill_reports(spark, data_dir, output_dir=output_dir)
    ) == (51, 0)
    assert measure_row_io(spark, lambda: order_timings(spark, data_dir)) == (51, 51)


def test_timed_report_overwrites_only_its_date_partition(
    spark, data_dir_of, output_dir
):
    def publish(as_of: str, *rows: dict) -> None:
        yesterday_timed_report(
            spark,
            data_dir_of(pos_orders=list(rows)),
            as_of=as_of,
            output_dir=output_dir,
        )

    publish("2024-01-17", order(1, at=NEXT_DAY_TEN_AM))
    publish("2024-01-16", order(2), order(9, at=NEXT_DAY_TEN_AM))
    publish("2024-01-16", order(3, seconds=901), order(4, None), order(5, "B02", None))

    summary = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/summary"),
        "business_date",
        "% of delayed orders",
    )
    assert summary == [(DAY, 100.0), (NEXT_DAY_TEN_AM.date(), 0.0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/timed_orders"), "order_ref"
    ) == [(1,), (3,), (4,)]


def test_json_line_with_trailing_data_after_injected_sentinel_is_corrupt(
    spark, data_dir_of
):
    # The crafted suffix closes the JSON array that the parser wraps around the order.
    line = {
        "line_id": 1,
        "file_name": "a",
        "line_text": json.dumps(make_json_order()) + ',"ticketrail:end-of-json"] junk',
    }
    assert collect_sorted_rows(
        json_file_ingest(spark, data_dir_of(order_json_lines=[line])), "outcome"
    ) == [("corrupt",)]


def test_restatement_rewrites_only_partitions_with_late_rows(
    spark, data_dir_of, output_dir
):
    on_time = [
        order(1, loaded_at=datetime(2024, 1, 16, 3)),
        order(2, at=NEXT_DAY_TEN_AM),
    ]
    assert late_order_restatement(
        spark, data_dir_of(pos_orders=on_time), output_dir=output_dir
    ).isEmpty()
    other_date_files = list_partition_files(
        f"{output_dir}/summary", NEXT_DAY_TEN_AM.date()
    )

    data_dir = data_dir_of(
        pos_orders=[
            *on_time,
            order(3, seconds=1200, loaded_at=datetime(2024, 1, 16, 3, 1)),
        ]
    )
    changes = late_order_restatement(spark, data_dir, output_dir=output_dir)

    assert collect_sorted_rows(changes) == [
        (DAY, "B01", "فرع B01", 1, 0, 10.0, 2, 1, 15.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/valid_orders"), "order_ref"
    ) == [(1,), (2,), (3,)]
    assert (
        list_partition_files(f"{output_dir}/summary", NEXT_DAY_TEN_AM.date())
        == other_date_files
    )


def test_restatement_parses_export_once_and_each_table_reads_only_its_rows(
    spark, data_dir_of, output_dir
):
    data_dir = data_dir_of(
        pos_orders=[*map(order, range(99)), order(99, loaded_at=NEXT_DAY_TEN_AM)]
    )

    rows_read, rows_written = measure_row_io(
        spark,
        lambda: late_order_restatement(
            spark, data_dir, output_dir=output_dir
        ).collect(),
    )

    # The export is scanned twice, and each of the two reports scans its valid orders four times.
    assert rows_read < 11 * 100
    # Writes cover the parsed rows, plus each report's orders and summary row.
    assert rows_written == 100 + (99 + 1) + (100 + 1)


def test_restatement_of_edge_cases_is_idempotent_and_matches_backfill(
    spark, data_dir_of, tmp_path
):
    days = [TEN_AM + timedelta(days=offset) for offset in range(4)]
    late = {"loaded_at": datetime(2024, 2, 1)}
    rows = [
        *[
            order(1, code=None),
            order(2, seconds=None),
            order(3, branch=None),
            order(4, **late),
            order(4, **late),
        ],
        *[order(5, seconds=None, at=days[1]), order(6, at=days[1], loaded_at=None)],
        *[order(7, at=days[2], **late), order(8, at=days[2], branch=None, **late)],
        *[order(9, at=days[3]), order(10, business_date=None)],
    ]
    data_dir = data_dir_of(pos_orders=rows)
    restated_dir = tmp_path / "restated"
    backfill_dir = tmp_path / "backfilled"

    for _ in range(2):
        changes = late_order_restatement(spark, data_dir, output_dir=str(restated_dir))
        totals = collect_sorted_rows(
            changes, "business_date", "first_total", "total_orders"
        )
        assert totals == [(DAY, 1, 3), (days[1].date(), 0, 2), (days[2].date(), 0, 1)]

    backfill_reports(spark, data_dir, output_dir=str(backfill_dir))
    for name in ("summary", "valid_orders", "invalid_orders", "unreported_rows"):
        assert_same_rows(
            spark.read.parquet(str(restated_dir / name)),
            spark.read.parquet(str(backfill_dir / name)),
        )
    assert (restated_dir / "published_dates.json").read_text() == (
        backfill_dir / "published_dates.json"
    ).read_text()


def test_csv_export_overwrites_previous_export(spark, data_dir_of, output_dir):
    initial_rows = [order(1), order(2, seconds=None), order(3, at=NEXT_DAY_TEN_AM)]
    report_csv_export(
        spark, data_dir_of(pos_orders=initial_rows), output_dir=output_dir
    )
    name = ' فرع, "1"\nGate '
    new_rows = [order(4, branch={"reference": "B01", "name_localized": name})]
    exported_df = report_csv_export(
        spark, data_dir_of(pos_orders=new_rows), output_dir=output_dir
    )

    assert collect_sorted_rows(exported_df, "sheet", "order_ref", "branch_name") == [
        ("Valid Orders", 4, name)
    ]
    assert not list_partition_files(f"{output_dir}/invalid_orders", DAY)
    with list_partition_files(f"{output_dir}/summary", DAY)[0].open(
        encoding="utf-8", newline=""
    ) as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["branch_name"], row["% of delayed orders"]) == (name, "0.0")


def test_json_reload_replaces_rows_by_full_path_not_file_name(
    spark, tmp_path, output_dir
):
    def ingest_files(folder: str, **files: list[str]):
        (tmp_path / folder).mkdir(exist_ok=True)
        for name, lines in files.items():
            (tmp_path / folder / f"{name} +1.jsonl").write_text("\n".join(lines))
        return json_file_ingest(
            spark, "", lines_dir=str(tmp_path / folder), output_dir=output_dir
        )

    # The second line is intentionally truncated.
    lines = [
        json.dumps(make_json_order(1)),
        '{"reference": 2',
        "  ",
        json.dumps(make_json_order(3, meta=None)),
    ]
    outcomes = ingest_files("first", a=lines, b=[json.dumps(make_json_order(4))])
    assert collect_sorted_rows(outcomes, "outcome") == [
        ("bad_structure",),
        ("corrupt",),
        ("valid",),
        ("valid",),
    ]

    ingest_files(
        "first", a=[json.dumps(make_json_order(1, at=NEXT_DAY_TEN_AM)), lines[1]]
    )
    ingest_files("second", a=[json.dumps(make_json_order(5))])
    timings = spark.read.parquet(f"{output_dir}/file_timings")
    assert collect_sorted_rows(timings, "order_ref", "business_date") == [
        (1, NEXT_DAY_TEN_AM.date()),
        (4, DAY),
        (5, DAY),
    ]
    quarantine = spark.read.parquet(f"{output_dir}/quarantined_lines")
    assert collect_sorted_rows(quarantine, "file_name", "line_text", "reason") == [
        ("a +1.jsonl", lines[1], "corrupt")
    ]


def test_incremental_cursor_loads_match_single_full_load(
    spark, awkward_dir, data_dir_of, tmp_path
):
    def run_load(data_dir: str, folder: str) -> int:
        load_log = cursor_incremental_load(
            spark, data_dir, output_dir=str(tmp_path / folder)
        )
        return load_log.agg(F.sum("appended_orders")).first()[0]

    appended_count = run_load(awkward_dir, "at_once")
    early_rows = [
        row
        for row in generate_edge_case_tables()["pos_orders"]
        if row["loaded_at"] < datetime(2024, 3, 20)
    ]
    assert (
        run_load(data_dir_of(pos_orders=early_rows), "in_steps")
        + run_load(awkward_dir, "in_steps")
        == appended_count
    )
    assert run_load(awkward_dir, "in_steps") == 0

    tables = [
        spark.read.parquet(str(tmp_path / folder / "cursor_timings"))
        for folder in ("in_steps", "at_once")
    ]
    assert_same_rows(*tables)
    assert tables[0].count() == appended_count


def test_cursor_load_recovers_missing_partition_after_interruption(
    spark, data_dir_of, output_dir
):
    rows = [order(1), order(2, loaded_at=NEXT_DAY_TEN_AM)]
    # Spark commits date partitions in no particular order, so an interrupted write may commit only the later one.
    with stopped_after(DatePartitionedTable, "_write"):
        cursor_incremental_load(
            spark, data_dir_of(pos_orders=rows[1:]), output_dir=output_dir
        )
    cursor_incremental_load(spark, data_dir_of(pos_orders=rows), output_dir=output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/cursor_timings"), "order_ref"
    ) == [(1,), (2,)]


def test_compaction_quarantines_rows_with_null_reference(
    spark, data_dir_of, output_dir
):
    rows = [order(1), order(1), order(1, status=7), order(None)]
    latest_df = latest_order_versions(
        spark, data_dir_of(pos_orders=rows), output_dir=output_dir
    )
    assert collect_sorted_rows(
        latest_df, "reference", "status", "copies", "versions"
    ) == [(1, 7, 3, 2)]
    assert spark.read.parquet(f"{output_dir}/unnumbered_rows").count() == 1


def test_change_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, output_dir
):
    changes = ORDER_CHANGES.read(spark, awkward_dir)
    orders = CurrentOrders(spark, output_dir)
    is_deletion = F.col("change_type") == "deleted"
    orders.merge_changes(changes.where(is_deletion))
    with stopped_after(DatePartitionedTable, "replace_dates"):
        orders.merge_export(POS_ORDERS.read(spark, awkward_dir))
    orders.merge_export(POS_ORDERS.read(spark, awkward_dir))
    orders.merge_changes(changes.where(~is_deletion))
    orders.merge_changes(changes)
    assert_same_rows(
        orders.read(), run_sql_definition("merge_order_changes", awkward_dir)
    )


def test_refresh_retracts_moved_orders_and_preserves_other_partitions(
    spark, data_dir_of, output_dir
):
    feed = [make_change(1, 1, 0), make_change(2, 2, 1, business_date="2024-01-10")]
    incremental_summary_refresh(
        spark, data_dir_of(order_changes=feed), output_dir=output_dir
    )
    other_date_files = list_partition_files(
        f"{output_dir}/branch_summary", date(2024, 1, 10)
    )

    stale_delete = make_change(4, 2, -5, "deleted", sent_at=NEXT_DAY_TEN_AM)
    feed += [
        make_change(3, 1, 2, business_date="2024-01-16", seconds=1200),
        stale_delete,
    ]
    summary = incremental_summary_refresh(
        spark, data_dir_of(order_changes=feed), output_dir=output_dir
    )

    assert collect_sorted_rows(summary) == [
        (date(2024, 1, 10), 1, 1, 1, 0, 10.0),
        (date(2024, 1, 16), 1, 1, 1, 1, 20.0),
    ]
    assert (
        list_partition_files(f"{output_dir}/branch_summary", date(2024, 1, 10))
        == other_date_files
    )


def test_refresh_processes_late_arriving_file_with_older_changes(
    spark, tmp_path, output_dir
):
    def refresh_totals(*changes: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path / "data", order_changes=list(changes))
        return collect_sorted_rows(
            incremental_summary_refresh(spark, data_dir, output_dir=output_dir),
            "total_orders",
        )

    assert [
        refresh_totals(make_change(2, 2, 60)),
        refresh_totals(make_change(1, 1, 0)),
    ] == [[(1,)], [(2,)]]


@pytest.mark.parametrize("writes", [2, 6, 7, 8])
def test_refresh_resumes_without_double_counting(
    spark, awkward_dir, output_dir, writes
):
    with stopped_after(DataFrameWriter, "parquet", writes):
        incremental_summary_refresh(spark, awkward_dir, output_dir=output_dir)
    summary = incremental_summary_refresh(
        spark, awkward_dir, batches=1, output_dir=output_dir
    )
    assert_same_rows(
        summary, run_sql_definition("incremental_summary_refresh", awkward_dir)
    )


def test_refresh_resumed_with_different_batches_discards_partial_output(
    spark, data_dir_of, output_dir
):
    feed = [make_change(1, 1, 0), make_change(2, 1, 1, business_date="2024-01-16")]
    with stopped_after(DatePartitionedTable, "_write"):
        incremental_summary_refresh(
            spark, data_dir_of(order_changes=feed[:1]), output_dir=output_dir
        )
    summary = incremental_summary_refresh(
        spark, data_dir_of(order_changes=feed), batches=1, output_dir=output_dir
    )
    assert collect_sorted_rows(summary, "business_date", "total_orders") == [
        (date(2024, 1, 16), 1)
    ]
