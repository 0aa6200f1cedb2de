"""Tests that a small incremental batch reads and writes only a small fraction of a large table."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import TEN_AM, make_change, order, write_tables
from tests.support import measure_row_io, settings
from ticketrail.jobs import JOBS
from ticketrail.sources.tables import ORDER_CHANGES, POS_ORDERS

ORDER_COUNT = 20_000
INCREMENTAL_JOBS = (
    "stream_order_board",
    "stream_overdue_alerts",
    "stream_delay_alert_windows",
    "stream_export_lag",
    "incremental_summary_refresh",
)


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_batch_reads_and_writes_few_rows(spark, tmp_path, output_dir, name):
    data_dir = write_tables(
        tmp_path,
        pos_orders=[order(seconds=1200)],
        order_changes=[make_change(1, 1, 0, seconds=1200)],
    )
    branch = F.expr(
        "named_struct('reference', string(reference), 'name_localized', '')"
    )
    overrides = {"change_id": F.col("reference"), "branch": branch}
    for table in (POS_ORDERS, ORDER_CHANGES):
        seed = table.read(spark, data_dir)
        copies = seed.withColumn(
            "reference", F.explode(F.sequence(F.lit(2), F.lit(ORDER_COUNT)))
        ).withColumns(overrides)
        copies.to(seed.schema).write.mode("append").parquet(table.path(data_dir))

    # Use small Parquet pages so that this small dataset is laid out like a large table.
    with settings(spark, {"parquet.page.row.count.limit": "200"}):
        JOBS[name](spark, data_dir, output_dir=output_dir)
        later_order = order(77, seconds=1200, at=TEN_AM + timedelta(hours=3))
        write_tables(
            tmp_path,
            pos_orders=[later_order],
            order_changes=[make_change(ORDER_COUNT + 1, 9000, 5)],
        )
        rows_read, rows_written = measure_row_io(
            spark, lambda: JOBS[name](spark, data_dir, output_dir=output_dir)
        )

    assert 0 < rows_read < ORDER_COUNT / 10
    assert 0 < rows_written < 20
