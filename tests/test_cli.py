"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.builders import DAY, order
from tests.support import collect_sorted_rows
from ticketrail.cli import main
from ticketrail.jobs import JOBS


def test_runs_job_with_cli_options(spark, data_dir_of, output_dir):
    data_dir = data_dir_of(pos_orders=[order(1, seconds=400), order(2, seconds=500)])
    dir_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        output_dir,
        "--result-dir",
        f"{output_dir}/result",
    ]
    main(
        [
            "yesterday_report",
            *dir_args,
            "--as-of",
            "2024-01-16",
            "--threshold-minutes",
            "7.5",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/result"), "business_date", "delayed_orders"
    ) == [(DAY, 1)]


@pytest.mark.usefixtures("spark")
def test_prints_preview_without_result_dir(data_dir_of, capsys):
    main(
        [
            "branch_report_full",
            "--data-dir",
            data_dir_of(pos_orders=[order(code="B77")]),
        ]
    )
    assert "B77" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("daily_report_full --data-dir in", "--output-dir"),
        ("live_order_fetch --data-dir in --output-dir out", "--base-url"),
        ("delayed_orders --data-dir in --zone Mars/Olympus", "unknown time zone"),
        ("yesterday_report --data-dir in --output-dir out --as-of tomorrow", "--as-of"),
    ],
)
def test_rejects_invalid_arguments_before_running_job(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
