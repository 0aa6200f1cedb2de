"""Test timestamp parsing, durations and rounding against Python's standard library."""

from __future__ import annotations

import re
from datetime import date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from ticketrail import Rules
from ticketrail.functions import measures, times


def evaluate(spark, column, schema: str, rows: list[tuple]) -> list:
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_valid_timestamps_convert_to_local_time(spark):
    cases = {
        "2024-01-15 21:20:00": datetime(2024, 1, 16, 0, 20),
        # This time falls in a DST gap in the session time zone.
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 5, 30),
        "2024-1-15 9:5:0": datetime(2024, 1, 15, 12, 5),
        "2024-02-29 \t 23:59:59": datetime(2024, 3, 1, 2, 59, 59),
        "1969-12-31 23:59:59": datetime(1970, 1, 1, 2, 59, 59),
    }
    local_time_col = times.local_time(times.parse_seconds("text"), "Asia/Riyadh")
    assert evaluate(
        spark, local_time_col, "text STRING", [(text,) for text in cases]
    ) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        " ",
        "2024-02-30 10:00:00",
        "2024-01-15 24:00:00",
        "2024-01-15 10:00:60",
        "now",
    ]
    texts += [
        "2024-01-15 10:00:00.5",
        "2024-01-15T10:00:00",
        " 2024-01-15 10:00:00",
        "0000-01-15 10:00:00",
    ]
    parsed = evaluate(
        spark, times.parse_time("text"), "text STRING", [(text,) for text in texts]
    )
    assert set(parsed) == {None}


def test_timestamp_parsing_matches_python_on_fuzzed_input(spark):
    rng = Random(5)

    def parse_with_python(text: str) -> datetime | None:
        match = re.fullmatch(
            r"(\d{4})-(\d\d?)-(\d\d?)\s+(\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
        )
        try:
            return match and datetime(*map(int, match.groups()))
        except ValueError:
            return None

    def make_fuzzed_timestamp() -> str:
        fields = [
            str(rng.randint(0, max_value)).zfill(rng.choice([1, 2, 2]))
            for max_value in (13, 32, 25, 61, 62)
        ]
        text = "{}-{}-{} {}:{}:{}".format(
            rng.choice(["0000", "0001", "1582", "1900", "2024"]), *fields
        )
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice("01-+:. \tTZ") + text[pos + rng.randint(0, 2) :]
            )
        return text

    texts = [make_fuzzed_timestamp() for _ in range(60_000)] + [
        "2024-01-15 1:1:1:00",
        "2024-01-5  10:00:00",
    ]
    parsed = evaluate(
        spark, times.parse_time("text"), "text STRING", [(text,) for text in texts]
    )
    assert [
        text for text, value in zip(texts, parsed) if value != parse_with_python(text)
    ] == []


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29T",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        times.parse_date(F.col("text")),
        "text STRING",
        [(text,) for text in texts],
    )
    assert parsed == [date(2024, 2, 29)] + [None] * 7


def test_minute_rounding_matches_python(spark):
    minutes = spark.range(-4000, 4000).select(
        "id", measures.to_centiminutes(F.col("id")) / 100
    )
    assert all(value == round(seconds / 60, 2) for seconds, value in minutes.collect())


def test_percentages_divide_first_and_round_half_to_even(spark):
    cases = {
        (1, 32): 3.12,
        (3, 32): 9.38,
        (23, 160): 14.37,
        (203, 20000): 1.01,
        (0, 0): 0.0,
    }
    percent = measures.percent_delayed(F.col("delayed"), F.col("valid"))
    assert evaluate(spark, percent, "delayed LONG, valid LONG", list(cases)) == list(
        cases.values()
    )


def test_means_are_exact_even_for_a_trillion_orders(spark):
    cases = [(2001, 2), (2003, 2), (-2001, 2), (10, 3), (100_005 * 10**11 + 1, 10**12)]
    mean = measures.rounded_mean(F.col("total"), F.col("orders"))
    expected = [round(Fraction(total, orders)) / 100 for total, orders in cases]
    assert evaluate(spark, mean, "total LONG, orders LONG", [*cases, (None, 0)]) == [
        *expected,
        None,
    ]


def test_day_before_uses_given_date_or_datetime():
    assert (
        times.day_before("2024-03-01")
        == times.day_before(datetime(2024, 3, 1, 3))
        == date(2024, 2, 29)
    )


def test_start_time_with_offset_converts_to_utc():
    assert (
        times.as_utc("2024-04-08T02:00+03:00")
        == times.as_utc("2024-04-07T23:00")
        == datetime(2024, 4, 7, 23)
    )


@pytest.mark.parametrize(
    "setting",
    [{"zone": "Mars/Olympus"}, {"threshold_minutes": -1}, {"vendor_key": "a.b"}],
)
def test_invalid_rules_raise_value_error(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
