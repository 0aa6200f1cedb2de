"""Tests for source mixing, checked against directly computed values."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tests.llm.corpus import assert_extra_columns_preserved, make_df_with_extra_columns
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from ticketrail.llm.curriculum import (
    MixSettings,
    allocate_words,
    build_training_mix,
    assign_schedules_round_robin,
)

DOCS_SCHEMA = "doc_id LONG, text STRING, source STRING"
SCHEDULES_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def expected_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate all words by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        remaining_words, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[name] for name in sizes.keys() - capped)
        targets = {
            name: remaining_words * weights[name] / uncapped_weight
            for name in sizes.keys() - capped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, target in targets.items()
            if target > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_allocation_cascades_caps_and_counts_edge_case_rows(spark):
    rows = [
        (1, "a b", "B"),
        (1, "a b", "B"),
        (None, "a\xa0b\tc " * 20, "a"),
        (2, None, "é"),
        (3, " \n", "é"),
    ]
    rows += [(doc_id, "word " * 2, None) for doc_id in range(10, 110)]
    docs_df = make_df_with_extra_columns(spark, rows, DOCS_SCHEMA)
    schedules_df = assign_schedules_round_robin(
        docs_df.select("source"), [(5, 5), (20, 20), (1, 1)]
    )
    assert collect_sorted_rows(schedules_df) == [
        ("B", [5, 5]),
        ("a", [20, 20]),
        ("é", [1, 1]),
        (None, [5, 5]),
    ]

    result_df = allocate_words(docs_df, schedules_df)

    totals_df = result_df.groupBy("source", "source_size", "target").sum("taken")
    assert collect_sorted_rows(totals_df) == [
        ("B", 4, 12, 12),
        ("a", 40, 120, 120),
        ("é", 0, 0, 0),
        (None, 200, 112, 112),
    ]
    assert_extra_columns_preserved(result_df.toArrow())


def test_mix_follows_schedules_at_every_position_regardless_of_partitioning(spark):
    weights = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "steady": [1.0, 1.0, 1.0],
    }
    rows = [
        (doc_id, "word " * (1 + doc_id % 7), [*weights, "unlisted"][doc_id % 4])
        for doc_id in range(4000)
    ]
    schedules_df = spark.createDataFrame(weights.items(), SCHEDULES_SCHEMA)

    mix_pdf = build_training_mix(
        make_df_with_extra_columns(spark, rows, DOCS_SCHEMA), schedules_df
    ).toPandas()
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert (
            build_training_mix(
                make_df_with_extra_columns(spark, rows[::-1], DOCS_SCHEMA), schedules_df
            )
            .toPandas()
            .equals(mix_pdf)
        )

    word_counts = mix_pdf.text.str.count(" ")
    assert mix_pdf.position.is_monotonic_increasing
    assert (word_counts.cumsum() - mix_pdf.position).abs().max() < 20
    time_grid = np.linspace(0, 2, 20_001)
    cumulative_weights = {
        source: np.cumsum(np.interp(time_grid, range(3), knots))
        for source, knots in weights.items()
    }
    total = sum(cumulative_weights.values())
    for source, cumulative_weight in cumulative_weights.items():
        expected = (
            np.interp(
                word_counts.cumsum() / word_counts.sum(),
                total / total[-1],
                cumulative_weight / total[-1],
            )
            * word_counts.sum()
        )
        assert (
            (word_counts * (mix_pdf.source == source)).cumsum() - expected
        ).abs().max() < 20


def test_long_text_is_fully_counted_and_repeated_up_to_cap(spark):
    docs_df = make_df_with_extra_columns(
        spark, [(1, "word " * 500_000, "only")], DOCS_SCHEMA
    )
    result_df = allocate_words(
        docs_df,
        spark.createDataFrame([("only", [1.0, 1.0])], SCHEDULES_SCHEMA),
        MixSettings(budget=9),
    )
    assert collect_sorted_rows(result_df, "taken", "positions") == [
        (1_500_000, [250_000, 750_000, 1_250_000])
    ]


@pytest.mark.parametrize(
    "weights", [[[1.0]], [[1.0, -1.0]], [None], [[1.0, 1.0], [1.0, 1.0]]]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        build_training_mix(
            make_df_with_extra_columns(spark, [], DOCS_SCHEMA),
            spark.createDataFrame(
                [("a", knots) for knots in weights], SCHEDULES_SCHEMA
            ),
        )


def test_empty_input(spark):
    docs_df = make_df_with_extra_columns(spark, [], DOCS_SCHEMA)
    assert (
        build_training_mix(
            docs_df, assign_schedules_round_robin(docs_df.select("source"), [(1, 1)])
        ).collect()
        == []
    )
