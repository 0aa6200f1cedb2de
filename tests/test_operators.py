"""Test that block-wise and salted operators match a plain window, join or brute-force loop."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from ticketrail.models.regression import fit_least_squares
from ticketrail.operators import balance
from ticketrail.operators.balance import salted_left_join, join_back, lookup
from ticketrail.operators.intervals import (
    merge_spans,
    oldest_backlog_at_starts,
    sweep_spans,
    with_backlog,
)
from ticketrail.operators.nesting import count_nested
from ticketrail.operators.ordering import sort_evenly, with_rank, with_running_totals
from ticketrail.operators.versions import deduplicate_export
from ticketrail.storage.workspace import checkpoint

RNG = Random(11)
SPANS = [
    (
        RNG.choice("ab"),
        start,
        start + RNG.choice([1, 600, 1800, 3600, 7200, 30_000, 90_000, 300_000]),
    )
    for start in (RNG.randrange(-200_000, 200_000, 600) for _ in range(300))
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def spans(spark):
    return spark.createDataFrame(SPANS, "key STRING, start BIGINT, end BIGINT")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(120_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_backlogs_match_brute_force(spans):
    def compute_backlog(key: str, timestamp: int) -> tuple:
        starts = [
            start
            for other_key, start, end in SPANS
            if other_key == key and start < timestamp < end
        ]
        return key, timestamp, len(starts), min(starts, default=None)

    backlog_df = oldest_backlog_at_starts(sweep_spans(spans, ["key"], 3600), ["key"])
    assert collect_sorted_rows(backlog_df) == sorted(
        {compute_backlog(key, start) for key, start, _ in SPANS}
    )


@pytest.mark.parametrize("copies", [1, 30_000])
def test_backlog_uses_one_shuffle_unless_key_has_skewed_hour(spark, spans, copies):
    span_counts = Counter(SPANS) + Counter({("a", 300, 4500): copies})

    def compute_backlog(key: str, timestamp: int) -> tuple:
        open_spans = [
            span
            for span in span_counts
            if span[0] == key and span[1] < timestamp < span[2]
        ]
        return sum(map(span_counts.get, open_spans)), min(
            (start for _, start, _ in open_spans), default=None
        )

    duplicates_df = spark.range(copies, numPartitions=16).selectExpr(
        "'a'", "300L", "4500L"
    )
    backlog_df = with_backlog(checkpoint(spans.union(duplicates_df)), ["key"])
    expected = sorted(
        (*span, *compute_backlog(*span[:2]), count)
        for span, count in span_counts.items()
    )
    assert (
        collect_sorted_rows(backlog_df.groupBy(backlog_df.columns).count()) == expected
    )
    assert (get_physical_plan(backlog_df).count("hashpartitioning") == 1) == (
        copies == 1
    )
    assert largest_partition_share(backlog_df) < 0.4


def test_backlog_partitions_scale_with_row_count_not_compressed_size(
    spark, monkeypatch
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 1000)
    spans = checkpoint(
        spark.range(40_000).selectExpr(
            "id % 50 AS key", "id * 10 AS start", "id * 10 + 900 AS end"
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert (
            largest_partition_share(checkpoint(with_backlog(spans, ["key"]))) * 40_000
            < 1200
        )


def test_deduplication_shuffles_regular_keys_once_and_preaggregates_hot_keys(skewed):
    export = skewed.selectExpr(
        *(
            "key AS reference",
            "spark_partition_id() % 2 AS status",
            "'2024-03-01' AS business_date",
        ),
        *(
            "1D AS subtotal_price",
            "1L AS branch_key",
            "TIMESTAMP_NTZ '2024-03-01 10:00:00' AS loaded_at",
        ),
        "struct(struct('' AS kitchen_received_at, '' AS kitchen_done_at) AS pos) AS meta",
    )
    export = checkpoint(export)
    without_hot_key = deduplicate_export(export.filter("reference > 0"))
    with_hot_key = deduplicate_export(export)
    assert [
        get_physical_plan(df).count("hashpartitioning")
        for df in (without_hot_key, with_hot_key)
    ] == [1, 3]
    assert collect_sorted_rows(
        with_hot_key.filter("reference = 0"), "status", "copies", "versions"
    ) == [(1, 40_000, 2)]
    assert collect_sorted_rows(with_hot_key.groupBy("copies", "versions").count()) == [
        (1, 1, 80_000),
        (40_000, 2, 1),
    ]


def test_deduplication_partitions_scale_with_row_count_not_compressed_size(
    spark, monkeypatch
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 1000)
    export = spark.range(40_000).selectExpr(
        *(
            "id AS reference",
            "4 AS status",
            "'2024-03-01' AS business_date",
            "1D AS subtotal_price",
        ),
        *("1L AS branch_key", "TIMESTAMP_NTZ '2024-03-01 10:00:00' AS loaded_at"),
        "struct(struct('' AS kitchen_received_at, '' AS kitchen_done_at) AS pos) AS meta",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert (
            largest_partition_share(checkpoint(deduplicate_export(export))) * 40_000
            < 1200
        )


def test_nested_counts_match_brute_force_when_arrow_batches_split_groups(spark, spans):
    counts = {
        (
            key,
            start,
            end,
            sum(
                other_key == key and start < other_start and other_end < end
                for other_key, other_start, other_end in SPANS
            ),
        )
        for key, start, end in SPANS
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_rows(count_nested(spans, "key", F.lit(True))) == sorted(
            row for row in counts if row[3]
        )


@pytest.mark.parametrize("gap", [0, 600])
def test_merged_spans_match_sequential_merge(spans, gap):
    expected = []
    for key, start, end in sorted(SPANS):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, prev_end, span_count = expected.pop()
            expected.append((key, start, max(end, prev_end), span_count + 1))
        else:
            expected.append((key, start, end, 1))
    assert (
        collect_sorted_rows(
            merge_spans(
                spans.withColumn("members", F.lit(1)), ["key"], ["members"], gap
            )
        )
        == expected
    )


def test_ranks_match_window_rank_when_ties_span_blocks(spark):
    df = spark.range(3000, numPartitions=10).selectExpr(
        "id % 2 AS key", "if(id % 5 < 3, 50, id % 97) AS value"
    )
    expected_rank = (
        F.rank().over(Window.partitionBy("key").orderBy("value")).cast("long")
    )
    assert_same_rows(
        with_rank(df, "key", F.col("value"), "place"),
        df.withColumn("place", expected_rank),
    )


def test_running_totals_carry_across_blocks(spark):
    df = spark.range(500).selectExpr("id % 3 AS key", "id DIV 40 AS block", "id")
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_running_totals(df, ["key"], ["id"], total=F.col("id")), expected_df
    )


@pytest.mark.parametrize("join", [lookup, join_back])
def test_joins_distribute_hot_key_and_preserve_all_rows(spark, skewed, join):
    fact_df = checkpoint(skewed)
    dimension_df = spark.range(0, 120_000, 2).selectExpr("id AS key", "-id AS value")
    baseline_df = fact_df.join(dimension_df, "key", "left")
    balanced_df = join(fact_df, dimension_df, ["key"])
    assert_same_rows(balanced_df, baseline_df)
    assert (
        largest_partition_share(balanced_df)
        < 0.2
        < 0.33
        < largest_partition_share(baseline_df)
    )


def test_salted_join_distributes_single_key_fanout_across_partitions(spark):
    joined_df = spark.range(30).selectExpr("id DIV 30 AS key", "id AS name")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        for metric in ("invalid", "delayed", "mean"):
            joined_df = salted_left_join(
                joined_df,
                spark.range(30).selectExpr("id DIV 30 AS key", f"id AS {metric}"),
                "key",
            )
        assert joined_df.distinct().count() == joined_df.count() == 810_000
        assert largest_partition_share(joined_df) < 0.25


def test_sort_distributes_duplicate_keys_across_partitions(skewed):
    assert largest_partition_share(checkpoint(sort_evenly(skewed, "key"))) < 0.2


def test_dimension_broadcast_uses_in_memory_size_not_file_size(spark, skewed, tmp_path):
    def is_broadcast(name_length: int) -> bool:
        path = str(tmp_path / str(name_length))
        spark.range(1000).selectExpr(
            "id AS key", f"repeat('x', {name_length}) AS name"
        ).write.parquet(path)
        return "BroadcastHashJoin" in get_physical_plan(
            lookup(skewed, spark.read.parquet(path), ["key"])
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert is_broadcast(10)
        assert not is_broadcast(5000)


def test_least_squares_recovers_slopes_and_effects(spark):
    df = spark.range(50_000).selectExpr(
        "nullif(id % 13, 5) AS x", "nullif(id % 4, 0) AS kind", "1 AS constant"
    )
    df = df.withColumn("y", F.expr("2D + 0.5 * coalesce(x, 0) + if(kind <=> 2, 3, 0)"))
    model = fit_least_squares(df, "y", ["x", "constant"], ["kind"])
    assert model.slopes["x"] == pytest.approx(0.5, abs=1e-3)
    assert df.agg(F.max(F.abs(F.col("y") - model.prediction()))).first()[0] < 0.01
