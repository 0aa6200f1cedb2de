"""Tests for connected components, tiling, salted joins and column aliasing."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import compute_component_ids
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from ticketrail.llm.components import EDGES_SCHEMA, connected_components
from ticketrail.llm.frames import (
    AliasedColumns,
    salted_join,
    map_groups,
    checkpoint_and_release,
    summarise,
    with_salt,
)
from ticketrail.llm.tiles import assign_tiles, iter_tile_pairs


def test_connected_components_handles_chain_star_and_random_edges_across_partitions(
    spark,
):
    rng = Random(1)
    chain = rng.sample(range(200), 200)
    pairs = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 299))]
    pairs += [tuple(rng.sample(range(300, 500), 2)) for _ in range(120)]
    edges_df = spark.createDataFrame([*pairs, *pairs[:9], (777, 777)], EDGES_SCHEMA)

    with settings(spark, LARGE_DATA_CONF):
        actual = collect_sorted_rows(connected_components(edges_df))

    component_ids = compute_component_ids(500, pairs)
    assert actual == [
        (node, component_ids[node])
        for node in sorted({endpoint for pair in pairs for endpoint in pair})
    ]


@pytest.mark.parametrize("settled_from", [1, 25, 100])
def test_tiles_are_bounded_and_yield_each_unresolved_bucket_pair_once(
    spark, settled_from
):
    members = [(1, node) for node in range(90)] + [(2, 5), (2, 95), (3, 96)]
    tiles_df = assign_tiles(
        spark.createDataFrame(members, "bucket LONG, node LONG"),
        10,
        F.col("node") >= settled_from,
    )

    def emit_pairs(batch: pa.RecordBatch):
        for left, right in iter_tile_pairs(batch):
            yield pa.record_batch(
                {"node": batch["node"].take(left), "parent": batch["node"].take(right)}
            )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = collect_sorted_rows(
            map_groups(tiles_df, "tile", ["side"], emit_pairs, EDGES_SCHEMA)
        )
    expected = [
        [left, right]
        for left, right in [*combinations(range(90), 2), (5, 95)]
        if left < settled_from
    ]
    assert sorted(map(sorted, pairs)) == sorted(expected)
    assert tiles_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 40


def test_salted_join_spreads_hot_key_across_partitions(spark):
    salted_df = with_salt(
        spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key"), "id"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = checkpoint_and_release(
            salted_join(
                salted_df, summarise(salted_df, ["key"], size=F.count("*")), ["key"]
            )
        )
    assert collect_sorted_rows(joined_df.groupBy("size").count()) == [
        (1, 20_000),
        (10_000, 10_000),
    ]
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6000
    )


def test_aliased_columns_restore_any_name_and_outputs_overwrite_matching_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["parked_1", "a.b", "Score", "work"])
    aliased = AliasedColumns(df, work=F.col("work") * 10)
    restored_df = aliased.restore(
        aliased.rows, {"score": F.col("work"), "new": F.lit(0)}
    )
    assert restored_df.first().asDict() == {
        "parked_1": 1,
        "a.b": 2,
        "score": 40,
        "work": 4,
        "new": 0,
    }
