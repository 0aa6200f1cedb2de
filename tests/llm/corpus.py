"""Small test inputs and brute-force reference implementations. All text is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.definitions import load_definition

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id",
    "node",
    "salt",
    "owner",
    "tile",
    "bucket",
    "line",
    "lines",
    "block",
    "draw",
    "cell",
    "computed",
)


def make_df_with_extra_columns(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    """Create a DataFrame with an extra column for each internal column name, filled with that name."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES}
    )


def assert_extra_columns_preserved(result: pa.Table) -> None:
    assert all(
        set(result[name].to_pylist()) == {name} for name in INTERNAL_COLUMN_NAMES
    )


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def mutate_words(words: Sequence[str], rng: Random, num_changes: int) -> str:
    mutated = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_changes), random_words(rng, num_changes)
    ):
        mutated[index] = word
    return " ".join(mutated)


def find_linked_pairs(items: Sequence, is_linked: Callable) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(range(len(items)), 2)
        if is_linked(items[left], items[right])
    ]


def compute_component_ids(
    num_nodes: int, pairs: Iterable[tuple[int, int]]
) -> list[int]:
    component_ids = list(range(num_nodes))
    for left, right in pairs:
        min_id, max_id = sorted((component_ids[left], component_ids[right]))
        if min_id != max_id:
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return component_ids


def expected_groups(num_nodes: int, pairs: list[tuple[int, int]]) -> list[tuple]:
    """Return the expected (id, n_links, group_id, kept) rows for nodes numbered from 0."""
    endpoints = [node for pair in pairs for node in pair]
    return [
        (node, endpoints.count(node), group_id, group_id == node)
        for node, group_id in enumerate(compute_component_ids(num_nodes, pairs))
    ]


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return table.sort_by(table.column_names[0])


def run_reference_sql(name: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(load_definition(name)).to_arrow_table()
