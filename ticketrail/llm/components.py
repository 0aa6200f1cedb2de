"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.arrays import union_components
from ticketrail.llm.frames import (
    salted_join,
    checkpoint_and_release,
    summarise,
    with_salt,
)

EDGES_SCHEMA = "node LONG, parent LONG"
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the (``node``, ``parent``) edges with its ``component``, the minimum reachable node id.

    Each iteration contracts the edges within a partition into star graphs. If stars still overlap, they are
    merged by hooking and pointer jumping, so long chains shrink geometrically.
    Self-loops are ignored.
    """
    edges = edges.filter(F.col("node") != F.col("parent"))
    while True:
        stars = checkpoint_and_release(
            edges.hint("rebalance", "node").mapInArrow(_build_local_stars, EDGES_SCHEMA)
        )
        if _are_disjoint(stars):
            roots = stars.select(F.col("parent").alias("node"), "parent").distinct()
            return stars.union(roots).withColumnRenamed("parent", "component")
        edges = _hook_to_min_parent(stars)


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        parents = nodes[
            union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )


def _are_disjoint(stars: DataFrame) -> bool:
    """Return True if no node belongs to more than one star."""
    members = stars.select(
        F.explode(F.array("node", "parent")).alias("member"), "parent"
    )
    return (
        members.groupBy("member")
        .agg((F.min("parent") < F.max("parent")).alias("shared"))
        .filter("shared")
        .isEmpty()
    )


def _hook_to_min_parent(stars: DataFrame) -> DataFrame:
    """Hook each node and its other parents to its minimum parent, then pointer-jump once. Preserves components."""
    salted_stars = with_salt(stars, "parent")
    min_parents = summarise(salted_stars, ["node"], lowest=F.min("parent"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    hooks = salted_join(salted_stars, min_parents, ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )

    salted_hooks = with_salt(hooks.distinct(), "node")
    parent_lookup = min_parents.select(F.col("node").alias("parent"), "lowest")
    grandparents = summarise(salted_hooks, ["parent"]).join(parent_lookup, "parent")
    with_grandparents = salted_join(salted_hooks, grandparents, ["parent"], "left")
    return with_grandparents.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )
