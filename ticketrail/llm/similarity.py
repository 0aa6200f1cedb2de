"""Shared similarity self-join logic: deduplicate exact copies before comparing, then cluster linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.arrays import union_components
from ticketrail.llm.components import connected_components
from ticketrail.llm.frames import (
    DIGEST_COLUMNS,
    salted_join,
    map_groups,
    checkpoint_and_release,
    summarise,
    with_salt,
)

# Left row indices, right row indices and similarity scores of the links within a batch of tiles.
Links = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def checkpoint_items(items: DataFrame) -> DataFrame:
    """Checkpoint rows of ``id``, a digest and ``usable``, salted to avoid skew even from exact duplicates."""
    return checkpoint_and_release(with_salt(items, "id", F.spark_partition_id()))


def deduplicate_contents(items: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one row per distinct usable content with a ``node`` id, ``copies``, ``lowest_id`` and the payload."""
    aggs = {"lowest_id": F.min("id"), "copies": F.count(F.lit(1))} | {
        name: F.first(name) for name in payload_cols
    }
    contents_df = summarise(items.filter("usable"), DIGEST_COLUMNS, **aggs)
    return checkpoint_and_release(
        contents_df.withColumn("node", F.monotonically_increasing_id())
    )


@dataclass(frozen=True)
class SimilarityJoin:
    """A prepared self-join, which can be read as pairs or as groups.

    ``tiles`` contains ``tile``, ``side``, ``node``, ``lowest_id``, ``copies`` and any columns ``find_links`` needs
    to emit every link between two contents exactly once.
    """

    items: DataFrame
    contents: DataFrame
    tiles: DataFrame
    find_links: Callable[[pa.RecordBatch], Links]

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for each link between distinct contents.

        Each content is identified by the lowest id among its duplicates; ``copies`` maps the other ids to it.
        """
        find_links = self.find_links

        def emit_pairs(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids = tiles["lowest_id"]
            for left, right, similarity in find_links(tiles):
                yield pa.record_batch(
                    {
                        "one": ids.take(left),
                        "other": ids.take(right),
                        "similarity": similarity,
                    }
                )

        links_df = map_groups(
            self.tiles,
            "tile",
            ["side"],
            emit_pairs,
            "one LONG, other LONG, similarity DOUBLE",
        )
        sorted_ids = F.array_sort(F.array("one", "other"))
        return links_df.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def copies(self) -> DataFrame:
        """Map each input row's ``id`` to the ``lowest_id`` that identifies its content in ``pairs``."""
        joined_df = salted_join(
            self.items,
            self.contents.select(*DIGEST_COLUMNS, "salts", "lowest_id"),
            DIGEST_COLUMNS,
            "left",
        )
        return joined_df.select("id", F.coalesce("lowest_id", "id").alias("lowest_id"))

    def groups(self) -> DataFrame:
        """Return ``id``, the digest, ``n_links``, ``group_id``, ``kept`` and ``leads`` for each input row.

        ``n_links`` counts the other directly linked rows, including duplicates. ``group_id`` is the lowest id in the
        connected component, and ``kept`` flags rows with that id. If distinct contents share that id, ``leads`` is
        true only for the lowest digest. Pairs are never materialized: each task reduces its links to a count and
        one spanning edge per node.
        """
        links_df = checkpoint_and_release(self._reduced_links())
        degrees_df = links_df.groupBy("node").agg(F.sum("partners").alias("partners"))
        components_df = connected_components(links_df.select("node", "parent"))
        contents_df = self.contents.select(
            "node",
            *DIGEST_COLUMNS,
            "lowest_id",
            "copies",
            F.col("salts").alias("copy_salts"),
        )
        linked_df = (
            contents_df.join(degrees_df.join(components_df, "node"), "node", "left")
            .withColumn(
                "n_links", F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
            )
            .filter(F.col("n_links") > 0)
            .withColumn("component", F.coalesce("component", "node"))
        )
        linked_df = with_salt(linked_df, "node")
        sort_key = F.struct(
            F.isnull("lowest_id").alias("is_unnamed"), "lowest_id", *DIGEST_COLUMNS
        )
        leaders_df = summarise(linked_df, ["component"], leader=F.min(sort_key))
        assignments_df = salted_join(linked_df, leaders_df, ["component"]).select(
            *DIGEST_COLUMNS,
            "n_links",
            F.col("leader.lowest_id").alias("group_id"),
            (sort_key == F.col("leader")).alias("is_leader"),
            F.col("copy_salts").alias("salts"),
        )
        group_id = F.coalesce("group_id", "id")
        is_kept = group_id.eqNullSafe(F.col("id"))
        return salted_join(
            self.items.select("id", *DIGEST_COLUMNS, "salt"),
            assignments_df,
            DIGEST_COLUMNS,
            "left",
        ).select(
            "id",
            *DIGEST_COLUMNS,
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            group_id.alias("group_id"),
            is_kept.alias("kept"),
            (is_kept & F.coalesce("is_leader", F.lit(True))).alias("leads"),
        )

    def _reduced_links(self) -> DataFrame:
        find_links = self.find_links

        def reduce_links(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            nodes = tiles["node"].to_numpy()
            copy_counts = tiles["copies"].to_numpy()
            roots = np.arange(len(tiles))
            degrees = np.zeros(len(tiles), np.int64)
            for left, right, _ in find_links(tiles):
                roots = union_components(roots, left, right)
                np.add.at(degrees, left, copy_counts[right])
                np.add.at(degrees, right, copy_counts[left])
            yield pa.record_batch(
                {"node": nodes, "parent": nodes[roots], "partners": degrees}
            ).filter(degrees > 0)

        return map_groups(
            self.tiles,
            "tile",
            ["side"],
            reduce_links,
            "node LONG, parent LONG, partners LONG",
        )
