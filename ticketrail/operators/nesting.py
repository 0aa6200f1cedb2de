"""Count the spans strictly contained in another span, without a self-join.

Spans may last days, so no time window bounds the search. Instead, time is bucketed by hour, and a span
contained in a given one falls into exactly one of three cases, called *views*:

* it starts in the same hour;
* it starts in a later hour and ends in the same hour;
* it starts in a later hour and ends in an earlier one, which can be determined from the buckets alone.

The last case is the same problem at hourly granularity, and is solved the same way with daily buckets.
Each view is partitioned into groups of weighted points, with group size bounded by the time range regardless of
key skew. Only a key's day-level pairs share a single group. Within a group, the result is an inversion count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.times import DAY, HOUR, floor_to

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINT_COLUMNS = ["view", "period", "x", "y"]


def count_nested(spans: DataFrame, key: str, is_target: Column) -> DataFrame:
    """For each span matching ``is_target``, count the spans with the same key that start later and end earlier.

    Returns ``key``, ``start``, ``end`` and ``nested``, with one row per distinct span that has a nonzero count.
    """
    points = (
        spans.select(key, is_target.alias("is_asked"), F.inline(_project_to_views()))
        .dropna(subset="view")
        .groupBy(key, *_POINT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("spans"), F.max("is_asked").alias("is_asked"))
    )
    group_cols = [key, "view", "period"]

    def count_group_inversions(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in _rebatch_by_group(batches, group_cols):
            group_ids = (
                (batch[group_cols] != batch[group_cols].shift())
                .any(axis=1)
                .cumsum()
                .to_numpy()
            )
            ranks = np.argsort(np.lexsort((batch["y"].to_numpy(), group_ids)))
            counted = batch.assign(
                spans=count_weighted_inversions(ranks, batch["spans"].to_numpy())
            )
            yield counted[counted["is_asked"] & (counted["spans"] > 0)]

    sorted_points = points.repartition(*group_cols).sortWithinPartitions(
        key, *_POINT_COLUMNS
    )
    counts = sorted_points.mapInPandas(count_group_inversions, points.schema)
    target_spans = spans.where(is_target).select(key, "start", "end").distinct()
    return (
        target_spans.select("*", F.inline(_project_to_views()))
        .join(counts.hint("merge"), [key, *_POINT_COLUMNS])
        .groupBy(key, "start", "end")
        .agg(F.sum("spans").alias("nested"))
    )


def count_weighted_inversions(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each position in a permutation, return the total weight of later positions with a lower rank.

    Uses a bottom-up merge sort: at each level, left-half elements add the weights of lower-ranked right-half ones.
    """
    size = len(ranks)
    totals = np.zeros(size, dtype=np.int64)
    indices = np.arange(size)
    for level in range((size - 1).bit_length()):
        pair_ids = indices >> (level + 1)
        indices = indices[np.argsort(pair_ids * size + ranks[indices], kind="stable")]
        is_right = (indices >> level) & 1
        prefix_sums = np.concatenate(([0], np.cumsum(weights[indices] * is_right)))
        totals[indices] += (prefix_sums[:-1] - prefix_sums[pair_ids << (level + 1)]) * (
            1 - is_right
        )
    return totals


def _project_to_views() -> Column:
    """Project a span to one point per view; ``view`` is null where the view does not apply."""
    start, end, points = F.col("start"), F.col("end"), []
    for view, width in (("hour", HOUR), ("day", DAY)):
        first = floor_to(F.col("start"), width)
        last = floor_to(F.col("end"), width)
        # Both views share the same groups. A span from an earlier period has its start rounded down,
        # so it ties with other spans from that period and they are not counted twice.
        points += [
            (F.lit(view), first, start, end),
            (F.when(last > first, view), last, first, end),
        ]
        start, end = first, last
    points.append((F.lit("all"), F.lit(0).cast("long"), start, end))
    return F.array(
        [
            F.struct([value.alias(name) for name, value in zip(_POINT_COLUMNS, point)])
            for point in points
        ]
    )


def _rebatch_by_group(
    batches: Iterator[pd.DataFrame], group_cols: list[str]
) -> Iterator[pd.DataFrame]:
    """Rebatch input sorted by ``group_cols`` so that no group is split across batches."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        in_last_group = (batch[group_cols] == batch[group_cols].iloc[-1]).all(axis=1)
        if not in_last_group.all():
            yield pd.concat([*buffer, batch[~in_last_group]], ignore_index=True)
            buffer = []
        buffer.append(batch[in_last_group])
    if buffer:
        yield pd.concat(buffer, ignore_index=True)
