"""Merge-on-read keyed tables, where the cost of an upsert scales with its size rather than the table's.

Upserts are appended to ``tier=0``, and readers keep the highest version of each key. Once a tier has enough
appends, it is compacted into the next tier, so each row is rewritten only a logarithmic number of times.
Rows are deduplicated on read, which makes every step idempotent and safe to retry after an interruption.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.operators.balance import semi_join
from ticketrail.operators.ordering import get_latest_rows, sort_evenly
from ticketrail.storage import files
from ticketrail.storage.tables import create_empty_df
from ticketrail.storage.workspace import checkpoint

APPENDS_PER_TIER = 16
_MAX_PRUNING_KEYS = 100_000
_MAX_PRUNING_RANGES = 128
# Part files from the same Spark write share a UUID in their names.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


class KeyedTable:
    """A Parquet table sorted by ``key``. The first key column must be a non-null integer.

    Deletes are stored as versioned tombstones, so a late-arriving older row cannot undo them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self.version = version

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_rows(self.versions(), self.key, self.version)

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions. The result supports predicate pushdown."""
        tier_dirs = [
            f"{self.path}/{name}"
            for name in files.list_entry_names(self.spark, self.path)
            if name.startswith("tier=")
        ]
        return (
            self._read(*tier_dirs)
            if tier_dirs
            else create_empty_df(self.spark, self.schema)
        )

    def lookup(self, keys: DataFrame, condition: Column | None = None) -> DataFrame:
        """Checkpoint and return the latest rows matching ``keys``, which holds a prefix of the key columns.

        Range predicates on the first key column are pushed down to skip unrelated Parquet pages. An optional
        ``condition`` on key columns narrows the scan further.
        """
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        keys = checkpoint(keys.dropna(subset=self.key[0]).distinct())
        candidates_df = self.versions().filter(_build_range_filter(keys, self.key[0]))
        matched_df = semi_join(
            candidates_df if condition is None else candidates_df.filter(condition),
            keys,
        )
        return checkpoint(get_latest_rows(matched_df, self.key, self.version))

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows and compact any full tiers. A row takes effect unless its key already has a higher version."""
        self._append(df.to(self.schema), tier=0)
        for tier in count():
            file_names = files.list_entry_names(self.spark, self._folder(tier))
            if (
                len(
                    {
                        match[1]
                        for match in map(_WRITE_ID_PATTERN.match, file_names)
                        if match
                    }
                )
                < APPENDS_PER_TIER
            ):
                break
            self._append(
                get_latest_rows(self._read(self._folder(tier)), self.key, self.version),
                tier + 1,
            )
            create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(
                self._folder(tier)
            )

    def _append(self, df: DataFrame, tier: int) -> None:
        sort_evenly(df, *self.key).write.mode("append").parquet(self._folder(tier))

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, tier: int) -> str:
        return f"{self.path}/tier={tier}"


def _build_range_filter(keys: DataFrame, column: str) -> Column:
    """Build range predicates covering all keys, split at the widest gaps. Match all rows if too many keys to prune."""
    values = sorted(
        keys.select(column)
        .distinct()
        .limit(_MAX_PRUNING_KEYS)
        .toArrow()[column]
        .to_pylist()
    )
    if len(values) in (0, _MAX_PRUNING_KEYS):
        return F.lit(bool(values))
    gaps = sorted(zip(values, values[1:]), key=lambda gap: gap[0] - gap[1])[
        : _MAX_PRUNING_RANGES - 1
    ]
    bounds = sorted([values[0], *(bound for gap in gaps for bound in gap), values[-1]])
    return F.expr(
        " OR ".join(
            f"{column} BETWEEN {low}L AND {high}L"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )
