"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.llm.arrays import run_offsets, slice_by_budget
from ticketrail.storage import files
from ticketrail.storage.workspace import checkpoint, get_shared_dir

DIGEST_COLUMNS = ("digest_high", "digest_low")

# Each salt maps to one bit of a 64-bit mask.
_SALT_BUCKETS = 64
_BITMAP_WORDS = 2**21
_GROUP_CHUNK_BYTES = 4 * 2**20
_ROW_BYTES = 32


class AliasedColumns:
    """Give input columns positional aliases to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame, **inputs: Column) -> None:
        """Build ``self.rows`` from the aliased columns plus ``inputs``, each named after its keyword."""
        self._names = {f"parked_{index}": name for index, name in enumerate(df.columns)}
        self.rows = df.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def restore(self, df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
        """Restore the original columns and append ``outputs``, replacing any column of the same name in place."""
        output_names = {name.lower(): name for name in outputs}
        names = [output_names.get(name.lower(), name) for name in self._names.values()]
        restored_cols = [
            outputs.get(name, F.col(alias)).alias(name)
            for alias, name in zip(self._names, names)
        ]
        return df.select(
            *restored_cols,
            *(
                value.alias(name)
                for name, value in outputs.items()
                if name not in names
            ),
        )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. Using ``inline`` stops downstream filters from recomputing it."""
    aliased = AliasedColumns(df, computed=struct)
    field_names = aliased.rows.schema["computed"].dataType.names
    return aliased.restore(
        aliased.rows.select("*", F.inline(F.array("computed"))),
        {name: F.col(name) for name in field_names},
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and release its upstream shuffle files without waiting for garbage collection."""
    df = df.select("*")
    checkpointed_df = checkpoint(df)
    _release_shuffles(df._jdf.queryExecution().toRdd())
    return checkpointed_df


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that stages a DataFrame in the shared directory until the context exits, and reads it back.

    For many narrow rows, Parquet is much cheaper than a checkpoint and supports column pruning.
    Upstream shuffle files are released after each write. Keyword arguments are passed as Parquet writer options.
    """
    with files.staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        paths = (f"{staging_dir}/{index}" for index in count())

        def stage(df: DataFrame, **options: str) -> DataFrame:
            path = next(paths)
            # A writer builds its own plan, whose shuffles we cannot access. Write from the RDD so they can be released.
            java_rdd = df.select("*")._jdf.rdd()
            writer = DataFrame(
                spark._jsparkSession.createDataFrame(java_rdd, df._jdf.schema()), spark
            ).write
            writer.option("parquet.enable.dictionary", False).options(
                **options
            ).parquet(path)
            _release_shuffles(java_rdd)
            return spark.read.schema(df.schema).parquet(path)

        yield stage


def digest(*cols: Column) -> list[Column]:
    """Return a 128-bit hash of ``cols`` as the columns ``digest_high`` and ``digest_low``."""
    return [F.xxhash64(F.lit(name), *cols).alias(name) for name in DIGEST_COLUMNS]


def with_salt(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
    """Add the ``salt`` column that ``salted_join`` uses to spread each key's rows across partitions."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*hash_cols), F.lit(_SALT_BUCKETS)).cast("int")
    )


def summarise(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate a salted DataFrame by ``keys``, adding a ``salts`` bitmask of the salt values in each group."""
    salt_mask = F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    return df.groupBy(*keys).agg(
        salt_mask, *(expr.alias(name) for name, expr in aggregates.items())
    )


def salted_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its summary, spreading hot keys across tasks. Summary rows are replicated only for salts in use."""
    used_salts = F.filter(
        F.lit(list(range(_SALT_BUCKETS))), lambda salt: F.bit_get("salts", salt) == 1
    )
    return df.join(
        summary.withColumn("salt", F.explode(used_salts)).drop("salts"),
        [*keys, "salt"],
        how,
    )


def prefiltered_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Inner join wide rows to a small set of keys, dropping most non-matching rows before the shuffle."""
    return prefilter_by_keys(df, keys_df, key).join(keys_df, key)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Rows are tested against a bounded-size bitmap of key hashes. With far more keys than bits, the bitmap
    saturates and every row passes.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bits.alias("bits"))
    )
    return df.join(
        bitmap,
        (word_index == F.col("word")) & (F.bit_get("bits", bit_index) == 1),
        "left_semi",
    )


def map_groups(
    df: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by ``key`` and apply ``func`` to sorted batches of complete groups. Group sizes must be bounded.

    One batch can hold thousands of small groups, avoiding the per-group call of a grouped map. Tasks are
    expensive relative to their input size, so the partition count is fixed rather than left to adaptive execution.
    """
    return map_colocated_groups(
        df.repartition(get_shuffle_partitions(df), key), key, sort_cols, func, schema
    )


def map_colocated_groups(
    partitioned_df: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for input where each group is already in a single partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            offsets = group_offsets(batch[key])
            group_bytes = np.add.reduceat(_estimate_row_bytes(batch), offsets[:-1])
            for chunk in slice_by_budget(group_bytes, _GROUP_CHUNK_BYTES):
                yield from func(batch[offsets[chunk.start] : offsets[chunk.stop]])

    return partitioned_df.sortWithinPartitions(key, *sort_cols).mapInArrow(
        process_partition, schema
    )


def group_offsets(keys: pa.Array) -> np.ndarray:
    return run_offsets(keys.to_numpy(zero_copy_only=False))


def explode_range(stop: Column) -> Column:
    """Generate one row for each integer from 0 to ``stop - 1``. ``stop`` must be positive."""
    return F.explode(F.sequence(F.lit(0), stop - 1))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _release_shuffles(java_rdd: JavaObject) -> None:
    java_rdd.toDebugString()  # Traverse the lineage first: Spark only cleans dependencies it has already resolved.
    java_rdd.cleanShuffleDependencies(True)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on group boundaries. A group that spans multiple input batches is copied only once."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = group_offsets(batch[key])[-2]
        if last_group_start or (buffer and buffer[-1][key][0] != batch[key][0]):
            complete_groups = pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
            yield complete_groups
        buffer.append(batch[last_group_start:])
    if buffer:
        complete_groups = pa.concat_batches(buffer)
        buffer = []
        yield complete_groups


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += (
                column.value_lengths().fill_null(0).to_numpy()
                * column.type.value_type.byte_width
            )
        elif not pa.types.is_primitive(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
