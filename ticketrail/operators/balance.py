"""Join and partitioning helpers that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

NUM_SALTS = 16
HOT_KEY_ROWS = 10_000
ROWS_PER_TASK = 250_000
_SAMPLE_FRACTION = 0.005
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_HASHED_BYTES_PER_TASK = 16 * 2**20
_WORD_BYTES = 8


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join a fact table to a dimension that has one row per join key.

    The dimension is scanned first to measure its size, so it should be a stored table or a checkpoint. It is
    broadcast only if it fits ``spark.sql.autoBroadcastJoinThreshold`` uncompressed. Otherwise, hot keys are salted
    unless ``salts`` is 1. A sort-merge join is used only if the dimension's partitions are too large to hash.
    """
    size_bytes = measure_size_bytes(dimension)
    if size_bytes <= _get_sql_conf(facts).autoBroadcastJoinThreshold():
        return facts.join(F.broadcast(dimension), list(keys), how)
    strategy = (
        "shuffle_hash"
        if size_bytes <= _HASHED_BYTES_PER_TASK * _get_shuffle_partitions(facts)
        else "merge"
    )
    if salts == 1:
        return facts.join(dimension.hint(strategy), list(keys), how)
    return _join_salting_hot_keys(facts, dimension, keys, how, strategy, salts)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all its columns. Avoids shuffling ``df`` if ``keys`` can be broadcast."""
    return lookup(df, keys, keys.columns, "left_semi", salts=1)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join``."""
    return lookup(df, keys, keys.columns, "left_anti", salts=1)


def join_back(facts: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join checkpointed facts to metrics that were derived from them and have nearly as many rows."""
    return _join_salting_hot_keys(facts, figures, keys, "left", "merge", NUM_SALTS)


def salted_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many left join, distributing each key's output across tasks.

    Left rows are salted by a hash of their content, and ``right`` is replicated only to the salts present for each
    key. The partition count is fixed, since adaptive query execution would size partitions by the small input.
    """
    num_partitions = _get_shuffle_partitions(left)
    salted = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), F.lit(num_partitions * NUM_SALTS))
    )
    replicated = right.join(salted.select(key, "_salt").distinct(), key).hint(
        "shuffle_hash"
    )
    return (
        salted.repartition(num_partitions, key, "_salt")
        .join(replicated, [key, "_salt"], "left")
        .drop("_salt")
    )


def split_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    default_transform: Callable[[DataFrame], DataFrame],
    hot_key_transform: Callable[[DataFrame], DataFrame],
    within: Sequence[Column] = (),
) -> DataFrame:
    """Apply one of two equivalent transforms to each key, so that only hot keys incur the cost of skew handling.

    ``default_transform`` may send all rows with the same key and ``within`` values to one task. A key is hot if a
    sample contains many such rows.
    """
    hot_key_hashes = _find_hot_key_hashes(df, keys, within)
    if not hot_key_hashes:
        return default_transform(df)
    is_hot = _key_hash(df, keys).isin(hot_key_hashes)
    return default_transform(df.filter(~is_hot)).unionByName(
        hot_key_transform(df.filter(is_hot))
    )


def repartition_by_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to at most about ``ROWS_PER_TASK`` rows per partition. Triggers a Spark job.

    Assumes few rows per key. Adaptive query execution would size partitions by compressed bytes, leaving a single
    task with millions of rows to sort or hash.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(math.ceil(df.count() / ROWS_PER_TASK / cores), 1)
    return df.repartition(cores * tasks_per_core, *keys)


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of numeric, datetime and string columns and structs of them. Triggers a Spark job."""
    sizes = (_value_bytes(df[field.name], field.dataType) for field in df.schema)
    return df.agg(F.sum(sum(sizes, F.lit(_WORD_BYTES)))).first()[0] or 0


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small for Spark to create that many splits.

    Compressed JSON is small on disk but slow to parse. Larger tables are returned without a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_splittable = file_bytes * 2 > cores * _get_sql_conf(df).filesOpenCostInBytes()
    return df if is_splittable else df.repartition(cores)


def _join_salting_hot_keys(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    strategy: str,
    salts_per_task: int,
) -> DataFrame:
    """Join, salting only keys that are frequent in a sample, as replicating every row would multiply the shuffle.

    Sampling affects only the partitioning, never the join result. The salt comes from the input partition ID, so
    it separates even exact duplicates and is stable across task retries.
    """
    is_hot = _key_hash(facts, keys).isin(_find_hot_key_hashes(facts, keys))
    salts = F.when(is_hot, _get_shuffle_partitions(facts) * salts_per_task).otherwise(1)
    salted = facts.withColumn("_salt", F.spark_partition_id() % salts)
    replicated = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return salted.join(replicated.hint(strategy), [*keys, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], within: Sequence[Column] = ()
) -> list[int]:
    """Return the hashes of the hot keys with the largest groups in a sample."""
    groups = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(
        _key_hash(df, keys).alias("key_hash"), *within
    )
    large_groups = groups.count().filter(
        F.col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION
    )
    ranked_keys = (
        large_groups.groupBy("key_hash")
        .agg(F.max("count").alias("count"))
        .orderBy(F.desc("count"))
    )
    return [row.key_hash for row in ranked_keys.take(_MAX_HOT_KEYS)]


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    size = F.lit(_WORD_BYTES)
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            size,
        )
    if isinstance(data_type, StringType):
        return size + F.coalesce(F.octet_length(value), F.lit(0))
    return size


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
