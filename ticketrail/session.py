"""SparkSession setup with the recommended configuration for these jobs.

Jobs produce the same results in any session; these settings only improve performance.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
RECOMMENDED_SETTINGS = {
    DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order files compress more than tenfold and are costly to parse, so small ones are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Jobs with many stages reuse generated code, which the default cache of 100 classes soon evicts.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The streaming report accepts arbitrarily late data, so keep its state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("ticketrail")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Otherwise one duplicate makes its whole page unparseable.

    Jobs call this when opening a JSON source, as Spark has no per-expression option. They change no other setting.
    """
    spark.conf.set(DUPLICATE_JSON_KEYS_CONF, "true")
