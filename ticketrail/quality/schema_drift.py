"""Schema drift detection for API order payloads, based on their JSON keys and value types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions.json_values import is_object, type_name
from ticketrail.operators.balance import lookup, semi_join
from ticketrail.operators.pages import decode_responses, explode_orders
from ticketrail.sources.tables import API_RESPONSES, FETCH_RUNS
from ticketrail.storage.workspace import checkpoint


def profile_payloads(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count occurrences of each JSON path and type per business date, with the date the pair first appeared.

    Orders with the same schema have the same paths, so they are counted by schema and only one sample of
    each is flattened. Nested objects are expanded to any depth; arrays are not expanded.
    """
    schema_counts = checkpoint(_count_schemas(runs, responses))
    paths = current_level = checkpoint(
        _explode_object_fields(
            schema_counts.withColumn("json_path", F.lit(None).cast("string"))
        )
    )
    while not (
        nested_objects := current_level.filter(F.col("json_type") == "object")
    ).isEmpty():
        current_level = checkpoint(_explode_object_fields(nested_objects))
        paths = paths.unionByName(current_level)

    path_counts = paths.groupBy("business_date", "json_path", "json_type").agg(
        F.sum("orders").alias("occurrences")
    )
    daily_totals = schema_counts.groupBy("business_date").agg(
        F.sum("orders").alias("orders")
    )
    return lookup(path_counts, daily_totals, ["business_date"]).select(
        *path_counts.columns,
        (F.col("occurrences") / F.col("orders")).alias("share_of_orders"),
        F.min("business_date")
        .over(Window.partitionBy("json_path", "json_type"))
        .alias("first_date"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of API orders by date to detect schema drift."""
    return profile_payloads(
        FETCH_RUNS.read(spark, data_dir), API_RESPONSES.read(spark, data_dir)
    )


def _count_schemas(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the order count (``orders``) and a sample order (``value``) per business date and schema.

    The aggregation tracks counts and response IDs rather than payloads. The few sample responses are then re-parsed.
    """
    run_counts = (
        _infer_order_schemas(responses)
        .groupBy("run_id", "shape")
        .agg(F.count("*").alias("orders"), F.min("response_id"))
    )
    dated_counts = lookup(
        checkpoint(run_counts.toDF("run_id", "shape", "orders", "response_id")),
        runs,
        ["run_id"],
        "inner",
    )
    aggregations = F.sum("orders").alias("orders"), F.min("response_id").alias(
        "example"
    )
    schema_counts = checkpoint(
        dated_counts.groupBy("business_date", "shape").agg(*aggregations)
    )
    sample_ids = (
        schema_counts.groupBy("shape")
        .agg(F.min("example").alias("response_id"))
        .select("response_id")
    )
    samples = _infer_order_schemas(semi_join(responses, sample_ids)).select(
        "shape", F.col("order").alias("value")
    )
    samples = samples.groupBy("shape").agg(F.first("value").alias("value"))
    return schema_counts.join(samples, "shape").select(
        "business_date", "orders", "value"
    )


def _infer_order_schemas(responses: DataFrame) -> DataFrame:
    orders = explode_orders(decode_responses(responses)).filter(
        is_object(F.col("order"))
    )
    return orders.withColumn("shape", F.schema_of_variant("order"))


def _explode_object_fields(objects: DataFrame) -> DataFrame:
    """Explode each JSON object in ``value`` into one row per field."""
    fields = F.explode(F.col("value").cast("MAP<STRING, VARIANT>")).alias(
        "key", "value"
    )
    return objects.select("business_date", "orders", "json_path", fields).select(
        "business_date",
        "orders",
        F.concat_ws(".", "json_path", "key").alias("json_path"),
        type_name(F.col("value")).alias("json_type"),
        "value",
    )
