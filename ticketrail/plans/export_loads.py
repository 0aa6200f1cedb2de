"""Load order timings from the typed export and from JSON-lines files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.operators.balance import lookup
from ticketrail.operators.json_orders import ACCEPTED_OUTCOMES, classify_json_lines
from ticketrail.operators.ordering import preceding_frame, cumulative_frame
from ticketrail.operators.pages import read_fetched_orders
from ticketrail.operators.timings import (
    TIMING_COLUMNS,
    TIMING_SCHEMA,
    filter_accepted,
    classify_export,
    filter_dated,
    read_accepted,
    filter_export,
)
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import ORDER_JSON_LINES, POS_ORDERS, read_json_lines
from ticketrail.storage.tables import (
    DatePartitionedTable,
    collect_distinct_dates,
    build_date_filter,
)
from ticketrail.storage.workspace import checkpoint, run_in_parallel, resolve_output_dir

# Columns stored for a quarantined export row: enough to locate it and diagnose the rejection.
QUARANTINE_COLUMNS = (
    "order_ref",
    "account_id",
    "branch_key",
    "loaded_at",
    "business_date_text",
    "kitchen_received_at",
    "kitchen_done_at",
    "reject_reason",
)
CURSOR_KEY = ("account_id", "business_date")
BATCH_KEY = ("load_date", *CURSOR_KEY)


def order_timings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the flat timing table from the full export and quarantine rejected rows.

    Both are written in one pass: the table is ``order_timings/outcome=accepted``, and each reject reason has a
    sibling partition whose rows hold their diagnostic fields in ``set_aside``.
    """
    table_path = (
        f"{resolve_output_dir(spark, output_dir, 'order_timings')}/order_timings"
    )
    is_accepted = F.col("reject_reason").isNull()
    rows = classify_export(POS_ORDERS.read(spark, data_dir), rules).select(
        F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
        *(F.when(is_accepted, F.col(name)).alias(name) for name in TIMING_COLUMNS),
        F.when(~is_accepted, F.struct(*QUARANTINE_COLUMNS)).alias("set_aside"),
    )
    writer = rows.hint("rebalance", "outcome", "business_date").write.partitionBy(
        "outcome", "business_date"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        table_path
    )
    return DatePartitionedTable(
        spark, f"{table_path}/outcome=accepted", TIMING_SCHEMA
    ).read()


def ingest_json_lines(
    lines: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load lines into ``file_timings`` and ``quarantined_lines``, and return each line's outcome.

    Rows record their source file, and reloading a file replaces its rows in both tables. Files are identified by
    ``file_path``, falling back to ``file_name`` if that column is missing.
    """
    spark = lines.sparkSession
    if "file_path" not in lines.columns:
        lines = lines.withColumn("file_path", F.col("file_name"))
    timings = DatePartitionedTable(
        spark,
        f"{output_dir}/file_timings",
        f"file_path STRING, file_name STRING, {TIMING_SCHEMA}",
    )
    quarantine = DatePartitionedTable(
        spark,
        f"{output_dir}/quarantined_lines",
        "file_path STRING, file_name STRING, line_text STRING, reason STRING, business_date DATE",
    )
    is_accepted = F.col("outcome").isin(*ACCEPTED_OUTCOMES)
    is_rejected = ~is_accepted & (F.col("outcome") != "other_status")
    rejected_text = F.when(is_rejected, F.col("line_text")).alias("line_text")
    parsed = classify_json_lines(lines, rules)
    classified_lines = checkpoint(
        parsed.select(
            "file_path", "file_name", "outcome", rejected_text, *TIMING_COLUMNS
        )
    )
    rejected_lines = classified_lines.filter(is_rejected).withColumnRenamed(
        "outcome", "reason"
    )
    loaded_files = lines.select("file_path").distinct()
    run_in_parallel(
        spark,
        [
            lambda: timings.replace(classified_lines.filter(is_accepted), loaded_files),
            lambda: quarantine.replace(rejected_lines, loaded_files),
        ],
    )
    output_columns = ("order_ref", "branch_id", "business_date", "period_minutes")
    accepted_values = (
        F.when(is_accepted, F.col(name)).alias(name) for name in output_columns
    )
    return classified_lines.select("file_name", "outcome", *accepted_values)


def json_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    lines_dir: str | None = None,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load JSON-lines orders and return an outcome for every line, including corrupt ones.

    Reads the files in ``lines_dir`` if given, otherwise the JSON-lines table in ``data_dir``.
    """
    lines = (
        read_json_lines(spark, lines_dir)
        if lines_dir
        else ORDER_JSON_LINES.read(spark, data_dir)
    )
    return ingest_json_lines(
        lines, resolve_output_dir(spark, output_dir, "json_file_ingest"), rules
    )


def append_incremental(orders: DataFrame, table: DatePartitionedTable) -> DataFrame:
    """Append accepted orders to a table partitioned by ``load_date``, one batch per date, and return the load log.

    A batch appends only orders above its cursor, the highest ``order_ref`` stored so far for the account and
    business date. Cursors are derived from the table itself, so there is no separate state to lose on failure.
    A batch always advances the cursor to its own highest ``order_ref``, so cursors form a running maximum
    and any number of pending batches can be processed in one pass.
    """
    incoming = checkpoint(filter_dated(orders).select(table.schema.names))
    stored = table.recovered().filter(
        build_date_filter(
            "business_date", collect_distinct_dates(incoming, "business_date")
        )
    )
    orders_with_cursor = lookup(
        incoming, checkpoint(_compute_batch_cursors(incoming, stored)), BATCH_KEY
    )

    is_above_cursor = F.coalesce(
        F.col("order_ref") > F.col("cursor_before"), F.lit(False)
    )
    load_log = checkpoint(
        orders_with_cursor.groupBy(*BATCH_KEY, "cursor_before").agg(
            F.count_if(is_above_cursor).alias("appended_orders"),
            F.count_if(~is_above_cursor).alias("passed_orders"),
            F.greatest(F.max("order_ref"), "cursor_before").alias("cursor_after"),
        )
    )
    dates = collect_distinct_dates(
        load_log.filter(F.col("appended_orders") > 0), "load_date"
    )
    # Write each load date atomically; a partial batch would advance the cursor past the unwritten rows.
    table.rewrite(
        table.read(dates).unionByName(
            orders_with_cursor.filter(is_above_cursor).drop("cursor_before")
        ),
        dates,
    )
    table.mark_complete()
    return load_log


def cursor_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load only orders above the stored ``order_ref`` cursor, and count the late-arriving orders this skips.

    Subsequent runs read the export only from the last stored load date onward.
    """
    output_dir = resolve_output_dir(spark, output_dir, "cursor_incremental_load")
    schema = f"load_date DATE, account_id BIGINT, {TIMING_SCHEMA}"
    table = DatePartitionedTable(
        spark, f"{output_dir}/cursor_timings", schema, "load_date"
    )
    export = filter_export(
        POS_ORDERS.read(spark, data_dir), loaded_from=table.complete_through()
    )
    return append_incremental(filter_accepted(classify_export(export, rules)), table)


def union_order_sources(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union accepted orders from the export, API and file sources, each validated by its own rules."""
    lines = classify_json_lines(ORDER_JSON_LINES.read(spark, data_dir), rules)
    sources = {
        "export": read_accepted(spark, data_dir, rules),
        "api": read_fetched_orders(spark, data_dir, rules),
        "file": lines.filter(F.col("outcome").isin(*ACCEPTED_OUTCOMES)),
    }
    labelled_dfs = (
        df.select(F.lit(name).alias("source"), *TIMING_COLUMNS)
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _compute_batch_cursors(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return, per batch, the highest ``order_ref`` stored as of its load date or in an earlier incoming batch (min 0)."""
    order_refs = incoming.select(
        *BATCH_KEY, F.col("order_ref").alias("offered")
    ).unionByName(
        stored.select(*BATCH_KEY, F.col("order_ref").alias("stored")),
        allowMissingColumns=True,
    )
    load_window = Window.partitionBy(*CURSOR_KEY).orderBy("load_date")
    max_order_ref = F.greatest(
        F.max(F.max("stored")).over(cumulative_frame(load_window)),
        F.max(F.max("offered")).over(preceding_frame(load_window)),
        F.lit(0),
    )
    return order_refs.groupBy(*BATCH_KEY).agg(max_order_ref.alias("cursor_before"))
