"""Reconciliation of order metrics that differ because of source mismatches, duplicates or legacy report joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.ordering import get_latest_rows
from ticketrail.operators.pages import FETCH_SORT_COLUMNS, read_fetched_orders
from ticketrail.operators.summary import BRANCH_COLUMNS, join_metrics_by_code
from ticketrail.operators.timings import filter_known_branch, read_accepted
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.tables import FETCH_RUNS
from ticketrail.storage.tables import Dates, collect_distinct_dates, build_date_filter

_COMPARED_COLUMNS = {
    "minutes": "period_minutes",
    "price": "exc_vat_price",
    "date": "business_date",
}


def compare_sources(
    api_orders: DataFrame, export_orders: DataFrame, fetched_dates: Dates
) -> DataFrame:
    """Return orders whose latest API and export versions differ, or that are missing from either source.

    Export-only orders are included only if their date is in ``fetched_dates``.
    """
    latest_api = _get_latest_values(api_orders, FETCH_SORT_COLUMNS, "api")
    latest_export = _get_latest_values(export_orders, ["loaded_at"], "export")
    verdict = (
        F.when(F.col("export").isNull(), "api_only")
        .when(
            F.col("api").isNull() & build_date_filter("export.date", fetched_dates),
            "export_only",
        )
        .when(F.col("api") != F.col("export"), "different")
    )
    value_columns = [
        F.col(source_name)[name].alias(f"{source_name}_{name}")
        for source_name in ("api", "export")
        for name in ("date", "price", "minutes")
    ]
    comparison = latest_api.join(latest_export, "order_ref", "full").select(
        "order_ref", verdict.alias("verdict"), *value_columns
    )
    return comparison.dropna(subset="verdict")


def api_export_reconciliation(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find orders that differ between the API and the export, or that exist in only one source."""
    api_orders = read_fetched_orders(
        spark, data_dir, rules, ["order_ref", *_COMPARED_COLUMNS.values()]
    )
    fetched_dates = collect_distinct_dates(
        FETCH_RUNS.read(spark, data_dir), "business_date"
    )
    return compare_sources(
        api_orders, read_accepted(spark, data_dir, rules), fetched_dates
    )


def measure_duplicate_impact(orders: DataFrame) -> DataFrame:
    """Compare each branch's metrics before and after deduplicating to the latest loaded version of each order."""
    version_columns = ("loaded_at", "centiminutes", "branch_id")
    orders = orders.select("order_ref", *version_columns, "is_delayed")
    has_order_ref = F.col("order_ref").isNotNull()
    deduplicated_orders = get_latest_rows(
        orders.filter(has_order_ref), ["order_ref"], version_columns
    )
    # Orders with a null order_ref cannot be deduplicated, so each counts as both reported and unique.
    tagged_orders = orders.withColumns(
        {"reported": F.lit(True), "unique": ~has_order_ref}
    ).unionByName(
        deduplicated_orders.withColumns(
            {"reported": F.lit(False), "unique": F.lit(True)}
        )
    )
    counts, rates = [], []
    for tag in ("reported", "unique"):
        delayed_orders = F.count_if(F.col(tag) & F.col("is_delayed"))
        valid_orders = F.count_if(F.col(tag) & F.col("centiminutes").isNotNull())
        counts += [
            F.count_if(tag).alias(f"{tag}_orders"),
            delayed_orders.alias(f"{tag}_delayed"),
        ]
        rates.append(F.try_divide(delayed_orders, valid_orders).alias(f"{tag}_rate"))
    return (
        filter_known_branch(tagged_orders).groupBy("branch_code").agg(*counts, *rates)
    )


def duplicate_impact_report(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how duplicate and re-exported orders, which the report double-counts, affect each branch's metrics."""
    return measure_duplicate_impact(read_accepted(spark, data_dir, rules))


def metric_joins_by_code(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the summary with branch code as the only join key, to explain legacy reports.

    In those reports, a renamed branch fans out into several rows that mix metrics across its names and can
    have negative valid counts. A code with a single name produces the same row as in the current report.
    """
    other_metrics = ("delayed_orders", "average_duration_orders")
    joined_metrics = join_metrics_by_code(
        read_accepted(spark, data_dir, rules), "invalid_orders", *other_metrics
    )
    valid_orders = (F.col("total_orders") - F.col("invalid_orders")).alias(
        "valid_orders"
    )
    return joined_metrics.select(
        *BRANCH_COLUMNS, "total_orders", "invalid_orders", valid_orders, *other_metrics
    )


def _get_latest_values(
    orders: DataFrame, version_columns: Sequence[str], source_name: str
) -> DataFrame:
    """Return a struct of the compared values from each order's latest version, breaking ties on those values."""
    values = F.struct(
        [F.col(column).alias(name) for name, column in _COMPARED_COLUMNS.items()]
    )
    versions = orders.dropna(subset="order_ref").select(
        "order_ref", *version_columns, values.alias(source_name)
    )
    return get_latest_rows(versions, ["order_ref"], version_columns).drop(
        *version_columns
    )
