"""Storage for a report's ``summary`` and detail tables, each partitioned by business date."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.operators.summary import (
    BRANCH_COLUMNS,
    FULL_REPORT,
    ReportSpec,
    newest_first,
    apply_percent_heading,
    restore_percent_column,
)
from ticketrail.operators.timings import TIMING_COLUMNS
from ticketrail.storage.tables import DatePartitionedTable, Dates
from ticketrail.storage.workspace import run_in_parallel


class ReportStore:
    """Publishes reports of accepted orders under ``folder``.

    Args:
        template: Any DataFrame of accepted orders; only its schema is used.
        group_by: Columns that, together with the branch, form the summary's grouping key.
        extra_columns: Additional columns for the detail tables.
        order: Sort order of the detail tables; newest first by default.
    """

    def __init__(
        self,
        template: DataFrame,
        folder: str,
        spec: ReportSpec = FULL_REPORT,
        group_by: Sequence[str] = ("business_date",),
        extra_columns: Sequence[str] = ("created_at",),
        order: Sequence[Column | str] = (),
    ) -> None:
        self.spark = template.sparkSession
        self.folder = folder
        self.edition = spec
        self.by = group_by
        self.detail_columns = list(
            dict.fromkeys([*TIMING_COLUMNS, *group_by, *extra_columns])
        )
        detail_schema = template.select(self.detail_columns).schema
        summary_schema = apply_percent_heading(
            spec.summarise(template, group_by)
        ).schema
        self.summary = DatePartitionedTable(
            self.spark, f"{folder}/summary", summary_schema, order=BRANCH_COLUMNS
        )
        self.details = {
            name: DatePartitionedTable(
                self.spark,
                f"{folder}/{name}",
                detail_schema,
                order=order or newest_first(),
            )
            for name in spec.details
        }

    def replace_dates(self, orders: DataFrame, dates: Dates) -> None:
        """Overwrite the ``dates`` partitions of every table with the report built from ``orders``."""
        writes = (
            partial(table.replace_dates, df, dates)
            for table, df in self._contents(orders)
        )
        run_in_parallel(self.spark, writes)

    def replace(self, orders: DataFrame, scope: DataFrame) -> None:
        """Overwrite the stored rows that match ``scope`` with the report built from ``orders``."""
        run_in_parallel(
            self.spark,
            (partial(table.replace, df, scope) for table, df in self._contents(orders)),
        )

    def read_summary(self, dates: Dates | None = None) -> DataFrame:
        """Read the summary for ``dates`` (all by default), restoring the internal column names."""
        return restore_percent_column(self.summary.read(dates))

    def manifest(self) -> DataFrame:
        """Return the stored row count per table and business date."""
        counts = (
            table.read()
            .groupBy(F.lit(name).alias("report_table"), "business_date")
            .count()
            for name, table in {"summary": self.summary, **self.details}.items()
        )
        return reduce(DataFrame.unionByName, counts).withColumnRenamed(
            "count", "stored_rows"
        )

    def _contents(
        self, orders: DataFrame
    ) -> list[tuple[DatePartitionedTable, DataFrame]]:
        summary = apply_percent_heading(self.edition.summarise(orders, self.by))
        details = [
            (self.details[name], filter_fn(orders))
            for name, filter_fn in self.edition.details.items()
        ]
        return [(self.summary, summary), *details]
