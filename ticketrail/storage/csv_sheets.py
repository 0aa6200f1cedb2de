"""Read and write CSV exports that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling for spreadsheet
compatibility. Leading and trailing whitespace and embedded line breaks are preserved.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.operators.ordering import sort_evenly

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_sheet(
    rows: DataFrame, path: str, columns: Sequence[str], order: Sequence[Column | str]
) -> None:
    """Overwrite ``path`` with sorted CSV files, partitioned by business date.

    The partition column is a copy named ``report_date``, so files shared individually still contain ``business_date``.
    """
    sorted_df = sort_evenly(rows, "business_date", *order)
    export_df = sorted_df.select(*columns, F.col("business_date").alias("report_date"))
    writer = export_df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy("report_date").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match ``schema``."""
    # Spark reads empty fields and values equal to nullValue as null. A unique sentinel preserves "" as an empty string.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options)
        .csv(path)
        .drop("report_date")
    )
