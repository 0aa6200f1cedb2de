"""Input table definitions and schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory. Schemas are
declared rather than inferred, so the kitchen columns exist even when a load has no kitchen timestamps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.session import allow_duplicate_json_keys
from ticketrail.storage import files

_KITCHEN_META_SCHEMA = (
    "STRUCT<pos: STRUCT<kitchen_received_at: STRING, kitchen_done_at: STRING>>"
)


@dataclass(frozen=True)
class InputTable:
    """A Parquet table that supports batch and streaming reads."""

    name: str
    schema: str
    holds_json: bool = False

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        self._prepare(spark)
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, with at most ``files_per_batch`` new files per micro-batch."""
        self._prepare(spark)
        # By default Spark ignores files more than a week older than the newest, which could skip restored files.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        require_tables(spark, data_dir, self)
        if files.is_directory(spark, self.path(data_dir)):
            return reader.parquet(self.path(data_dir))
        # The streaming file source only accepts directories and globs, so match a single file with a glob.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def _prepare(self, spark: SparkSession) -> None:
        if self.holds_json:
            allow_duplicate_json_keys(spark)


POS_ORDERS = InputTable(
    "pos_orders",
    "reference BIGINT, account_id BIGINT, status INT, order_type INT, business_date STRING, "
    "created_at STRING, subtotal_price DOUBLE, branch_key BIGINT, "
    f"branch STRUCT<reference: STRING, name_localized: STRING>, meta {_KITCHEN_META_SCHEMA}, "
    "kitchen_notes STRING, loaded_at TIMESTAMP_NTZ",
)
FETCH_RUNS = InputTable(
    "fetch_runs",
    "run_id BIGINT, account_id BIGINT, business_date DATE, started_at TIMESTAMP_NTZ",
)
API_RESPONSES = InputTable(
    "api_responses",
    "response_id BIGINT, run_id BIGINT, page INT, attempt INT, answered_at TIMESTAMP_NTZ, "
    "status_code INT, body STRING",
    holds_json=True,
)
ORDER_JSON_LINES = InputTable(
    "order_json_lines",
    "line_id BIGINT, file_name STRING, line_text STRING",
    holds_json=True,
)
ORDER_CHANGES = InputTable(
    "order_changes",
    "change_id BIGINT, reference BIGINT, change_type STRING, changed_at TIMESTAMP_NTZ, "
    "sent_at TIMESTAMP_NTZ, status INT, business_date STRING, subtotal_price DOUBLE, "
    f"branch_key BIGINT, meta {_KITCHEN_META_SCHEMA}",
)
BRANCHES = InputTable(
    "branches",
    "branch_key BIGINT, account_id BIGINT, reference STRING, name_localized STRING, "
    "city STRING, time_zone STRING",
)


def require_tables(spark: SparkSession, data_dir: str, *tables: InputTable) -> None:
    """Fail fast if ``data_dir`` is not set or is missing any of the tables."""
    if not data_dir:
        raise ValueError("data_dir is required")
    missing_tables = [
        table.name for table in tables if not files.exists(spark, table.path(data_dir))
    ]
    if missing_tables:
        raise FileNotFoundError(
            f"{data_dir} lacks the tables: {', '.join(missing_tables)}"
        )


def read_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of every file directly in ``input_dir`` as ``file_path``, ``file_name`` and ``line_text``."""
    allow_duplicate_json_keys(spark)
    # Spark returns URI-encoded file names. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
    return spark.read.text(input_dir).select(
        "_metadata.file_path", file_name, F.col("value").alias("line_text")
    )
