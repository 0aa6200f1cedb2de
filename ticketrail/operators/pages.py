"""Reconstruct the results of each fetch run from a log of paginated API responses.

A run visits pages 1, 2, 3 and so on. Each visited page has one outcome:

========  ==========================================================================================
kept      A well-formed page. The run continues unless this is the last page.
skipped   Every attempt was rate limited. The run continues without the page.
failed    Any other error status. The run ends and keeps its earlier pages.
unlogged  No request was recorded. The run ends and keeps its earlier pages.
crashed   The connection failed or a 200 body was malformed. The run ends and discards all its pages.
lost      A well-formed page that was discarded because its run later crashed.
========  ==========================================================================================

Pagination is sequential, but a run always stops at its lowest terminal page. A ``min`` aggregate finds that
page, so no task ever has to hold a whole run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.json_values import as_integer
from ticketrail.operators.balance import ensure_min_parallelism, lookup
from ticketrail.operators.json_orders import classify_json_orders
from ticketrail.operators.parsing import with_parsed_json
from ticketrail.operators.timings import TIMING_COLUMNS, filter_accepted
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.sources.api_client import (
    HTTP_OK,
    RETRY_POLICY,
    HTTP_RATE_LIMITED,
    FetchPolicy,
)
from ticketrail.sources.tables import API_RESPONSES, FETCH_RUNS
from ticketrail.storage.workspace import checkpoint

PAGES_PER_BLOCK = 256
# The fetch derives response ids by hashing, so they are only assumed to be unique within their run.
RESPONSE_KEY = ("run_id", "response_id")
POSITION_COLUMNS = ("run_id", "page", "order_index")
# Sort key for deduplication: the most recently fetched copy of an order is kept.
FETCH_SORT_COLUMNS = ("started_at", *POSITION_COLUMNS)

_RESPONSE_COLUMNS = (
    "attempt",
    "response_id",
    "status_code",
    "current_page",
    "last_page",
    "orders_seen",
)


@dataclass(frozen=True)
class FetchResult:
    """The results of a set of fetch runs, with every response body parsed once and checkpointed.

    Attributes:
        runs: The fetch runs.
        pages: Their visited pages, as returned by ``resolve_visited_pages``.
        elements: The accepted and rejected orders in every parseable body, regardless of page outcome.
    """

    runs: DataFrame
    pages: DataFrame
    elements: DataFrame

    def kept_orders(self) -> DataFrame:
        """Return the accepted and rejected orders on kept pages, with their page and run metadata."""
        return join_to_pages(self.elements, filter_kept_pages(self.pages))

    def union(self, other: FetchResult) -> FetchResult:
        """Union this result with the result of a different set of runs."""
        df_pairs = zip(
            (self.runs, self.pages, self.elements),
            (other.runs, other.pages, other.elements),
        )
        return FetchResult(*(left.unionByName(right) for left, right in df_pairs))

    def pages_with(self, *aggregates: Column) -> DataFrame:
        """Return all visited pages with aggregates of their accepted orders, null for pages that have none."""
        page_metrics = (
            filter_accepted(self.elements).groupBy(*RESPONSE_KEY).agg(*aggregates)
        )
        return self.pages.join(page_metrics, list(RESPONSE_KEY), "left")


def parse_fetch_runs(
    runs: DataFrame,
    responses: DataFrame,
    columns: Sequence[str] = TIMING_COLUMNS,
    policy: FetchPolicy = RETRY_POLICY,
    rules: Rules = DEFAULT_RULES,
) -> FetchResult:
    """Resolve the visited pages and extract each order's ``order_index``, ``reject_reason`` and ``columns``.

    Response bodies are projected to these columns as they are read, which keeps them out of the joins.
    """
    index = F.col("order_index")
    # Attach response metadata to the first element's row, or to a placeholder row if there are no elements.
    response = F.when(
        index.isNull() | (index == 0), F.struct("run_id", "page", *_RESPONSE_COLUMNS)
    ).alias("response")
    orders = classify_json_orders(
        explode_orders(decode_responses(responses), keep_empty=True), rules
    )
    parsed = checkpoint(
        orders.select(response, *RESPONSE_KEY, index, "reject_reason", *columns)
    )
    pages = resolve_visited_pages(
        runs, parsed.filter(F.col("response").isNotNull()).select("response.*"), policy
    )
    return FetchResult(runs, pages, parsed.filter(index.isNotNull()).drop("response"))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each 200 body into ``data``, ``orders_seen``, ``current_page`` and ``last_page``; null if malformed."""
    body = F.when(F.col("status_code") == HTTP_OK, F.col("body"))
    return with_parsed_json(
        ensure_min_parallelism(responses),
        "envelope",
        body,
        "data ARRAY<VARIANT>, meta VARIANT",
    ).select(
        *responses.columns,
        "envelope.data",
        F.array_size("envelope.data").cast("long").alias("orders_seen"),
        as_integer(F.col("envelope.meta"), "$.current_page").alias("current_page"),
        as_integer(F.col("envelope.meta"), "$.last_page").alias("last_page"),
    )


def explode_orders(decoded: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode ``data`` into one row per element, with the variant ``order`` and its zero-based ``order_index``.

    With ``keep_empty``, a response with no elements produces one row in which both are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return decoded.select("*", explode("data").alias("order_index", "order")).drop(
        "data"
    )


def with_page_block(pages: DataFrame) -> DataFrame:
    """Add ``block``, which partitions a long run into ranges of consecutive pages."""
    return pages.withColumn("block", F.floor(F.col("page") / PAGES_PER_BLOCK))


def resolve_visited_pages(
    runs: DataFrame, decoded: DataFrame, policy: FetchPolicy = RETRY_POLICY
) -> DataFrame:
    """Return one row per run and visited page, with its ``outcome`` and the decoded response that determined it.

    Rows also include the run's ``account_id``, ``started_at`` and requested date, ``run_date``.
    ``decoded`` is read twice and should be checkpointed.
    """
    pages = _resolve_page_outcomes(runs, decoded, policy)
    outcome = F.col("outcome")
    is_last_page = is_page_kept() & (F.col("current_page") >= F.col("last_page"))
    terminal_pages = (
        pages.filter(is_last_page | ~outcome.isin("kept", "skipped"))
        .groupBy("run_id")
        .agg(
            F.min("page").alias("end_page"),
            F.min_by(outcome == "crashed", "page").alias("crashed"),
        )
    )
    visited_blocks = (
        runs.withColumnRenamed("business_date", "run_date")
        .join(terminal_pages, "run_id")
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.lit(0), F.floor(F.col("end_page") / PAGES_PER_BLOCK))
            ),
        )
    )
    return checkpoint(
        with_page_block(pages)
        .join(visited_blocks, ["run_id", "block"])
        .filter(F.col("page") <= F.col("end_page"))
        .withColumn(
            "outcome",
            F.when(F.col("crashed") & is_page_kept(), "lost").otherwise(outcome),
        )
        .drop("block", "end_page", "crashed", "current_page")
    )


def is_page_kept() -> Column:
    """Return a predicate matching pages whose outcome is ``kept``."""
    return F.col("outcome") == "kept"


def filter_kept_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose orders are included in their run's result."""
    return pages.filter(is_page_kept())


def filter_dropped_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that were not kept, which make their run incomplete."""
    return pages.filter(~is_page_kept())


def group_by_run(pages: DataFrame) -> GroupedData:
    """Group visited pages by run, using the column names of ``fetch_runs``."""
    return pages.groupBy(
        "run_id", "account_id", F.col("run_date").alias("business_date"), "started_at"
    )


def join_to_pages(elements: DataFrame, pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Inner-join elements to ``pages``, adding page and run metadata and any ``extra_cols`` from the page.

    The join key identifies a single response, so long runs cause no skew and need no salting.
    """
    page_metadata = pages.select(
        *RESPONSE_KEY, "page", "account_id", "run_date", "started_at", *extra_cols
    )
    return lookup(elements, page_metadata, RESPONSE_KEY, "inner", salts=1)


def read_pages(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = RETRY_POLICY
) -> DataFrame:
    """Read the visited pages of every fetch run in ``data_dir``, without classifying their orders."""
    decoded = checkpoint(
        decode_responses(API_RESPONSES.read(spark, data_dir)).select(
            "run_id", "page", *_RESPONSE_COLUMNS
        )
    )
    return resolve_visited_pages(FETCH_RUNS.read(spark, data_dir), decoded, policy)


def read_fetch_result(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = TIMING_COLUMNS,
) -> FetchResult:
    """Read and parse every fetch run in ``data_dir``."""
    runs = FETCH_RUNS.read(spark, data_dir)
    responses = API_RESPONSES.read(spark, data_dir)
    return parse_fetch_runs(runs, responses, columns, rules=rules)


def read_fetched_orders(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = TIMING_COLUMNS,
) -> DataFrame:
    """Read the accepted orders on the kept pages of every fetch run in ``data_dir``."""
    return filter_accepted(
        read_fetch_result(spark, data_dir, rules, columns).kept_orders()
    )


def _resolve_page_outcomes(
    runs: DataFrame, decoded: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Determine each page's outcome, assuming its run reaches that page."""
    status = F.col("status_code")
    attempts = decoded.filter(
        (F.col("page") >= 1) & (F.col("attempt") <= policy.attempts)
    )
    is_final_response = ~status.eqNullSafe(HTTP_RATE_LIMITED) | F.lit(
        not policy.skip_throttled_pages
    )

    # A gap in the log can only begin at page 1 or right after a logged page, so add placeholder rows there.
    is_logged = F.col("is_logged")
    logged_and_next = attempts.withColumn(
        "is_logged", F.explode(F.lit([True, False]))
    ).select(
        "run_id",
        F.try_add("page", (~is_logged).cast("int")).alias("page"),
        is_logged,
        F.when(is_logged & is_final_response, F.struct(*_RESPONSE_COLUMNS)).alias(
            "answer"
        ),
    )
    first_pages = runs.select(
        "run_id", F.lit(1).alias("page"), F.lit(False).alias("is_logged")
    )
    pages = (
        logged_and_next.unionByName(first_pages, allowMissingColumns=True)
        .groupBy("run_id", "page")
        .agg(F.max(is_logged).alias("is_logged"), F.min("answer").alias("answer"))
        .select("run_id", "page", is_logged, "answer.*")
    )
    is_well_formed = (
        F.isnotnull("orders_seen")
        & F.isnotnull("current_page")
        & F.isnotnull("last_page")
    )
    outcome = (
        F.when(~is_logged, "unlogged")
        .when(F.col("attempt").isNull(), "skipped")
        .when(is_well_formed, "kept")
        .when(status.isNull() | (status == HTTP_OK), "crashed")
        .otherwise("failed")
    )
    return pages.withColumn("outcome", outcome).drop("is_logged")
