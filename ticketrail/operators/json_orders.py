"""Validate and flatten JSON orders from the API and the legacy file export, and derive their timings.

JSON is validated more strictly than the typed export, because it preserves the raw payload. The first
failed check in this list determines an order's ``reject_reason``:

1. ``bad_structure``: the order is not an object.
2. ``missing_key`` if ``branch`` is absent, ``bad_structure`` if it is anything but an object.
3. ``missing_key``: the branch's code or name, or the order's number, price or date, is absent.
4. ``bad_structure``: ``meta`` or the vendor's object inside it is present but not an object.
5. ``bad_timestamp``: a kitchen timestamp is neither a parseable string nor blank.

A required key with a null or wrongly typed value passes validation; its column is null.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions import times
from ticketrail.functions.json_values import (
    as_integer,
    as_number,
    as_text,
    is_blank,
    is_non_object,
    is_object,
    get_field,
    stringify,
)
from ticketrail.operators.balance import ensure_min_parallelism
from ticketrail.operators.parsing import with_columns_once, with_parsed_json
from ticketrail.operators.timings import with_timing
from ticketrail.rules import DEFAULT_RULES, Rules

# JSON paths of the required order fields, keyed by output column.
_REQUIRED_KEYS = {
    "order_ref": "$.reference",
    "branch_id": "$.branch.reference",
    "branch_name": "$.branch.name_localized",
    "exc_vat_price": "$.subtotal_price",
    "business_date": "$.business_date",
}
ACCEPTED_OUTCOMES = ("valid", "invalid")


def classify_json_orders(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the variant column ``order`` with its timing columns and ``reject_reason``.

    Rejected orders keep their JSON in ``order_json`` so they can be quarantined.
    """
    order = F.col("order")
    vendor_path = f"$.meta.{rules.vendor_key}"
    df = with_columns_once(
        df,
        **{name: get_field(order, path) for name, path in _REQUIRED_KEYS.items()},
        received_text=stringify(order, f"{vendor_path}.kitchen_received_at"),
        done_text=stringify(order, f"{vendor_path}.kitchen_done_at"),
    )
    df = with_columns_once(
        df,
        received_s=times.parse_seconds("received_text"),
        done_s=times.parse_seconds("done_text"),
    )
    df = with_columns_once(
        df, reject_reason=_first_reject_reason(order, vendor_path)
    ).withColumns(
        {
            "order_ref": as_integer(F.col("order_ref")),
            "branch_id": as_text(F.col("branch_id")),
            "branch_name": as_text(F.col("branch_name")),
            "exc_vat_price": as_number(F.col("exc_vat_price")),
            "business_date": stringify(F.col("business_date")),
            "order_json": F.when(F.col("reject_reason").isNotNull(), F.to_json(order)),
        }
    )
    df = df.withColumn("business_date", times.parse_date(F.col("business_date")))
    return with_timing(df, rules).drop("order", "received_text", "done_text")


def classify_json_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse every non-blank ``line_text`` and add its timing columns and ``outcome``.

    The outcome is the first that applies: ``corrupt`` (the line is not exactly one JSON object),
    ``other_status``, a reject reason, ``invalid`` or ``valid``.
    """
    order = F.col("order")
    parsed = with_parsed_json(
        ensure_min_parallelism(lines.filter(F.trim("line_text") != "")),
        "order",
        F.col("line_text"),
    )
    matches_status = as_number(order, "$.status").eqNullSafe(rules.status)
    skip_reason = F.when(~is_object(order), "corrupt").when(
        ~matches_status, "other_status"
    )
    orders = classify_json_orders(with_columns_once(parsed, outcome=skip_reason), rules)
    validity = F.when(F.col("period_minutes").isNull(), "invalid").otherwise("valid")
    return orders.withColumn(
        "outcome", F.coalesce("outcome", "reject_reason", validity)
    )


def _first_reject_reason(order: Column, vendor_path: str) -> Column:
    """Return the first reject reason, or null. Checks are nested so a typical valid order needs only null checks."""
    has_missing_key = reduce(or_, map(F.isnull, _REQUIRED_KEYS))
    has_invalid_parent = ~is_object(order) | is_non_object(order, "$.branch")
    key_error = F.when(has_invalid_parent, "bad_structure").otherwise("missing_key")

    is_received_null = F.col("received_s").isNull()
    is_done_null = F.col("done_s").isNull()
    timestamp_error = (
        F.when(
            is_non_object(order, "$.meta") | is_non_object(order, vendor_path),
            "bad_structure",
        )
        .when(
            is_received_null & ~is_blank(order, f"{vendor_path}.kitchen_received_at"),
            "bad_timestamp",
        )
        .when(
            is_done_null & ~is_blank(order, f"{vendor_path}.kitchen_done_at"),
            "bad_timestamp",
        )
    )
    return F.when(has_missing_key, key_error).when(
        is_received_null | is_done_null, timestamp_error
    )
