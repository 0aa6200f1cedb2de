"""Helpers that evaluate expensive parsing expressions exactly once per row."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that downstream filters reuse instead of recomputing.

    Catalyst inlines a projected expression into each filter that references it, which repeats a timestamp
    parse up to eight times. A generator prevents this inlining, while filters on other columns are still
    pushed down to the scan.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str = "variant"
) -> DataFrame:
    """Add a column with ``text`` parsed as ``schema``, or null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    that ends with a sentinel. The sentinel is randomly generated on each call, so the input cannot spoof it.
    """
    sentinel = secrets.token_hex(12)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))
    is_single_value = F.try_variant_get("_wrapped", "$[1]", "string") == sentinel
    value = F.when(is_single_value, F.try_variant_get("_wrapped", "$[0]", schema))
    return with_columns_once(
        df.withColumn("_wrapped", wrapped), **{output_col: value}
    ).drop("_wrapped")
