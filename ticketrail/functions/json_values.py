"""Strictly typed access to JSON stored in ``VARIANT`` columns.

A variant distinguishes a missing key (SQL null) from a JSON null, and the number 4 from the string "4".
``from_json`` loses both distinctions, and order validation depends on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON values treated as missing data, as serialized by ``to_json``.
_BLANK_VALUES = ("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")


def get_field(value: Column, path: str) -> Column:
    """Return the variant at a JSON path such as ``$.branch.reference``, or SQL null if the key is missing."""
    return F.try_variant_get(value, path, "variant")


def is_object(value: Column, path: str = "$") -> Column:
    """Return true for a JSON object and false for anything else."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def is_non_object(value: Column, path: str) -> Column:
    """Return true if the key exists but holds JSON null or any other non-object value."""
    return get_field(value, path).isNotNull() & ~is_object(value, path)


def is_blank(value: Column, path: str) -> Column:
    """Return true for a missing key, null, zero, false, or an empty string, array or object."""
    return F.coalesce(
        F.to_json(get_field(value, path)).isin(*_BLANK_VALUES), F.lit(True)
    )


def type_name(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number', or SQL null for a missing value."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.isNotNull(), "number")
    )


def stringify(value: Column, path: str = "$") -> Column:
    """Cast any value to a string, for parsers that already enforce a strict format."""
    return F.try_variant_get(value, path, "string")


def as_text(value: Column, path: str = "$") -> Column:
    """Return a decoded JSON string, or null for other types."""
    return F.when(_variant_schema(value, path) == "STRING", stringify(value, path))


def as_integer(value: Column, path: str = "$") -> Column:
    """Return a JSON number as a long if it fits and has no fraction or exponent, otherwise null."""
    return F.when(
        _variant_schema(value, path) == "BIGINT", F.try_variant_get(value, path, "long")
    )


def as_number(value: Column, path: str = "$") -> Column:
    """Return a JSON number as a double, or null for other types, even strings and booleans Spark would cast."""
    return F.when(
        ~_variant_schema(value, path).isin("STRING", "BOOLEAN"),
        F.try_variant_get(value, path, "double"),
    )


def _variant_schema(value: Column, path: str) -> Column:
    return F.schema_of_variant(get_field(value, path))
