"""Typed access to open JSON documents through Spark's variant type.

A document is parsed once with ``try_parse_json``; fields are then read with
``try_variant_get`` and their JSON type checked with ``schema_of_variant`` so
that strings are never silently converted to numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """Variant of a JSON text, null when it is not valid JSON."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def is_object(doc: Column) -> Column:
    """True when a parsed variant is a JSON object (false for null input)."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(doc: Column, key: str) -> Column:
    """Top-level value of ``key`` as a variant (null when absent)."""
    return F.try_variant_get(doc, _path(key), "variant")


def field_type(doc: Column, key: str) -> Column:
    """JSON type of a top-level value: BIGINT, DECIMAL(..), DOUBLE, STRING, VOID, ..."""
    return F.schema_of_variant(field(doc, key))


def number_field(doc: Column, key: str) -> Column:
    """Top-level JSON number as double; absent, null, string or other types give null."""
    t = field_type(doc, key)
    is_number = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(doc, _path(key), "double"))


def integer_field(doc: Column, key: str) -> Column:
    """Top-level JSON integer as bigint; decimals such as 4.0 and strings give null."""
    return F.when(field_type(doc, key) == "BIGINT", F.try_variant_get(doc, _path(key), "bigint"))


def string_field(doc: Column, key: str) -> Column:
    """Top-level JSON string; any other type gives null."""
    return F.when(field_type(doc, key) == "STRING", F.try_variant_get(doc, _path(key), "string"))
