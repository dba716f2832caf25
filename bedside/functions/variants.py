"""Helpers for VARIANT values from exported JSON documents.

Exported documents do not fix the shape of many fields: a list may be a plain
string, an object may be a list, a date may be ISO text or epoch milliseconds.
These helpers read such values with ``try_variant_get`` and
``schema_of_variant`` so one expression handles every shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedside.functions.variant_sql import FULL_DATE


def is_null(v: Column) -> Column:
    """True for SQL null and for JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """Whether the value is a JSON object; reads no member, so it is cheap on large objects."""
    return F.try_variant_get(v, "$", "struct<_shape_probe:int>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_string(v: Column) -> Column:
    """Whether the value is JSON text (not a number or boolean that would also cast to text)."""
    scalar = ~is_object(v) & ~is_array(v)
    return F.coalesce(scalar & F.to_json(v).startswith('"'), F.lit(False))


def as_list(v: Column) -> Column:
    """Elements of a JSON array, or null when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_map(v: Column) -> Column:
    """Members of a JSON object by key, or null when the value is not an object."""
    return F.when(is_object(v), F.try_variant_get(v, "$", "map<string,variant>"))


def member(v: Column, key: str) -> Column:
    """One member of a JSON object, or null."""
    return F.try_variant_get(v, "$['" + key.replace("'", "\\'") + "']", "variant")


def scalar_text(v: Column) -> Column:
    """Text of a string, number or boolean value; null for objects, lists and null."""
    scalar = ~is_null(v) & ~is_object(v) & as_list(v).isNull()
    return F.when(scalar, F.try_variant_get(v, "$", "string"))


def element_text(v: Column) -> Column:
    """A list element as searchable text: strings as given, other values as compact JSON."""
    return F.when(is_null(v), F.lit(None)).when(
        is_string(v), F.try_variant_get(v, "$", "string")
    ).otherwise(F.to_json(v))


def truthy(v: Column) -> Column:
    """Whether a JSON value would count as present: non-empty text, list or object,
    a non-zero number, or true. Never null."""
    text = F.to_json(v)
    return F.coalesce(
        F.when(is_null(v), F.lit(False))
        .when(is_object(v), text != "{}")
        .when(is_array(v), text != "[]")
        .when(is_string(v), F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(text.isin("true", "false"), text == "true")
        .otherwise(F.try_variant_get(v, "$", "double") != 0),
        F.lit(False),
    )


def timestamp(v: Column) -> Column:
    """A date from exported JSON as a timestamp.

    Accepts {'$date': ISO text}, {'$date': epoch milliseconds},
    {'$date': {'$numberLong': '...'}} and plain ISO text; text without a zone
    is read in the session zone (UTC). Anything else gives null.
    """
    date = member(v, "$date")
    number = ~is_null(date) & ~is_string(date) & ~F.to_json(date).isin("true", "false")
    millis = F.coalesce(
        F.when(number, F.try_variant_get(date, "$", "bigint")),
        F.try_variant_get(member(date, "$numberLong"), "$", "bigint"),
    )
    text = F.coalesce(
        F.when(is_string(date), F.try_variant_get(date, "$", "string")),
        F.when(is_string(v), F.try_variant_get(v, "$", "string")),
    )
    return F.coalesce(F.timestamp_millis(millis), F.try_to_timestamp(F.when(text.rlike(FULL_DATE), text)))
