"""Rendering document values as plain text at any depth.

Identifiers become strings and timestamps become ISO 8601 text (UTC, without
an offset; the fraction is six digits and omitted when zero), inside structs,
lists and maps alike. The result has only text, numbers and booleans at the
leaves, ready for systems that cannot hold timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions.fields import quoted


def iso_text(ts: Column) -> Column:
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == "000000", whole).otherwise(F.concat(whole, F.lit("."), fraction))


def serialize_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_text(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.StructType):
        if not _needs_change(dtype):
            return c
        fields = [serialize_value(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        if not _needs_change(dtype):
            return c
        return F.transform(c, lambda e: serialize_value(e, dtype.elementType))
    if isinstance(dtype, T.MapType):
        if not _needs_change(dtype.valueType):
            return c
        return F.transform_values(c, lambda _, v: serialize_value(v, dtype.valueType))
    return c


def _needs_change(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType, T.BinaryType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_needs_change(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _needs_change(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _needs_change(dtype.valueType)
    return False


def serialize_columns(df: DataFrame) -> DataFrame:
    """Every column with timestamps rendered as ISO text at any depth."""
    return df.select(*[serialize_value(quoted(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
