"""Find a document field in either a nested or a flattened frame.

Rules name fields by their document path ('orders.active.medications'). A raw
patient frame holds them inside structs; a flattened base table holds them as
'orders_active_medications'; an export frame holds them inside VARIANT columns.
``Fields`` resolves a path against a frame's schema at plan time and returns
the column together with its data type, so callers can pick the right view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions import variant_sql as S


def quoted(name: str) -> Column:
    """Column by exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class Field:
    column: Column
    dtype: T.DataType
    sql: str    # the same value as SQL expression text


class Fields:
    """Resolve document paths against one frame's schema."""

    def __init__(self, df: DataFrame):
        self._schema = {f.name: f.dataType for f in df.schema.fields}

    def get(self, path: str) -> Field | None:
        flat = path.replace(".", "_")
        if flat in self._schema:
            return Field(quoted(flat), self._schema[flat], S.column(flat))
        if path in self._schema:
            return Field(quoted(path), self._schema[path], S.column(path))
        parts = path.split(".")
        head = parts[0]
        if head not in self._schema:
            return None
        column, dtype, sql = quoted(head), self._schema[head], S.column(head)
        for i, part in enumerate(parts[1:], start=1):
            if isinstance(dtype, T.VariantType):
                sql = S.path(sql, parts[i:])
                return Field(F.expr(sql), T.VariantType(), sql)
            if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
                return None
            column, dtype, sql = column.getField(part), dtype[part].dataType, f"{sql}.{S.column(part)}"
        return Field(column, dtype, sql)
