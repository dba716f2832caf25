"""Reshaping patient documents and history tables.

* ``flatten_structs`` expands nested objects into flat columns named by their
  path joined with '_', keeping lists whole.
* ``add_note_columns`` adds the Diagnosis and Summary values of final notes.
* ``build_base`` combines both into the base table, one row per document.
* ``conform_columns`` brings a frame to a fixed leading column list.
* ``append_rows`` unions by column name.

All of these are projections: they never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions.documents import note_values
from bedside.functions.fields import Fields, quoted

NOTE_COLUMNS = (("notesDiagnoses", "Diagnosis"), ("notesSummary", "Summary"))


def _sorted_attributes(attrs: Column, value_type: T.DataType) -> Column:
    """A map of lab attributes as a list of (name, value, unit), ascending by name."""
    entries = F.sort_array(F.map_entries(attrs))
    if isinstance(value_type, T.StructType):
        def entry(e: Column) -> Column:
            fields = [e["key"].alias("name")]
            fields += [e["value"][f.name].alias(f.name) for f in value_type.fields]
            return F.struct(*fields)
    else:
        def entry(e: Column) -> Column:
            return F.struct(e["key"].alias("name"), e["value"].alias("value"))
    return F.transform(entries, entry)


def _report_list(column: Column, dtype: T.ArrayType) -> Column:
    """Lab reports with their attribute map turned into a sorted entry list."""
    element = dtype.elementType
    if not isinstance(element, T.StructType) or "attributes" not in element.fieldNames():
        return column
    attrs_type = element["attributes"].dataType
    if not isinstance(attrs_type, T.MapType):
        return column

    def report(d: Column) -> Column:
        fields = []
        for f in element.fields:
            if f.name == "attributes":
                fields.append(_sorted_attributes(d["attributes"], attrs_type.valueType).alias("attributes"))
            else:
                fields.append(d[f.name].alias(f.name))
        return F.when(d.isNotNull(), F.struct(*fields))

    return F.transform(column, report)


def _leaves(prefix: str, column: Column, dtype: T.DataType) -> list[Column]:
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out += _leaves(f"{prefix}_{f.name}", column[f.name], f.dataType)
        return out
    if prefix == "documents" and isinstance(dtype, T.ArrayType):
        return [_report_list(column, dtype).alias(prefix)]
    return [column.alias(prefix)]


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each struct column, in place, by one column per leaf field.

    Names are the field path joined with '_' ('age_year',
    'orders_active_medications'); lists are leaves and stay whole. Each lab
    report's attribute map becomes a list of (name, value, unit) entries
    ascending by name, so the base table has a stable, exportable shape. A
    null struct gives null in each of its columns.
    """
    columns: list[Column] = []
    for f in df.schema.fields:
        columns += _leaves(f.name, quoted(f.name), f.dataType)
    return df.select(*columns)


def add_note_columns(df: DataFrame) -> DataFrame:
    """Add notesDiagnoses and notesSummary from notes.finalNotes (see ``note_values``)."""
    fields = Fields(df)
    notes = fields.get("notes.finalNotes")
    return df.withColumns({name: note_values(notes, key) for name, key in NOTE_COLUMNS})


def build_base(patients: DataFrame) -> DataFrame:
    """The base table: one flat row per patient document plus the two note columns."""
    return flatten_structs(add_note_columns(patients))


def is_flattened(df: DataFrame) -> bool:
    """Whether a frame is already a flat base table (no struct columns)."""
    return not any(isinstance(f.dataType, T.StructType) for f in df.schema.fields)


def conform_columns(
    df: DataFrame,
    leading: T.StructType,
    defaults: Mapping[str, object] | None = None,
    keep_others: bool = True,
) -> DataFrame:
    """Put ``leading`` columns first, in order, adding missing ones.

    A missing column is ``defaults[name]`` if given, else null, cast to its
    declared type. Present values are kept unchanged. With ``keep_others`` the
    remaining input columns follow in input order; otherwise they are dropped.
    """
    defaults = defaults or {}
    present = set(df.columns)
    columns = []
    for f in leading.fields:
        if f.name in present:
            columns.append(quoted(f.name))
        else:
            columns.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    if keep_others:
        names = set(leading.fieldNames())
        columns += [quoted(c) for c in df.columns if c not in names]
    return df.select(*columns)


def select_padded(df: DataFrame, names: Sequence[str], types: Mapping[str, str]) -> DataFrame:
    """Select ``names`` in order; a name the frame lacks becomes a typed null column."""
    present = set(df.columns)
    return df.select(*[
        quoted(n) if n in present else F.lit(None).cast(types.get(n, "string")).alias(n)
        for n in names
    ])


def append_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by column name; a column only one side has is null on the other side's rows."""
    return first.unionByName(second, allowMissingColumns=True)
