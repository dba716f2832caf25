"""Views over the nested parts of a patient document: notes, orders and lab reports.

Each builder takes a resolved ``Field`` and picks its expression from the
field's type, so the same rule runs on raw documents, on the flattened base
table and on VARIANT-typed export documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions import variant_sql as S
from bedside.functions import variants as V
from bedside.functions.fields import Field, Fields
from bedside.functions.text import empty_texts

# Order kinds a rule searches, each with the field holding its text, in search order.
ORDER_TEXT_FIELDS = (
    ("medications", "name"), ("labs", "investigation"), ("diets", "name"),
    ("procedures", "name"), ("bloods", "title"), ("vents", "name"),
)
ORDER_STATES = ("active", "pending", "completed")


# ---------------------------------------------------------------- notes

def note_values(final_notes: Field | None, display_name: str) -> Column:
    """Values of the note components whose displayName equals ``display_name`` exactly.

    Only the first element of each note's content is read; notes with empty
    content are skipped. Note order, component order and repeats are kept;
    null values are dropped. Never null.
    """
    if final_notes is None:
        return empty_texts()
    notes = final_notes.column
    if isinstance(final_notes.dtype, T.VariantType):
        return F.expr(S.note_values(final_notes.sql, display_name))

    def typed_note(n: Column) -> Column:
        components = F.coalesce(F.get(n["content"], 0)["components"],
                                F.array().cast("array<struct<displayName:string,value:string>>"))
        wanted = F.filter(components, lambda c: (c["displayName"] == display_name) & c["value"].isNotNull())
        return F.transform(wanted, lambda c: c["value"])

    return F.coalesce(F.flatten(F.transform(notes, typed_note)), empty_texts())


# ---------------------------------------------------------------- orders

def plucked_texts(orders_of_kind: Field | None, key: str) -> Column:
    """The ``key`` value of every element of an order list, as text.

    A value that is itself a list contributes each of its elements. Null or
    empty lists add nothing. Never null.
    """
    if orders_of_kind is None:
        return empty_texts()
    c, dtype = orders_of_kind.column, orders_of_kind.dtype
    if isinstance(dtype, T.VariantType):
        return F.expr(S.plucked_texts(orders_of_kind.sql, key))
    if not isinstance(dtype, T.ArrayType) or not isinstance(dtype.elementType, T.StructType):
        return empty_texts()
    if key not in dtype.elementType.fieldNames():
        return empty_texts()
    value_type = dtype.elementType[key].dataType
    if isinstance(value_type, T.ArrayType):
        values = F.flatten(F.transform(c, lambda e: F.coalesce(e[key], F.array().cast(value_type))))
    else:
        values = F.transform(c, lambda e: e[key])
    return F.coalesce(F.filter(values.cast("array<string>"), lambda t: t.isNotNull()), empty_texts())


def order_texts(fields: Fields) -> Column:
    """Every order text the order rule searches, state by state, kind by kind."""
    parts = [
        plucked_texts(fields.get(f"orders.{state}.{kind}"), key)
        for state in ORDER_STATES
        for kind, key in ORDER_TEXT_FIELDS
    ]
    return F.concat(*parts)


# ---------------------------------------------------------------- lab reports

def _report_parts(documents: Field) -> tuple[Column, callable, callable]:
    """The document list and accessors for one report's label and time."""
    if isinstance(documents.dtype, T.VariantType):
        reports = V.as_list(documents.column)

        def label(d: Column) -> Column:
            return F.when(V.is_string(V.member(d, "label")), F.try_variant_get(d, "$.label", "string"))

        def reported_at(d: Column) -> Column:
            return V.timestamp(V.member(d, "reportedAt"))
        return reports, label, reported_at
    return documents.column, (lambda d: d["label"]), (lambda d: d["reportedAt"])


def latest_report_position(documents: Field | None, label_matches) -> Column:
    """0-based position of the latest report whose label satisfies ``label_matches``.

    Latest means greatest reportedAt; a missing or unparseable time ranks
    below any time, and ties go to the earlier element. Null when no report
    matches. ``label_matches`` maps the label column to a boolean column.
    Each report's label and time are read once, then ranked.
    """
    if documents is None:
        return F.lit(None).cast("int")
    if isinstance(documents.dtype, T.VariantType):
        return F.expr(S.latest_report_position(documents.sql, label_matches.sql))
    reports, label, reported_at = _report_parts(documents)
    keyed = F.transform(reports, lambda d, i: F.struct(
        F.coalesce(label_matches(label(d)), F.lit(False)).alias("hit"),
        reported_at(d).alias("at"), (-i).alias("neg_pos")))
    ranked = F.transform(F.filter(keyed, lambda r: r["hit"]), lambda r: F.struct(
        r["at"].isNotNull().alias("dated"),
        F.coalesce(r["at"], F.lit(0).cast("timestamp")).alias("at"),
        r["neg_pos"].alias("neg_pos")))
    return (-F.array_max(ranked)["neg_pos"]).cast("int")


def report_at(documents: Field, position: Column) -> Column:
    """The report at a position (null position gives null)."""
    reports, _, _ = _report_parts(documents)
    return F.get(reports, position)


def report_time(documents: Field, report: Column) -> Column:
    _, _, reported_at = _report_parts(documents)
    return reported_at(report)


def attribute(documents: Field, report: Column, name: str) -> Column:
    """One named attribute of a report (exact, case-sensitive name).

    Typed documents give the attribute's struct (with ``value`` and ``unit``);
    export documents give the raw JSON value.
    """
    if isinstance(documents.dtype, T.VariantType):
        return F.try_element_at(V.as_map(V.member(report, "attributes")), F.lit(name))
    attrs_type = documents.dtype.elementType["attributes"].dataType
    attrs = report["attributes"]
    if isinstance(attrs_type, T.MapType):
        return F.try_element_at(attrs, F.lit(name))
    # Flattened base tables hold attributes as a list of (name, value, unit).
    return F.get(F.filter(attrs, lambda a: a["name"] == name), 0)


def attribute_text(documents: Field, report: Column, name: str) -> Column:
    """The ``value`` text of a named attribute; null unless the attribute is an object."""
    attr = attribute(documents, report, name)
    if isinstance(documents.dtype, T.VariantType):
        return F.when(V.is_object(attr), V.scalar_text(V.member(attr, "value")))
    return attr["value"]


def attribute_recorded(documents: Field, report: Column, name: str) -> Column:
    """Whether a report records a named attribute at all. Never null.

    For typed documents the attribute counts when its value is non-null,
    whatever it says; for export documents when the JSON value is present
    (non-empty object or text, non-zero number, or true).
    """
    attr = attribute(documents, report, name)
    if isinstance(documents.dtype, T.VariantType):
        return F.coalesce(V.truthy(attr), F.lit(False))
    return F.coalesce(attr["value"].isNotNull(), F.lit(False))


class LabelTest:
    """A predicate on a report's label, as a column function and as SQL text over ``{label}``."""

    def __init__(self, build, sql: str):
        self._build, self.sql = build, sql

    def __call__(self, label: Column) -> Column:
        return self._build(label)


def exact_label(label: str) -> LabelTest:
    """Label predicate: equal as exact text."""
    return LabelTest(lambda c: c == F.lit(label), "{label} = " + S.literal(label).replace("{", "{{").replace("}", "}}"))


def lower_label(label: str) -> LabelTest:
    """Label predicate: equal after lower-casing the report's label (no trimming)."""
    return LabelTest(lambda c: F.lower(c) == F.lit(label),
                     "lower({label}) = " + S.literal(label).replace("{", "{{").replace("}", "}}"))

