"""SQL text of the VARIANT views, built once per field.

The views in ``variants`` compose many small column functions; for the
many fields of an export document, building them call by call through the
Python API dominates planning time. These builders return the same logic as
SQL expression text, which Spark parses in one step. Arguments are SQL
expressions (a quoted column name or another builder's output).
"""

from __future__ import annotations

import itertools

# Dates are texts that start with a full date. A time alone would be read as that time today.
FULL_DATE = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

_names = itertools.count()


def literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _var() -> str:
    return f"v{next(_names)}"


def member(v: str, key: str) -> str:
    return f"try_variant_get({v}, {literal('$[' + repr_key(key) + ']')}, 'variant')"


def repr_key(key: str) -> str:
    return "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"


def path(v: str, keys: list[str]) -> str:
    return f"try_variant_get({v}, {literal('$' + ''.join('[' + repr_key(k) + ']' for k in keys))}, 'variant')"


def is_null(v: str) -> str:
    return f"({v} IS NULL OR is_variant_null({v}))"


def is_object(v: str) -> str:
    return f"(try_variant_get({v}, '$', 'struct<_shape_probe:int>') IS NOT NULL)"


def as_list(v: str) -> str:
    return f"try_variant_get({v}, '$', 'array<variant>')"


def is_array(v: str) -> str:
    return f"({as_list(v)} IS NOT NULL)"


def is_string(v: str) -> str:
    return f"coalesce(NOT {is_object(v)} AND NOT {is_array(v)} AND startswith(to_json({v}), '\"'), false)"


def string(v: str) -> str:
    return f"try_variant_get({v}, '$', 'string')"


def element_text(v: str) -> str:
    """Strings as given, other non-null values as compact JSON text, null as null."""
    return f"CASE WHEN {is_null(v)} THEN NULL WHEN {is_string(v)} THEN {string(v)} ELSE to_json({v}) END"


def scalar_text(v: str) -> str:
    """Text of a string, number or boolean; null for objects, lists and null."""
    return f"CASE WHEN {is_null(v)} OR {is_object(v)} OR {is_array(v)} THEN NULL ELSE {string(v)} END"


EMPTY_TEXTS = "CAST(array() AS array<string>)"
EMPTY_VARIANTS = "CAST(array() AS array<variant>)"


def text_list(v: str) -> str:
    """A field as searchable texts: a string is one element; list elements as ``element_text``;
    objects and null give an empty list."""
    x, t = _var(), _var()
    return (f"coalesce(CASE WHEN {is_array(v)} THEN filter(transform({as_list(v)}, {x} -> {element_text(x)}), "
            f"{t} -> {t} IS NOT NULL) WHEN {is_null(v)} OR {is_object(v)} THEN {EMPTY_TEXTS} "
            f"ELSE array({element_text(v)}) END, {EMPTY_TEXTS})")


def objects_or_list(v: str) -> str:
    return f"CASE WHEN {is_array(v)} THEN {as_list(v)} WHEN {is_object(v)} THEN array({v}) END"


def plucked_texts(v: str, key: str) -> str:
    """The ``key`` value of each element of a list of objects; list values are spliced in."""
    e, x, t = _var(), _var(), _var()
    value = member(e, key)
    per_element = (f"CASE WHEN {is_array(value)} THEN transform({as_list(value)}, {x} -> {element_text(x)}) "
                   f"ELSE array({element_text(value)}) END")
    return (f"coalesce(filter(flatten(transform(coalesce({as_list(v)}, {EMPTY_VARIANTS}), {e} -> {per_element})), "
            f"{t} -> {t} IS NOT NULL), {EMPTY_TEXTS})")


def note_values(notes: str, display_name: str) -> str:
    """Values of components named ``display_name`` in the first content element of each note."""
    n, c = _var(), _var()
    content = member(n, "content")
    first = f"CASE WHEN {is_array(content)} THEN get({as_list(content)}, 0) WHEN {is_object(content)} THEN {content} END"
    components = f"coalesce({objects_or_list(member(first, 'components'))}, {EMPTY_VARIANTS})"
    name = member(c, "displayName")
    wanted = (f"filter({components}, {c} -> {is_object(c)} AND {is_string(name)} "
              f"AND {string(name)} = {literal(display_name)} AND NOT {is_null(member(c, 'value'))})")
    c2 = _var()
    per_note = f"transform({wanted}, {c2} -> {element_text(member(c2, 'value'))})"
    return f"coalesce(flatten(transform(coalesce({as_list(notes)}, {EMPTY_VARIANTS}), {n} -> {per_note})), {EMPTY_TEXTS})"


def timestamp(v: str) -> str:
    """Dates from extended JSON: {'$date': ISO text | epoch ms | {'$numberLong': ...}} or ISO text."""
    date = member(v, "$date")
    number = f"(NOT {is_null(date)} AND NOT {is_string(date)} AND NOT to_json({date}) IN ('true', 'false'))"
    millis = (f"coalesce(CASE WHEN {number} THEN try_variant_get({date}, '$', 'bigint') END, "
              f"try_variant_get({member(date, '$numberLong')}, '$', 'bigint'))")
    text = (f"coalesce(CASE WHEN {is_string(date)} THEN {string(date)} END, "
            f"CASE WHEN {is_string(v)} THEN {string(v)} END)")
    dated = f"regexp_extract({text}, {literal(FULL_DATE + '.*')}, 0)"
    return f"coalesce(timestamp_millis({millis}), try_to_timestamp(nullif({dated}, '')))"


def latest_report_position(documents: str, label_test: str) -> str:
    """Position of the latest report whose label (SQL over ``{label}``) passes ``label_test``."""
    d, i, r, q = _var(), _var(), _var(), _var()
    label = f"CASE WHEN {is_string(member(d, 'label'))} THEN {string(member(d, 'label'))} END"
    keyed = (f"transform({as_list(documents)}, ({d}, {i}) -> named_struct("
             f"'hit', coalesce({label_test.format(label=label)}, false), "
             f"'at', {timestamp(member(d, 'reportedAt'))}, 'neg_pos', -{i}))")
    ranked = (f"transform(filter({keyed}, {r} -> {r}.hit), {q} -> named_struct('dated', {q}.at IS NOT NULL, "
              f"'at', coalesce({q}.at, CAST(0 AS timestamp)), 'neg_pos', {q}.neg_pos))")
    return f"CAST(-array_max({ranked}).neg_pos AS int)"
