"""Searchable text lists and case-insensitive keyword matching.

A keyword rule searches a set of document fields. Each field is first turned
into a list of texts (the "text view"): a plain string is one element, a list
keeps its non-null elements (non-string elements as compact JSON text), and a
missing field, null or object-valued field gives an empty list. A keyword then
matches an element when it occurs in it, ignoring case, as a plain substring.
Matches never span two elements, so lists are never joined into one string.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions import variant_sql as S
from bedside.functions import variants as V
from bedside.functions.fields import Field

def empty_texts() -> Column:
    """An empty list of texts."""
    return F.array().cast("array<string>")


def text_list(field: Field | None) -> Column:
    """The text view of one field: never null, no null elements."""
    if field is None:
        return empty_texts()
    c, dtype = field.column, field.dtype
    if isinstance(dtype, T.StringType):
        return F.when(c.isNotNull(), F.array(c)).otherwise(empty_texts())
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        if isinstance(element, T.StringType):
            texts = c
        elif isinstance(element, T.VariantType):
            texts = F.transform(c, V.element_text)
        else:
            texts = F.transform(c, lambda e: F.to_json(e) if _is_complex(element) else e.cast("string"))
        return F.coalesce(F.filter(texts, lambda t: t.isNotNull()), empty_texts())
    if isinstance(dtype, T.VariantType):
        return F.expr(S.text_list(field.sql))
    if isinstance(dtype, T.StructType) or isinstance(dtype, T.MapType):
        return empty_texts()
    return F.when(c.isNotNull(), F.array(c.cast("string"))).otherwise(empty_texts())


def _is_complex(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))


def concat_texts(lists: Iterable[Column]) -> Column:
    """Several text views as one list; each input is already non-null."""
    lists = list(lists)
    if not lists:
        return empty_texts()
    if len(lists) == 1:
        return lists[0]
    return F.concat(*lists)


def usable_keywords(keywords: Iterable[str]) -> tuple[str, ...]:
    """Keywords lower-cased, with empty ones dropped (an empty keyword never matches)."""
    return tuple(k.lower() for k in keywords if k)


def contains_keyword(texts: Column, keyword: str) -> Column:
    """True when one element of a text view contains the keyword, ignoring case."""
    kw = usable_keywords([keyword])
    if not kw:
        return F.lit(False)
    return F.coalesce(F.exists(texts, lambda t: F.lower(t).contains(kw[0])), F.lit(False))


def contains_any(texts: Column, keywords: Sequence[str]) -> Column:
    """True when some element contains some keyword, ignoring case. Never null."""
    kws = usable_keywords(keywords)
    if not kws:
        return F.lit(False)

    def hit(lowered: Column) -> Column:
        test = lowered.contains(kws[0])
        for k in kws[1:]:
            test = test | lowered.contains(k)
        return test

    return F.coalesce(F.exists(F.transform(texts, F.lower), hit), F.lit(False))


def matching_keywords(lowered: Column, keywords: Sequence[str]) -> Column:
    """The keywords, spelled as given, that occur in some lower-cased text; in rule order."""

    def contains(keyword: str):
        return lambda t: t.contains(keyword.lower())

    hits = [F.when(F.exists(lowered, contains(k)), F.lit(k)) for k in keywords if k]
    if not hits:
        return empty_texts()
    return F.coalesce(F.array_compact(F.array(*hits)), empty_texts())
