"""Show how quality filters overlap, in every order that they could be applied.

For each part of the corpus, each filter has a posting list: the sorted numbers of the
documents that fail it, cut into ranges of documents so that no list grows with the corpus.
What a filter removes after others is its list without the union of theirs. Merges of the lists
gallop: they look ahead in doubling steps and copy whole runs at once. Sizes are summed over
the ranges, and every order of the filters is read off from the same sums.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from bedside.llm.tables import map_texts, ship_package, stored

#: Documents in a range are numbered with so many bits.
RANGE_BITS = 12

_CAPITALS = bytes(range(0x41, 0x5B))
#: Bytes that go on with a character of UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def measure_texts(documents: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add what filters ask of whole texts.

    ``n_words`` and ``n_distinct_words`` (between ASCII white space, case-sensitive), ``n_capitals``
    (A-Z), ``n_code_points``, ``n_symbols`` (any of ``#$%&*|``) and ``text_sha256``. Null texts count as empty.
    """

    def measure(texts: Sequence[bytes | None]) -> list[tuple]:
        rows = []
        for text in texts:
            text = text or b""
            words = text.split()
            without = [len(text) - len(text.translate(None, chars)) for chars in (_CAPITALS, _CONTINUED, _SYMBOLS)]
            rows.append((len(words), len(set(words)), without[0], len(text) - without[1], without[2], hashlib.sha256(text).digest()))
        return list(zip(*rows, strict=True)) if rows else [()] * 6

    schema = "n_words long, n_distinct_words long, n_capitals long, n_code_points long, n_symbols long, text_sha256 binary"
    return map_texts(documents, schema, measure, keep)


def mark_copies(measured: DataFrame) -> DataFrame:
    """Add ``is_copy``: whether a row with a smaller ``doc_id`` has the same text.

    A null id is the largest. Rows that share both id and text aren't copies of each other.
    """
    firsts = measured.groupBy(F.col("text_sha256").alias("_sha256")).agg(F.min("doc_id").alias("_first"))
    # By text and id, so that a text with many copies is no hot spot.
    same = (F.col("text_sha256") == F.col("_sha256")) & F.col("doc_id").eqNullSafe(F.col("_first"))
    return measured.join(firsts, same, "left").withColumn("is_copy", F.col("_sha256").isNull()).drop("_sha256", "_first")


def _seek(ids: Sequence[int], target: int, start: int) -> int:
    """The first place from ``start`` on with an id of ``target`` or above."""
    step = 1
    while start + step < len(ids) and ids[start + step] < target:
        start += step
        step *= 2
    return bisect_left(ids, target, start, min(start + step, len(ids)))


def union(lists: Sequence[Sequence[int]]) -> list[int]:
    """All ids of sorted lists, once each and sorted."""
    merged: list[int] = []
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapify(heads)
    while len(heads) > 1:
        _, k, start = heappop(heads)
        ids, following = lists[k], heads[0][0]
        end = _seek(ids, following, start)
        merged += ids[start:end]
        if end < len(ids) and ids[end] == following:
            end += 1
        if end < len(ids):
            heappush(heads, (ids[end], k, end))
    return merged + [i for _, k, start in heads for i in lists[k][start:]]


def difference(ids: Sequence[int], others: Sequence[int]) -> list[int]:
    """The ids of one sorted list that another one lacks."""
    kept: list[int] = []
    start = place = 0
    while start < len(ids) and place < len(others):
        end = _seek(ids, others[place], start)
        kept += ids[start:end]
        start = end + (end < len(ids) and ids[end] == others[place])
        if start < len(ids):
            place = _seek(others, ids[start], place)
    return kept + ids[start:]


def removed_counts(lists: Sequence[Sequence[int]]) -> np.ndarray:
    """How many ids each list has beyond the union of others.

    The result has a row for each list and a column for each set of other lists, as a number
    with a bit for each list in it.
    """
    counts = np.zeros((len(lists), 2 ** len(lists)), dtype=np.int64)
    for before in range(2 ** len(lists)):
        gone = union([ids for k, ids in enumerate(lists) if before >> k & 1])
        for k, ids in enumerate(lists):
            if not before >> k & 1:
                counts[k, before] = len(difference(ids, gone))
    return counts


def posting_lists(documents: DataFrame, filters: Mapping[str, Column], part: Column, marks: Mapping[str, Column]) -> DataFrame:
    """For each part and range of documents: ``n`` documents, and ``lists`` of those that fail each filter.

    The lists of all documents come first, in the order of ``filters``, then for each of ``marks``
    those of the documents that it holds for.
    """
    conditions = [F.coalesce(c, F.lit(False)) for c in (*filters.values(), *marks.values())]
    flags = documents.select(part.alias("part"), F.array(*conditions).alias("flags"), F.monotonically_increasing_id().alias("id"))
    flags = stored(flags, "filter-flags")
    fails = [F.col("flags")[k] for k in range(len(filters))]
    counted = [F.lit(True), *[F.col("flags")[len(filters) + k] for k in range(len(marks))]]
    lists = [F.sort_array(F.collect_list(F.when(fail & mark, F.col("id")))) for mark in counted for fail in fails]
    return flags.groupBy("part", F.shiftright("id", RANGE_BITS).alias("range")).agg(F.count("*").alias("n"), F.array(*lists).alias("lists"))


def audit(documents: DataFrame, filters: Mapping[str, Column], part: Column, marks: Mapping[str, Column] | None = None) -> DataFrame:
    """Count what each filter removes in each order of all filters, for each part of the corpus.

    ``filters`` maps one-letter names to conditions that failing documents meet; null counts as passing.
    ``part`` names a document's part. ``marks`` maps names to conditions whose documents are counted apart.
    Orders multiply fast: six filters have 720.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and for that step's filter: ``kept`` documents after it,
    ``removed`` here, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing this filter
    only), ``<mark>_lost`` for each mark, and ``shapley``, the sum of ``removed`` over all orders.
    Every row is a document of its own, whatever its id. Without documents there are no rows.
    """
    marks = marks or {}
    postings = posting_lists(documents, filters, part, marks)
    ship_package(documents.sparkSession)
    names, width = list(filters), len(filters)
    counted = ["removed", *[f"{mark}_lost" for mark in marks]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, list] = {}
            for row in batch.to_pylist():
                found = np.stack([removed_counts(row["lists"][k : k + width]) for k in range(0, len(row["lists"]), width)])
                total = totals.setdefault(row["part"], [0, 0])
                total[0] += row["n"]
                total[1] += found
            rows = [
                (part, n, k, before, *sizes[:, k, before].tolist())
                for part, (n, sizes) in totals.items()
                for k in range(width)
                for before in range(2**width)
                if not before >> k & 1
            ]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names=["part", "n", "filter", "before", *counted])

    kind = postings.schema["part"].dataType.simpleString()
    schema = f"part {kind}, n long, filter long, before long, " + ", ".join(f"`{c}` long" for c in counted)
    sums = postings.select("part", "n", "lists").mapInArrow(count, schema).groupBy("part", "filter", "before")
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("n", *counted)])

    steps = [
        ("".join(names[k] for k in order), step + 1, k, sum(1 << j for j in order[:step]))
        for order in permutations(range(width))
        for step, k in enumerate(order)
    ]
    orders = documents.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    own = Window.partitionBy("part", "filter")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    table = sums.withColumns(
        {
            "fails": F.max(F.when(F.col("before") == 0, F.col("removed"))).over(own),
            "unique_fails": F.min("removed").over(own),
        }
    ).join(F.broadcast(orders), ["filter", "before"])
    return table.select(
        "part",
        "filter_order",
        "step",
        (F.col("n") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *counted[1:],
        F.sum("removed").over(own).alias("shapley"),
    )
