"""Remove passages of words that occur earlier in the corpus.

A passage is any window of consecutive words. Most windows occur once, so a count-min sketch
sorts them out first: every partition counts hashes in rows of cells, the cells of all
partitions are summed, and the least of a hash's cells is never below its true count. Only
windows estimated to repeat are grouped exactly, and no repeated one is lost.

Windows overlap, so the sketch doesn't count them all. It counts the smallest hash among the
half-length runs of words in each window; equal windows hold equal runs, so a run repeats at
least as often as any window that it stands for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegralType

from bedside.llm.tables import map_texts, ship_package, stored

WINDOW = 20
#: Rows of the sketch, each with an odd factor of its own that spreads hashes over cells.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
#: A row of the sketch has a cell for every so many bytes of text, and 2**MAX_CELL_BITS (128 MB as bits) at most.
#: A fuller sketch lets more windows through to the exact count; it never loses one.
BYTES_PER_CELL = 8
MIN_CELL_BITS, MAX_CELL_BITS = 20, 30
#: Cells that are summed together.
BLOCK_BITS = 20
#: Hashes that a task gathers before it passes on their cells.
FLUSH = 4_000_000

#: Bases of the rolling hashes, as arrays of one, whose products wrap silently.
_BASES = np.array([[0x9FB21C651E98DF25], [0xD6E8FEB86659FD93]], dtype=np.uint64)


def _runs(words: np.ndarray, length: int, base: np.ndarray) -> np.ndarray:
    """A hash of each run of ``length`` words, from the words' hashes; rolls by doubling."""
    total, done, power, size = None, 0, base, 1
    part = words
    while True:
        if length & size:
            if total is None:
                total, done = part, size
            else:
                n = len(words) - done - size + 1
                total = total[:n] * power + part[done : done + n]
                done += size
        if done == length:
            return total ^ (total >> np.uint64(29))
        part = part[:-size] * power + part[size:]
        power, size = power * power, size * 2


def _spread(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class Windows:
    """The windows of a batch of texts.

    ``starts`` are their first words, counted over the batch; ``owner`` tells each word's text.
    """

    def __init__(self, texts: Sequence[bytes | None], window: int) -> None:
        self.window = window
        self.words = [text.split() if text else [] for text in texts]
        lengths = np.fromiter(map(len, self.words), dtype=np.int64, count=len(self.words))
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        total = int(self.offsets[-1])
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.starts = np.flatnonzero(self.owner[: total - window + 1] == self.owner[window - 1 :]) if total >= window else np.array([], dtype=np.int64)
        if len(self.starts):
            self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(self.words), repeat(0)), dtype=np.uint64, count=total)
            run = window // 2
            self._run_hashes = _runs(self.hashes, run, _BASES[0])
            self._least = _spread(self._run_hashes, window - run + 1, np.minimum)

    def signs(self) -> np.ndarray:
        """For each window the hash that the sketch counts for it."""
        return self._least[self.starts] if len(self.starts) else np.array([], dtype=np.uint64)

    def counted(self) -> np.ndarray:
        """The hashes to count: once for each place that stands for some window."""
        if not len(self.starts):
            return np.array([], dtype=np.uint64)
        width = self.window - self.window // 2 + 1
        valid = np.zeros(len(self._least) + 2 * (width - 1), dtype=np.uint64)
        valid[self.starts + width - 1] = self.signs()
        return self._run_hashes[_spread(valid, width, np.maximum) == self._run_hashes]

    def keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the chosen windows, as signed numbers."""
        return tuple(_runs(self.hashes, self.window, base)[self.starts[chosen]].view(np.int64) for base in _BASES)


def _cells(signs: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for factor in FACTORS:
        yield (signs * factor) >> np.uint64(64 - bits)


def _sketch(documents: DataFrame, window: int, bits: int) -> list[np.ndarray]:
    """For each row of the sketch a bit per cell: whether its count is two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            gathered.append(Windows(batch.column(0).to_pylist(), window).counted())
            size += len(gathered[-1])
            if size >= FLUSH:
                yield from blocks(np.concatenate(gathered))
                gathered, size = [], 0
        if size:
            yield from blocks(np.concatenate(gathered))

    def blocks(signs: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row, cells in enumerate(_cells(signs, bits)):
            cells = np.sort(cells)
            # A count beyond two says no more than two.
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[: len(cells)]]
            block, first = np.unique(cells >> np.uint64(BLOCK_BITS), return_index=True)
            inside = (cells & np.uint64(2**BLOCK_BITS - 1)).astype(np.uint32)
            parts = [part.tobytes() for part in np.split(inside, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row] * len(block), pa.int64()), pa.array(block.astype(np.int64)), pa.array(parts, pa.binary())], names=["row", "block", "cells"]
            )

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(2**BLOCK_BITS, dtype=np.uint8)
        for part in table.column("cells"):
            cells = np.frombuffer(part.as_py(), dtype=np.uint32)
            again = cells[1:][cells[1:] == cells[:-1]]
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[again] = 2
        repeated = np.packbits(counts > 1, bitorder="little").tobytes()
        return pa.table({"row": table.column("row")[:1], "block": table.column("block")[:1], "repeated": pa.array([repeated], pa.binary())})

    counted = documents.select(F.col("text").cast("binary")).mapInArrow(count, "row long, block long, cells binary")
    merged = counted.groupBy("row", "block").applyInArrow(merge, "row long, block long, repeated binary")
    sketch = [np.zeros(2**bits // 8, dtype=np.uint8) for _ in FACTORS]
    size = 2**BLOCK_BITS // 8
    for found in merged.toLocalIterator():
        sketch[found.row][found.block * size : (found.block + 1) * size] = np.frombuffer(found.repeated, dtype=np.uint8)
    return sketch


def _estimated_repeats(windows: Windows, sketch: Broadcast, bits: int) -> np.ndarray:
    """Numbers of the windows whose estimated count is two or more."""
    signs = windows.signs()
    chosen = np.ones(len(signs), dtype=bool)
    for row, cells in zip(sketch.value, _cells(signs, bits), strict=True):
        chosen &= (row[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return np.flatnonzero(chosen)


def _placed(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns and ``text`` with ``_place``, a number of its own for each row, in order of ``doc_id``.

    Whole numbers that tell all rows apart stay as they are. Else rows are sorted by id, null last, and text, and
    written with their numbers, so that every later reading finds the same ones.
    """
    selected = documents.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*columns, "doc_id", "text"])])
    whole = isinstance(selected.schema["doc_id"].dataType, IntegralType)
    if whole and selected.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return selected.withColumn("_place", F.col("doc_id").cast("long"))
    # The row's first number spreads equal rows over the sorted parts.
    numbered = selected.withColumn("_place", F.monotonically_increasing_id())
    ordered = numbered.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "_place")
    return stored(ordered.withColumn("_place", F.monotonically_increasing_id()), "passages-places")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    A word is removed when a window of ``window`` words covers it whose words also start earlier:
    in a document with a smaller ``doc_id``, or further up in the same one. Kept words are joined
    by one space. Null and blank texts have no words and an empty ``kept_text``. A null ``doc_id``
    counts as the largest. Rows that share an id or have none are documents of their own, in an
    order that depends on their texts alone.
    """
    spark = documents.sparkSession
    ship_package(spark)
    columns = list(documents.columns if keep is None else keep)
    documents = _placed(documents, columns)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_CELL_BITS, max(MIN_CELL_BITS, (size // BYTES_PER_CELL).bit_length()))
    sketch = spark.sparkContext.broadcast(_sketch(documents, window, bits))

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = Windows(batch.column(1).to_pylist(), window)
            chosen = _estimated_repeats(windows, sketch, bits)
            if len(chosen):
                key, other = windows.keys(chosen)
                owner = np.asarray(batch.column(0))[windows.owner[windows.starts[chosen]]]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(other), pa.array(owner)], names=["key", "other", "place"])

    found = documents.select(F.col("_place").alias("place"), F.col("text").cast("binary")).mapInArrow(repeats, "key long, other long, place long")
    firsts = found.groupBy("key", "other").agg(F.min("place").alias("place"))
    # The windows that each document is the first to have; as many as it has words at most.
    owned = firsts.groupBy("place").agg(F.collect_list("key").alias("_first"))

    def rebuild(texts, firsts):
        windows = Windows(texts, window)
        chosen = _estimated_repeats(windows, sketch, bits)
        removed = np.zeros(int(windows.offsets[-1]) + 1, dtype=np.int64)
        if len(chosen):
            starts = windows.starts[chosen]
            owner, (key, _) = windows.owner[starts], windows.keys(chosen)
            late = np.ones(len(chosen), dtype=bool)
            for doc, begin, end in zip(*_groups(owner), strict=True):
                if firsts[doc]:
                    own, where = np.unique(key[begin:end], return_index=True)
                    late[begin + where[np.isin(own, np.array(firsts[doc], dtype=np.int64))]] = False
            np.add.at(removed, starts[late], 1)
            np.add.at(removed, starts[late] + window, -1)
            removed = np.cumsum(removed)
        counts, gone, texts, digests = [], [], [], []
        for k, words in enumerate(windows.words):
            flags = removed[windows.offsets[k] : windows.offsets[k + 1]] > 0
            count = int(flags.sum())
            if count:
                words = [words[i] for i in np.flatnonzero(~flags)]
            text = b" ".join(words)
            counts.append(len(flags))
            gone.append(count)
            texts.append(text)
            digests.append(hashlib.sha256(text).hexdigest())
        return counts, gone, texts, digests

    joined = documents.join(owned.withColumnRenamed("place", "_place"), "_place", "left")
    return map_texts(joined, "n_words long, n_removed long, kept_text binary, kept_sha256 string", rebuild, columns, ("text", "_first"))


def _groups(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value of a sorted array with the range that it fills."""
    values, begins = np.unique(sorted_values, return_index=True)
    return values, begins, np.append(begins[1:], len(sorted_values))
