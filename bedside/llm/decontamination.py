"""Find benchmark passages in documents with a Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an item with
fewer words is one pattern. The search looks at the block of words at the end of its
window. A shift table tells how far it can move on without missing a pattern, so most words
are never looked at. Where a pattern can end, the patterns filed under that last block are
compared word by word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, functions as F

from bedside.llm.tables import map_texts, stored, without

WINDOW = 10
BLOCK = 3
#: Benchmark text that is searched for at once and sent to every task; larger benchmarks take several passes.
PASS_BYTES = 8 << 20

#: Digits, letters and every byte of a character beyond ASCII stay, A-Z in lower case; the rest separates words.
_WORD_BYTES = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class Patterns:
    """Patterns of one length: a shift table and buckets, both reached by the hash of a block of words.

    The benchmark text itself is kept once. Patterns are only places in it, so a pattern takes a few
    bytes, not a copy of its words. Blocks with the same hash share the smaller shift, which is safe.
    """

    def __init__(self, length: int, items: Sequence[tuple[str | None, bytes]]):
        """``items`` have ``length`` words or more each, in lower case with one space between them."""
        self.length, self.block = length, min(BLOCK, length)
        self.skip = min(length - self.block + 1, 255)
        self.names = [name for name, _ in items]
        self.text = b"\n".join(text for _, text in items) + b"\n"
        self.item_starts = array("q", accumulate((len(text) + 1 for _, text in items[:-1]), initial=0))
        n_words = self.text.count(b" ") + len(items)
        self.mask = (1 << (8 * n_words).bit_length()) - 1
        self.shift = bytearray([self.skip]) * (self.mask + 1)
        suffixes, starts = array("q"), array("q")
        for item_start, (_, text) in zip(self.item_starts, items, strict=True):
            self._add(text.split(), item_start, suffixes, starts)
        order = np.argsort(np.frombuffer(suffixes, np.int64), kind="stable")
        self.suffixes, self.starts = (array("q", np.frombuffer(column, np.int64)[order].tobytes()) for column in (suffixes, starts))
        # Copies of a document ask for the same passages.
        self.items_with = lru_cache(maxsize=10_000)(self._items_with)

    def _add(self, words: list[bytes], at: int, suffixes: array, starts: array) -> None:
        """File every pattern of an item under its last block."""
        ahead = self.length - self.block
        word_starts = accumulate((len(word) + 1 for word in words), initial=at)
        for k in range(len(words) - self.block + 1):
            key = hash(tuple(words[k : k + self.block]))
            slot = key & self.mask
            # Only the first blocks of an item are not the end of a pattern.
            self.shift[slot] = min(self.shift[slot], max(ahead - k, 0))
            if k >= ahead:
                suffixes.append(key)
                starts.append(next(word_starts))

    def _items_with(self, bucket: int, passage: bytes) -> frozenset:
        """The items that hold a passage, after comparing it with each pattern of the bucket that starts there."""
        found, k, suffix = set(), bucket, self.suffixes[bucket]
        while k < len(self.suffixes) and self.suffixes[k] == suffix:
            start = self.starts[k]
            end = start + len(passage)
            if self.text[start:end] == passage and self.text[end] in b" \n":
                found.add(self.names[bisect_right(self.item_starts, start) - 1])
            k += 1
        return frozenset(found)

    def search(self, words: list[bytes], hit: bytearray, items: set) -> None:
        length, block, shift, mask, suffixes = self.length, self.block, self.shift, self.mask, self.suffixes
        end, last = length, len(words)
        while end <= last:
            suffix = hash(tuple(words[end - block : end]))
            step = shift[suffix & mask]
            if step:
                end += step
                continue
            bucket = bisect_left(suffixes, suffix)
            if bucket < len(suffixes) and suffixes[bucket] == suffix and (found := self.items_with(bucket, b" ".join(words[end - length : end]))):
                hit[end - length : end] = b"\1" * length
                items |= found
            end += 1


@lru_cache(maxsize=1)
def _compiled(items: tuple[tuple[str | None, bytes], ...], window: int) -> list[Patterns]:
    by_length: dict[int, list] = {}
    for item, text in items:
        words = split_words(text)
        if words:
            by_length.setdefault(min(window, len(words)), []).append((item, b" ".join(words)))
    return [Patterns(length, group) for length, group in by_length.items()]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns: ``n_words``; ``n_hit``, the words inside any occurrence of a pattern;
    ``n_items``, the benchmark items with an occurrence; ``items_sha256``, the digest of their
    ids, sorted as text and joined by commas; ``contaminated``.

    Null and empty texts have no words and no hits. Rows that repeat are judged alike. An
    item without text has no pattern; an item without an id marks words but isn't counted.
    An empty benchmark contaminates nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    columns = list(documents.columns if keep is None else keep)
    found = documents.withColumns({"_hit": F.lit(None).cast("binary"), "_items": F.array().cast("array<string>")})
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        found = _search(found, tuple((r.item_id, bytes(r.text)) for r in part), window, columns if k == passes - 1 else documents.columns)
        if k < passes - 1:
            found = stored(found, "benchmark-hits")
    new = {
        "n_items": F.size("_items").cast("long"),
        "items_sha256": F.sha2(F.array_join(F.array_sort("_items"), ","), 256),
    }
    kept = without(found, ["_hit", "_items", "n_words", "n_hit", "contaminated", *new])
    return found.select(*[F.col(f"`{c}`") for c in kept], "n_words", "n_hit", *[c.alias(n) for n, c in new.items()], (F.col("n_hit") > 0).alias("contaminated"))


def _search(documents: DataFrame, items: tuple, window: int, keep: Sequence[str]) -> DataFrame:
    """One pass: ``_hit`` holds a byte for each word, 1 where it is hit, or is null without hits."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def compute(texts, hits, named):
        counts, hit_counts, all_hits, all_items = [], [], [], []
        patterns = _compiled(shared.value, window)
        for text, before, ids in zip(texts, hits, named, strict=True):
            words = split_words(text)
            hit = bytearray(before) if before else bytearray(len(words))
            items = set(ids)
            for group in patterns:
                group.search(words, hit, items)
            items.discard(None)
            counts.append(len(words))
            hit_counts.append(hit.count(1))
            all_hits.append(bytes(hit) if hit_counts[-1] else None)
            all_items.append(sorted(items))
        return counts, hit_counts, all_hits, all_items

    return map_texts(documents, "n_words long, n_hit long, _hit binary, _items array<string>", compute, keep, ("text", "_hit", "_items"))
