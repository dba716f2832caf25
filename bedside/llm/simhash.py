"""Near-duplicate documents by SimHash, found on a grid of bit counts.

A fingerprint is cut into segments, and the number of one bits in each segment makes it a
point on a grid. Two fingerprints that differ in ``d`` bits lie at most ``d`` steps apart
there (Manhattan distance), so points further apart need no look. Each point is filed under
every cell within ``d / 2`` steps; two close points always share a cell half way between
them. Fingerprints that share a cell are compared bit by bit.

Cells that hold many different fingerprints are refined until a segment is a single bit. On
that grid the distance is exact and a cell is a small ball, so its members are linked without
comparing them in pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from bedside.llm.components import connected_components
from bedside.llm.tables import map_texts, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SEGMENTS = 16
#: Most fingerprints of a cell that are compared in pairs; fuller cells are refined.
PAIRWISE = 32

_SEGMENT_BITS = 64 // SEGMENTS
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.uint16) * 256


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed number; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = counts.ravel() * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the SimHash of each whole text as ``simhash`` (long)."""
    return map_texts(documents, "simhash long", lambda texts: [[fingerprint(t, shingle_words) for t in texts]], keep)


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (``simhash``) within ``max_distance`` bits.

    Every pair within that distance is connected by the links, at times through others that
    are as close. ``max_distance`` must be even, as cells lie half way between two points.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be 0 or an even number")
    steps = max_distance // 2
    segments = [F.shiftrightunsigned("simhash", k * _SEGMENT_BITS).bitwiseAND(2**_SEGMENT_BITS - 1) for k in range(SEGMENTS)]
    point = sum((F.shiftleft(F.bit_count(s).cast("long"), 3 * k) for k, s in enumerate(segments)), F.lit(0).cast("long"))
    cells = fingerprints.select("simhash", point.alias("cell"))
    for _ in range(steps):
        cells = cells.select("simhash", F.explode_outer(_next_cells()).alias("cell"))
    if steps > 1:
        cells = cells.distinct()
    shared = cells.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    # Spark judges cells by the size of the fingerprints that they come from and would broadcast them, though they are many times as many.
    members = stored(cells.hint("merge").join(shared, "cell"), "simhash-cells")

    few = members.where(F.col("members") <= PAIRWISE).select("cell", "simhash")
    left, right = few.withColumnRenamed("simhash", "a"), few.withColumnRenamed("simhash", "b")
    close = (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    compared = left.hint("merge").join(right, "cell").where(close).select("a", "b")

    balls = members.where(F.col("members") > PAIRWISE).select("simhash").distinct().withColumn("centre", F.col("simhash"))
    flips = F.array(F.col("centre"), *[F.col("centre").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63)).cast("long")) for k in range(64)])
    for _ in range(steps):
        balls = balls.select("simhash", F.explode(flips).alias("centre"))
    smallest = F.min("simhash").over(Window.partitionBy("centre"))
    refined = balls.select(F.col("simhash").alias("a"), smallest.alias("b")).where("a != b")
    return compared.union(refined)


def _next_cells():
    """The cell and those one step away, where bit counts can't leave their range."""
    count = [F.shiftright("cell", 3 * k).bitwiseAND(7) for k in range(SEGMENTS)]
    up = [F.when(c < _SEGMENT_BITS, F.col("cell") + (1 << 3 * k)) for k, c in enumerate(count)]
    down = [F.when(c > 0, F.col("cell") - (1 << 3 * k)) for k, c in enumerate(count)]
    return F.array_compact(F.array(F.col("cell"), *up, *down))


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` that can be reached over links. Null and blank
    texts have fingerprint zero and are linked like any other. Rows that share a ``doc_id`` are
    fingerprinted one by one. A component that holds null ids only has a null id.
    """
    documents = stored(with_fingerprints(documents, shingle_words, keep), "simhash")
    distinct = stored(documents.groupBy("simhash").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(link_fingerprints(distinct, max_distance)).withColumnRenamed("node", "simhash")
    rooted = distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    linked = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(linked, "root").select("simhash", "component_id")
    return (
        documents.drop("component_id")
        .join(components, "simhash")
        .withColumn("fingerprint", F.lower(F.lpad(F.hex("simhash"), 16, "0")))
        .select(*[c for c in documents.columns if c.lower() not in ("simhash", "fingerprint", "component_id")], "fingerprint", "component_id")
    )
