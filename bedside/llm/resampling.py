"""Draw documents so that they resemble a target text collection.

Words and pairs of words are hashed into buckets. A bucket's gain tells how much more of the
target falls into it than of the documents; a document's weight is the mean gain of its words
and pairs. Gumbel noise made from the document's id turns the highest scores into a random draw
by weight.

The scores are written once. How low a drawn score may be is then found without sorting them:
jobs count how many scores reach given thresholds and narrow the range down, and ties are
settled by ``doc_id`` in the same way. Only the drawn documents are sorted, for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from bedside.llm.decontamination import split_words
from bedside.llm.tables import map_texts, ship_package, stored, without

BUCKETS = 10_000
#: Words in the longest run that is a feature.
LONGEST_RUN = 2
#: Documents with fewer words are scored but never drawn.
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: Parts into which each counting job cuts the range of a threshold: as good as four halvings.
PARTS = 16

_NO_ID = 2**63 - 1
_IN_PARTITION = 2**33 - 1


def feature_buckets(text: bytes | None, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of one to ``longest_run`` words."""
    words = split_words(text)
    found, runs = [], list(map(crc32, words))
    for length in range(1, longest_run + 1):
        found += runs
        # A checksum goes on where that of the shorter run ended.
        runs = list(map(crc32, words[length:], map(crc32, repeat(b" "), runs)))
    return len(words), np.array(found, dtype=np.int64) % buckets


def count_features(documents: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> list[int]:
    """How many features of all texts fall into each bucket."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets, longest_run)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counted = documents.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = [0] * buckets
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(documents: Sequence[int], target: Sequence[int]) -> list[int]:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    size, target_size = sum(documents) + len(documents), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * size / ((s + 1) * target_size))) for s, t in zip(documents, target, strict=True)]


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _nth(rows: DataFrame, column: str, n: int) -> tuple[int, int, int]:
    """The ``n``-th smallest value, and how many rows are below it and not above it."""
    low, high, upto = rows.agg(F.min(column), F.max(column), F.count("*")).first()
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * k // PARTS for k in range(PARTS)})
        for cut, count in zip(cuts, rows.agg(*[F.count_if(F.col(column) <= cut) for cut in cuts]).first(), strict=True):
            if count >= n:
                high, upto = cut, count
                break
            low, below = cut + 1, count
    return low, below, upto


def _smallest(rows: DataFrame, eligible: Column, n: int, order: Sequence[str]) -> Column:
    """A condition that holds for the first ``n`` eligible rows by the whole numbers in ``order``."""
    taken, tied = F.lit(False), eligible
    for column in order:
        if not n:
            break
        value, below, upto = _nth(rows.where(tied), column, n)
        if upto == n:
            return taken | (tied & (F.col(column) <= value))
        taken = taken | (tied & (F.col(column) < value))
        tied, n = tied & (F.col(column) == value), n - below
    return taken


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, from 1, by sorting ranges of rows side by side."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("_part", F.shiftright("_place", 33)), "resampling-ranks")
    # One row for each partition.
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    rank = F.col("_offset") + F.col("_place").bitwiseAND(_IN_PARTITION) + 1
    return placed.join(F.broadcast(offsets), "_part").withColumn("rank", rank)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    longest_run: int = LONGEST_RUN,
    seed: int = SEED,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_features``, ``weight``, ``score`` and, for drawn documents, ``rank``.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred (rounded down) are
    drawn: those with the highest scores, ties by ``doc_id`` (a whole number; null last). Null and
    blank texts have no features and weight 0. Rows that share an id are documents of their own
    with the same noise; where only one of two equal rows can be drawn, either may be. An empty ``target``
    favours rare words. ``keep`` names the columns that the result carries on, all by default.
    """
    new = ["n_features", "weight", "score", "rank"]
    kept = without(documents.select(*(documents.columns if keep is None else keep)), new)
    shared = documents.sparkSession.sparkContext.broadcast(
        gains(count_features(documents, buckets, longest_run), count_features(target, buckets, longest_run))
    )

    def weigh(texts: Sequence[bytes | None]) -> tuple[list[int], ...]:
        gain = np.array(shared.value)
        found = [feature_buckets(text, buckets, longest_run) for text in texts]
        weights = [int(gain[features].sum()) // len(features) if len(features) else 0 for _, features in found]
        return [n for n, _ in found], [len(features) for _, features in found], weights

    carried = documents.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_kept"))
    scored = map_texts(carried, "_words long, n_features long, weight long", weigh, ["doc_id", "_kept"])
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    order = {"_down": -F.col("score"), "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "_row": F.monotonically_increasing_id()}
    scored = stored(scored.withColumns(order).drop("doc_id"), "resampling-scores")

    eligible = F.col("_words") >= min_words
    drawn = _smallest(scored, eligible, scored.where(eligible).count() * percent // 100, list(order))
    rows = _ranked(scored.where(drawn), list(order)).unionByName(scored.where(~drawn), allowMissingColumns=True)
    return rows.select(*[F.col(f"_kept.`{c}`") for c in kept], *new)
