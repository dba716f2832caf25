"""Mix sources to target shares with a low-discrepancy schedule.

The mix is a row of slots of ``block_words`` words each. Slot ``j`` looks at the ``j``-th point
of the van der Corput sequence, which fills the unit interval evenly at every length, and takes
the source whose share of the interval holds that point. So every stretch of the mix, not just
the whole, is close to the target shares. The slots of a source, in order, take the blocks of
that source: its documents in shuffled order, laid end to end and cut every ``block_words``
words, again from the start when all are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from bedside.llm.tables import map_texts, stored, without, words

BLOCK_WORDS = 32
#: Times that the words of a source may be used at most.
MAX_REPEATS = 3
#: Pieces into which a source's shuffled documents are cut to place them in parallel, and slots in such a piece.
PIECES = 1024
PIECE_SLOTS = 65536
#: Points of the sequence are whole numbers of so many bits.
POINT_BITS = 48


def share_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add the ``target`` words of each source from its ``source_size`` and ``weight``.

    The words of all sources are shared by weight. No source gets more than ``max_repeats`` times
    its size; what it can't take is shared again among the others by weight.
    """
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, cap)), F.lit(0)), F.sum(F.when(~full, F.col("weight"))), F.count("*")
        ).first()
        if not sums[2]:
            break
        # The words that each unit of weight gets once full sources are set aside; it only rises.
        raised = (sums[0] - sums[1]) / sums[2]
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no`` and ``block``, the number of the block taken.

    ``sources`` has ``source_no``, ``source_size`` and ``target``. A source whose slots would use
    it more than ``max_repeats`` times leaves the last ones out.
    """
    total, count = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = sources.where("target > 0").withColumn("high", F.round(F.sum("target").over(upto) / (total or 1.0) * 2**POINT_BITS).cast("long"))
    shares = ends.withColumn("low", F.lag("high", 1, 0).over(Window.orderBy("source_no"))).where("low < high")
    # Shares and points meet in equal cells of the interval, at least as many as there are sources.
    cell_bits = POINT_BITS - max(12, count.bit_length())
    shares = shares.withColumn("cell", F.explode(F.sequence(F.shiftright("low", cell_bits), F.shiftright(F.col("high") - 1, cell_bits))))

    slots = sources.sparkSession.range(-(-int(total) // block_words)).withColumnRenamed("id", "slot")
    slots = slots.withColumn("point", F.conv(F.reverse(F.lpad(F.bin("slot"), POINT_BITS, "0")), 2, 10).cast("long"))
    placed = slots.withColumn("cell", F.shiftright("point", cell_bits)).join(shares, "cell").where("low <= point and point < high")
    placed = placed.select("slot", "source_no", "source_size", F.floor(F.col("slot") / PIECE_SLOTS).alias("piece"))
    ranked = _running_sum(placed, "source_no", "piece", ["slot"], F.lit(1), "rank")
    blocks = F.ceil(F.col("source_size") / block_words)
    return ranked.where(F.col("rank") < blocks * max_repeats).select("slot", "source_no", F.pmod("rank", blocks).alias("block"))


def _running_sum(df: DataFrame, group: str, piece: str, order: Sequence[str], size: Column, name: str) -> DataFrame:
    """Add the sum of ``size`` over the rows before each row of its group, by ``piece`` and ``order``.

    Pieces are summed first, so that no group has to pass through one task.
    """
    sizes = df.groupBy(group, piece).agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, piece, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return summed.join(offsets, [group, piece]).withColumn(name, F.col("_offset") + F.col("_inside")).drop("_offset", "_inside")


class _Plan(NamedTuple):
    """What the mix takes of each document, as tables that share ``_row``."""

    documents: DataFrame
    parts: DataFrame


def _plan(documents: DataFrame, columns: Sequence[str], weights: DataFrame, block_words: int, max_repeats: int) -> _Plan:
    """Place the documents in the blocks of their sources, and these in the slots of the mix.

    ``documents`` has the given columns, ``_row``, ``size``, ``source_size`` and ``target``. ``parts`` has a
    row for each stretch of a document in a slot: ``slot``, ``slot_word`` where it starts there,
    ``first_word`` where it starts in the document, and ``n_words``.
    """
    sized = stored(
        documents.select(
            *[F.col(f"`{c}`") for c in columns],
            F.monotonically_increasing_id().alias("_row"),
            F.col("source").alias("_source"),
            F.struct(F.xxhash64("doc_id", F.lit("order")).alias("hash"), "doc_id").alias("_order"),
            F.size(words(F.col("text"))).cast("long").alias("size"),
        ),
        "mixture-sizes",
    )
    named = weights.select(F.col("source").alias("_named"), "weight")
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(named, F.col("_source").eqNullSafe(F.col("_named")), "left").fillna(0, ["weight"])
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())))
    targets = stored(share_targets(sources, max_repeats).drop("_named"), "mixture-targets")

    named = targets.select(F.col("_source").alias("_named"), "source_no", "source_size", "target")
    sized = sized.join(named, F.col("_source").eqNullSafe(F.col("_named"))).drop("_named")
    filled = sized.where("size > 0").select("_row", "source_no", "_order", "size", F.pmod("_order.hash", F.lit(PIECES)).alias("piece"))
    placed = _running_sum(filled, "source_no", "piece", ["_order", "size"], F.col("size"), "start")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    parts = placed.select("_row", "source_no", "start", end.alias("end"), F.explode(blocks).alias("block"))
    first = F.greatest("start", F.col("block") * block_words)
    parts = parts.select(
        "_row",
        "source_no",
        "block",
        (first - F.col("block") * block_words).alias("slot_word"),
        (first - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("n_words"),
    )
    scheduled = parts.join(schedule(targets, block_words, max_repeats), ["source_no", "block"])
    return _Plan(sized, scheduled.select("_row", "slot", "slot_word", "first_word", "n_words"))


def _cut(text: bytes, ranges: Sequence[dict]) -> list[bytes]:
    """The stretches of a text, each with the white space up to the next word."""
    chars = np.frombuffer(text, dtype=np.uint8)
    blank = (chars == 0x20) | (chars >= 0x09) & (chars <= 0x0D)
    starts = np.append(np.flatnonzero(~blank & np.append(True, blank[:-1])), len(text)).tolist()
    return [text[starts[r["first_word"]] : starts[r["first_word"] + r["n_words"]]] for r in ranges]


def mix(
    documents: DataFrame,
    weights: DataFrame,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The mix itself: a row for each stretch of a document in a slot, in no order of rows.

    Ordered by ``slot`` and ``slot_word``, the place in the slot, the rows read as the mix. ``text`` holds
    the ``n_words`` words of the document from ``first_word`` on, counted from 0, with the white space after
    each. What is used again comes again, and what isn't taken is missing. ``weights`` has a row for each
    ``source`` (null for documents without one) with its ``weight``; a source missing there has weight
    zero. Rows with equal ids are placed one by one; equal rows are interchangeable, so runs agree.
    ``keep`` names the columns of the documents that the result carries on, all by default.
    """
    new = ["slot", "slot_word", "first_word", "n_words", "text"]
    kept = without(documents.select(*(documents.columns if keep is None else keep)), new)
    # Names of the plan's own columns may stand among those of the documents.
    carried = documents.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_kept"))
    plan = _plan(carried, ["_kept", "text"], weights, block_words, max_repeats)
    # A document has no more parts than its own words and the repeats allow.
    parts = plan.parts.groupBy("_row").agg(F.collect_list(F.struct(*new[:-1])).alias("_parts"))
    joined = plan.documents.select("_row", "_kept", "text").join(parts, "_row")
    cut = map_texts(joined, "_texts array<binary>", lambda texts, parts: [list(map(_cut, texts, parts))], ["_kept", "_parts"], ("text", "_parts"))
    rows = cut.select("_kept", F.explode(F.arrays_zip("_parts", "_texts")).alias("_part"))
    return rows.select(*[f"_part._parts.{c}" for c in new[:-1]], *[F.col(f"_kept.`{c}`") for c in kept], F.col("_part._texts").cast("string").alias("text"))


def words_taken(
    documents: DataFrame,
    weights: DataFrame,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to each document.

    ``size`` counts the document's words and ``taken`` those in the rows that ``mix`` has of it, repeats
    counted. Null and blank texts have size and ``taken`` zero. The parameters are those of ``mix``.
    """
    kept = without(documents.select(*(documents.columns if keep is None else keep)), ["size", "source_size", "target", "taken"])
    plan = _plan(documents, kept, weights, block_words, max_repeats)
    taken = plan.parts.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    return plan.documents.join(taken, "_row", "left").select(
        *[F.col(f"`{c}`") for c in kept], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
