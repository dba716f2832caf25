"""Remove passages of several lines that repeat across documents.

A hash rolls over the lines of a document, and the text is cut before and after each window of
lines whose hash is lower than those next to it. The boundaries depend on nearby lines alone, so
a passage that moves from one document to another falls into the same chunks there. Short passages
may hold no whole chunk, so each text is cut several times, with other hashes each time.

A chunk of two or more lines, or one that is a whole text, stays where it occurs first and is
removed everywhere else. Chunks are matched by hash first; those whose hash repeats are then
grouped by their whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from bedside.llm.tables import without

#: Lines in the windows whose hashes decide where chunks start and end.
WINDOW = 2
#: How often each text is cut into chunks.
CUTS = 5


def _after(values: str) -> Column:
    """The array without its first element, to line up each element with the next one."""
    return F.slice(values, 2, F.size(values))


def _cut(hashed: DataFrame, window: int, seed: int) -> DataFrame:
    """Add ``_cut_<seed>``: first line (from 1) and number of lines of each chunk, by ``_hashes``, one for each line."""
    rolled = hashed.withColumn("_rolled", F.transform("_hashes", lambda line: F.xxhash64(line, F.lit(seed))))
    for _ in range(window - 1):
        own = F.slice("_rolled", 1, F.greatest(F.size("_rolled") - 1, F.lit(0)))
        rolled = rolled.withColumn("_rolled", F.zip_with(own, _after("_rolled"), lambda own, following: F.xxhash64(own, following)))
    # A window is lowest where hashes fall up to it and don't fall after it.
    before = F.concat(F.array(F.lit(2**63 - 1)), "_rolled")
    falling = rolled.withColumn("_falls", F.zip_with("_rolled", before, lambda own, last: F.coalesce(own < last, F.lit(False))))
    lowest = F.zip_with("_falls", _after("_falls"), lambda falls, following: falls & ~following)
    ends = F.flatten(F.array_compact(F.transform(lowest, lambda low, k: F.when(low, F.array(k, k + window)))))
    # No chunk of a longer text is a single line, which would stay behind when all others of a copy are removed.
    count = F.size("_hashes")
    ends = F.concat(F.filter(ends, lambda end: (end > 1) & (end < count - 1)), F.array(count))
    cut = falling.withColumn("_all_ends", F.sort_array(F.array_distinct(ends)))
    apart = F.zip_with("_all_ends", _after("_all_ends"), lambda end, following: F.when(following.isNull() | (following > end + 1), end))
    cut = cut.withColumn("_ends", F.array_compact(apart))
    starts = F.concat(F.array(F.lit(0)), F.slice("_ends", 1, F.size("_ends") - 1))
    chunks = F.zip_with(starts, "_ends", lambda start, end: F.struct((start + 1).alias("first"), (end - start).alias("n_lines")))
    return cut.withColumn(f"_cut_{seed}", chunks).drop("_rolled", "_falls", "_all_ends", "_ends")


def _chunks(texts: DataFrame, window: int, cuts: int) -> DataFrame:
    """One row per chunk: ``_place`` of the text, ``first`` line, ``n_lines`` and ``hash``."""
    hashed = texts.select("_place", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("_hashes"))
    for seed in range(cuts):
        hashed = _cut(hashed, window, seed)
    # Cuts often agree on a chunk, which then counts once.
    ranges = F.array_distinct(F.concat(*[f"_cut_{seed}" for seed in range(cuts)]))
    # An outer explode: the plain one has the optimizer work out all chunks a second time, to look for empty arrays.
    chunks = hashed.select("_place", "_hashes", F.explode_outer(ranges).alias("chunk"))
    whole = F.col("chunk.n_lines") == F.size("_hashes")
    chunks = chunks.where((F.col("chunk.n_lines") > 1) | whole)
    return chunks.select("_place", "chunk.*", F.xxhash64(F.slice("_hashes", F.col("chunk.first"), F.col("chunk.n_lines"))).alias("hash"))


def remove_repeated_chunks(documents: DataFrame, window: int = WINDOW, cuts: int = CUTS) -> DataFrame:
    """Take repeated chunks of lines out of ``text`` and add ``n_lines`` and ``n_removed_lines``.

    The first occurrence, by ``doc_id`` (null first) and line, stays. A document that loses all its
    lines gets an empty text. Null texts stay null, with no lines; an empty text is one empty
    line. A chunk of one line is only removed where it is the whole text. Rows with equal id and text are one document:
    they keep or lose the same chunks.
    """
    # Unlike its fields, a struct is never null, so that documents without an id can be joined by it.
    place = F.struct("doc_id", F.xxhash64("text").alias("key"))
    keyed = documents.withColumn("_place", place)
    texts = keyed.where("text is not null").groupBy("_place").agg(F.any_value("text").alias("text"))
    chunks = _chunks(keyed.where("text != ''"), window, cuts)

    repeated = chunks.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    suspects = chunks.join(repeated, "hash", "left_semi").select("_place", "first", "n_lines")
    firsts = _with_lines(texts, suspects, "inner").select("_place", "_lines", F.explode("_ranges").alias("chunk"))
    text = F.array_join(F.slice("_lines", F.col("chunk.first"), F.col("chunk.n_lines")), "\n")
    firsts = firsts.groupBy(text.alias("text")).agg(F.min(F.struct("_place", "chunk.first", "chunk.n_lines")).alias("at")).select("at.*")
    # Occurrences that aren't a first one. Places are spread evenly, however often a chunk repeats.
    removed = suspects.join(firsts, ["_place", "first", "n_lines"], "left_anti")

    marked = _with_lines(texts, removed, "left")
    gone = F.flatten(F.transform("_ranges", lambda r: F.sequence(r["first"], r["first"] + r["n_lines"] - 1)))
    left = marked.withColumn("_left", F.when(F.col("_ranges").isNotNull(), F.array_except(F.sequence(F.lit(1), F.size("_lines")), gone)))
    cleaned = left.select(
        F.col("_place"),
        F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join(F.transform("_left", lambda k: F.get("_lines", k - 1)), "\n")).alias("_text"),
        F.size("_lines").cast("long").alias("_n_lines"),
        F.when(F.col("_left").isNull(), 0).otherwise(F.size("_lines") - F.size("_left")).cast("long").alias("_n_removed"),
    )
    return keyed.drop("text").join(cleaned, "_place", "left").select(
        *[(F.col("_text").alias("text") if c == "text" else F.col(f"`{c}`")) for c in without(documents, ["n_lines", "n_removed_lines"])],
        F.coalesce("_n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("_n_removed", F.lit(0)).alias("n_removed_lines"),
    )


def _with_lines(texts: DataFrame, chunks: DataFrame, how: str) -> DataFrame:
    """The texts with their ``_lines``, and in ``_ranges`` the chunks that lie in each."""
    ranges = chunks.groupBy("_place").agg(F.collect_set(F.struct("first", "n_lines")).alias("_ranges"))
    return texts.join(ranges, "_place", how).withColumn("_lines", F.split("text", "\n"))
