"""Judge document quality by how far its histograms lie from those of its language.

Two histograms describe a text: the share of each class of characters, and the share of its
language's most common words. Each is compared with the same histogram over all documents of
that language by Jensen-Shannon distance, from 0 (equal) to 1. Short texts have noisy
histograms, so each test starts at a minimum length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from bedside.llm.tables import stored, without, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COMMON_WORDS = 16
#: Words that the count of common words tracks. Counts are off by a ten-thousandth of all words or so at most.
TRACKED = 10_000
#: Capital letters, digits, and signs; the rest, small letters for the most part, is the last class.
CLASSES = (r"\p{Lu}+", r"\p{Nd}+", r"[^\p{L}\p{Nd}\s]+")
#: The largest distances of an acceptable text, and the shortest text that they are asked of.
MAX_CLASS_DISTANCE, MIN_CLASS_CHARS = 0.25, 200
MAX_WORD_DISTANCE, MIN_COMMON_WORDS = 0.45, 50

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _next(values: str, by: int = 1) -> Column:
    """The array without its first elements, to line up each element with a later one."""
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def with_base_counts(documents: DataFrame) -> DataFrame:
    """Add the ``BASE_COLUMNS`` and ``_words`` to documents whose ``_text`` isn't null."""
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.withColumns({"_words": words(F.col("_text")), "_lines": lines})
    counted = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    )
    # Windows of three words sorted by hash, so that equal ones stand side by side.
    counted = counted.withColumn("_pairs", F.zip_with("_hashes", _next("_hashes"), lambda a, b: F.xxhash64(a, b)))
    windows = F.zip_with("_pairs", _next("_hashes", 2), lambda pair, last: F.xxhash64(pair, last))
    windows = F.slice(windows, 1, F.greatest(F.size("_hashes") - 2, F.lit(0)))
    places = F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
    counted = counted.withColumn("_places", F.sort_array(places))
    twins = F.zip_with("_places", _next("_places"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    repeats = F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins))))
    counted = counted.withColumn("_repeats", repeats)
    # A repeated window adds the words up to the next one, three at most.
    gaps = F.zip_with("_repeats", _next("_repeats"), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    return counted.withColumn("n_repeat_words", covered.cast("long")).drop("_lines", "_hashes", "_pairs", "_places", "_repeats")


def _class_counts(text: str) -> Column:
    """How many characters of the text fall into each class."""
    length = F.length(text)
    return F.array(*[(length - F.length(F.regexp_replace(text, pattern, ""))).cast("double") for pattern in CLASSES])


def learn_references(documents: DataFrame) -> DataFrame:
    """The histograms of each ``lang`` over all its documents: ``classes``, ``common`` and ``shares``.

    ``common`` has the most common words in lower case and ``shares`` their part of all words.
    Words are counted by a frequent-items sketch, so that rare words are never shuffled.
    Documents without a language are a language of their own.
    """
    texts = documents.where("text is not null").select("lang", "text")
    counts = texts.select("lang", F.length("text").alias("chars"), _class_counts("text").alias("c"))
    classes = counts.groupBy("lang").agg(F.sum("chars").alias("chars"), *[F.sum(F.col("c")[k]).alias(f"c{k}") for k in range(len(CLASSES))])
    known = [F.col(f"c{k}") / F.greatest("chars", F.lit(1)) for k in range(len(CLASSES))]
    classes = classes.select("lang", F.array(*known).alias("classes"))

    spoken = texts.select("lang", F.explode(words(F.lower("text"))).alias("word"))
    common = spoken.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED})").alias("top"), F.count("*").alias("total"))
    shares = F.transform("top", lambda item: item["count"] / F.col("total"))
    common = common.select(F.col("lang").alias("_lang"), F.col("top.item").alias("common"), shares.alias("shares"))
    return stored(classes.join(common, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang"), "language-histograms")


def distance(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, each with an implied last part up to 1."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    def rest(shares: Column) -> Column:
        return F.greatest(1 - F.aggregate(shares, F.lit(0.0), lambda total, share: total + share), F.lit(0.0))

    both = F.zip_with(own, reference, lambda p, q: F.struct(p.alias("p"), q.alias("q")))
    both = F.concat(both, F.array(F.struct(rest(own).alias("p"), rest(reference).alias("q"))))
    total = F.aggregate(both, F.lit(0.0), lambda total, pair: total + part(pair["p"], pair["q"]))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge(documents: DataFrame, references: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the base counts, ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than half of them in three-word windows
    that repeat. ``kept``: not so, and both distances within their limits where the text is long
    enough to ask. Null texts count as empty and fail; a language without a reference has null
    distances and only the base test. Rows are judged one by one.
    """
    new = [*BASE_COLUMNS, "base_failed", "class_distance", "word_distance", "kept"]
    kept = without(documents.select(*(documents.columns if keep is None else keep)), new)
    named = references.select(F.col("lang").alias("_lang"), "classes", "common", "shares").select(
        "_lang", F.col("classes").alias("_classes"), F.col("common").alias("_common"), F.col("shares").alias("_shares")
    )
    texts = documents.select(*[F.col(f"`{c}`") for c in kept], F.col("lang").alias("_own"), F.coalesce("text", F.lit("")).alias("_text"))
    joined = texts.join(named, F.col("_own").eqNullSafe(F.col("_lang")), "left")
    counted = with_base_counts(joined)

    chars = F.greatest(F.length("_text"), F.lit(1))
    counted = counted.withColumn("_own_classes", F.transform(_class_counts("_text"), lambda n: n / chars))
    spoken = F.filter(F.transform("_words", lambda word: F.lower(word)), lambda word: F.array_contains("_common", word))
    counted = counted.withColumn("_spoken", spoken)
    uses = F.transform("_common", lambda word: (F.size("_spoken") - F.size(F.array_remove("_spoken", word))) / F.greatest("n_words", F.lit(1)))
    counted = counted.withColumn("_own_shares", uses)
    judged = counted.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
            "class_distance": distance(F.col("_own_classes"), F.col("_classes")),
            "word_distance": distance(F.col("_own_shares"), F.col("_shares")),
        }
    )
    odd_classes = (F.length("_text") >= MIN_CLASS_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
    odd_words = (F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    fine = ~F.col("base_failed") & ~F.coalesce(odd_classes, F.lit(False)) & ~F.coalesce(odd_words, F.lit(False))
    return judged.withColumn("kept", fine).select(*[F.col(f"`{c}`") for c in kept], *new)
