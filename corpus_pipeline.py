"""Turn a table of raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before kept and returns those that it keeps, with
the columns of ``documents``; the last one cuts them into the blocks of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bedside.llm import decontamination, language, lines, mixture, queries, simhash
from bedside.llm.tables import stored
from bedside.session import read_table


def _packed(documents: DataFrame) -> DataFrame:
    """The documents with ``text`` and ``doc_id`` for an operator, and all other columns out of its way in ``_others``."""
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    return documents.select("doc_id", "text", others.alias("_others"))


def _unpacked(found: DataFrame, documents: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``documents`` again, some of them ``changed``."""
    columns = {c: F.col("text") if c == "text" else F.col(f"_others.`{c}`") for c in documents.columns} | changed
    return found.select(*[column.alias(c) for c, column in columns.items()])


def _with_text(documents: DataFrame) -> DataFrame:
    """Drop documents that have lost all their words, and bring ``n_chars`` up to date."""
    # The generator has each text worked out once, not again for the filter and the count.
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    left = documents.select(*others, F.explode_outer(F.array("text")).alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    counted = left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else left
    return counted.select(*[F.col(f"`{c}`") for c in documents.columns])


def identify_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, null and blank texts among them, and put the identified one where ``lang`` is missing."""
    samples = language.sample_languages(documents.where(~queries.held_out()))
    found = language.identify_languages(_packed(documents), samples)
    spoken = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return _unpacked(spoken, documents, lang=F.coalesce("_others.lang", "lang_pred"))


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take out passages of several lines that an earlier document holds; what is left without words goes."""
    return _with_text(_unpacked(lines.remove_repeated_chunks(_packed(documents)), documents))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id and its text one stays. Documents without an id can't be chosen by it and all stay.
    """
    groups = simhash.near_duplicates(documents.select("doc_id", "text"), keep=["doc_id"])
    # Only ids that go or repeat are looked up. They are few as a rule, so that most texts needn't be shuffled.
    times = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count_if(F.expr("doc_id = component_id")).alias("times"))
    others = stored(times.where("times != 1"), "corpus-other-copies")
    once = documents.join(others, "doc_id", "left_anti")
    repeated = documents.join(others.where("times > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_contamination(_packed(documents), read_table(spark, folder, "benchmark"))
    return _unpacked(found.where(~F.col("contaminated")), documents)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target shares: stretches of documents that read as the mix by ``slot`` and ``slot_word``."""
    return _with_text(mixture.mix(documents, queries.source_weights(documents)))


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each one keeps."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), f"corpus-{name}")
    return documents
