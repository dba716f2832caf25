"""Each corpus operator applied to its whole table with production parameters.

Every function takes a session and the folder that holds the tables, and returns its result
for each document or page.
"""

from __future__ import annotations

import secrets
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from bedside.llm import decontamination, filter_audit, language, lines, mixture, quality, resampling, secret_scan, similar_sets, simhash, substrings, surrogates, warc
from bedside.llm.tables import stored
from bedside.session import read_table, work_dir

#: Weights that sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: What documents meet that fail a filter: too short, repetitive, loud, full of symbols, copied.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
#: The day that pages without a capture time of their own are filed under.
CRAWL_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, and index the captures read back from the archives."""
    path = work_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path, CRAWL_TIME)
    index = warc.merge_index(warc.read_captures(spark, path))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def held_out() -> Column:
    """Whether a document is kept back from learning: one in five, by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document, learning from those that aren't held out."""
    documents = read_table(spark, folder, "documents")
    samples = language.sample_languages(documents.where(~held_out()))
    found = language.identify_languages(documents, samples, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that each document shares with benchmark items in runs of ten."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by differences of two bits at most."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), keep=["doc_id"])


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of several lines that other documents already hold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_chunks(documents)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data by surrogates.

    The key is the setting ``spark.bedside.surrogateKey``; without one, surrogates differ from run to run.
    """
    key = spark.conf.get("spark.bedside.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), key.encode(), keep=["doc_id"])


def source_weights(documents: DataFrame) -> DataFrame:
    """Give the sources, in code point order with null last, the ``SOURCE_WEIGHTS`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(SOURCE_WEIGHTS))) + 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn.cast("int"))
    return documents.select("source").distinct().select("source", weight.alias("weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources to their target shares and tell how many words of each document are taken."""
    documents = read_table(spark, folder, "documents")
    return mixture.words_taken(documents, source_weights(documents), keep=["doc_id"])


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove words in passages of twenty that occur earlier in the corpus."""
    found = substrings.remove_repeated_passages(read_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its repetition and by how far its histograms lie from its language's."""
    documents = read_table(spark, folder, "documents")
    judged = quality.judge(documents, quality.learn_references(documents), keep=["doc_id"])
    return judged.select("doc_id", *quality.BASE_COLUMNS, "base_failed", "kept", "class_distance", "word_distance")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document, weak parts only where their complement is near."""
    return secret_scan.scan(read_table(spark, folder, "documents"), keep=["doc_id"])


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Show for each language what five filters remove, good and toxic documents apart, in every order."""
    measured = stored(filter_audit.measure_texts(read_table(spark, folder, "documents"), keep=["doc_id", "lang"]), "filter-measures")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = filter_audit.mark_copies(measured).join(labels, "doc_id", "left")
    filters = {name: F.expr(condition) for name, condition in FILTERS.items()}
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return filter_audit.audit(labelled, filters, F.coalesce("lang", F.lit("")), marks)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, most likely those that read like the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their runs of five words."""
    return similar_sets.similar_documents(read_table(spark, folder, "documents"), keep=["doc_id"])
