"""Restore patient numbers whose leading zeros were lost, as spreadsheets drop them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STAY = ("cpmrn", "encounter", "admissionTime")


def damaged_stays(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Stays stored under a number that lost its zeros: their ``rows``, and the ``restored`` number or null.

    A number is damaged if it has digits only, no leading zero, and no patient. It is restored from the
    one patient number that has zeros in front of it and a stay with the same encounter and admission;
    without such a number, or with several, ``restored`` is null.
    """
    suspects = history.where(F.col("cpmrn").rlike(r"^[1-9][0-9]*\z")).groupBy(*_STAY).agg(F.count(F.lit(1)).alias("rows"))
    known = patients.select(F.col("CPMRN").alias("cpmrn")).where("cpmrn is not null").distinct()
    padded = patients.where(F.col("CPMRN").rlike(r"^0+[1-9][0-9]*\z")).groupBy(
        F.ltrim("CPMRN", F.lit("0")).alias("cpmrn"), F.col("encounters").alias("encounter"), F.col("ICUAdmitDate").alias("admissionTime"),
    ).agg(F.min("CPMRN").alias("least"), F.max("CPMRN").alias("greatest"))
    matched = suspects.join(known, "cpmrn", "left_anti").join(padded, list(_STAY), "left")
    return matched.select(*_STAY, "rows", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias("restored"))


def restore_numbers(history: DataFrame, stays: DataFrame) -> DataFrame:
    """The history with the ``restored`` numbers of ``stays``; all other values and rows stay as they are."""
    found = stays.where("restored is not null").select(*_STAY, F.col("restored").alias("_restored"))
    number = F.coalesce("_restored", "cpmrn").alias("cpmrn")
    return history.join(found, list(_STAY), "left").select(*[number if c == "cpmrn" else F.col(c) for c in history.columns])
