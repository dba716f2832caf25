"""Census and cohort operators: admitted patients, bed lookups and the bed roster.

A bed is (hospitalName, unitName, bedNo) in documents and (hospital_name,
unit_name, bed_no) in the roster. Keys are compared as exact strings: no
trimming, case folding or number conversion, so '007' and '7' are different
beds. A bed with a null part matches nothing.

A bed lookup returns the document with the smallest ``_id`` on that bed,
admitted or not; callers who want the current occupant filter on admission
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.schemas import BED_COLUMNS, ROSTER_KEYS


def filter_admitted(patients: DataFrame) -> DataFrame:
    """Documents whose isCurrentlyAdmitted is true (null counts as not admitted)."""
    return patients.where(F.col("isCurrentlyAdmitted"))


def _with_bed(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("hospitalName").isNotNull() & F.col("unitName").isNotNull()
                          & F.col("bedNo").isNotNull())


def bed_lookup(patients: DataFrame) -> DataFrame:
    """Per bed: the smallest _id on it, the number of documents and of admitted ones.

    One aggregation; partial aggregates are combined before the shuffle, so a
    bed shared by many documents costs no more than any other.
    """
    return (_with_bed(patients)
            .groupBy(*BED_COLUMNS)
            .agg(F.min("_id").alias("_id"),
                 F.count(F.lit(1)).alias("occupants"),
                 F.count_if(F.coalesce(F.col("isCurrentlyAdmitted"), F.lit(False))).alias("admitted_occupants")))


def shared_beds(patients: DataFrame) -> DataFrame:
    """Beds that two or more admitted documents claim, with their ids in ascending order."""
    return (_with_bed(filter_admitted(patients))
            .groupBy(*BED_COLUMNS)
            .agg(F.count(F.lit(1)).alias("admitted"), F.sort_array(F.collect_list("_id")).alias("ids"))
            .where(F.col("admitted") >= 2))


def unit_census(patients: DataFrame) -> DataFrame:
    """Per hospital unit: admitted documents, distinct occupied beds and distinct encounters."""
    encounter = F.when(F.col("CPMRN").isNotNull() & F.col("encounters").isNotNull(),
                       F.struct("CPMRN", "encounters"))
    return (filter_admitted(patients)
            .groupBy("hospitalName", "unitName")
            .agg(F.count(F.lit(1)).alias("admitted"),
                 F.count_distinct("bedNo").alias("beds"),
                 F.count_distinct(encounter).alias("encounters")))


def _roster_beds(roster: DataFrame) -> DataFrame:
    keys = [F.col(k) for k in ROSTER_KEYS]
    cond = keys[0].isNotNull() & keys[1].isNotNull() & keys[2].isNotNull()
    return roster.where(cond).select(*[F.col(r).alias(b) for r, b in zip(ROSTER_KEYS, BED_COLUMNS)]).distinct()


def bed_picks(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """For each distinct roster bed that has documents: the bed and its smallest _id."""
    beds = _roster_beds(roster)
    return (_with_bed(patients).select(*BED_COLUMNS, "_id")
            .join(beds, list(BED_COLUMNS), "left_semi")
            .groupBy(*BED_COLUMNS).agg(F.min("_id").alias("_id")))


def current_encounters(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct (cpmrn, encounter) of the patients now on the listed beds.

    Where several admitted documents claim a bed, the one with the smallest ``_id`` counts.
    """
    admitted = filter_admitted(patients)
    picks = bed_picks(admitted, roster).select("_id")
    chosen = admitted.select("_id", F.col("CPMRN").alias("cpmrn"), F.col("encounters").alias("encounter"))
    return chosen.join(picks, "_id", "left_semi").select("cpmrn", "encounter").dropna().distinct()


def _bed_condition(roster: DataFrame, beds: DataFrame):
    return ((roster["hospital_name"] == beds["hospitalName"])
            & (roster["unit_name"] == beds["unitName"])
            & (roster["bed_no"] == beds["bedNo"]))


def roster_cohort(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per roster row whose bed has a document: all roster columns plus that bed's _id.

    A bed listed n times gives n rows; roster rows without a document give none.
    """
    picks = bed_picks(patients, roster)
    return (roster.join(picks, _bed_condition(roster, picks), "inner")
            .select(*[roster[c] for c in roster.columns], picks["_id"]))


def unmatched_roster_beds(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster rows whose bed has no document at all, repeats kept; null keys included."""
    beds = _with_bed(patients).select(*BED_COLUMNS).distinct()
    return roster.join(beds, _bed_condition(roster, beds), "left_anti")


def roster_enrich(base: DataFrame, roster: DataFrame, suffix: str = "_csv") -> DataFrame:
    """Left-join documents (or base rows) to the roster by bed.

    Each document gets one row per matching roster row, or one row with null
    roster columns. Roster columns whose names clash with document columns
    get ``suffix``; the roster key columns are not kept.
    """
    taken = set(base.columns)
    renamed = roster.select(*[
        F.col(c).alias(c + suffix if c in taken and c not in ROSTER_KEYS else c) for c in roster.columns
    ])
    joined = base.join(renamed, _bed_condition(renamed, base), "left")
    return joined.select(*[base[c] for c in base.columns],
                         *[renamed[c] for c in renamed.columns if c not in ROSTER_KEYS])
