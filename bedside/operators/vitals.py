"""Heart-rate and respiratory-rate readings: snapshot extraction and history merge.

A snapshot is one row per verified reading of the documents in a census. The
stored history only grows: a merge appends readings it does not hold yet and
marks encounters missing from the snapshot as discharged, the only change it
ever makes to stored rows.

Semantics kept on purpose:

* "Discharged" means absent from the snapshot, so an admitted encounter with
  no verified reading is marked too, and rows stay discharged if the
  encounter returns.
* Readings are compared with history only; repeats within one snapshot are
  all added, and a re-entered reading with another value is added beside the
  old one.
* New readings inherit the experiment flag of their encounter's latest stored
  reading (false without history); nothing here ever sets it to true.

Snapshot rows with a null cpmrn or encounter are rejected (and counted by the
jobs) rather than stored, because later merges could never match them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.functions.numbers import comparable_parts, parse_number
from bedside.operators.reshape import conform_columns
from bedside.schemas import ENCOUNTER, HISTORY_FLAG_DEFAULTS, HISTORY_SCHEMA


def _key_present() -> Column:
    return F.col("cpmrn").isNotNull() & F.col("encounter").isNotNull()


def _qualifying(vitals: Column) -> Column:
    """Verified readings that carry an HR or RR value (empty text and '0' count)."""
    return F.filter(vitals, lambda v: F.coalesce(v["isVerified"], F.lit(False))
                    & (v["daysHR"].isNotNull() | v["daysRR"].isNotNull()))


def _reading_columns() -> list[Column]:
    return [
        F.col("CPMRN").alias("cpmrn"), F.col("encounters").alias("encounter"),
        F.col("hospitalName"), F.col("unitName"), F.col("bedNo"),
        F.col("v.daysHR").alias("HR"), F.col("v.daysRR").alias("RR"),
        F.col("v.timestamp").alias("vitalTimestamp"), F.col("ICUAdmitDate").alias("admissionTime"),
        F.lit(False).alias("isChosenForExperiment"), F.lit(False).alias("isDischarged"),
    ]


def extract_vitals(patients: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per verified reading that has HR or RR, in the eleven history columns.

    Readings are filtered inside each document's list before it is unnested,
    so unverified readings never become rows. Every reading carries the
    document's current bed, however old it is; nothing is de-duplicated and
    null timestamps are kept. ``keep`` names document columns to carry in front.
    """
    exploded = patients.select(*keep, "CPMRN", "encounters", "hospitalName", "unitName", "bedNo",
                               "ICUAdmitDate", F.explode(_qualifying(F.col("vitals"))).alias("v"))
    return exploded.select(*keep, *_reading_columns())


def capture_readings(census: DataFrame) -> DataFrame:
    """Readings of each census capture: admitted capture rows only, with snapshot_id and _id."""
    return extract_vitals(census.where(F.col("isCurrentlyAdmitted")), keep=("snapshot_id", "_id"))


def conform_history(df: DataFrame) -> DataFrame:
    """The eleven history columns in order, then any other columns; missing flags are false."""
    return conform_columns(df, HISTORY_SCHEMA, HISTORY_FLAG_DEFAULTS)


def vitals_as_numbers(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """HR and RR as doubles where the trimmed text is a plain number, else null. ``keep`` names columns to carry in front."""
    return history.select(*keep, "cpmrn", "encounter", "vitalTimestamp",
                          parse_number(F.col("HR")).alias("hr"), parse_number(F.col("RR")).alias("rr"))


def key_rejects(df: DataFrame) -> DataFrame:
    """Rows whose encounter key is incomplete."""
    return df.where(~_key_present())


def distinct_encounters(history: DataFrame) -> DataFrame:
    """Distinct (cpmrn, encounter) pairs with both values present."""
    return history.where(_key_present()).select(*ENCOUNTER).distinct()


#: Parts that the readings of each encounter are dealt to when they are joined.
ENCOUNTER_PARTS = 16


def join_encounters(readings: DataFrame, encounters: DataFrame, how: str) -> DataFrame:
    """Join readings to a table with one row for each encounter, by ``how``: 'left' or 'left_semi'.

    A long, continuously monitored stay can hold a tenth of all readings. So the readings of
    an encounter are dealt to several tasks, and each of these gets a copy of the encounter's row.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(ENCOUNTER_PARTS - 1)))
    part = F.pmod(F.hash("vitalTimestamp", "HR", "RR"), F.lit(ENCOUNTER_PARTS))
    return readings.withColumn("_part", part).join(encounters.withColumn("_part", parts), [*ENCOUNTER, "_part"], how).drop("_part")


def mark_chosen(history: DataFrame, chosen: DataFrame) -> DataFrame:
    """Set isChosenForExperiment on every reading of the distinct encounters ``chosen``; others keep theirs."""
    marks = chosen.select(*ENCOUNTER, F.lit(True).alias("_chosen"))
    flag = F.coalesce("_chosen", "isChosenForExperiment").alias("isChosenForExperiment")
    return history.join(marks, list(ENCOUNTER), "left").select(
        *[flag if c == "isChosenForExperiment" else F.col(c) for c in history.columns])


def snapshot_encounters(snapshot: DataFrame) -> DataFrame:
    return distinct_encounters(snapshot)


def discharged_encounters(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Encounters with history rows but no snapshot row."""
    return distinct_encounters(history).join(snapshot_encounters(snapshot), list(ENCOUNTER), "left_anti")


def mark_discharged(history: DataFrame, snapshot: DataFrame, snapshot_is_empty: bool = False) -> DataFrame:
    """Set isDischarged on every stored row of an encounter absent from the snapshot.

    The history is joined to the snapshot's distinct encounters (a census,
    small next to the history, so the planner can broadcast it) rather than
    to the set of discharged encounters, which would need the history's own
    distinct keys first. A true flag never reverts. Rows with an incomplete
    key are left alone, unless the snapshot is empty, when every row is
    marked.
    """
    columns = history.columns
    if snapshot_is_empty:
        return history.withColumn("isDischarged", F.lit(True)).select(*columns)
    present = snapshot_encounters(snapshot).withColumn("_in_snapshot", F.lit(True))
    joined = join_encounters(history, present, "left")
    absent = _key_present() & F.col("_in_snapshot").isNull()
    flagged = F.when(absent, F.lit(True)).otherwise(F.col("isDischarged"))
    return joined.withColumn("isDischarged", flagged).select(*columns)


def _reading_key(df: DataFrame) -> DataFrame:
    hr_number, hr_text = comparable_parts(F.col("HR"))
    rr_number, rr_text = comparable_parts(F.col("RR"))
    return df.withColumns({"_hr_n": hr_number, "_hr_t": hr_text, "_rr_n": rr_number, "_rr_t": rr_text})


_READING_KEY = ("vitalTimestamp", "_hr_n", "_hr_t", "_rr_n", "_rr_t")


def within_snapshot(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """History rows of encounters that the snapshot holds.

    Only these can match a snapshot reading or pass on an experiment flag, and
    the snapshot's encounters are a census (small next to the accumulated
    history), so the semi join lets adaptive execution broadcast them and
    later steps touch only the current patients' rows.
    """
    return join_encounters(history, snapshot_encounters(snapshot), "left_semi").select(*history.columns)


def known_readings(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What a merge looks up of stored readings: those of the snapshot's encounters, with their experiment flags."""
    return within_snapshot(history, snapshot).select(*ENCOUNTER, "vitalTimestamp", "HR", "RR", "isChosenForExperiment")


def new_vitals(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot rows (with a complete key) that match no stored reading.

    Two readings match within an encounter when their times are equal or both
    null and HR and RR each agree: as numbers when both are numbers ('80'
    equals '80.0'), otherwise as exact text with blank equal to null. Stored
    readings are reduced to distinct keys before the anti join, so repeated
    copies in the history cost nothing downstream.
    """
    columns = snapshot.columns
    stored = _reading_key(within_snapshot(history, snapshot)).select(*ENCOUNTER, *_READING_KEY).distinct()
    fresh = _reading_key(snapshot.where(_key_present()))
    cond = [fresh[c] == stored[c] for c in ENCOUNTER] + [fresh[c].eqNullSafe(stored[c]) for c in _READING_KEY]
    return fresh.join(stored, cond, "left_anti").select(*columns)


def flag_rank() -> Column:
    """Sort rank of the experiment flag: true 2, false 1, null 0."""
    flag = F.col("isChosenForExperiment")
    return F.when(flag, 2).when(~flag, 1).otherwise(0)


# Readings without a time sort below every valid time (Spark times span years 1 to 9999,
# whose microseconds times 4 lie far above this).
_UNDATED = -(1 << 62)


def latest_key() -> Column:
    """One sortable long per row: reading time first, then the flag rank.

    The time in microseconds is multiplied by 4 and the rank (true 2, false
    1, null 0) added, so ``max`` of this key picks the latest reading and,
    among equal times, true over false over null. A plain long keeps the
    aggregation hash-based with map-side partial results.
    """
    micros = F.unix_micros(F.col("vitalTimestamp"))
    return F.coalesce(micros * 4, F.lit(_UNDATED)) + flag_rank()


def key_time(key: Column) -> Column:
    """The reading time encoded in a ``latest_key`` (null for undated readings)."""
    return F.when(key >= F.lit(_UNDATED + 4), F.timestamp_micros(F.shiftright(key, 2)))


def key_flag(key: Column) -> Column:
    """The experiment flag encoded in a ``latest_key``."""
    rank = key.bitwiseAND(F.lit(3))
    return F.when(rank == 2, F.lit(True)).when(rank == 1, F.lit(False))


def latest_experiment_flag(history: DataFrame) -> DataFrame:
    """Per encounter: the flag of its most recent reading and that reading's time.

    The most recent reading has the greatest vitalTimestamp (null lowest);
    among tied rows true wins over false and false over null. Computed as one
    ``max`` over ``latest_key``, so partial aggregates shrink each encounter
    to one row per task before the shuffle, however many readings it has.
    """
    latest = history.where(_key_present()).groupBy(*ENCOUNTER).agg(F.max(latest_key()).alias("_key"))
    return latest.select(*ENCOUNTER, key_flag(F.col("_key")).alias("isChosenForExperiment"),
                         key_time(F.col("_key")).alias("latest_reading_at"))


def inherit_experiment_flag(new_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Stamp new readings with their encounter's latest stored flag (false without history).

    The history is reduced to one row per encounter before it is joined, so its
    readings are neither shuffled nor sorted for this.
    """
    columns = new_rows.columns
    latest = latest_experiment_flag(history).select(
        *ENCOUNTER, F.col("isChosenForExperiment").alias("_flag"), F.lit(True).alias("_has_history"))
    joined = new_rows.join(latest, list(ENCOUNTER), "left")
    flag = F.when(F.col("_has_history"), F.col("_flag")).otherwise(F.lit(False))
    return joined.withColumns({"isChosenForExperiment": flag, "isDischarged": F.lit(False)}).select(*columns)


def merge_vitals(history: DataFrame, snapshot: DataFrame, snapshot_is_empty: bool | None = None,
                 added_marker: str | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Merge a reading snapshot into the stored history.

    Stored rows come back unchanged except for isDischarged; readings the
    history lacks are appended with the inherited experiment flag,
    isDischarged false and any extra history columns null. Snapshot rows with
    an incomplete key are dropped. ``snapshot_is_empty`` may be passed when
    the caller already knows it, saving one job. ``added_marker`` names an
    extra boolean column that is true on appended rows, for counting during
    the write.

    ``lookup`` may hold the ``known_readings`` of the history, written before:
    new readings and inherited flags are then judged against them, and the
    history itself is read for discharge marking only.
    """
    history = conform_history(history)
    lookup = history if lookup is None else lookup
    snapshot = conform_columns(snapshot, HISTORY_SCHEMA, HISTORY_FLAG_DEFAULTS, keep_others=False)
    if snapshot_is_empty is None:
        snapshot_is_empty = snapshot.isEmpty()
    columns = list(history.columns) + ([added_marker] if added_marker else [])
    marked = mark_discharged(history, snapshot, snapshot_is_empty)
    if added_marker:
        marked = marked.withColumn(added_marker, F.lit(False))
    if snapshot_is_empty:
        return marked.select(*columns)
    added = inherit_experiment_flag(new_vitals(lookup, snapshot), lookup)
    if added_marker:
        added = added.withColumn(added_marker, F.lit(True))
    return marked.unionByName(added, allowMissingColumns=True).select(*columns)


def append_snapshot_rows(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every history row and every snapshot row, matched by column name; nothing compared."""
    return history.unionByName(snapshot, allowMissingColumns=True)

