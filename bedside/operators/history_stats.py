"""Analyses of the stored reading history, one aggregation each.

Every report groups by encounter (or by hospital unit) and uses only
aggregates with partial, map-side combination, so an encounter holding a
large share of all readings (a long, continuously monitored stay) shrinks to
one row per task before the shuffle and is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.functions.numbers import comparable_parts
from bedside.operators.vitals import key_flag, latest_key, vitals_as_numbers
from bedside.schemas import ENCOUNTER, FLAG_COLUMNS

def _keyed():
    return F.col("cpmrn").isNotNull() & F.col("encounter").isNotNull()
_READING = ("cpmrn", "encounter", "vitalTimestamp", "HR", "RR")


#: Readings that one task groups at most, on average.
READINGS_PER_TASK = 200_000


def tasks_for(history: DataFrame, more: int = 0) -> int:
    """How many tasks should group the readings of ``history`` and ``more`` others."""
    return max(history.sparkSession.sparkContext.defaultParallelism, (history.count() + more) // READINGS_PER_TASK + 1)


def _dealt(history: DataFrame) -> DataFrame:
    """Readings dealt to tasks by encounter and time.

    Nearly all readings differ, so grouping them takes memory for each. The number of tasks
    grows with the readings, so that the memory of a task doesn't.
    """
    return history.repartition(tasks_for(history), *ENCOUNTER, "vitalTimestamp")


def experiment_encounters(history: DataFrame) -> DataFrame:
    """Encounters whose latest reading carries a true experiment flag, with flag counts."""
    chosen = F.coalesce(F.col("isChosenForExperiment"), F.lit(False))
    stats = history.where(_keyed()).groupBy(*ENCOUNTER).agg(
        key_flag(F.max(latest_key())).alias("_latest"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(chosen).alias("chosen_readings"),
        F.min(F.when(chosen, F.col("vitalTimestamp"))).alias("first_chosen_at"))
    return stats.where(F.col("_latest")).drop("_latest")


def repeated_readings(history: DataFrame) -> DataFrame:
    """Readings stored two or more times (all five values equal, null equal to null)."""
    return (history.groupBy(*_READING).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def corrected_readings(history: DataFrame) -> DataFrame:
    """Encounter times holding readings that differ in HR or RR under the merge's rule."""
    hr_n, hr_t = comparable_parts(F.col("HR"))
    rr_n, rr_t = comparable_parts(F.col("RR"))
    value = F.struct(hr_n.alias("hr_n"), hr_t.alias("hr_t"), rr_n.alias("rr_n"), rr_t.alias("rr_t"))
    dated = history.select(*_READING).where(_keyed() & F.col("vitalTimestamp").isNotNull())
    return (_dealt(dated)
            .groupBy(*ENCOUNTER, "vitalTimestamp")
            .agg(F.count_distinct(value).alias("versions"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("versions") >= 2))


def latest_vitals_per_encounter(history: DataFrame) -> DataFrame:
    """Per encounter, the latest time with a valid HR (and RR) and the greatest value at it."""
    numbers = vitals_as_numbers(history).where(_keyed())

    def latest(value: str):
        order = F.struct(F.col("vitalTimestamp").isNotNull().alias("dated"),
                         F.coalesce("vitalTimestamp", F.lit(0).cast("timestamp")).alias("at"),
                         F.col(value).alias("value"), F.col("vitalTimestamp").alias("ts"))
        return F.max(F.when(F.col(value).isNotNull(), order))

    stats = numbers.groupBy(*ENCOUNTER).agg(latest("hr").alias("h"), latest("rr").alias("r"))
    return stats.select(*ENCOUNTER, F.col("h.ts").alias("hr_at"), F.col("h.value").alias("hr"),
                        F.col("r.ts").alias("rr_at"), F.col("r.value").alias("rr"))


def encounter_reading_span(history: DataFrame) -> DataFrame:
    """Per encounter: rows, first and last reading time, and whether every row is discharged."""
    return history.where(_keyed()).groupBy(*ENCOUNTER).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("vitalTimestamp").alias("first_at"), F.max("vitalTimestamp").alias("last_at"),
        F.bool_and(F.coalesce(F.col("isDischarged"), F.lit(False))).alias("discharged"))


def reopened_encounters(history: DataFrame) -> DataFrame:
    """Encounters with both discharged and open rows."""
    discharged = F.coalesce(F.col("isDischarged"), F.lit(False))
    stats = history.where(_keyed()).groupBy(*ENCOUNTER).agg(
        F.count_if(discharged).alias("discharged_rows"), F.count_if(~discharged).alias("open_rows"),
        F.max(F.when(discharged, F.col("vitalTimestamp"))).alias("last_discharged_at"))
    return stats.where((F.col("discharged_rows") > 0) & (F.col("open_rows") > 0))


# Relative standard deviation of the distinct-count sketch; well inside a 5% error budget.
APPROX_RSD = 0.01


def _encounter_value():
    return F.when(_keyed(), F.struct(*ENCOUNTER))


def approx_distinct_encounters(history: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct encounters (HyperLogLog++) and the exact row count."""
    return history.agg(F.approx_count_distinct(_encounter_value(), rsd).alias("encounters"),
                       F.count(F.lit(1)).alias("rows"))


def approx_encounters_per_unit(history: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct encounters and exact rows per hospital unit."""
    return history.groupBy("hospitalName", "unitName").agg(
        F.approx_count_distinct(_encounter_value(), rsd).alias("encounters"),
        F.count(F.lit(1)).alias("rows"))


def study_arm_report(scored: DataFrame, patients: DataFrame, history: DataFrame) -> DataFrame:
    """Per study arm: patients, patients with each distress flag, and mean rates of their stored readings.

    ``scored`` holds roster rows with the flags of their patients. A patient counts once in each arm,
    and so does a reading, however often it is stored. Readings are summed up per encounter before
    they meet the arms.
    """
    members = scored.groupBy("study_arm", "_id").agg(*[F.max(c).alias(c) for c in FLAG_COLUMNS])
    flags = members.groupBy("study_arm").agg(
        F.count(F.lit(1)).alias("patients"), *[F.count_if(c).alias(c) for c in FLAG_COLUMNS])

    keys = patients.select("_id", F.col("CPMRN").alias("cpmrn"), F.col("encounters").alias("encounter"))
    stays = members.select("study_arm", "_id").join(keys, "_id").select("study_arm", *ENCOUNTER).dropna(subset=ENCOUNTER).distinct()
    readings = vitals_as_numbers(history.join(stays.select(*ENCOUNTER), list(ENCOUNTER), "left_semi")).distinct()
    sums = readings.groupBy(*ENCOUNTER).agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{c}_{f.__name__}") for c in ("hr", "rr") for f in (F.sum, F.count)])

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(f"mean_{c}")

    rates = stays.join(sums, list(ENCOUNTER)).groupBy(F.col("study_arm").alias("_arm")).agg(
        F.sum("n").alias("readings"), mean("hr"), mean("rr"))
    return flags.join(rates, F.col("study_arm").eqNullSafe(F.col("_arm")), "left").select(
        *flags.columns, F.coalesce("readings", F.lit(0)).alias("readings"), "mean_hr", "mean_rr")


def counted_readings(history: DataFrame) -> DataFrame:
    """Dated readings of known encounters with a numeric rate; those equal in all values count once."""
    numbers = vitals_as_numbers(_dealt(history.select(*_READING).where(_keyed() & F.col("vitalTimestamp").isNotNull())))
    return numbers.where(F.col("hr").isNotNull() | F.col("rr").isNotNull()).distinct()


def hourly_vitals(history: DataFrame) -> DataFrame:
    """Mean, least and greatest heart and respiratory rate per encounter and UTC hour.

    Readings equal in all values count once; hours without a reading have no row.
    """
    readings = counted_readings(history)
    rates = [aggregate(name).alias(f"{name}_{label}") for name in ("hr", "rr")
             for label, aggregate in (("mean", F.avg), ("min", F.min), ("max", F.max))]
    hour = F.date_trunc("hour", "vitalTimestamp").alias("hour")
    return readings.groupBy(*ENCOUNTER, hour).agg(F.count(F.lit(1)).alias("readings"), *rates)
