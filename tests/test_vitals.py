"""Reading extraction and the history merge, on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from bedside.operators import history_stats, vitals
from bedside.schemas import HISTORY_SCHEMA

VITALS = "array<struct<timestamp:timestamp,daysHR:string,daysRR:string,isVerified:boolean>>"
PATIENTS = (f"_id string, CPMRN string, encounters string, hospitalName string, unitName string, bedNo string, "
            f"isCurrentlyAdmitted boolean, ICUAdmitDate timestamp, vitals {VITALS}")


def t(hour):
    return dt.datetime(2027, 1, 1, hour, 0) if hour is not None else None


def history_row(cpmrn, enc, hour, hr, rr="18", chosen=False, discharged=False):
    return (cpmrn, enc, "H", "U", "1", hr, rr, t(hour), t(0), chosen, discharged)


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def snapshot(spark, rows):
    return spark.createDataFrame([r[:9] + (False, False) for r in rows], HISTORY_SCHEMA)


def as_set(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_extract_keeps_verified_readings_with_a_value(spark):
    readings = [(t(1), None, None, True), (t(2), "0", None, True), (None, "", "12", True),
                (t(3), "90", "20", False), (t(4), "91", None, None), (t(5), "92", None, True)]
    df = spark.createDataFrame([("p", "C1", "1", "H", "U", "7", True, t(0), readings)], PATIENTS)
    got = vitals.extract_vitals(df)
    assert got.columns == list(HISTORY_SCHEMA.fieldNames())
    assert sorted((r.HR, r.RR) for r in got.collect()) == [("", "12"), ("0", None), ("92", None)]


def test_new_readings_compare_numbers_as_numbers_and_blank_as_null(spark):
    stored = history(spark, [history_row("0012", "1", 1, "80.0"), history_row("0012", "1", None, "", rr=None)])
    snap = snapshot(spark, [history_row("0012", "1", 1, "80"), history_row("0012", "1", None, None, rr=" "),
                            history_row("0012", "1", 1, "81"), history_row("0012", "1", 1, "81"),
                            history_row("12", "1", 1, "80")])
    fresh = vitals.new_vitals(stored, snap)
    assert as_set(fresh, "cpmrn", "HR") == [("0012", "81"), ("0012", "81"), ("12", "80")]


def test_merge_marks_absent_encounters_and_inherits_latest_flag(spark):
    stored = history(spark, [
        history_row("A", "1", 1, "80", chosen=True), history_row("A", "1", 2, "81", chosen=False),
        history_row("B", "1", 1, "70", chosen=True),
        history_row("C", "1", 3, "60", chosen=None), history_row("C", "1", 3, "61", chosen=False),
        history_row(None, "1", 1, "50"),
    ])
    snap = snapshot(spark, [history_row("A", "1", 5, "90"), history_row("B", "1", 5, "91"),
                            history_row("C", "1", 5, "92"), history_row("D", "1", 5, "93"),
                            history_row(None, "1", 5, "94")])
    snap = snap.where(F.col("cpmrn") != "B")
    merged = vitals.merge_vitals(stored, snap)
    added = {r.cpmrn: r.isChosenForExperiment for r in merged.where(F.col("vitalTimestamp") == t(5)).collect()}
    assert added == {"A": False, "C": False, "D": False}
    discharged = {(r.cpmrn, r.HR): r.isDischarged for r in merged.where(F.col("vitalTimestamp") != t(5)).collect()}
    assert discharged[("B", "70")] is True and discharged[("A", "80")] is False
    assert discharged[(None, "50")] is False
    assert merged.count() == 6 + 3


def test_ties_in_latest_flag_prefer_true_then_false_then_null(spark):
    stored = history(spark, [history_row("A", "1", 3, "80", chosen=None), history_row("A", "1", 3, "81", chosen=True),
                             history_row("B", "1", 3, "80", chosen=None), history_row("B", "1", 3, "81", chosen=False),
                             history_row("C", "1", None, "80", chosen=True), history_row("C", "1", 1, "81", chosen=None)])
    latest = {r.cpmrn: r.isChosenForExperiment for r in vitals.latest_experiment_flag(stored).collect()}
    assert latest == {"A": True, "B": False, "C": None}


def test_empty_snapshot_discharges_every_row(spark):
    stored = history(spark, [history_row("A", "1", 1, "80"), history_row(None, None, 1, "80")])
    merged = vitals.merge_vitals(stored, snapshot(spark, []))
    assert [r.isDischarged for r in merged.collect()] == [True, True]


def test_empty_history_takes_the_snapshot_without_null_keys(spark):
    merged = vitals.merge_vitals(history(spark, []), snapshot(spark, [history_row("A", "1", 1, "80"),
                                                                      history_row(None, "1", 1, "80")]))
    assert as_set(merged, "cpmrn", "isChosenForExperiment", "isDischarged") == [("A", False, False)]


def test_merge_properties(spark, data_dir):
    """Applying a snapshot twice adds nothing, history never shrinks, discharge never reverts,
    and stored rows change only in isDischarged."""
    root = data_dir / "sf0.001"
    stored = spark.read.parquet(str(root / "vitals_history.parquet"))
    patients = spark.read.parquet(str(root / "patients.parquet"))
    snap = vitals.extract_vitals(patients.where("isCurrentlyAdmitted"))
    merged = vitals.merge_vitals(stored, snap)
    once = spark.createDataFrame(merged.collect(), merged.schema)
    twice = vitals.merge_vitals(once, snap)
    assert twice.count() == once.count() >= stored.count()
    assert stored.where("isDischarged").count() <= once.where("isDischarged").count()
    keep = [c for c in stored.columns if c != "isDischarged"]
    assert stored.select(*keep).exceptAll(once.select(*keep)).isEmpty()
    assert once.where("isDischarged").select(*keep).exceptAll(twice.where("isDischarged").select(*keep)).isEmpty()


def test_merge_does_not_depend_on_partitioning(spark, data_dir):
    root = data_dir / "sf0.001"
    stored = spark.read.parquet(str(root / "vitals_history.parquet"))
    snap = vitals.extract_vitals(spark.read.parquet(str(root / "patients.parquet")).where("isCurrentlyAdmitted"))
    a = vitals.merge_vitals(stored, snap)
    b = vitals.merge_vitals(stored.repartition(7), snap.repartition(3))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_updates_equal_full_merges(spark, data_dir, scratch):
    from bedside.plans.jobs import update_history
    from bedside.sources.history import read_history
    from bedside.sources.store import VersionedTable

    root = data_dir / "sf0.001"
    stored = read_history(spark, str(root / "vitals_history.parquet"))
    patients = spark.read.parquet(str(root / "patients.parquet"))
    first = vitals.extract_vitals(patients.where("isCurrentlyAdmitted"))
    second = vitals.extract_vitals(patients.where("isCurrentlyAdmitted AND hospitalName IS NOT NULL"))
    store = VersionedTable(spark, f"{scratch}/store")
    update_history(spark, first, store, stored)
    result = update_history(spark, second, store)
    expected = vitals.merge_vitals(vitals.merge_vitals(stored, first), second)
    got = read_history(spark, store)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert result.total_rows == expected.count()
    assert result.discharged_rows == expected.where("isDischarged").count()


def test_readings_of_a_long_stay_go_to_several_tasks(spark):
    stay = spark.range(4000).select(
        F.lit("C1").alias("cpmrn"), F.lit("1").alias("encounter"), F.timestamp_seconds("id").alias("vitalTimestamp"), F.lit("80").alias("HR"))
    stored = vitals.conform_history(stay)
    current = snapshot(spark, [history_row("C1", "1", 1, "80")])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for joined in (vitals.within_snapshot(stored, current), vitals.mark_discharged(stored, current)):
            tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(tasks) == 4000 and max(tasks) < 2400
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_tasks_that_group_readings_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(history_stats, "READINGS_PER_TASK", 10)
    stored = history(spark, [history_row(f"C{k}", "1", k % 24, "80") for k in range(200)])
    readings = history_stats.counted_readings(stored)
    assert readings.rdd.getNumPartitions() > 20 and readings.count() == 200
    again = stored.unionByName(stored.withColumn("HR", F.lit("81")))
    assert {(r.versions, r.rows) for r in history_stats.corrected_readings(again).collect()} == {(2, 2)}
