"""Breathing warnings from a stream, repaired patient numbers and the research release, on made-up rows."""

from datetime import datetime, timedelta

import pytest
from bedside.plans import jobs, queries
from bedside.plans.reference_sql import reference_sql
from bedside.sources.store import VersionedTable
from bedside.streaming.breathing import WARNING_SCHEMA, breathing_warnings, write_warnings
from compare import diff, duck

START = datetime(2027, 1, 1, 5)
CENSUS = ("snapshot_id long, CPMRN string, encounters string, hospitalName string, unitName string, bedNo string, ICUAdmitDate timestamp, "
          "isCurrentlyAdmitted boolean, vitals array<struct<timestamp:timestamp,daysHR:string,daysRR:string,isVerified:boolean>>")


def capture(number, stay, *readings):
    vitals = [(None if hours is None else START + timedelta(hours=hours), None, rr, verified) for hours, rr, verified in readings]
    return (number, stay, "1", "h", None, "7", START, number % 2 == 0, vitals)


def test_warnings_are_written_once_whatever_arrives_late_or_again(spark, scratch):
    captures = [
        capture(1, "a", (0, "15", True), (6, " 30 ", True), (6.01, "40", True), (5, "x", True)),
        capture(2, "a", (0, "15", True), (6, "30", True), (6.01, "40", True), (9, "41", True), (8, "31", False), (None, "10", True)),
        capture(3, "a", (8, "31", True), (9, "41", True)),                                  # verified late
        capture(4, "b", (0, "15", True), (0, "50", True), (6.01, "40", True)),              # same time, and too long ago
        capture(5, None, (0, "15", True), (1, "40", True)),
    ]
    want = {("a", 6, 30.0), ("a", 6.01, 40.0), ("a", 9, 41.0)}
    feed = f"{scratch}/feed"

    def warnings():
        found = spark.read.schema(WARNING_SCHEMA).parquet(f"{scratch}/out/warnings").collect()
        return sorted((r.cpmrn, round((r.vitalTimestamp - START).total_seconds() / 3600, 2), r.rr) for r in found)

    runs = 0
    for row in [captures[2], captures[0], captures[3], captures[1], captures[4], captures[0]]:
        spark.createDataFrame([row], CENSUS).write.mode("append").parquet(feed)
        before = warnings() if runs else []
        write_warnings(spark.readStream.schema(CENSUS).parquet(feed), f"{scratch}/out").awaitTermination()
        assert set(before) <= set(warnings())
        runs += 1
    assert warnings() == sorted(want)
    assert breathing_warnings(spark.createDataFrame(captures, CENSUS)).count() == len(want)


@pytest.mark.parametrize("name", ["stream_breathing_warnings", "repair_history_numbers"])
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    folder = str(data_dir / "odd")
    found, sql = getattr(queries, name)(spark, folder), reference_sql()[name]
    if name == "stream_breathing_warnings":   # the place may come from any capture
        key = "cpmrn, encounter, vitalTimestamp, rr"
        found, sql = found.select(*key.split(", ")), f"SELECT {key} FROM ({sql.rstrip().rstrip(';')})"
    problem = diff(found, duck(folder), sql)
    assert problem is None, problem


def test_numbers_are_restored_only_with_one_clear_match(spark, scratch):
    day, other = datetime(2026, 10, 1), datetime(2026, 10, 2)
    patients = spark.createDataFrame(
        [("0012", "1", day), ("0012", "1", day), ("034", "1", day), ("0034", "1", day), ("56", "1", day), ("056", "1", day), ("078", "1", None)],
        "CPMRN string, encounters string, ICUAdmitDate timestamp")
    numbers = [("12", "1", day), ("12", "1", day), ("12", "2", day), ("12", "1", other), ("34", "1", day), ("56", "1", day), ("78", "1", None),
               ("0012", "1", day), ("CP12", "1", day), (None, "1", day)]
    history = spark.createDataFrame(numbers, "cpmrn string, encounter string, admissionTime timestamp")
    store = VersionedTable(spark, f"{scratch}/store")
    result = jobs.repair_history_numbers(patients, store, history)
    assert (result.rows_restored, result.rows_left) == (2, 4)
    want = [("0012", "1", day)] * 2 + numbers[2:]
    assert sorted(map(tuple, store.read().collect()), key=str) == sorted(want, key=str)
    assert jobs.repair_history_numbers(patients, store, store.read()).version is None and len(store.versions()) == 1
