"""Document scans, serialization and approximate counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bedside.operators import history_stats
from bedside.operators.serialize import serialize_columns
from bedside.sources.documents import scan_documents

SCHEMA = "_id string, isCurrentlyAdmitted boolean, secret string, ICUAdmitDate timestamp"


def test_json_scan_keeps_allowed_fields_and_fails_on_a_corrupt_line(spark, scratch):
    good = f"{scratch}/good.jsonl"
    with open(good, "w") as f:
        # Made-up documents for the test.
        f.write('{"_id": "a", "isCurrentlyAdmitted": true, "secret": "x"}\n{"_id": "b"}\n')
    df = scan_documents(spark, good, fmt="json", schema=SCHEMA)
    assert df.columns == ["_id", "isCurrentlyAdmitted", "ICUAdmitDate"]
    assert df.count() == 2
    bad = f"{scratch}/bad.jsonl"
    with open(bad, "w") as f:
        f.write('{"_id": "a"}\n{"_id": "b", \n')
    with pytest.raises(Exception):
        scan_documents(spark, bad, fmt="json", schema=SCHEMA).collect()


def test_serialize_renders_timestamps_at_any_depth(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2027, 1, 1, 2, 3, 4), [(dt.datetime(2027, 1, 1, 2, 3, 4, 5),)])],
        "_id string, at timestamp, items array<struct<t:timestamp>>")
    row = serialize_columns(df).first()
    assert row.at == "2027-01-01T02:03:04"
    assert row.items[0].t == "2027-01-01T02:03:04.000005"


def test_approximate_encounter_counts_are_within_five_percent(spark, data_dir):
    history = spark.read.parquet(str(data_dir / "sf0.01" / "vitals_history.parquet"))
    keyed = history.where(F.col("cpmrn").isNotNull() & F.col("encounter").isNotNull())
    exact = keyed.select("cpmrn", "encounter").distinct().count()
    row = history_stats.approx_distinct_encounters(history).first()
    assert abs(row.encounters - exact) <= 0.05 * exact and row.rows == history.count()
    per_unit = history_stats.approx_encounters_per_unit(history).collect()
    exact_units = {(r.hospitalName, r.unitName): r["n"] for r in keyed.groupBy("hospitalName", "unitName")
                   .agg(F.count_distinct("cpmrn", "encounter").alias("n")).collect()}
    for r in per_unit:
        expected = exact_units.get((r.hospitalName, r.unitName), 0)
        assert abs(r.encounters - expected) <= 0.05 * expected


def test_command_line_live_run_then_rerun_adds_nothing(spark, data_dir, scratch):
    from bedside.__main__ import main

    root = data_dir / "sf0.001"
    args = ["live", "--patients", str(root / "patients.parquet"), "--history", f"{scratch}/store",
            "--seed", str(root / "vitals_history.parquet")]
    first = main(args)
    again = main(args)
    assert first["rows_added"] > 0 and again["rows_added"] == 0
    assert again["total_rows"] == first["total_rows"]


def test_command_line_roster_and_replay(spark, data_dir, scratch):
    from bedside.__main__ import main

    root = data_dir / "sf0.001"
    roster_csv = f"{scratch}/roster"
    spark.read.parquet(str(root / "bed_roster.parquet")).write.option("header", True).option("escape", '"') \
        .csv(roster_csv)
    run = main(["roster", "--patients", str(root / "patients.parquet"), "--roster", roster_csv,
                "--out", f"{scratch}/out"])
    assert run["listed"] == spark.read.parquet(str(root / "bed_roster.parquet")).count()
    assert run["matched"] > 0 and run["features"] and run["base"]
    replay = main(["replay", "--census", str(root / "census_snapshots.parquet"),
                   "--manifest", str(root / "snapshot_manifest.parquet"), "--history", f"{scratch}/history",
                   "--seed", str(root / "vitals_history.parquet")])
    assert replay["applied"] == [1, 2, 3, 4, 5, 7, 8, 9]


def test_command_line_streams(spark, data_dir, scratch):
    from bedside.__main__ import main

    root = data_dir / "sf0.001"
    spark.read.parquet(str(root / "census_snapshots.parquet")).write.parquet(f"{scratch}/census/part1")
    spark.read.parquet(str(root / "patient_exports.parquet")).write.parquet(f"{scratch}/exports/part1")
    census = main(["stream-census", "--census-dir", f"{scratch}/census",
                   "--manifest", str(root / "snapshot_manifest.parquet"), "--history", f"{scratch}/history",
                   "--work", f"{scratch}/census-work", "--seed", str(root / "vitals_history.parquet")])
    assert census["last_applied"] == 9
    exports = main(["stream-exports", "--exports-dir", f"{scratch}/exports", "--patients-store",
                    f"{scratch}/patients", "--work", f"{scratch}/export-work", "--flags-store", f"{scratch}/flags"])
    assert exports["version"] == 1
