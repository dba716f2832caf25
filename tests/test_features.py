"""Flag rules on small documents built here, covering the edge cases of each rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bedside.functions.fields import Fields
from bedside.functions.documents import note_values, plucked_texts
from bedside.operators import features
from bedside.operators.reshape import build_base

ATTRS = "map<string,struct<value:string,unit:string>>"
DOCS = f"array<struct<label:string,reportedAt:timestamp,attributes:{ATTRS}>>"
SCHEMA = (
    "_id string, chiefComplaint string, diagnoses array<string>, signsAtAdmission array<string>, "
    "notes struct<finalNotes:array<struct<content:array<struct<components:"
    "array<struct<displayName:string,value:string>>>>>>>, "
    "orders struct<active:struct<medications:array<struct<name:string>>,"
    "communications:array<struct<message:string>>>>, "
    f"documents {DOCS}"
)


def at(day):
    return dt.datetime(2026, 12, day, 8, 0)


def report(label, day, **attrs):
    return (label, at(day) if day else None, {k: (v, None) if v is not None else None for k, v in attrs.items()})


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def doc(_id, complaint=None, diagnoses=None, signs=None, notes=None, meds=None, comms=None, documents=None):
    orders = {"active": {"medications": [{"name": m} for m in meds] if meds is not None else None,
                         "communications": [{"message": m} for m in comms] if comms is not None else None}}
    return (_id, complaint, diagnoses, signs, {"finalNotes": notes} if notes is not None else None, orders, documents)


def flags(spark, rows, name):
    out = features.scored_flags(frame(spark, rows)).select("_id", name).collect()
    return {r["_id"]: r[name] for r in out}


def test_keyword_rules_are_plain_case_insensitive_substrings(spark):
    rows = [
        doc("a", diagnoses=["Community PNEUMONIA"]),
        doc("b", diagnoses=["asthma"]),
        doc("c", diagnoses=["ashtma"]),
        doc("d", diagnoses=None),
        doc("e", diagnoses=[None, "fracture"]),
        doc("f", signs=["post", "surgery"]),
    ]
    assert flags(spark, rows, "isRelevantDiagnose") == {
        "a": True, "b": False, "c": True, "d": False, "e": False, "f": False}


def test_symptoms_do_not_understand_negation(spark):
    rows = [doc("a", complaint="No chest pain"), doc("b", complaint="chest-pain"), doc("c", complaint=None)]
    assert flags(spark, rows, "isRelevantSymptoms") == {"a": True, "b": False, "c": False}


def test_order_rule_skips_communications_and_matches_inside_words(spark):
    rows = [doc("a", meds=["University protocol"]), doc("b", comms=["lasix"]), doc("c", meds=[])]
    assert flags(spark, rows, "isRelevantOrder") == {"a": True, "b": False, "c": False}


def test_single_keyword_and_empty_keyword(spark):
    df = frame(spark, [doc("a", complaint="No Chest Pain"), doc("b", complaint=None)])
    got = df.select("_id", features.keyword_flag(df, "chest pain", "chiefComplaint").alias("f"),
                    features.keyword_flag(df, "", "chiefComplaint").alias("empty")).collect()
    assert {r["_id"]: (r["f"], r["empty"]) for r in got} == {"a": (True, False), "b": (False, False)}


def note(*contents):
    return {"content": [{"components": [{"displayName": k, "value": v} for k, v in c]} for c in contents]}


def test_note_values_read_only_first_content_and_skip_empty_content(spark):
    rows = [
        doc("a", notes=[note([("Diagnosis", "lung abscess"), ("diagnosis", "x"), ("Diagnosis", None)])]),
        doc("b", notes=[note([("Plan", "rest")], [("Diagnosis", "second only")])]),
        doc("c", notes=[{"content": []}, note([("Diagnosis", "after empty")])]),
        doc("d", notes=None),
    ]
    df = frame(spark, rows)
    got = df.select("_id", note_values(Fields(df).get("notes.finalNotes"), "Diagnosis").alias("v")).collect()
    assert {r["_id"]: r["v"] for r in got} == {
        "a": ["lung abscess"], "b": [], "c": ["after empty"], "d": []}
    assert flags(spark, rows, "isRelevantDiagnose")["a"] is True


def test_plucked_order_values_splice_lists(spark):
    df = spark.createDataFrame([("a", [(["a", "b"],), (["c"],), (None,)])],
                               "_id string, meds array<struct<name:array<string>>>")
    got = df.select(plucked_texts(Fields(df).get("meds"), "name").alias("t")).first()["t"]
    assert got == ["a", "b", "c"]


@pytest.mark.parametrize("reports, expected", [
    ([report("ABG", 1, pH="7.35", HCO3="20")], False),
    ([report("ABG", 1, pH="7.34")], True),
    ([report("ABG", 1, pH="7.6")], False),
    ([report("ABG", 1, ph="7.0")], False),
    ([report("abg", 1, pH="7.0")], False),
    ([report("ABG", 1, pH="7.0"), report("ABG", 2)], False),
    ([report("ABG", 1, pH="7.4"), report("ABG", 1, pH="7.0")], False),
    ([report("ABG", None, pH="7.4"), report("ABG", 1, pH="7.0")], True),
    ([report("ABG", 1, pH=" 7.30 ")], True),
    ([report("ABG", 1, pH="7,30")], False),
])
def test_abg_uses_only_the_latest_report(spark, reports, expected):
    assert flags(spark, [doc("a", documents=reports)], "isAbgAbnormal") == {"a": expected}


@pytest.mark.parametrize("value, expected", [
    ("300", False), (" 301 ", True), (">300", False), ("NaN", False), ("inf", False), ("1e3", True),
    ("", False), (None, False),
])
def test_rbs_threshold_and_number_rule(spark, value, expected):
    assert flags(spark, [doc("a", documents=[report("RBS", 1, rbs=value)])], "isRbsAbnormal") == {"a": expected}


def test_ketones_and_diabetic_ketosis(spark):
    high = report("RBS", 1, rbs="400")
    rows = [
        doc("neg", documents=[high, report("URINE ROUTINE", 2, **{"urine ketones": "negative"})]),
        doc("blank", documents=[high, report("urine routine", 2, **{"urine ketones": ""})]),
        doc("absent", documents=[high, report("Urine Routine", 2)]),
        doc("spaced", documents=[high, report("Urine routine ", 2, **{"urine ketones": "2+"})]),
        doc("nolabel", documents=[high, report(None, 3), report("Urine Routine", 2, **{"urine ketones": "1+"})]),
        doc("lowrbs", documents=[report("RBS", 1, rbs="100"), report("Urine Routine", 2, **{"urine ketones": "1+"})]),
    ]
    assert flags(spark, rows, "isDiabeticKetosis") == {
        "neg": True, "blank": True, "absent": False, "spaced": False, "nolabel": True, "lowrbs": False}


def test_feature_table_is_the_same_from_raw_or_flattened_documents(spark, data_dir):
    patients = spark.read.parquet(str(data_dir / "sf0.001" / "patients.parquet"))
    raw = features.feature_table(patients)
    flat = features.feature_table(build_base(patients))
    assert len(raw.columns) == 46 and raw.columns == flat.columns
    assert raw.exceptAll(flat).isEmpty() and flat.exceptAll(raw).isEmpty()


def test_feature_table_of_empty_input_keeps_columns(spark, data_dir):
    patients = spark.read.parquet(str(data_dir / "sf0.001" / "patients.parquet")).limit(0)
    table = features.feature_table(patients)
    assert len(table.columns) == 46 and table.isEmpty()


def test_keyword_matches_agree_with_flags(spark, data_dir):
    patients = spark.read.parquet(str(data_dir / "sf0.01" / "patients.parquet"))
    scored = features.scored_flags(patients)
    matches = features.keyword_matches(patients)
    for rule in features.KEYWORD_RULES:
        flagged = scored.where(F.col(rule.name)).select("_id")
        explained = matches.where(F.col("rule") == rule.name).select("_id").distinct()
        assert flagged.exceptAll(explained).isEmpty() and explained.exceptAll(flagged).isEmpty()


def test_lab_breach_details_agree_with_flags(spark, data_dir):
    patients = spark.read.parquet(str(data_dir / "sf0.01" / "patients.parquet"))
    scored = features.scored_flags(patients)
    details = features.lab_breach_details(patients)
    for rule in features.LAB_RULES:
        flagged = scored.where(F.col(rule.name)).select("_id")
        explained = details.where(F.col("rule") == rule.name).select("_id").distinct()
        assert flagged.exceptAll(explained).isEmpty() and explained.exceptAll(flagged).isEmpty()

