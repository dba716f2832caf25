"""Named queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``patients``, ``patient_exports``, ``bed_roster``, ``vitals_history``,
``census_snapshots``, ``snapshot_manifest``, one Parquet table each) and
returns a DataFrame. Queries that write (exports, history versions, streams)
write under a fresh folder in the session's checkpoint root and return what
they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions.documents import note_values as note_value_list
from bedside.functions.documents import order_texts as order_text_list
from bedside.functions.fields import Fields
from bedside.operators import cohort, features, history_stats, vitals
from bedside.operators.exports import export_flags, export_vitals
from bedside.operators.reshape import NOTE_COLUMNS, build_base, flatten_structs
from bedside.operators.serialize import serialize_columns
from bedside.plans import jobs
from bedside.schemas import FLAG_COLUMNS, HISTORY_COLUMNS
from bedside.session import configure, read_table, table_path, work_dir
from bedside.sources.documents import allowed_fields
from bedside.sources.history import read_history
from bedside.sources.store import VersionedTable
from bedside.streaming.breathing import WARNING_SCHEMA, write_warnings
from bedside.streaming.census import stream_census_vitals as start_census_stream
from bedside.streaming.exports import stream_patient_exports as start_export_stream

# Parameters of the single-keyword, keyword-list and lab-range examples.
EXAMPLE_KEYWORD = ("chest pain", "chiefComplaint")
EXAMPLE_KEYWORDS = (("pneumonia", "ARDS"), ("diagnoses", "otherComplications"))
EXAMPLE_LAB = ("ABG", {"pCO2": (35.0, 45.0), "pO2": (80.0, None)})


# ---------------------------------------------------------------- inputs

def _patients(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return allowed_fields(read_table(spark, root, "patients"))


# The stored history carries one hand-maintained column beyond the eleven it is built from.
HISTORY_EXTRA = T.StructType([T.StructField("experimentNote", T.StringType())])


def _history(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_history(spark, table_path(root, "vitals_history"), extra=HISTORY_EXTRA)


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return vitals.extract_vitals(cohort.filter_admitted(_patients(spark, root)))


def _census(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "census_snapshots")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_manifest")


def _export_lines(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "patient_exports")


def _table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """A named table read as a file stream: new files in its folder become new micro-batches.

    A table that is a single file is streamed from the folder that holds it.
    """
    stream = spark.readStream.schema(schema)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream.parquet(table_path(root, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _one_row(spark: SparkSession, values: dict) -> DataFrame:
    schema = T.StructType([T.StructField(k, T.LongType()) for k in values])
    return spark.createDataFrame([tuple(int(v) for v in values.values())], schema)


def _flag(df: DataFrame, name: str, column) -> DataFrame:
    return df.select("_id", column.alias(name))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- documents and base table

def scan_documents(spark, root):
    """Patient documents restricted to the field allow-list."""
    return _patients(spark, root)


def admitted_patients(spark, root):
    """Documents of currently admitted patients."""
    return cohort.filter_admitted(_patients(spark, root))


def serialize_patients(spark, root):
    """Patient documents with every timestamp rendered as ISO text, at any depth."""
    return serialize_columns(_patients(spark, root))


def flatten_patients(spark, root):
    return flatten_structs(_patients(spark, root))


def note_values(spark, root):
    p = _patients(spark, root)
    notes = Fields(p).get("notes.finalNotes")
    return p.select("_id", *[note_value_list(notes, key).alias(name) for name, key in NOTE_COLUMNS])


def order_texts(spark, root):
    p = _patients(spark, root)
    return p.select("_id", order_text_list(Fields(p)).alias("order_texts"))


def build_base_table(spark, root):
    return _written(spark, build_base(_patients(spark, root)), "base-table")


# ---------------------------------------------------------------- flags and features

def keyword_flag(spark, root):
    p = _patients(spark, root)
    keyword, column = EXAMPLE_KEYWORD
    return _flag(p, "flag", features.keyword_flag(p, keyword, column))


def keyword_any(spark, root):
    p = _patients(spark, root)
    keywords, columns = EXAMPLE_KEYWORDS
    return _flag(p, "flag", features.keyword_any(p, keywords, columns))


def _rule_flag(spark, root, name):
    return features.scored_flags(_patients(spark, root)).select("_id", name)


def relevant_diagnosis(spark, root):
    return _rule_flag(spark, root, "isRelevantDiagnose")


def relevant_symptoms(spark, root):
    return _rule_flag(spark, root, "isRelevantSymptoms")


def relevant_history(spark, root):
    return _rule_flag(spark, root, "isRelevantHistory")


def relevant_order(spark, root):
    return _rule_flag(spark, root, "isRelevantOrder")


def abg_abnormal(spark, root):
    return _rule_flag(spark, root, "isAbgAbnormal")


def rbs_abnormal(spark, root):
    return _rule_flag(spark, root, "isRbsAbnormal")


def diabetic_ketosis(spark, root):
    return _rule_flag(spark, root, "isDiabeticKetosis")


def lab_out_of_range(spark, root):
    label, bounds = EXAMPLE_LAB
    return features.lab_out_of_range(_patients(spark, root), label, bounds).select("_id", "flag")


def ketones_recorded(spark, root):
    return features.with_ketones_flag(_patients(spark, root)).select("_id", "flag")


def latest_lab_report(spark, root):
    return features.latest_lab_reports(_patients(spark, root))


def keyword_matches(spark, root):
    return features.keyword_matches(_patients(spark, root))


def lab_breach_details(spark, root):
    return features.lab_breach_details(_patients(spark, root))


def admitted_abg_flags(spark, root):
    admitted = cohort.filter_admitted(_patients(spark, root))
    return features.scored_flags(admitted).select("_id", "isAbgAbnormal")


def respiratory_feature_table(spark, root):
    return _written(spark, features.feature_table(_patients(spark, root)), "feature-table")


# An example of rules of one's own: drugs given now, a noted diagnosis, and carbon dioxide in the blood.
EXAMPLE_RULES = (
    features.KeywordRule("isOnVasopressor", ("noradrenaline", "vasopressin"), ("orders.active.medications.name",)),
    features.KeywordRule("isSepsisNoted", ("sepsis",), ("diagnoses", "notesDiagnoses")),
    features.LabRule("isHypercapnic", "ABG", {"pCO2": (None, 45.0)}),
)


def own_rule_feature_table(spark, root):
    """The feature table with rules of the caller's own in place of the built-in ones."""
    return _written(spark, features.feature_table(_patients(spark, root), EXAMPLE_RULES), "own-rule-features")


def admitted_features(spark, root):
    return features.feature_table(cohort.filter_admitted(_patients(spark, root)))


def flag_counts_by_unit(spark, root):
    admitted = cohort.filter_admitted(_patients(spark, root))
    scored = features.scored_flags(admitted, keep=("hospitalName", "unitName"))
    return scored.groupBy("hospitalName", "unitName").agg(
        F.count(F.lit(1)).alias("patients"), *[F.count_if(F.col(n)).alias(n) for n in FLAG_COLUMNS])


# ---------------------------------------------------------------- census and roster

def unit_census(spark, root):
    return cohort.unit_census(_patients(spark, root))


def bed_lookup(spark, root):
    return cohort.bed_lookup(_patients(spark, root))


def shared_beds(spark, root):
    return cohort.shared_beds(_patients(spark, root))


# ---------------------------------------------------------------- readings and history

def extract_vitals(spark, root):
    return vitals.extract_vitals(_patients(spark, root))


def capture_readings(spark, root):
    return vitals.capture_readings(_census(spark, root))


def read_vitals_history(spark, root):
    return _history(spark, root)


def conform_history_columns(spark, root):
    configure(spark)
    return vitals.conform_history(read_table(spark, root, "vitals_history"))


def append_snapshot_rows(spark, root):
    return vitals.append_snapshot_rows(_history(spark, root), _snapshot(spark, root))


def vitals_as_numbers(spark, root):
    return vitals.vitals_as_numbers(_history(spark, root))


def distinct_encounters(spark, root):
    return vitals.distinct_encounters(_history(spark, root))


def discharged_encounters(spark, root):
    return vitals.discharged_encounters(_history(spark, root), _snapshot(spark, root))


def mark_discharged(spark, root):
    snapshot = _snapshot(spark, root)
    return vitals.mark_discharged(_history(spark, root), snapshot, snapshot.isEmpty())


def new_vitals(spark, root):
    return vitals.new_vitals(_history(spark, root), _snapshot(spark, root))


def latest_experiment_flag(spark, root):
    return vitals.latest_experiment_flag(_history(spark, root))


def inherit_experiment_flag(spark, root):
    history = _history(spark, root)
    return vitals.inherit_experiment_flag(vitals.new_vitals(history, _snapshot(spark, root)), history)


def snapshot_key_rejects(spark, root):
    readings = vitals.extract_vitals(cohort.filter_admitted(_patients(spark, root)), keep=("_id",))
    return vitals.key_rejects(readings).select(*HISTORY_COLUMNS, "_id")


def history_key_rejects(spark, root):
    return vitals.key_rejects(_history(spark, root))


def merge_vitals_snapshot(spark, root):
    return vitals.merge_vitals(_history(spark, root), _snapshot(spark, root))


def publish_vitals_history(spark, root):
    store = VersionedTable(spark, work_dir(spark, "history-store"))
    store.publish(_history(spark, root))
    return read_history(spark, store)


def update_vitals_history(spark, root):
    store = VersionedTable(spark, work_dir(spark, "history-store"))
    result = jobs.update_history(spark, _snapshot(spark, root), store, _history(spark, root))
    return _one_row(spark, result.counts())


def live_vitals_job(spark, root):
    store = VersionedTable(spark, work_dir(spark, "history-store"))
    history = _history(spark, root)
    jobs.live_vitals_job(spark, _patients(spark, root), store, history)
    return jobs.current_history(spark, store, history)


def publish_history_csv(spark, root):
    """The history published as CSV and read back."""
    store = VersionedTable(spark, work_dir(spark, "history-csv"))
    jobs.publish_history_csv(_history(spark, root), store)
    return read_history(spark, store, fmt="csv")


def repair_history_numbers(spark, root):
    """The history with patient numbers restored that lost their leading zeros."""
    store = VersionedTable(spark, work_dir(spark, "history-store"))
    history = _history(spark, root)
    jobs.repair_history_numbers(_patients(spark, root), store, history)
    return jobs.current_history(spark, store, history)


def research_release(spark, root, secret: bytes | None = None):
    """The patient table of a de-identified release; without a secret, nobody can link it to another release."""
    folder = work_dir(spark, "research-release")
    jobs.release_for_research(_patients(spark, root), _history(spark, root), secret or secrets.token_bytes(32), folder)
    return spark.read.parquet(f"{folder}/patients")


# ---------------------------------------------------------------- history analyses

def experiment_encounters(spark, root):
    return history_stats.experiment_encounters(_history(spark, root))


def repeated_readings(spark, root):
    return history_stats.repeated_readings(_history(spark, root))


def corrected_readings(spark, root):
    return history_stats.corrected_readings(_history(spark, root))


def latest_vitals_per_encounter(spark, root):
    return history_stats.latest_vitals_per_encounter(_history(spark, root))


def encounter_reading_span(spark, root):
    return history_stats.encounter_reading_span(_history(spark, root))


def reopened_encounters(spark, root):
    return history_stats.reopened_encounters(_history(spark, root))


def approx_distinct_encounters(spark, root):
    return history_stats.approx_distinct_encounters(_history(spark, root))


def approx_encounters_per_unit(spark, root):
    return history_stats.approx_encounters_per_unit(_history(spark, root))


# ---------------------------------------------------------------- census captures


def replay_census_history(spark, root):
    return jobs.replay_census(_census(spark, root), _manifest(spark, root), _history(spark, root)).history


def stream_census_vitals(spark, root):
    census = _census(spark, root)
    stream = _table_stream(spark, root, "census_snapshots", census.schema)
    folder = work_dir(spark, "census-stream")
    store = VersionedTable(spark, f"{folder}/history")
    history = _history(spark, root)
    query = start_census_stream(spark, stream, lambda: _manifest(spark, root), store, folder, history,
                                read_census=lambda: _census(spark, root))
    query.awaitTermination()
    return jobs.current_history(spark, store, history)


def stream_breathing_warnings(spark, root):
    """Warnings about breathing that became fast within hours, written while the census streams in."""
    stream = _table_stream(spark, root, "census_snapshots", _census(spark, root).schema)
    folder = work_dir(spark, "breathing-warnings")
    write_warnings(stream, folder).awaitTermination()
    return spark.read.schema(WARNING_SCHEMA).parquet(f"{folder}/warnings")


# ---------------------------------------------------------------- export feed


def hourly_vitals(spark, root):
    return history_stats.hourly_vitals(_history(spark, root))


def _export_stream(spark, root, with_flags: bool):
    lines = _export_lines(spark, root)
    stream = _table_stream(spark, root, "patient_exports", lines.schema)
    folder = work_dir(spark, "export-stream")
    patients = VersionedTable(spark, f"{folder}/patients")
    flags = VersionedTable(spark, f"{folder}/flags") if with_flags else None
    start_export_stream(spark, stream, patients, folder, flags).awaitTermination()
    return patients, flags


def stream_patient_exports(spark, root):
    patients, _ = _export_stream(spark, root, with_flags=False)
    return patients.read()


def stream_export_features(spark, root):
    _, flags = _export_stream(spark, root, with_flags=True)
    return flags.read()
