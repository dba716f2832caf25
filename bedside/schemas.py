"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields a patient scan keeps; everything else in a document is dropped.
# The list repeats weightKg, as the source system's projection does.
ALLOWED_FIELDS = (
    "_id", "covidDetails", "orders", "io", "roxIndex", "initialSymtoms", "allergies",
    "chiefComplaint", "otherComplications", "signsAtAdmission", "symptomsAtAdmission",
    "underlyingMedicalConditions", "pastMedicalHistory", "chronic", "immune", "diagnoses",
    "markedToWriteNotes", "communicatedOrders", "pressors", "pastPatientMonitorIds",
    "apacheScore", "ventFreeDays", "name", "lastName", "onSet", "patientImage",
    "heightCm", "weightKg", "IBW", "BMI", "MRN", "CPMRN", "bedNo", "camera",
    "hospitalName", "unitName", "hospitalLogo", "ICUAdmitDate", "isCurrentlyAdmitted",
    "encounters", "isolation", "createdBy", "commandCenterID", "hospitalID", "unitID",
    "transferHistory", "documents", "days", "vitals", "sbar", "summary", "code_blue",
    "createdAt", "updatedAt", "__v", "lastOpened", "notes", "ICUDischargeDate", "age",
    "dob", "sex", "address", "PCP", "motherInfo", "weightKg", "weightUnit",
    "gestationAge", "birthWeight", "birthWeightUnit", "weightHistory", "severity",
)

# A bed in patient documents and in the roster.
BED_COLUMNS = ("hospitalName", "unitName", "bedNo")
ROSTER_KEYS = ("hospital_name", "unit_name", "bed_no")

# An encounter in the reading history.
ENCOUNTER = ("cpmrn", "encounter")

# The stored reading history: eleven columns in this order.
HISTORY_SCHEMA = T.StructType([
    T.StructField("cpmrn", T.StringType()),
    T.StructField("encounter", T.StringType()),
    T.StructField("hospitalName", T.StringType()),
    T.StructField("unitName", T.StringType()),
    T.StructField("bedNo", T.StringType()),
    T.StructField("HR", T.StringType()),
    T.StructField("RR", T.StringType()),
    T.StructField("vitalTimestamp", T.TimestampType()),
    T.StructField("admissionTime", T.TimestampType()),
    T.StructField("isChosenForExperiment", T.BooleanType()),
    T.StructField("isDischarged", T.BooleanType()),
])
HISTORY_COLUMNS = tuple(HISTORY_SCHEMA.fieldNames())
# Flags a history-shaped table gets when it lacks them.
HISTORY_FLAG_DEFAULTS = {"isChosenForExperiment": False, "isDischarged": False}

# The feature table: pass-through columns, then the seven flags.
FEATURE_PASSTHROUGH = (
    "_id", "name", "lastName", "initialSymtoms", "allergies", "chiefComplaint",
    "otherComplications", "onSet", "signsAtAdmission", "symptomsAtAdmission", "chronic",
    "immune", "vitals", "age_year", "age_month", "age_day", "age_hour", "age_minute",
    "orders_active_medications", "orders_active_labs", "orders_active_diets",
    "orders_active_bloods", "orders_active_procedures", "orders_active_vents",
    "orders_pending_medications", "orders_pending_labs", "orders_pending_diets",
    "orders_pending_communications", "orders_pending_bloods", "orders_pending_procedures",
    "orders_pending_vents", "orders_completed_medications", "orders_completed_labs",
    "orders_completed_diets", "orders_completed_communications", "orders_completed_bloods",
    "orders_completed_procedures", "orders_completed_vents", "notes_finalNotes",
)
FLAG_COLUMNS = (
    "isRelevantDiagnose", "isRelevantSymptoms", "isRelevantHistory", "isRelevantOrder",
    "isAbgAbnormal", "isRbsAbnormal", "isDiabeticKetosis",
)
FEATURE_COLUMNS = FEATURE_PASSTHROUGH + FLAG_COLUMNS

# Types of the pass-through columns when a document lacks them entirely.
_MEDICATION = "array<struct<name:string,dose:string,route:string,frequency:string,createdAt:timestamp>>"
_LAB_ORDER = "array<struct<investigation:string,urgency:string,createdAt:timestamp>>"
_NAMED = "array<struct<name:string,createdAt:timestamp>>"
_BLOOD = "array<struct<title:string,quantity:string,createdAt:timestamp>>"
_MESSAGE = "array<struct<message:string,createdAt:timestamp>>"
ORDER_KIND_TYPES = {
    "medications": _MEDICATION, "labs": _LAB_ORDER, "diets": _NAMED, "procedures": _NAMED,
    "bloods": _BLOOD, "vents": _NAMED, "communications": _MESSAGE,
}
ORDER_STATES = ("active", "pending", "completed")

FEATURE_DEFAULT_TYPES = {
    "_id": "string", "name": "string", "lastName": "string", "initialSymtoms": "array<string>",
    "allergies": "array<string>", "chiefComplaint": "string", "otherComplications": "array<string>",
    "onSet": "string", "signsAtAdmission": "array<string>", "symptomsAtAdmission": "array<string>",
    "chronic": "array<string>", "immune": "array<string>",
    "vitals": "array<struct<timestamp:timestamp,daysHR:string,daysRR:string,daysSpO2:string,isVerified:boolean>>",
    "age_year": "int", "age_month": "int", "age_day": "int", "age_hour": "int", "age_minute": "int",
    "notes_finalNotes": (
        "array<struct<noteType:string,author:string,createdAt:timestamp,"
        "content:array<struct<components:array<struct<displayName:string,value:string>>>>>>"
    ),
}
for _state in ORDER_STATES:
    for _kind, _type in ORDER_KIND_TYPES.items():
        FEATURE_DEFAULT_TYPES[f"orders_{_state}_{_kind}"] = _type

# Patient documents landed from the export feed. Fields whose shape varies
# between exports stay VARIANT; the rest are typed.
LANDED_TEXT_FIELDS = (
    "name", "lastName", "MRN", "CPMRN", "encounters", "hospitalName", "unitName", "bedNo",
    "sex", "severity",
)
LANDED_DATE_FIELDS = ("ICUAdmitDate", "ICUDischargeDate", "createdAt", "updatedAt")
LANDED_VARIANT_FIELDS = (
    "age", "signsAtAdmission", "diagnoses", "initialSymtoms", "chiefComplaint",
    "otherComplications", "symptomsAtAdmission", "chronic", "immune", "allergies", "onSet",
    "orders", "notes", "documents", "vitals",
)
LANDED_COLUMNS = (
    "line_id", "exported_at", "_id", "name", "lastName", "MRN", "CPMRN", "encounters",
    "hospitalName", "unitName", "bedNo", "isCurrentlyAdmitted", "ICUAdmitDate",
    "ICUDischargeDate", "createdAt", "updatedAt", "age", "sex", "signsAtAdmission", "diagnoses",
    "initialSymtoms", "chiefComplaint", "otherComplications", "symptomsAtAdmission", "chronic",
    "immune", "allergies", "onSet", "orders", "notes", "documents", "vitals", "severity",
    "weightKg", "heightCm",
)
