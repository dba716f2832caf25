"""Respiratory-distress flags and the feature table.

Four flags come from keyword rules over text fields, two from thresholds on
the latest lab report of a label, and one combines the blood-sugar flag with
recorded urine ketones. Rules are plain data; ``score`` turns them into one
projection, so scoring never shuffles and also applies to a streaming frame.

The keyword lists keep the source system's spellings, mistakes included:
'Ashtma' does not match 'asthma' and 'formetarol' does not match
'formoterol'. Matching is plain substring matching, so 'NIV' matches
'University' and 'No chest pain' matches 'chest pain'. The ketone flag checks
that a ketone attribute was recorded, not what it says, so 'negative' counts.
Callers who need other behaviour can pass their own rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions import documents as D
from bedside.functions.fields import Fields
from bedside.functions.numbers import parse_number
from bedside.functions.text import (
    concat_texts, contains_any, contains_keyword, matching_keywords, text_list,
)
from bedside.operators.reshape import NOTE_COLUMNS, build_base, is_flattened, select_padded
from bedside.schemas import FEATURE_DEFAULT_TYPES, FEATURE_PASSTHROUGH, FLAG_COLUMNS

# Pseudo-field naming every order text the order rule searches.
ORDER_TEXTS = "order_texts"


@dataclass(frozen=True)
class KeywordRule:
    """A flag that is true when any keyword occurs in any of the fields."""
    name: str
    keywords: tuple[str, ...]
    fields: tuple[str, ...]


@dataclass(frozen=True)
class LabRule:
    """A flag that is true when the latest report with ``label`` has an attribute
    strictly outside its (lower, upper) bounds; either bound may be None."""
    name: str
    label: str
    bounds: Mapping[str, tuple[float | None, float | None]]


@dataclass(frozen=True)
class KetosisRule:
    """A flag that is true when a lab rule holds and the latest urine report records ketones."""
    name: str
    lab: LabRule


Rule = KeywordRule | LabRule | KetosisRule


# Keyword rules: flag name, keywords exactly as the source system spells them, searched fields.
DIAGNOSIS_RULE = KeywordRule(
    "isRelevantDiagnose",
    ("post surgery", "Ashtma", "bronchiectasis", "pneumonia", "lung abscess",
     "interstitial lung disease", "pulmonary edema", "Diabetic ketosis", "tachypneoa",
     "orthopnea"),
    ("signsAtAdmission", "diagnoses", "notesDiagnoses"),
)
SYMPTOM_RULE = KeywordRule(
    "isRelevantSymptoms",
    ("Breathlessness", "shortness of breath", "tiredness", "chest pain",
     "sudden onset sweating", "abdominal pain", "decreased urination", "increased urination"),
    ("initialSymtoms", "chiefComplaint", "otherComplications", "symptomsAtAdmission"),
)
HISTORY_RULE = KeywordRule(
    "isRelevantHistory",
    ("uncontrolled diabetes", "heart disease", "abdomen pain", "sweating", "trauma to chest",
     "post surgery", "major surgery", "chest pain", "breathlessness"),
    ("chronic", "immune", "notesSummary"),
)
ORDER_RULE = KeywordRule(
    "isRelevantOrder",
    ("nebulizer", "NIV", "o2 face mask", "nasal cannula", "salbutamol", "formetarol",
     "inhalational hydrocortisone", "aspirin", "sodium bicarb infusion", "soda bicarb",
     "bicarb infusion", "lasix", "furosemide", "intercostal drainage tube", "insulin infusion"),
    (ORDER_TEXTS,),
)
KEYWORD_RULES = (DIAGNOSIS_RULE, SYMPTOM_RULE, HISTORY_RULE, ORDER_RULE)

# Lab rules: blood gas acidosis (pH below 7.35 or HCO3 below 20) and random blood sugar above 300.
ABG_RULE = LabRule("isAbgAbnormal", "ABG", {"pH": (7.35, None), "HCO3": (20.0, None)})
RBS_RULE = LabRule("isRbsAbnormal", "RBS", {"rbs": (None, 300.0)})
LAB_RULES = (ABG_RULE, RBS_RULE)
KETOSIS_RULE = KetosisRule("isDiabeticKetosis", RBS_RULE)
RULES = (*KEYWORD_RULES, *LAB_RULES, KETOSIS_RULE)

# Urine ketones: the latest report whose lower-cased label is this, and the attribute it must record.
KETONE_LABEL = "urine routine"
KETONE_ATTRIBUTE = "urine ketones"


# ---------------------------------------------------------------- text

def searched_texts(fields: Fields, names: Sequence[str]) -> Column:
    """The concatenated text views of the searched fields; missing fields add nothing.

    ``orders.active.medications.name`` names one field of every object in a list.
    """
    note_keys = dict(NOTE_COLUMNS)
    parts = []
    for name in names:
        if name == ORDER_TEXTS:
            parts.append(D.order_texts(fields))
        elif name in note_keys and fields.get(name) is None:
            parts.append(D.note_values(fields.get("notes.finalNotes"), note_keys[name]))
        elif "." in name and fields.get(name.rpartition(".")[0]) is not None:
            parts.append(_member_texts(fields, name))
        else:
            parts.append(text_list(fields.get(name)))
    return concat_texts(parts)


def _member_texts(fields: Fields, name: str) -> Column:
    """The texts of a field inside an object, or inside each object of a list."""
    owner, _, key = name.rpartition(".")
    held = fields.get(owner)
    if isinstance(held.dtype, T.ArrayType):
        return D.plucked_texts(held, key)
    member = text_list(fields.get(name))
    # Exported documents hold either; the form that a document doesn't have adds nothing.
    return F.concat(member, D.plucked_texts(held, key)) if isinstance(held.dtype, T.VariantType) else member


def keyword_flag(df: DataFrame, keyword: str, column: str) -> Column:
    """True when one element of ``column`` contains ``keyword``, ignoring case. Never null."""
    return contains_keyword(searched_texts(Fields(df), [column]), keyword)


def keyword_any(df: DataFrame, keywords: Sequence[str], columns: Sequence[str]) -> Column:
    """True when some keyword occurs in some element of some listed column. Never null."""
    return contains_any(searched_texts(Fields(df), columns), keywords)


def keyword_rule_flag(fields: Fields, rule: KeywordRule) -> Column:
    return contains_any(searched_texts(fields, rule.fields), rule.keywords)


# ---------------------------------------------------------------- labs

# Helper columns holding each lab rule's latest report while flags are computed.
_REPORT_PREFIX = "_latest_"


def _report_column(rule_name: str) -> str:
    return _REPORT_PREFIX + rule_name


def with_latest_reports(df: DataFrame, selectors: Mapping[str, object]) -> DataFrame:
    """Add one column per selector holding the latest report it picks (null if none).

    The position is computed in one projection and the report fetched in the
    next, so later expressions refer to the report by name instead of
    repeating the search; the optimizer keeps the stages apart because the
    report is referenced more than once.
    """
    documents = Fields(df).get("documents")
    if documents is None:
        return df.withColumns({_report_column(n): F.lit(None) for n in selectors})
    positions = {f"_pos_{n}": D.latest_report_position(documents, match) for n, match in selectors.items()}
    staged = df.withColumns(positions)
    reports = {_report_column(n): D.report_at(documents, F.col(f"_pos_{n}")) for n in selectors}
    return staged.withColumns(reports).drop(*positions)


def lab_breaches(documents, report: Column, rule: LabRule) -> list[tuple[str, str, float, Column, Column]]:
    """For each bound of a rule: (attribute, 'min'/'max', threshold, breach test, value)."""
    out = []
    for attr, (low, high) in rule.bounds.items():
        value = parse_number(D.attribute_text(documents, report, attr))
        if low is not None:
            out.append((attr, "min", float(low), value < F.lit(float(low)), value))
        if high is not None:
            out.append((attr, "max", float(high), value > F.lit(float(high)), value))
    return out


def _any_breach(documents, report: Column, rule: LabRule) -> Column:
    tests = [test for _, _, _, test, _ in lab_breaches(documents, report, rule)]
    if documents is None or not tests:
        return F.lit(False)
    combined = tests[0]
    for t in tests[1:]:
        combined = combined | t
    return F.coalesce(combined, F.lit(False))


def with_lab_flags(df: DataFrame, rules: Sequence[LabRule]) -> DataFrame:
    """Add one never-null column per lab rule, named after the rule."""
    documents = Fields(df).get("documents")
    staged = with_latest_reports(df, {r.name: D.exact_label(r.label) for r in rules})
    flags = {r.name: _any_breach(documents, F.col(_report_column(r.name)), r) for r in rules}
    return staged.withColumns(flags).drop(*[_report_column(r.name) for r in rules])


def lab_out_of_range(df: DataFrame, label: str,
                     bounds: Mapping[str, tuple[float | None, float | None]],
                     name: str = "flag") -> DataFrame:
    """Add ``name``: true when the latest ``label`` report has a listed attribute outside its bounds."""
    return with_lab_flags(df, [LabRule(name, label, bounds)])


_KETONES = "ketones"


def with_ketones_flag(df: DataFrame, name: str = "flag") -> DataFrame:
    """Add ``name``: true when the latest urine routine report records urine ketones."""
    documents = Fields(df).get("documents")
    staged = with_latest_reports(df, {_KETONES: D.lower_label(KETONE_LABEL)})
    report = F.col(_report_column(_KETONES))
    if documents is None:
        flag = F.lit(False)
    else:
        flag = F.coalesce(D.attribute_recorded(documents, report, KETONE_ATTRIBUTE), F.lit(False))
    return staged.withColumn(name, flag).drop(_report_column(_KETONES))


# ---------------------------------------------------------------- scoring

def score(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add one never-null flag per rule to every row (raw, flattened or export documents)."""
    fields = Fields(df)
    scored = df.withColumns({r.name: keyword_rule_flag(fields, r) for r in rules if isinstance(r, KeywordRule)})
    labs = [r for r in rules if isinstance(r, LabRule)]
    ketosis = [r for r in rules if isinstance(r, KetosisRule)]
    # A ketosis rule's lab flag is computed under a name of its own when the caller didn't ask for it.
    hidden = {r.name: f"_{r.name}_lab" for r in ketosis if r.lab not in labs}
    labs += [replace(r.lab, name=hidden[r.name]) for r in ketosis if r.name in hidden]
    scored = with_lab_flags(scored, labs) if labs else scored
    if not ketosis:
        return scored
    scored = with_ketones_flag(scored, "_ketones_recorded")
    scored = scored.withColumns({r.name: F.col(hidden.get(r.name, r.lab.name)) & F.col("_ketones_recorded") for r in ketosis})
    return scored.drop("_ketones_recorded", *hidden.values())


def scored_flags(df: DataFrame, keep: Sequence[str] = ("_id",)) -> DataFrame:
    """``keep`` columns followed by the seven flags."""
    return score(df).select(*keep, *FLAG_COLUMNS)


def feature_table(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The feature table, from raw documents or a flattened base table: 39 patient columns, then a flag per rule.

    Pass-through columns are copied unchanged; a listed column the input lacks
    is present and null. Scoring runs on the flat base so both inputs give the
    same result; empty input gives an empty table with these columns.
    """
    base = df if is_flattened(df) else build_base(df)
    names = [rule.name for rule in rules]
    if len({*names, *FEATURE_PASSTHROUGH}) < len(names) + len(FEATURE_PASSTHROUGH):
        raise ValueError(f"rules need names of their own, unlike those of other columns: {names}")
    return select_padded(score(base, rules), (*FEATURE_PASSTHROUGH, *names), FEATURE_DEFAULT_TYPES)


# ---------------------------------------------------------------- explanations

def keyword_matches(df: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES) -> DataFrame:
    """One row per patient, rule and matching keyword (spelled as in the rule)."""
    fields = Fields(df)
    # A column for each rule's texts, so that they are put together once and not for every keyword.
    texts = df.select("_id", *[F.transform(searched_texts(fields, rule.fields), F.lower).alias(f"_texts_{k}")
                               for k, rule in enumerate(rules)])

    def tagged(rule_name: str):
        return lambda k: F.struct(F.lit(rule_name).alias("rule"), k.alias("keyword"))

    per_rule = [F.transform(matching_keywords(F.col(f"_texts_{k}"), rule.keywords), tagged(rule.name))
                for k, rule in enumerate(rules)]
    return texts.select("_id", F.inline(F.concat(*per_rule)))


def lab_breach_details(df: DataFrame, rules: Sequence[LabRule] = LAB_RULES) -> DataFrame:
    """One row per patient, rule and attribute of the latest report that breached a bound."""
    documents = Fields(df).get("documents")
    schema = ("array<struct<rule:string,attribute:string,value:double,bound:string,"
              "threshold:double,reportedAt:timestamp>>")
    if documents is None:
        return df.select("_id", F.inline(F.array().cast(schema)))
    staged = with_latest_reports(df, {r.name: D.exact_label(r.label) for r in rules})
    rows = []
    for rule in rules:
        report = F.col(_report_column(rule.name))
        reported_at = D.report_time(documents, report)
        for attr, bound, threshold, test, value in lab_breaches(documents, report, rule):
            rows.append(F.when(test, F.struct(
                F.lit(rule.name).alias("rule"), F.lit(attr).alias("attribute"),
                value.alias("value"), F.lit(bound).alias("bound"),
                F.lit(threshold).alias("threshold"), reported_at.alias("reportedAt"))))
    if not rows:
        return df.select("_id", F.inline(F.array().cast(schema)))
    return staged.select("_id", F.inline(F.array_compact(F.array(*rows))))


def latest_lab_reports(df: DataFrame) -> DataFrame:
    """Per patient and distinct non-null label: position and time of the latest report,
    and how many reports carry that label. Computed inside each row, without a shuffle."""
    documents = Fields(df).get("documents")
    labels = F.array_distinct(F.filter(F.transform(documents.column, lambda d: d["label"]),
                                       lambda label: label.isNotNull()))

    def per_label(label: Column) -> Column:
        ranked = F.transform(
            F.filter(F.transform(documents.column, lambda d, i: F.struct(
                d["label"].alias("label"), d["reportedAt"].isNotNull().alias("dated"),
                d["reportedAt"].alias("at"), (-i).alias("neg_pos"))),
                lambda r: r["label"] == label),
            lambda r: F.struct(r["dated"].alias("dated"),
                               F.coalesce(r["at"], F.lit(0).cast("timestamp")).alias("sort_at"),
                               r["neg_pos"].alias("neg_pos"), r["at"].alias("at")))
        best = F.array_max(ranked)
        return F.struct(label.alias("label"), (-best["neg_pos"]).cast("int").alias("position"),
                        best["at"].alias("reportedAt"), F.size(ranked).cast("bigint").alias("reports"))

    return df.select("_id", F.inline(F.transform(F.coalesce(labels, F.array().cast("array<string>")),
                                                 per_label)))
