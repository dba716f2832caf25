"""Jobs over the whole census, the experiment, the study arms and the CSV history."""

import pytest
from pyspark.sql import functions as F

from bedside.operators import features
from bedside.plans import jobs, queries
from bedside.sources.history import read_history
from bedside.sources.store import VersionedTable
from compare import diff, spark_rows

FOLDERS = ["sf0.001", "odd"]

CHOSEN = """
SELECT DISTINCT CPMRN AS cpmrn, encounters AS encounter FROM patients
WHERE CPMRN IS NOT NULL AND encounters IS NOT NULL AND _id IN (
    SELECT min(p._id) FROM patients p JOIN bed_roster b
    ON p.hospitalName = b.hospital_name AND p.unitName = b.unit_name AND p.bedNo = b.bed_no
    WHERE p.isCurrentlyAdmitted GROUP BY p.hospitalName, p.unitName, p.bedNo)
"""

ARMS = """
WITH scored AS ({scored}), numbers AS (SELECT DISTINCT * FROM ({numbers})),
stays AS (SELECT DISTINCT s.study_arm, p.CPMRN, p.encounters FROM scored s JOIN patients p USING (_id)
          WHERE p.CPMRN IS NOT NULL AND p.encounters IS NOT NULL),
rates AS (SELECT study_arm, count(*) AS readings, avg(hr) AS mean_hr, avg(rr) AS mean_rr
          FROM stays JOIN numbers n ON stays.CPMRN = n.cpmrn AND stays.encounters = n.encounter GROUP BY study_arm)
SELECT s.study_arm, count(DISTINCT _id) AS patients, {flags},
       coalesce(any_value(r.readings), 0) AS readings, any_value(r.mean_hr) AS mean_hr, any_value(r.mean_rr) AS mean_rr
FROM scored s LEFT JOIN rates r ON s.study_arm IS NOT DISTINCT FROM r.study_arm GROUP BY s.study_arm
"""


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_csv_history_reads_back(spark, folder, scratch):
    assert spark_rows(queries.publish_history_csv(spark, folder)) == spark_rows(queries.read_vitals_history(spark, folder))
    store = VersionedTable(spark, scratch + "/store")
    jobs.publish_history_csv(queries.read_vitals_history(spark, folder).limit(0), store)
    assert read_history(spark, store, fmt="csv").count() == 0


def test_own_rules(spark, folder):
    table = queries.own_rule_feature_table(spark, folder)
    assert table.columns[39:] == ["isOnVasopressor", "isSepsisNoted", "isHypercapnic"] and len(table.columns) == 42
    names = F.array_join(F.transform("orders_active_medications", lambda m: F.coalesce(m["name"], F.lit(""))), "\n")
    drugs = F.coalesce(F.lower(names).rlike("noradrenaline|vasopressin"), F.lit(False))
    assert table.where(drugs != F.col("isOnVasopressor")).count() == 0
    patients = queries.scan_documents(spark, folder)
    ketosis = features.feature_table(patients, [features.KETOSIS_RULE]).select("_id", "isDiabeticKetosis")
    assert spark_rows(ketosis) == spark_rows(queries.diabetic_ketosis(spark, folder))
    with pytest.raises(ValueError):
        features.feature_table(patients, [features.KeywordRule("name", ("x",), ("diagnoses",))])
