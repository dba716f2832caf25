"""Plan shape: no Python UDFs, no cartesian products, and no shuffle where none is needed."""

import re

import pytest
from bedside.plans import jobs, queries


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["respiratory_feature_table", "admitted_features",
                                  "merge_vitals_snapshot", "keyword_matches",
                                  "experiment_encounters"])
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = physical_plan(getattr(queries, name)(spark, str(data_dir / "sf0.001")))
    for forbidden in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


@pytest.mark.parametrize("name", ["admitted_features", "relevant_order", "abg_abnormal", "note_values",
                                  "flatten_patients", "keyword_matches", "lab_breach_details", "latest_lab_report",
                                  "extract_vitals", "vitals_as_numbers"])
def test_per_document_queries_do_not_shuffle(spark, data_dir, name):
    plan = physical_plan(getattr(queries, name)(spark, str(data_dir / "sf0.001")))
    assert "Exchange" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = physical_plan(queries.admitted_features(spark, str(data_dir / "sf0.001")))
    assert "EqualTo(isCurrentlyAdmitted,true)" in plan


def test_history_reports_read_only_the_columns_they_use(spark, data_dir):
    plan = physical_plan(queries.vitals_as_numbers(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<cpmrn:string,encounter:string,HR:string,RR:string,vitalTimestamp:timestamp>" in plan


@pytest.mark.parametrize("name", ["inherit_experiment_flag", "merge_vitals_snapshot", "replay_census_history"])
def test_latest_flags_are_aggregated_before_any_join(spark, data_dir, name):
    """A join of all stored readings would sort the readings of a long stay just to find one flag."""
    plan = getattr(queries, name)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    latest = [n for n, line in enumerate(lines) if re.search(r"Aggregate \[cpmrn#\d+, encounter#\d+\], \[.*max\(", line)]
    assert latest
    for n in latest:
        table = next(m for m in range(n, len(lines)) if "Relation" in lines[m])
        assert not [line for line in lines[n:table] if "Join" in line]


def test_replay_does_not_group_readings_where_they_are_read(spark, data_dir):
    """Nearly all readings differ, so a group for each would fill the memory of the tasks that read them."""
    root = str(data_dir / "sf0.001")
    replay = jobs.replay_census(queries._census(spark, root), queries._manifest(spark, root), queries._history(spark, root))
    for df in (replay.sizes, replay.history):
        keys = re.findall(r"Aggregate\(keys=\[(.*?)\], functions", physical_plan(df))
        assert keys and not [k for k in keys if "vitalTimestamp" in k]
