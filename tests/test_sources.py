"""Round trips and failure modes of the roster, history, store and CSV export."""

import datetime as dt

import pytest

from bedside.schemas import HISTORY_SCHEMA
from bedside.sources.history import read_history
from bedside.sources.store import VersionedTable


def test_history_absent_is_empty_and_csv_keeps_text(spark, scratch):
    assert read_history(spark, f"{scratch}/nothing").columns == list(HISTORY_SCHEMA.fieldNames())
    path = f"{scratch}/VITALS.csv"
    with open(path, "w") as f:
        f.write("encounter,cpmrn,HR,vitalTimestamp,isDischarged\n1,0012,80.0,2027-01-01T00:00:00Z,True\n")
    row = read_history(spark, path, fmt="csv").first()
    assert (row.cpmrn, row.HR, row.isDischarged, row.isChosenForExperiment) == ("0012", "80.0", True, False)
    assert row.vitalTimestamp == dt.datetime(2027, 1, 1)


def test_store_publishes_new_complete_versions(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/store")
    assert store.current() is None and store.read() is None
    one = store.publish(spark.createDataFrame([(1,)], "x int"), snapshot_id=3)
    two = store.publish(spark.createDataFrame([(1,), (2,)], "x int"))
    assert (one.sequence, two.sequence, two.snapshot_id) == (1, 2, 3)
    assert store.read().count() == 2
    failing = spark.createDataFrame([("a",)], "s string").selectExpr("assert_true(s = 'b') AS x")
    with pytest.raises(Exception):
        store.publish(failing)
    assert store.current().sequence == 2 and store.read().count() == 2
    assert store.publish(spark.createDataFrame([(5,)], "x int")).sequence == 4
