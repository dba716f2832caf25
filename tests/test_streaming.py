"""The streaming jobs give the same tables as their batch counterparts, also after a restart."""
from bedside.plans import jobs
from bedside.sources.history import read_history
from bedside.sources.store import VersionedTable
from bedside.streaming.census import stream_census_vitals
from bedside.streaming.exports import stream_patient_exports


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_census_stream_equals_batch_replay_and_survives_restart(spark, data_dir, scratch):
    root = data_dir / "sf0.001"
    census = spark.read.parquet(str(root / "census_snapshots.parquet"))
    manifest = spark.read.parquet(str(root / "snapshot_manifest.parquet"))
    history = read_history(spark, str(root / "vitals_history.parquet"))

    batch_store = VersionedTable(spark, f"{scratch}/batch")
    jobs.apply_captures(spark, census, manifest, batch_store, history)

    # The census arrives as two files: captures up to 4 first, the rest later.
    feed = f"{scratch}/feed"
    census.where("snapshot_id <= 4").write.parquet(f"{feed}/part1")
    stream_store = VersionedTable(spark, f"{scratch}/stream")
    source = spark.readStream.schema(census.schema).option("recursiveFileLookup", "true").parquet(feed)
    stream_census_vitals(spark, source, lambda: manifest, stream_store, f"{scratch}/work", history).awaitTermination()
    applied_first = stream_store.last_snapshot_id()
    assert applied_first == 4
    census.where("snapshot_id > 4").write.parquet(f"{feed}/part2")
    source = spark.readStream.schema(census.schema).option("recursiveFileLookup", "true").parquet(feed)
    stream_census_vitals(spark, source, lambda: manifest, stream_store, f"{scratch}/work", history).awaitTermination()

    assert stream_store.last_snapshot_id() == batch_store.last_snapshot_id() == 9
    assert same_rows(read_history(spark, stream_store), read_history(spark, batch_store))
    versions = [v.snapshot_id for v in stream_store.versions()]
    assert 6 not in versions and 10 not in versions


def test_replaying_applied_captures_adds_nothing(spark, data_dir, scratch):
    root = data_dir / "sf0.001"
    census = spark.read.parquet(str(root / "census_snapshots.parquet"))
    manifest = spark.read.parquet(str(root / "snapshot_manifest.parquet"))
    history = read_history(spark, str(root / "vitals_history.parquet"))
    store = VersionedTable(spark, f"{scratch}/store")
    first = jobs.apply_captures(spark, census, manifest, store, history)
    assert [r.snapshot_id for r in first] == [1, 2, 3, 4, 5, 7, 8, 9]
    assert jobs.apply_captures(spark, census, manifest, store, history) == []
