"""Stream queries over tables stored as folders of part files, and captures that arrive in pieces."""

from pyspark.sql import functions as F

from bedside.operators.vitals import extract_vitals
from bedside.plans import jobs, queries
from bedside.sources.history import read_history
from bedside.sources.store import VersionedTable
from bedside.streaming.census import stream_census_vitals


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def as_folders(spark, source, target, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def test_census_stream_reads_a_folder_of_part_files(spark, data_dir, scratch):
    folder = as_folders(spark, data_dir / "sf0.001", scratch, ["census_snapshots", "snapshot_manifest", "vitals_history"])
    assert same_rows(queries.stream_census_vitals(spark, folder), queries.replay_census_history(spark, folder))


def test_captures_wait_for_rows_that_arrive_late_or_in_pieces(spark, data_dir, scratch):
    root = data_dir / "sf0.001"
    census = spark.read.parquet(str(root / "census_snapshots.parquet"))
    manifest = spark.read.parquet(str(root / "snapshot_manifest.parquet"))
    history = read_history(spark, str(root / "vitals_history.parquet"))
    store, feed = VersionedTable(spark, f"{scratch}/store"), f"{scratch}/feed"

    def run():
        source = spark.readStream.schema(census.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(feed)
        stream_census_vitals(spark, source, lambda: manifest, store, f"{scratch}/work", history, read_census=lambda: census).awaitTermination()

    half = F.crc32(F.col("_id").cast("binary")) % 2 == 0
    late = F.col("snapshot_id") == 2
    census.where(half & ~late).coalesce(1).write.parquet(f"{feed}/a")
    run()
    assert store.last_snapshot_id() is None
    census.where(~half & ~late).coalesce(1).write.parquet(f"{feed}/b")
    run()
    assert store.last_snapshot_id() == 1
    census.where(late).coalesce(1).write.parquet(f"{feed}/c")
    run()
    assert same_rows(read_history(spark, store), jobs.replay_census(census, manifest, history).history.select(*history.columns))
