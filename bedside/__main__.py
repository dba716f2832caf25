"""Command-line entry for the scheduled jobs.

    python -m bedside live    --patients P --history STORE [--seed TABLE]
    python -m bedside roster  --patients P --roster ROSTER.csv --out DIR
    python -m bedside replay  --census C --manifest M --history STORE [--seed TABLE]
    python -m bedside stream-census  --census-dir D --manifest M --history STORE --work W [--seed TABLE]
    python -m bedside stream-exports --exports-dir D --patients-store S --work W [--flags-store F]

On a cluster, pass ``bedside/__main__.py`` with the same arguments to
``spark-submit`` (with the package on the Python path). Paths are any Spark or
Hadoop URI; ``--format`` chooses the patient document format. Each job
prints one JSON line of counts.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from bedside.plans import jobs
from bedside.session import configure
from bedside.sources.documents import scan_documents
from bedside.sources.history import read_history
from bedside.sources.roster import read_roster
from bedside.sources.store import VersionedTable
from bedside.streaming.census import stream_census_vitals
from bedside.streaming.exports import stream_patient_exports


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bedside", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs_ = parser.add_subparsers(dest="job", required=True)

    live = jobs_.add_parser("live", help="merge the admitted census's readings into the history")
    live.add_argument("--patients", required=True)
    live.add_argument("--format", default="parquet")
    live.add_argument("--history", required=True, help="versioned history store")
    live.add_argument("--seed", help="table to start from when the store is empty")

    roster = jobs_.add_parser("roster", help="score the roster's patients and write base and feature CSVs")
    roster.add_argument("--patients", required=True)
    roster.add_argument("--format", default="parquet")
    roster.add_argument("--roster", required=True)
    roster.add_argument("--roster-format", default="csv")
    roster.add_argument("--out", required=True)

    replay = jobs_.add_parser("replay", help="apply every complete census capture in one pass")
    replay.add_argument("--census", required=True)
    replay.add_argument("--manifest", required=True)
    replay.add_argument("--history", required=True)
    replay.add_argument("--seed")

    census = jobs_.add_parser("stream-census", help="apply complete captures as they arrive")
    census.add_argument("--census-dir", required=True)
    census.add_argument("--manifest", required=True)
    census.add_argument("--history", required=True)
    census.add_argument("--work", required=True)
    census.add_argument("--seed")
    census.add_argument("--every", help="processing-time trigger, e.g. '3 hours'; default: process what is there")

    exports = jobs_.add_parser("stream-exports", help="land and upsert export lines as they arrive")
    exports.add_argument("--exports-dir", required=True)
    exports.add_argument("--patients-store", required=True)
    exports.add_argument("--work", required=True)
    exports.add_argument("--flags-store")
    return parser


def _seed(spark: SparkSession, store: VersionedTable, seed: str | None):
    if store.current() is None and seed:
        return read_history(spark, seed)
    return None


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"bedside-{args.job}").getOrCreate())
    out: dict = {"job": args.job}
    if args.job == "live":
        store = VersionedTable(spark, args.history)
        patients = scan_documents(spark, args.patients, fmt=args.format)
        result = jobs.live_vitals_job(spark, patients, store, _seed(spark, store, args.seed))
        out.update(result.counts() if result else {"skipped": "nobody admitted"})
    elif args.job == "roster":
        patients = scan_documents(spark, args.patients, fmt=args.format)
        roster = read_roster(spark, args.roster, fmt=args.roster_format)
        run = jobs.roster_feature_job(patients, roster, args.out)
        out.update({"listed": run.listed, "matched": run.matched, "features": run.features_path,
                    "base": run.base_path})
    elif args.job == "replay":
        store = VersionedTable(spark, args.history)
        history = _seed(spark, store, args.seed) or read_history(spark, store)
        census, manifest = spark.read.parquet(args.census), spark.read.parquet(args.manifest)
        replay = jobs.replay_census(census, manifest, history, store)
        out.update({"applied": [c.snapshot_id for c in replay.captures]})
    elif args.job == "stream-census":
        store = VersionedTable(spark, args.history)
        schema = spark.read.option("recursiveFileLookup", "true").parquet(args.census_dir).schema
        source = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(args.census_dir)
        query = stream_census_vitals(spark, source, lambda: spark.read.parquet(args.manifest), store, args.work,
                                     _seed(spark, store, args.seed), available_now=args.every is None,
                                     processing_time=args.every)
        query.awaitTermination()
        out.update({"last_applied": store.last_snapshot_id()})
    elif args.job == "stream-exports":
        patients = VersionedTable(spark, args.patients_store)
        flags = VersionedTable(spark, args.flags_store) if args.flags_store else None
        schema = spark.read.option("recursiveFileLookup", "true").parquet(args.exports_dir).schema
        source = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(args.exports_dir)
        stream_patient_exports(spark, source, patients, args.work, flags).awaitTermination()
        out.update({"version": patients.current().sequence if patients.current() else None})
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main()
