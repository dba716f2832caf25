"""Landing the export feed continuously.

Each micro-batch of raw lines is parsed; invalid lines are landed into the
quarantine exactly once per batch, and valid lines are upserted into the
landed patient table (a ``VersionedTable``), where the newest version of each
patient wins whatever the arrival order. Lines the table already holds are
skipped, so a replayed batch changes nothing.

The flag table is kept beside it: after each upsert, the patients touched by
the batch are rescored from their current document and their rows replace
the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bedside.operators.exports import export_flags
from bedside.sources.exports import land, parse_lines, quarantine, upsert
from bedside.sources.store import VersionedTable
from bedside.streaming.landing import BatchLanding


def apply_export_batch(spark: SparkSession, lines: DataFrame, batch_id: int, patients: VersionedTable,
                       bad_lines: BatchLanding, flags: VersionedTable | None = None) -> None:
    parsed = parse_lines(lines)
    bad_lines.write(quarantine(parsed), batch_id)
    landed = land(parsed)
    current = patients.read()
    updated = upsert(current, landed)
    patients.publish(updated)
    if flags is None:
        return
    touched = landed.select("_id").distinct()
    fresh = export_flags(patients.read().join(touched, "_id", "left_semi"))
    old = flags.read()
    table = fresh if old is None else old.join(touched, "_id", "left_anti").unionByName(fresh)
    flags.publish(table)


def stream_patient_exports(spark: SparkSession, lines_stream: DataFrame, patients: VersionedTable,
                           work_dir: str, flags: VersionedTable | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the export stream; its checkpoint and quarantine live under ``work_dir``."""
    bad_lines = BatchLanding(spark, f"{work_dir}/quarantine")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_export_batch(spark, batch, batch_id, patients, bad_lines, flags)

    writer = (lines_stream.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quarantined(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = "line_id bigint, source_file string, exported_at timestamp, reason string"
    return BatchLanding(spark, f"{work_dir}/quarantine").read(schema)

