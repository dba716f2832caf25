"""Continuously applying complete census captures to the reading history.

The census table is read as a stream. Each micro-batch is landed exactly once
(see ``BatchLanding``); then every capture the manifest lists as complete and
that is newer than the last one applied is applied, in increasing
snapshot_id, from the landed rows, with the result of one live run per capture. Each
capture gets a history version named by its snapshot_id, so after a restart the
stream skips captures at or below the last applied id and a replayed batch
adds nothing.

Watermarks are deliberately not used: a reading is accepted however late it
arrives, because new readings are compared against the whole history.

The manifest is small (one row per capture), so it is read as a static table at
each batch. It may list a capture whose files reach the stream later or in
several micro-batches. So each capture waits until as many of its rows have
landed as the source holds, and later captures wait behind it: the result
doesn't depend on how files are grouped or in which order they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bedside.plans.jobs import apply_captures
from bedside.sources.store import VersionedTable
from bedside.streaming.landing import BatchLanding


def stream_census_vitals(
    spark: SparkSession,
    census_stream: DataFrame,
    read_manifest: Callable[[], DataFrame],
    store: VersionedTable,
    work_dir: str,
    history: DataFrame | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    read_census: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the stream; ``history`` seeds the store before its first publish.

    ``work_dir`` holds the stream checkpoint and the landed batches; it must
    be on shared storage. With ``available_now`` the stream processes what is
    there and stops; otherwise it runs every ``processing_time``. ``read_census``
    reads the source as a static table, to count the rows that captures wait for;
    without it, a capture is applied with the rows that have landed when it is listed.
    """
    landing = BatchLanding(spark, f"{work_dir}/landed", partition_by="snapshot_id")
    schema = census_stream.schema

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        landing.write(batch, batch_id)
        apply_captures(spark, landing.read(schema), read_manifest(), store, history, read_census and read_census())

    writer = (census_stream.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
