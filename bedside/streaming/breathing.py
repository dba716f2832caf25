"""Warnings about breathing that becomes fast within hours, as readings arrive.

Readings can be verified days late and still count, so nothing is dropped by a watermark. The
state therefore keeps one small row for each distinct reading. On a cluster, choose the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``), which needn't hold it in memory.
The first start fixes the number of state partitions (``spark.sql.shuffle.partitions``); a small
census needs few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedside.functions.numbers import parse_number
from bedside.operators.vitals import extract_vitals
from bedside.schemas import ENCOUNTER

#: A warning is a rate of at least ``FAST_RATE`` that is ``RISE`` or more above one of the last ``HOURS``.
FAST_RATE = 30
RISE = 10
HOURS = 6
WARNING_SCHEMA = ("cpmrn string, encounter string, vitalTimestamp timestamp, rr double, "
                  "hospitalName string, unitName string, bedNo string")
_KEY = (*ENCOUNTER, "vitalTimestamp", "rr")


def _period(at: Column) -> Column:
    """The number of the ``HOURS`` long stretch of time that holds ``at``."""
    return F.floor(F.unix_micros(at) / (HOURS * 3_600_000_000))


def breathing_warnings(census: DataFrame) -> DataFrame:
    """One row per encounter, time and rate that calls for a warning, from captures as a table or a stream.

    A reading meets only those of its own stretch of ``HOURS`` and the one before, so a long,
    continuously monitored stay is spread over many tasks.
    """
    place = ("hospitalName", "unitName", "bedNo")
    readings = extract_vitals(census).select(*ENCOUNTER, "vitalTimestamp", parse_number(F.col("RR")).alias("rr"), *place)
    # Most readings come again with every capture.
    readings = readings.dropna(subset=list(_KEY)).dropDuplicates(list(_KEY))
    fast = readings.where(F.col("rr") >= FAST_RATE).withColumn("period", _period(F.col("vitalTimestamp")))
    own = _period(F.col("vitalTimestamp"))
    earlier = readings.select(*[F.col(name).alias(f"earlier_{name}") for name in _KEY],
                              F.explode(F.array(own, own + 1)).alias("earlier_period"))
    since = F.unix_micros("vitalTimestamp") - F.unix_micros("earlier_vitalTimestamp")
    rises = fast.join(earlier, (F.col("cpmrn") == F.col("earlier_cpmrn")) & (F.col("encounter") == F.col("earlier_encounter"))
                      & (F.col("period") == F.col("earlier_period")) & (since > 0) & (since <= HOURS * 3_600_000_000)
                      & (F.col("rr") - F.col("earlier_rr") >= RISE))
    return rises.select(*_KEY, *place).dropDuplicates(list(_KEY))


def write_warnings(census_stream: DataFrame, folder: str, processing_time: str | None = None) -> StreamingQuery:
    """Append each warning once to ``<folder>/warnings``, also across restarts with the same ``folder``.

    The stream takes what is there and stops, or looks for more every ``processing_time``.
    Spark's file sink lists complete micro-batches only, so read the folder with Spark.
    """
    writer = (breathing_warnings(census_stream).writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/warnings").option("checkpointLocation", f"{folder}/checkpoint"))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
