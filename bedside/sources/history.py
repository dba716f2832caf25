"""Reading the stored reading history.

The history can be a plain table (Parquet, or a CSV export with a header) or
a ``VersionedTable``. Columns are taken by name, never by position, and cast
to their declared types, so a CSV round trip keeps '0012' and '80.0' as text.
Only an absent location reads as an empty history; any other read error
propagates, so a damaged store is never silently replaced by a fresh one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bedside.functions.fields import quoted
from bedside.operators.vitals import conform_history
from bedside.schemas import HISTORY_SCHEMA
from bedside.sources.store import VersionedTable


def empty_history(spark: SparkSession, extra: T.StructType | None = None) -> DataFrame:
    fields = list(HISTORY_SCHEMA.fields) + (list(extra.fields) if extra else [])
    return spark.createDataFrame([], T.StructType(fields))


def typed_history(df: DataFrame) -> DataFrame:
    """Cast the eleven history columns by name; extra columns pass unchanged."""
    types = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}
    cast = df.select(*[
        quoted(c).cast(types[c]).alias(c) if c in types and df.schema[c].dataType != types[c] else quoted(c)
        for c in df.columns
    ])
    return conform_history(cast)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_history(spark: SparkSession, location: str | VersionedTable, fmt: str = "parquet",
                 extra: T.StructType | None = None) -> DataFrame:
    """The stored history with declared types; an absent location gives an empty table."""
    if isinstance(location, VersionedTable) and fmt == "csv":
        current = location.current()
        return read_history(spark, current.path, fmt, extra) if current else empty_history(spark, extra)
    if isinstance(location, VersionedTable):
        df = location.read()
        return typed_history(df) if df is not None else empty_history(spark, extra)
    if not _path_exists(spark, location):
        return empty_history(spark, extra)
    if fmt == "csv":
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "\u0000")
              .option("inferSchema", False).csv(location))
    else:
        df = spark.read.format(fmt).load(location)
    return typed_history(df)

