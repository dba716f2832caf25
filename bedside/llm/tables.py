"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bedside.session import work_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"
ROWS_PER_BATCH = "1000"


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; null and blank texts have none."""
    return F.coalesce(F.array_remove(F.split(text, WORD_BREAK), ""), F.array().cast("array<string>"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs a task and not the steps before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_unevenly(rows: DataFrame, values: DataFrame, key: str, times: str) -> DataFrame:
    """Join ``rows`` to ``values``, which has one row for each ``key`` and how often it occurs among them.

    A key that holds more than a thousandth of all rows is no hot spot: there are a thousand such keys
    at most, and their values go to every task. ``values`` should be a stored table, as it is read three times.
    """
    total = values.agg(F.sum(times)).first()[0] or 0
    frequent = F.col(times) > total // 1000
    common = F.broadcast(values.where(frequent))
    rest = rows.join(common.select(key), key, "left_anti").join(values.where(~frequent), key)
    return rows.join(common, key).unionByName(rest)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, which may not have it installed."""
    _ship_once(spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship_once(application_id: str) -> None:
    package = Path(__file__).resolve().parents[1]
    folder = tempfile.mkdtemp(prefix="bedside-package-")
    archive = shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def without(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``df`` that results called ``names`` don't replace."""
    taken = {name.lower() for name in names}
    return [c for c in df.columns if c.lower() not in taken]


def map_texts(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence[Sequence]],
    keep: Sequence[str] | None = None,
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """Add columns that a Python function works out from whole Arrow batches.

    ``compute`` gets one list for each column of ``inputs``, texts as UTF-8 bytes, and
    returns one sequence for each field of ``schema``. ``keep`` names the columns that the
    result carries on, all by default; new columns replace columns of the same name.
    """
    spark = df.sparkSession
    ship_package(spark)
    # Texts can be long, so a batch holds few of them.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    new = StructType.fromDDL(schema)
    kept = without(df.select(*(df.columns if keep is None else keep)), new.names)
    sent = df.select(
        *[F.col(f"`{c}`") for c in kept],
        *[(F.col(f"`{c}`").cast("binary") if df.schema[c].dataType.typeName() == "string" else F.col(f"`{c}`")).alias(f"_input_{k}")
          for k, c in enumerate(inputs)],
    )
    result = StructType([*df.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *new.fields])
    width = len(kept)
    types = [to_arrow_type(field.dataType) for field in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute(*(column.to_pylist() for column in batch.columns[width:]))
            arrays = [pa.array(values, type=kind) for values, kind in zip(found, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *arrays], names=result.names)

    return sent.mapInArrow(run, result)

