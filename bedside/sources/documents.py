"""Scanning patient documents with the field allow-list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bedside.functions.fields import quoted
from bedside.schemas import ALLOWED_FIELDS


def allowed_fields(df: DataFrame) -> DataFrame:
    """Keep only allow-listed top-level fields, in the frame's own order."""
    allowed = set(ALLOWED_FIELDS)
    return df.select(*[quoted(c) for c in df.columns if c in allowed])


def scan_documents(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None, **options) -> DataFrame:
    """Read patient documents from ``path`` keeping only allow-listed fields.

    JSON input is read with a declared schema when one is given and in
    FAILFAST mode, so a corrupt line fails the run instead of becoming an
    all-null document (which a later merge would treat as a discharge).
    Connector formats are passed through with their options.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return allowed_fields(reader.load(path))
