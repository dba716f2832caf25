"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("patients", "patient_exports", "bed_roster", "vitals_history", "census_snapshots",
          "snapshot_manifest")


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return tuple(sorted((str(k), norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows and columns; else a short description."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    got = spark_rows(spark_df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return (f"rows differ: spark={sum(got.values())} sql={sum(expected.values())}\n"
            f"  only in sql: {missing}\n  only in spark: {extra}")
