"""Exactly-once landing of micro-batches.

``foreachBatch`` may run a batch again after a failure. Each batch is
written to its own folder, named by batch id plus a unique suffix, and a
``_COMMITTED`` marker is added once every file is written. A batch id that
already has a committed folder is never written again, and readers take one
committed folder per batch id, so a replayed or half-written batch is never
counted twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
_NAME = re.compile(r"^batch=(\d+)-([0-9a-f]+)$")


class BatchLanding:
    """Batches below ``root``; with ``partition_by``, readers that filter on that column skip the rest."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, root, root.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def committed(self) -> dict[int, str]:
        """Batch id -> the committed folder that stands for it."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return {}
        chosen: dict[int, str] = {}
        for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
            match = _NAME.match(status.getPath().getName())
            if not match or not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                continue
            chosen.setdefault(int(match.group(1)), status.getPath().toString())
        return chosen

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        """Land one batch unless that batch id is already landed; True if written."""
        if batch_id in self.committed():
            return False
        path = f"{self.root}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").partitionBy(*filter(None, [self.partition_by])).parquet(path)
        jvm, _, fs = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path + "/" + MARKER), False).close()
        return True

    def read(self, schema) -> DataFrame:
        """Every landed batch as one table (empty with ``schema`` when nothing is landed)."""
        paths = list(self.committed().values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if self.partition_by is None:
            return reader.parquet(*paths)
        # Below one base path, the batch folders are a partition column of their own.
        landed = reader.option("basePath", self.root).parquet(*paths)
        return landed.select(*[field.name for field in schema.fields])
