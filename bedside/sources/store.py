"""A table kept as a sequence of complete versions.

Each publish writes the whole table into a new folder beside the old ones::

    <root>/version=00000003_snapshot=00000007/part-*.parquet
    <root>/version=00000003_snapshot=00000007/_PUBLISHED

Readers take the highest version that has the ``_PUBLISHED`` marker, which is
written only after Spark has committed every file. A reader therefore never
sees a partly written version, a failed write leaves the previous version
current, and the version being read is never overwritten (overwriting a path
that the same plan reads would fail and leave it empty).

A version can record the last census capture applied to it. A publish that
does not name one (for example a manual edit) keeps the previous version's
capture id, so a replay after a restart can skip captures already applied.

Listing and the marker go through the Hadoop FileSystem API, so the store
works on any Hadoop-compatible URI. It assumes a single writer.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"
_NAME = re.compile(r"^version=(\d+)(?:_snapshot=(-?\d+))?$")


@dataclass(frozen=True)
class Version:
    sequence: int
    snapshot_id: int | None
    path: str
    complete: bool


class VersionedTable:
    """A table published as numbered, complete versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[Version]:
        """All version folders, complete or not, by sequence number."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            if not status.isDirectory():
                continue
            match = _NAME.match(status.getPath().getName())
            if not match:
                continue
            complete = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER))
            snapshot = int(match.group(2)) if match.group(2) is not None else None
            found.append(Version(int(match.group(1)), snapshot, status.getPath().toString(), complete))
        return sorted(found, key=lambda v: v.sequence)

    def current(self) -> Version | None:
        """The newest complete version, or None when nothing was published."""
        complete = [v for v in self.versions() if v.complete]
        return complete[-1] if complete else None

    def last_snapshot_id(self) -> int | None:
        current = self.current()
        return current.snapshot_id if current else None

    # -- reading and publishing -----------------------------------------
    def read(self) -> DataFrame | None:
        """The current version, or None when the store is empty."""
        current = self.current()
        return self.spark.read.parquet(current.path) if current else None

    def _next_version(self, snapshot_id: int | None) -> tuple[int, int | None, str]:
        existing = self.versions()
        current = self.current()
        sequence = (existing[-1].sequence if existing else 0) + 1
        if snapshot_id is None and current is not None:
            snapshot_id = current.snapshot_id
        name = f"version={sequence:08d}"
        if snapshot_id is not None:
            name += f"_snapshot={snapshot_id:08d}"
        return sequence, snapshot_id, f"{self.root}/{name}"

    def _mark(self, path: str) -> None:
        jvm, _, fs = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path + "/" + MARKER), False).close()

    def publish(self, df: DataFrame, snapshot_id: int | None = None,
                write: Callable[[DataFrame, str], None] | None = None) -> Version:
        """Write ``df`` as the next version; raise (leaving the current one) on failure.

        ``write`` puts a table into a new folder, by default as Parquet.
        """
        sequence, snapshot_id, path = self._next_version(snapshot_id)
        if write is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            write(df, path)
        self._mark(path)
        return Version(sequence, snapshot_id, path, True)
